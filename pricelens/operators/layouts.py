"""Detect site redesigns by grouping pages by layout and flagging layouts that yield no data."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    lit,
    md5,
    sort_array,
    when,
)

from pricelens.operators.extraction import parse_current_pages
from pricelens.operators.page_readers import (
    read_hits,
    read_layout,
    read_listing,
    read_offers,
    read_own_price,
)
from pricelens.partitioning import join_lookup
from pricelens.settings import Site
from pricelens.sources.schemas import PAGE_KEYS
from pricelens.workspace import materialize

# Maps each page kind to its reader and the output field that is empty when no data is extracted.
_READERS = {
    "listing": (read_listing, "cells"),
    "offer": (read_offers, "offers"),
    "shop": (read_own_price, "rule"),
    "search": (read_hits, "hits"),
}


def _extract_layouts_for_kind(kind: str, pages: DataFrame, site: Site) -> DataFrame:
    reader, data_field = _READERS[kind]

    def extract_layout(page, key, selectors):
        return {
            "blocks": read_layout(page),
            "has_data": bool(reader(page, key, selectors).get(data_field)),
        }

    layouts = parse_current_pages(
        pages,
        PAGE_KEYS[kind],
        extract_layout,
        "blocks array<string>, has_data boolean",
        site,
    )
    return layouts.withColumnRenamed(PAGE_KEYS[kind], "page_key").withColumn(
        "kind", lit(kind)
    )


def extract_page_layouts(page_tables: Mapping[str, DataFrame], site: Site) -> DataFrame:
    """Extract the layout `blocks` and a `has_data` flag from each page's latest successful fetch."""
    return reduce(
        DataFrame.unionByName,
        (
            _extract_layouts_for_kind(kind, table, site)
            for kind, table in page_tables.items()
        ),
    )


def classify_layout_groups(layouts: DataFrame) -> DataFrame:
    """Group the output of `extract_page_layouts` by kind and set of blocks, and assign each group a `status`.

    A layout is `working` if any of its pages yields data. Otherwise it is `drifted` if it contains
    `new_blocks` that appear in no working layout of the same kind. The rest, such as error pages and
    searches without results, contain only known blocks and are marked `empty`.
    """
    groups = materialize(
        layouts.groupBy("kind", "blocks")
        .agg(
            count("*").alias("n_pages"),
            count_if("has_data").alias("n_with_data"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            F.min("page_key").alias("example_page"),
        )
        .select(
            "kind",
            md5(array_join("blocks", " ")).alias("layout_id"),
            expr("* EXCEPT (kind)"),
        )
    )
    is_working = col("n_with_data") > 0
    blocks = groups.withColumn("block", explode("blocks"))
    known_blocks = blocks.filter(is_working).select("kind", "block").distinct()
    new_blocks = (
        join_lookup(
            blocks.filter(~is_working), known_blocks, ["kind", "block"], "left_anti"
        )
        .groupBy("kind", "layout_id")
        .agg(sort_array(collect_list("block")).alias("new_blocks"))
    )
    status = (
        when(is_working, "working")
        .when(col("new_blocks").isNotNull(), "drifted")
        .otherwise("empty")
    )
    return groups.join(new_blocks, ["kind", "layout_id"], "left").withColumns(
        {
            "new_blocks": coalesce("new_blocks", array().cast("array<string>")),
            "status": status,
        }
    )
