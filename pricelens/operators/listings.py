"""Build listing page URLs for each manufacturer and extract the listed products."""

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    lead,
    least,
    lit,
    regexp_extract,
    sequence,
    struct,
)

from pricelens.functions.urls import fill_url, listing_url
from pricelens.operators.extraction import extract_product_cells
from pricelens.partitioning import join_lookup, repartition_for_fanout
from pricelens.settings import Site

_PAGES_PER_CHUNK = 10_000


def build_seed_urls(manufacturers: DataFrame, site: Site = Site()) -> DataFrame:
    """Return each distinct `manufacturer` with the `url` of its first listing page."""
    distinct_manufacturers = manufacturers.select("manufacturer").distinct()
    return distinct_manufacturers.withColumn(
        "url", fill_url(site.listing_url, col("manufacturer"))
    )


def get_page_counts(
    manufacturers: DataFrame, listings: DataFrame, site: Site = Site()
) -> DataFrame:
    """Return each seed URL with the `page_count` from its page, defaulting to 1 if the page is missing."""
    page_counts = build_seed_urls(manufacturers, site).join(
        listings.select("url", "page_count"), "url", "left"
    )
    return page_counts.fillna(1, "page_count")


def build_crawl_frontier(
    manufacturers: DataFrame, listings: DataFrame, site: Site = Site()
) -> DataFrame:
    """Return one row per manufacturer and expected `page`, with its `url` and a `stored` flag.

    The reported page count is unbounded, so page numbers are generated in chunks across many tasks.
    """
    page_count = col("page_count").cast("bigint")
    chunk_start = col("start")
    chunks = get_page_counts(manufacturers, listings, site).withColumn(
        "start", explode(sequence(lit(1), page_count, lit(_PAGES_PER_CHUNK)))
    )
    page_numbers = sequence(
        chunk_start, least(chunk_start + (_PAGES_PER_CHUNK - 1), page_count)
    ).cast("array<int>")
    return (
        repartition_for_fanout(chunks)
        .withColumn("page", explode(page_numbers))
        .withColumn("url", listing_url(col("manufacturer"), col("page"), site))
        .join(listings.select("url", lit(True).alias("stored")), "url", "left")
        .select(
            "manufacturer",
            "page",
            "url",
            "page_count",
            col("stored").isNotNull().alias("stored"),
        )
    )


def get_stored_pages(
    manufacturers: DataFrame, listings: DataFrame, site: Site = Site()
) -> DataFrame:
    """Return the stored pages of the crawl frontier, with their `cells`.

    Each stored URL is mapped back to its seed URL, which avoids generating rows for missing pages.
    """
    pagination_pattern = (
        rf"(?s)\A(.*){re.escape(site.page_parameter)}([2-9]|[1-9][0-9]+)\z"
    )
    candidates = array(
        struct(col("url").alias("first_url"), lit(1).alias("page")),
        struct(
            regexp_extract("url", pagination_pattern, 1).alias("first_url"),
            regexp_extract("url", pagination_pattern, 2).try_cast("int").alias("page"),
        ),
    )
    candidate_pages = listings.select("url", "cells", inline(candidates)).filter(
        col("page").isNotNull()
    )
    page_counts = get_page_counts(manufacturers, listings, site).withColumnRenamed(
        "url", "first_url"
    )
    return (
        join_lookup(candidate_pages, page_counts, "first_url", "inner")
        .filter(col("page") <= col("page_count"))
        .select("manufacturer", "page", "url", "cells")
    )


def get_listed_cells(
    manufacturers: DataFrame, listings: DataFrame, site: Site = Site()
) -> DataFrame:
    """Return all product cells on the stored pages, including those without a link."""
    return extract_product_cells(get_stored_pages(manufacturers, listings, site))


def get_listed_products(
    manufacturers: DataFrame, listings: DataFrame, site: Site = Site()
) -> DataFrame:
    """Return the cells that link to a product page. Repeated products are not deduplicated."""
    linked_cells = get_listed_cells(manufacturers, listings, site).filter(
        col("url").isNotNull()
    )
    return linked_cells.select("manufacturer", "page", "pos", "title", "url")


def find_missing_page_ranges(
    manufacturers: DataFrame, listings: DataFrame, site: Site = Site()
) -> DataFrame:
    """Return each contiguous range of missing pages, with its `first` and `last` page and starting `url`."""

    def to_boundaries(df: DataFrame, first: str, last: str, delta: int) -> DataFrame:
        stack_args = f"bigint({first}), {delta}, {last} + 1L, {-delta}"
        return df.selectExpr(
            "manufacturer", f"stack(2, {stack_args}) AS (first, change)"
        )

    expected = to_boundaries(
        get_page_counts(manufacturers, listings, site), "1", "page_count", 1
    )
    stored = to_boundaries(
        get_stored_pages(manufacturers, listings, site), "page", "page", -1
    )
    # Deltas of adjacent stored pages cancel out, so the window only processes range boundaries.
    boundaries = (
        expected.union(stored)
        .groupBy("manufacturer", "first")
        .agg(F.sum("change").alias("change"))
    )
    last_page = (
        lead("first").over(Window.partitionBy("manufacturer").orderBy("first")) - 1
    )
    ranges = (
        boundaries.filter("change != 0")
        .withColumn("last", last_page)
        .filter("change > 0")
    )
    return ranges.select(
        listing_url(col("manufacturer"), col("first"), site).alias("url"),
        "first",
        "last",
    )
