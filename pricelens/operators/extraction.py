"""Extract structured data from the latest successful fetch of each page.

Pages are parsed in the scan stage, so only the extracted data is shuffled to select the latest fetch.
The selection uses partial aggregation, so frequently fetched pages do not cause skew.
"""

from collections.abc import Callable, Sequence
from dataclasses import asdict

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    lit,
    max_by,
    posexplode,
    size,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from pricelens.functions.money import parse_euro_price, to_price
from pricelens.functions.text import clean_title, shop_from_onclick, trim_white_space
from pricelens.functions.urls import parse_page_count
from pricelens.operators import markup, page_readers
from pricelens.partitioning import read_in_shards
from pricelens.settings import Site

# Pickle these two modules by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(markup)
cloudpickle.register_pickle_by_value(page_readers)

OFFERS_SCHEMA = (
    "offers array<struct<onclick: string, price_text: string, href: string>>"
)


def parse_fetches(
    pages: DataFrame, key_col: str, reader: Callable, schema: str, site: Site
) -> DataFrame:
    """Replace each fetch's `html` with the fields extracted by `reader`. Failed fetches get a null `fetch_id`."""
    return_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(return_type)
    selectors = asdict(site.selectors)
    parse_pages = markup.parse_pages

    @arrow_udf(return_type)
    def read_pages(keys: pa.Array, bodies: pa.Array) -> pa.Array:
        trees = parse_pages(
            (body.as_py() or b"").decode("utf-8", "replace") for body in bodies
        )
        return pa.array(
            [
                reader(tree, key, selectors)
                for tree, key in zip(trees, keys.to_pylist())
            ],
            arrow_type,
        )

    extracted = read_pages(key_col, col("html").cast("binary")).alias("found")
    fetch_id = when(col("html").isNotNull(), col("fetch_id")).alias("fetch_id")
    return pages.select(key_col, fetch_id, "fetched_at", extracted).select(
        key_col, "fetch_id", "fetched_at", "found.*"
    )


def current_copies(fetches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each page's latest successful fetch (nulls if there is none), breaking ties by highest `fetch_id`."""
    payload = struct(*(column for column in fetches.columns if column not in keys))
    sort_key = when(col("fetch_id").isNotNull(), struct("fetched_at", "fetch_id"))
    return (
        fetches.groupBy(*keys)
        .agg(max_by(payload, sort_key).alias("current"))
        .select(*keys, "current.*")
    )


def parse_current_pages(
    pages: DataFrame, key_col: str, reader: Callable, schema: str, site: Site
) -> DataFrame:
    """Return the fields `reader` extracts from each page's latest successful fetch, omitting pages without one."""
    successful_fetches = read_in_shards(pages, "fetch_id").where(
        col("html").isNotNull()
    )
    return current_copies(
        parse_fetches(successful_fetches, key_col, reader, schema, site), [key_col]
    )


def parse_listing_pages(listing_pages: DataFrame, site: Site = Site()) -> DataFrame:
    """Return one row per stored listing page: `url`, the `page_count` from its pagination link, and its `cells`."""
    schema = "last_href string, cells array<struct<pieces: array<string>, url: string>>"
    pages = parse_current_pages(
        listing_pages, "url", page_readers.read_listing, schema, site
    )
    return pages.select(
        "url", parse_page_count(col("last_href"), site).alias("page_count"), "cells"
    )


def parse_offer_pages(offer_pages: DataFrame, site: Site = Site()) -> DataFrame:
    """Return one row per stored product page: `url`, `fetch_id`, `fetched_at` and its `offers`."""
    return parse_current_pages(
        offer_pages, "url", page_readers.read_offers, OFFERS_SCHEMA, site
    )


def own_prices(shop_pages: DataFrame, site: Site = Site()) -> DataFrame:
    """Return one row per stored own-shop page: `url`, `rule`, the raw `amount` and the parsed `price`.

    The first rule that finds an amount takes precedence. If that amount is not numeric the price is null,
    since falling back to a later rule would return a price that the shop doesn't charge.
    """
    pages = parse_current_pages(
        shop_pages, "url", page_readers.read_own_price, "rule int, amount string", site
    )
    return pages.select(
        "url",
        "rule",
        "amount",
        to_price(trim_white_space(col("amount"))).alias("price"),
    )


def extract_search_hits(search_pages: DataFrame, site: Site = Site()) -> DataFrame:
    """Return one row per searched `title`, including failed searches, with its `hits` and the first hit as `sku`."""
    responses = read_in_shards(search_pages, "fetch_id")
    fetches = parse_fetches(
        responses, "title", page_readers.read_hits, "hits array<string>", site
    )
    hits = coalesce("hits", array().cast("array<string>"))
    sku = try_element_at("hits", lit(1))
    return current_copies(fetches, ["title"]).select(
        "title", hits.alias("hits"), sku.alias("sku")
    )


def _explode_with_position(
    df: DataFrame,
    array_col: str,
    pos_col: str,
    extract_fields: Callable[[Column], dict],
) -> DataFrame:
    exploded = df.select("*", posexplode(array_col).alias("_index", "_item"))
    return exploded.withColumns(
        {pos_col: col("_index") + 1, **extract_fields(col("_item"))}
    ).drop(array_col, "_index", "_item")


def extract_product_cells(listings: DataFrame) -> DataFrame:
    """Explode listing pages into one row per cell, with `page_url`, `pos`, `title` and the product's `url`."""
    pages = listings.withColumnRenamed("url", "page_url")
    return _explode_with_position(
        pages,
        "cells",
        "pos",
        lambda cell: {"title": clean_title(cell.pieces), "url": cell.url},
    )


def page_offers(pages: DataFrame) -> DataFrame:
    """Explode `offers` into one row per offer, numbered by `offer_pos`, and parse its shop and prices."""

    def extract_fields(offer: Column) -> dict[str, Column]:
        return {
            "onclick": offer.onclick,
            "shop": shop_from_onclick(offer.onclick),
            "price_text": offer.price_text,
            "href": offer.href,
            "listed_price": parse_euro_price(offer.price_text),
            "old_price": parse_euro_price(offer.price_text, from_last=2),
        }

    return _explode_with_position(pages, "offers", "offer_pos", extract_fields)


def count_extracted_items(listings: DataFrame, offer_pages: DataFrame) -> DataFrame:
    """Count the cells on each parsed listing page and the offers on each parsed product page."""
    cell_counts = listings.select(
        lit("listing").alias("kind"), "url", size("cells").alias("n")
    )
    offer_counts = offer_pages.select(
        lit("offer").alias("kind"), "url", size("offers").alias("n")
    )
    return cell_counts.unionByName(offer_counts)
