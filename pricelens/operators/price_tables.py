"""Transformations for the incrementally updated price tables.

Each table has one function that converts offers to its schema and one that merges those rows.
Merges are idempotent and independent of how the offers are batched or ordered.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    desc,
    explode,
    inline,
    lag,
    lead,
    rank,
    size,
    sort_array,
    struct,
    when,
)

from pricelens.functions.dates import interval_since_epoch
from pricelens.operators.prices import (
    PRODUCT_KEY,
    PRODUCT_RUN_KEY,
    compute_price_gaps,
    shop_display_name,
    get_shop_prices,
)
from pricelens.settings import Shops

_SERIES_KEY = (*PRODUCT_KEY, "shop")


def to_current_prices(offers: DataFrame) -> DataFrame:
    """Convert offers to the schema of the current prices table."""
    return offers.select(
        *_SERIES_KEY, "price", "url", "seen_at", col("seen_at").alias("first_seen_at")
    )


def combine_current_prices(rows: DataFrame) -> DataFrame:
    """Return the latest row per product and raw shop ID, breaking ties by lowest non-null price, then URL."""
    age = -interval_since_epoch(col("seen_at"))
    latest = F.min(
        struct(age.alias("age"), col("price").isNull().alias("unknown"), "price", "url")
    )
    return rows.groupBy(*_SERIES_KEY).agg(
        latest.price.alias("price"),
        latest.url.alias("url"),
        F.max("seen_at").alias("seen_at"),
        F.min("first_seen_at").alias("first_seen_at"),
    )


def _build_validity_intervals(prices: DataFrame) -> DataFrame:
    series_window = Window.partitionBy(*_SERIES_KEY).orderBy("run_date")
    price_changed = ~col("price").eqNullSafe(lag("price").over(series_window))
    return (
        prices.groupBy(*_SERIES_KEY, "run_date")
        .agg(F.min("price").alias("price"))
        .withColumn("start", when(price_changed, col("run_date")))
        .withColumn("valid_from", F.max("start").over(series_window))
        .groupBy(*_SERIES_KEY, "valid_from", "price")
        .agg(sort_array(collect_list("run_date")).alias("run_dates"))
        .select(
            *_SERIES_KEY,
            "valid_from",
            lead("valid_from")
            .over(Window.partitionBy(*_SERIES_KEY).orderBy("valid_from"))
            .alias("valid_to"),
            array_max("run_dates").alias("last_seen"),
            "price",
            size("run_dates").alias("n_runs"),
            "run_dates",
        )
    )


def price_spells(offers: DataFrame, shops: Shops) -> DataFrame:
    """Build SCD Type 2 history: one row per interval in which a shop's lowest price for a product was unchanged.

    Each interval keeps its `run_dates` so it can be split if a lower price arrives late for one of them.
    """
    return _build_validity_intervals(
        offers.filter(col("price").isNotNull()).withColumn(
            "shop", shop_display_name(shops)
        )
    )


def combine_spells(spells: DataFrame) -> DataFrame:
    """Close, extend and split overlapping `price_spells` intervals to match a full rebuild from their offers."""
    return _build_validity_intervals(
        spells.select(*_SERIES_KEY, "price", explode("run_dates").alias("run_date"))
    )


def newest_gaps(offers: DataFrame, shops: Shops) -> DataFrame:
    """Return each product's `compute_price_gaps` row for the latest run in which it has an offer."""
    recency_rank = rank().over(
        Window.partitionBy(*PRODUCT_KEY).orderBy(desc("run_date"))
    )
    return compute_price_gaps(
        get_shop_prices(offers, shops)
        .withColumn("age", recency_rank)
        .filter(col("age") == 1),
        shops,
    )


def combine_newest_gaps(gaps: DataFrame, shops: Shops) -> DataFrame:
    """Merge `newest_gaps` rows, combining quotes from each product's latest run and discarding older ones."""
    quotes = gaps.select(*PRODUCT_RUN_KEY, inline("quotes"))
    return newest_gaps(
        quotes.select(*PRODUCT_RUN_KEY, col("raw_shop").alias("shop"), "price"), shops
    )
