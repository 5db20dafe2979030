"""Intermediate steps of the price comparison, for tracing a gap back to its offers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pricelens.operators import prices
from pricelens.operators.prices import PRODUCT_RUN_KEY
from pricelens.plans.prices.jobs import price_gap
from pricelens.plans.run import RunContext
from pricelens.settings import DEFAULTS, Settings


def alias_shops(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Show each logged offer with its raw shop id and the display name used in reports."""
    shop_cols = [
        col("shop").alias("raw_shop"),
        prices.shop_display_name(settings.shops).alias("shop"),
    ]
    return RunContext(spark, data_dir, settings).offer_log.select(
        *PRODUCT_RUN_KEY, *shop_cols, "price"
    )


def cheapest_shop(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Show the lowest price and the cheapest shop for each run and product."""
    return price_gap(spark, data_dir, settings).select(
        *PRODUCT_RUN_KEY, "cheapest_shop", "min_price"
    )


def next_distinct_price(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Show the two lowest distinct prices for each run and product."""
    return price_gap(spark, data_dir, settings).select(
        *PRODUCT_RUN_KEY, "min_price", "next_price"
    )


def duplicate_keys(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Show duplicate (run, product, raw shop id) keys in the offer log."""
    return prices.find_duplicate_keys(
        RunContext(spark, data_dir, settings).offer_log, [*PRODUCT_RUN_KEY, "shop"]
    )
