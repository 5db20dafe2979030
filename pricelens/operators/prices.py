"""Compare shop prices for each product within a run.

All comparisons build on `get_shop_prices`, which pre-aggregates offers to one row per product, run and
shop. Downstream windows and arrays therefore hold one row per shop, regardless of the number of offers.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    dense_rank,
    get,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from pricelens.functions.money import gap_percent
from pricelens.partitioning import filter_by_keys
from pricelens.settings import Shops

PRODUCT_KEY = ("manufacturer", "title")
PRODUCT_RUN_KEY = ("run_date", *PRODUCT_KEY)
GAP_COLUMNS = (
    "own_price",
    "cheapest_shop",
    "min_price",
    "next_price",
    "ref_price",
    "gap_pct",
)

# Kept low because each `repartition_by_product` task holds two hash tables and sorts its offers at the same time.
_OFFERS_PER_TASK = 100_000
_PRODUCT_BUCKETS = 1024


def get_latest_run_date(offers: DataFrame) -> date | None:
    """Collect the latest `run_date` to the driver so it can be used as a literal to prune scans."""
    return offers.agg(F.max("run_date")).first()[0]


def shop_display_name(shops: Shops) -> Column:
    """Map the raw id in `shop` to the display name used in reports."""
    name = col("shop")
    for raw_id, alias in shops.aliases.items():
        name = when(col("shop") == raw_id, alias).otherwise(name)
    return name


def repartition_by_product(offers: DataFrame) -> DataFrame:
    """Repartition offer prices by product so `get_shop_prices` and `compute_price_gaps` need no shuffle.

    Offers are first counted per product hash bucket to detect skew. A bucket that exceeds the average by more than
    `_OFFERS_PER_TASK` rows contains a hot key, and is pre-aggregated to the minimum price per run, product and shop
    before repartitioning. `run_date` is optional for offers from a single run.
    """
    keys = [*(PRODUCT_RUN_KEY if "run_date" in offers.columns else PRODUCT_KEY), "shop"]
    prices = offers.select(*keys, "price")
    bucket = pmod(xxhash64(*PRODUCT_KEY), _PRODUCT_BUCKETS)
    bucket_sizes = dict(prices.groupBy(bucket).count().collect())
    total_rows = sum(bucket_sizes.values())
    if skewed_buckets := [
        b
        for b, size in bucket_sizes.items()
        if size > total_rows / _PRODUCT_BUCKETS + _OFFERS_PER_TASK
    ]:
        min_prices = (
            prices.filter(bucket.isin(skewed_buckets))
            .groupBy(*keys)
            .agg(F.min("price").alias("price"))
        )
        prices = prices.filter(~bucket.isin(skewed_buckets)).unionByName(min_prices)
    num_partitions = max(
        total_rows // _OFFERS_PER_TASK + 1,
        offers.sparkSession.sparkContext.defaultParallelism,
    )
    return prices.repartition(num_partitions, *PRODUCT_KEY)


def get_shop_prices(offers: DataFrame, shops: Shops) -> DataFrame:
    """Return the minimum `price` per run, product and `shop` display name, or null if the shop has no price.

    `raw_shop` is the smallest raw id in the group and serves as the tie-breaker between shops.
    """
    # Compare raw ids by rank, because min() on a string column would force a sort-based aggregation.
    sorted_ids = lit(sorted({*shops.aliases, *shops.aliases.values()})).cast(
        "array<string>"
    )
    min_rank = F.min(array_position(sorted_ids, col("shop"))).cast("int")
    return (
        offers.groupBy(*PRODUCT_RUN_KEY, shop_display_name(shops).alias("shop"))
        .agg(
            F.min("price").alias("price"),
            get(sorted_ids, min_rank - 1).alias("raw_shop"),
        )
        .withColumn("raw_shop", coalesce("raw_shop", "shop"))
    )


def get_non_null_prices(offers: DataFrame, shops: Shops) -> DataFrame:
    """Apply `get_shop_prices` to offers with a non-null price."""
    return get_shop_prices(offers.filter(col("price").isNotNull()), shops).drop(
        "raw_shop"
    )


def get_positive_prices(offers: DataFrame, shops: Shops) -> DataFrame:
    """Apply `get_shop_prices` to offers with a positive price, for metrics that use ratios or logarithms."""
    return get_shop_prices(offers.filter(col("price") > 0), shops).drop("raw_shop")


def _min_price_where(condition: Column) -> Column:
    return F.min(when(condition, col("price")))


def compute_price_gaps(prices: DataFrame, shops: Shops) -> DataFrame:
    """Aggregate `get_shop_prices` output to one row per run and product, with `GAP_COLUMNS` and all `quotes`.

    Our own price is compared with the lowest price or, if our shop is the cheapest, with the
    next higher one. A positive gap means our shop is cheaper. Spark prunes the `quotes` aggregation
    unless the caller uses it.
    """
    price = col("price")
    cheapest = F.min(when(price == col("lowest"), struct("raw_shop", "shop")))
    is_own_cheapest = col("cheapest_shop") == shops.own
    return (
        prices.withColumn(
            "lowest", F.min(price).over(Window.partitionBy(*PRODUCT_RUN_KEY))
        )
        .groupBy(*PRODUCT_RUN_KEY)
        .agg(
            _min_price_where(col("shop") == shops.own).alias("own_price"),
            cheapest["shop"].alias("cheapest_shop"),
            F.min(price).alias("min_price"),
            _min_price_where(price > col("lowest")).alias("next_price"),
            collect_list(struct("shop", "raw_shop", "price")).alias("quotes"),
        )
        .withColumn(
            "ref_price",
            when(is_own_cheapest, col("next_price")).otherwise(col("min_price")),
        )
        .withColumn("gap_pct", gap_percent(col("own_price"), col("ref_price")))
        .select(*PRODUCT_RUN_KEY, *GAP_COLUMNS, "quotes")
    )


def is_undercut() -> Column:
    """Return whether a `compute_price_gaps` row has a price below `own_price`; false if `own_price` is null."""
    return coalesce(col("own_price") > col("min_price"), lit(False))


def get_own_and_competitor_prices(offers: DataFrame, shops: Shops) -> DataFrame:
    """Return the lowest positive `own_price` and competitor price (`rival_price`) per run and product."""
    is_own = shop_display_name(shops) == shops.own
    return (
        offers.filter(col("price") > 0)
        .groupBy(*PRODUCT_RUN_KEY)
        .agg(
            _min_price_where(is_own).alias("own_price"),
            _min_price_where(~is_own).alias("rival_price"),
        )
    )


def compute_market_stats(prices: DataFrame) -> DataFrame:
    """Aggregate non-null prices per run and product into ascending `quotes`, a shop count and a median."""
    n = F.size("quotes")
    sorted_prices = col("quotes.price")
    middle_sum = get(sorted_prices, shiftright(n - 1, 1)) + get(
        sorted_prices, shiftright(n, 1)
    )
    return (
        prices.groupBy(*PRODUCT_RUN_KEY)
        .agg(sort_array(collect_list(struct("price", "shop"))).alias("quotes"))
        .withColumns(
            {"n_shops": n, "median_price": (middle_sum / 2).cast("decimal(13,3)")}
        )
    )


def flag_cheapest(prices: DataFrame) -> DataFrame:
    """Add a lowest-price flag, dense price rank and difference from the minimum to `get_shop_prices` output."""
    price = col("price")
    price_window = Window.partitionBy(*PRODUCT_RUN_KEY).orderBy(price.asc_nulls_last())
    above_min = price - F.min(price).over(price_window)
    return prices.withColumn("above_min", above_min).select(
        *PRODUCT_RUN_KEY,
        "shop",
        "price",
        col("above_min").eqNullSafe(0).alias("is_cheapest"),
        when(price.isNotNull(), dense_rank().over(price_window)).alias("price_rank"),
        "above_min",
    )


def pivot_shop_prices(prices: DataFrame, pivot_shops: Sequence[str]) -> DataFrame:
    """Pivot `get_shop_prices` output to one column per shop in `pivot_shops`, plus an `other_prices` array.

    Explicit pivot values keep the schema stable and avoid an extra scan to discover them.
    """
    shop = col("shop")
    other_quote = when(
        ~shop.isin(*pivot_shops) & col("price").isNotNull(), struct("shop", "price")
    )
    return prices.groupBy(*PRODUCT_RUN_KEY).agg(
        *(_min_price_where(shop == name).alias(name) for name in pivot_shops),
        sort_array(collect_list(other_quote)).alias("other_prices"),
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the values of `keys` that occur more than once, with their row count `n`."""
    return df.groupBy(*keys).agg(count("*").alias("n")).filter(col("n") > 1)


def find_duplicate_offers(offers: DataFrame, shops: Shops) -> DataFrame:
    """Find duplicate offers per run, product and shop, and summarize how they differ.

    Distinct counts are expensive, so a plain count first narrows the input to the few duplicate keys.
    """
    keys = [*PRODUCT_RUN_KEY, "shop"]
    aliased_offers = offers.withColumns(
        {"raw_shop": col("shop"), "shop": shop_display_name(shops)}
    )
    return (
        filter_by_keys(
            aliased_offers, find_duplicate_keys(aliased_offers, keys).drop("n")
        )
        .groupBy(*keys)
        .agg(
            count("*").alias("n"),
            count_distinct("url").alias("n_urls"),
            count_distinct("raw_shop").alias("n_raw_shops"),
            count_distinct("price").alias("n_prices"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
    )
