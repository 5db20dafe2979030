"""Compare shops and prices against the market within a run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    create_map,
    exp,
    explode,
    get,
    inline,
    lit,
    log,
    percentile_approx,
    posexplode,
    size,
    sort_array,
    stack,
    struct,
    when,
)

from pricelens.functions.dates import day_stamp
from pricelens.operators.prices import PRODUCT_RUN_KEY, compute_market_stats
from pricelens.operators.quantiles import compute_median_bounds
from pricelens.partitioning import get_task_count
from pricelens.workspace import materialize


def find_price_outliers(
    prices: DataFrame, factor: int = 3, min_shops: int = 3
) -> DataFrame:
    """Return the `get_non_null_prices` rows more than `factor` times above or below the product's median."""
    price = col("price")
    median = col("median_price")
    side = when(price > median * factor, "high").when(price * factor < median, "low")
    return (
        compute_market_stats(prices)
        .filter((col("n_shops") >= min_shops) & (median > 0))
        .select("*", inline("quotes"))
        .select(
            *PRODUCT_RUN_KEY,
            "shop",
            "price",
            "median_price",
            "n_shops",
            side.alias("side"),
        )
        .filter(col("side").isNotNull())
    )


def compute_shop_price_index(prices: DataFrame) -> DataFrame:
    """Compute lowest-price counts and a price index relative to the median, per run and shop.

    Expects the output of `get_positive_prices`.
    """
    price = col("price")
    sorted_prices = col("quotes.price")
    log_ratio = log(price.cast("double") / col("median_price").cast("double"))
    return (
        compute_market_stats(prices)
        .filter(col("n_shops") >= 2)
        .select(
            "run_date",
            "median_price",
            get(sorted_prices, 0).alias("lowest"),
            get(sorted_prices, 1).alias("second_lowest"),
            inline("quotes"),
        )
        .groupBy("run_date", "shop")
        .agg(
            count("*").alias("n_products"),
            count_if(price == col("lowest")).alias("n_cheapest"),
            count_if(price < col("second_lowest")).alias("n_sole_cheapest"),
            exp(avg(log_ratio)).alias("price_index"),
        )
    )


def compare_shop_pairs(prices: DataFrame) -> DataFrame:
    """Compare `get_positive_prices` rows on shared products, per run and ordered pair of shops.

    The number of shops bounds the pairs per product. Pairs are generated in one direction only,
    partially aggregated in the same task, and mirrored after aggregation to one row per pair.
    """
    quote = struct("shop", col("price").cast("double").alias("price"))
    products = materialize(
        prices.repartition(get_task_count(prices.sparkSession), *PRODUCT_RUN_KEY)
        .groupBy(*PRODUCT_RUN_KEY)
        .agg(sort_array(collect_list(quote)).alias("quotes"))
        .select("run_date", "quotes")
    )
    remaining_quotes = F.slice("quotes", col("index") + 2, size("quotes"))
    ratios = (
        products.select("*", posexplode("quotes").alias("index", "one"))
        .select("run_date", "one", explode(remaining_quotes).alias("other"))
        .select(
            "run_date",
            col("one.shop").alias("a"),
            col("other.shop").alias("b"),
            (col("one.price") / col("other.price")).alias("ratio"),
        )
    )
    ratio = col("ratio")
    low = col("low_middle")
    high = col("high_middle")
    pairs = compute_median_bounds(
        ratios, ["run_date", "a", "b"], "ratio", n_below=ratio < 1, n_equal=ratio == 1
    )
    n_above = col("n") - col("n_below") - col("n_equal")
    directions = stack(
        lit(2),
        "a",
        "b",
        "n_below",
        (low + high) / 2,
        "b",
        "a",
        n_above,
        (1 / low + 1 / high) / 2,
    )
    product_counts = (
        products.select("run_date", explode("quotes.shop").alias("shop"))
        .groupBy("run_date", "shop")
        .count()
    )
    return (
        pairs.join(product_counts.toDF("run_date", "a", "n_a"), ["run_date", "a"])
        .join(product_counts.toDF("run_date", "b", "n_b"), ["run_date", "b"])
        .select(
            "*", directions.alias("shop", "other_shop", "n_cheaper", "median_ratio")
        )
        .withColumns(
            {
                "n_shared": col("n"),
                "overlap": col("n") / (col("n_a") + col("n_b") - col("n")),
            }
        )
        .select(
            "run_date",
            "shop",
            "other_shop",
            "n_shared",
            "n_cheaper",
            "n_equal",
            "median_ratio",
            "overlap",
        )
    )


def compute_gap_quantiles(gaps: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate the 10th, 50th and 90th price gap percentiles per manufacturer, per run and overall.

    The relative rank error is at most 1 / `accuracy`. Quantile sketches are merged, so no group is fully sorted.
    """
    breakdowns = create_map(
        *(lit("manufacturer"), col("manufacturer")),
        *(lit("run"), day_stamp(col("run_date"))),
        *(lit("all"), lit("all")),
    )
    quantiles = percentile_approx("gap_pct", [0.1, 0.5, 0.9], accuracy)
    return (
        gaps.filter(col("gap_pct").isNotNull())
        .select(explode(breakdowns).alias("breakdown", "member"), "gap_pct")
        .groupBy("breakdown", "member")
        .agg(
            count("*").alias("n"),
            *(quantiles[i].alias(name) for i, name in enumerate(["p10", "p50", "p90"])),
        )
    )
