"""Jobs that compare logged shop prices within and across runs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pricelens.operators import market, price_tables, prices, trends
from pricelens.plans.increments import apply_by_period, period_start, unconsumed_rows
from pricelens.plans.run import RunContext
from pricelens.settings import DEFAULTS, Settings


def price_gap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each product's price gap to competitors per run; positive means the own shop is cheaper.

    One row per run and product, even if it has no prices. `ref_price` is the reference for the own price:
    the lowest price or, if that is the own shop's, the next higher one.
    """
    run = RunContext(spark, data_dir, settings)
    return run.gaps(run.offer_log).drop("quotes")


def price_matrix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Pivot prices to one row per run and product, with columns for the own and preferred shops.

    Prices from all other shops are collected in `other_prices`, so the output schema does not depend on the
    data.
    """
    offer_log = RunContext(spark, data_dir, settings).offer_log
    return prices.pivot_shop_prices(
        prices.get_shop_prices(offer_log, settings.shops), settings.shops.leading
    )


def flag_cheapest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank shops by price for each run and product, and flag the cheapest.

    One row per run, product and shop. Ties share a `price_rank`, and `above_min` is the difference from the
    lowest price in euros.
    """
    return prices.flag_cheapest(
        prices.get_shop_prices(
            RunContext(spark, data_dir, settings).offer_log, settings.shops
        )
    )


def duplicate_offers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find duplicate offers for the same run, product and shop; reports show only the lowest price.

    Distinct counts of URLs, raw shop ids and prices distinguish rows that were simply delivered twice from
    real conflicts.
    """
    return prices.find_duplicate_offers(
        RunContext(spark, data_dir, settings).offer_log, settings.shops
    )


def price_outliers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag price outliers across shops, which are likely parse errors or different pack sizes.

    A price is `high` above three times its product's median and `low` below a third of it. Products with
    fewer than three prices are not checked.
    """
    return market.find_price_outliers(
        prices.get_non_null_prices(
            RunContext(spark, data_dir, settings).offer_log, settings.shops
        )
    )


def shop_price_index(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each shop's price index against the market and how often it is cheapest, per run.

    Only products priced by at least two shops are included. `price_index` is the geometric mean of the shop's
    prices divided by each product's median, so values below 1 are cheaper than the market.
    """
    return market.compute_shop_price_index(
        prices.get_positive_prices(
            RunContext(spark, data_dir, settings).offer_log, settings.shops
        )
    )


def shop_head_to_head(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare shops pairwise in each run on the products that both sell.

    Each pair appears in both directions. `median_ratio` is below 1 if `shop` is usually cheaper, and
    `overlap` is the Jaccard similarity of their assortments.
    """
    return market.compare_shop_pairs(
        prices.get_positive_prices(
            RunContext(spark, data_dir, settings).offer_log, settings.shops
        )
    )


def approx_gap_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute approximate price gap quantiles per manufacturer, per run and overall.

    `p10`, `p50` and `p90` are observed gaps, with a rank error of at most 0.1% of the group size relative to
    the exact quantile.
    """
    run = RunContext(spark, data_dir, settings)
    return market.compute_gap_quantiles(run.gaps(run.offer_log))


def report_changes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect products added, removed or changed in each report since the manufacturer's previous one.

    `change_kind` is the first match among `added`, `removed`, `now_undercut`, `no_longer_undercut` and
    `gap_moved`. A run with no data for a manufacturer is skipped rather than treated as removing all its products.
    """
    run = RunContext(spark, data_dir, settings)
    return trends.detect_report_changes(
        run.gaps(run.offer_log),
        trends.build_run_calendar(run.offer_log, "manufacturer"),
    )


def undercut_streaks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find streaks of consecutive runs in which a product was undercut.

    One row per streak, with its worst gap and whether it is still `ongoing`. A streak ends at the manufacturer's
    first run in which the product is absent, has no own price or isn't undercut.
    """
    run = RunContext(spark, data_dir, settings)
    return trends.find_undercut_streaks(
        run.gaps(run.offer_log),
        trends.build_run_calendar(run.offer_log, "manufacturer"),
    )


def assortment_churn(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the products each shop added and dropped between runs, by manufacturer.

    One row per run, manufacturer and shop, compared with that manufacturer's previous run. A changed title
    counts as one product dropped and one added.
    """
    offer_log = RunContext(spark, data_dir, settings).offer_log
    return trends.compute_assortment_churn(
        prices.get_non_null_prices(offer_log, settings.shops),
        trends.build_run_calendar(offer_log, "manufacturer"),
    )


def price_cut_followers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure how often each shop follows another shop's price cut in the next run.

    A cut by the `leader` is counted if the `follower` prices the product in that run and the next. A high
    `follow_rate` suggests that the follower monitors the leader's prices.
    """
    offer_log = RunContext(spark, data_dir, settings).offer_log
    return trends.find_price_cut_followers(
        prices.get_positive_prices(offer_log, settings.shops), offer_log
    )


def price_trend_index(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute a chained price index for each shop on like-for-like products.

    Each run is linked to the shop's previous one by the geometric mean of its price changes, so assortment
    changes do not affect the index. The base value is 100.
    """
    return trends.trend_index(
        prices.get_positive_prices(
            RunContext(spark, data_dir, settings).offer_log, settings.shops
        )
    )


def upsert_current_prices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert new offers in monthly batches into `current_prices`, which holds each shop's latest price.

    One row per product and raw shop id. The most recently observed offer is kept, even if its price is null, so
    a late-arriving older offer never overwrites it. Each call processes only files not yet checkpointed.
    """
    run = RunContext(spark, data_dir, settings)

    def prepare_batch(batch: DataFrame) -> DataFrame:
        return price_tables.combine_current_prices(
            price_tables.to_current_prices(batch)
        )

    table = run.output.batch_table(
        "current_prices",
        prepare_batch(run.offer_log).schema,
        price_tables.combine_current_prices,
    )
    with unconsumed_rows(run.offer_log, run.output, "current_prices") as increment:
        apply_by_period(
            increment, period_start("logged_at", "month"), table, prepare_batch
        )
    return table.read()


def price_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge new offers into `price_history`, an SCD Type 2 table with one row per price interval.

    An interval runs from `valid_from` (inclusive) to `valid_to` (exclusive, null for the current row).
    Runs without a price don't close it, and a late-arriving offer splits or corrects the intervals it falls in.
    """
    run = RunContext(spark, data_dir, settings)
    prepare_batch = partial(price_tables.price_spells, shops=settings.shops)
    table = run.output.batch_table(
        "price_history",
        prepare_batch(run.offer_log).schema,
        price_tables.combine_spells,
    )
    with unconsumed_rows(run.offer_log, run.output, "price_history") as increment:
        apply_by_period(increment, lit("all"), table, prepare_batch)
    return table.read().drop("run_dates")
