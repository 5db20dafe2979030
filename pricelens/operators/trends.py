"""Run-over-run changes in prices and assortments.

Each window is partitioned by product, shop or manufacturer with one row per run, so partition size
is bounded by the number of run dates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exp,
    explode,
    get,
    inline,
    lag,
    lead,
    lit,
    log,
    posexplode,
    row_number,
    sort_array,
    stack,
    struct,
    unix_date,
    when,
)

from pricelens.operators.prices import PRODUCT_KEY, PRODUCT_RUN_KEY, is_undercut
from pricelens.partitioning import join_lookup

_REPORT_KEY = ("manufacturer", "run_date")


def build_run_calendar(offers: DataFrame, *keys: str) -> DataFrame:
    """Return the distinct runs per `keys` group, each with its `run_no`, `previous_date` and `next_date`."""
    return (
        offers.select(*keys, "run_date")
        .distinct()
        .groupBy(*keys)
        .agg(sort_array(collect_list("run_date")).alias("runs"))
        .select("*", posexplode("runs").alias("run_no", "run_date"))
        .withColumn("previous_date", get("runs", col("run_no") - 1))
        .withColumn("next_date", get("runs", col("run_no") + 1))
        .drop("runs")
    )


def with_adjacent_runs(df: DataFrame, offers: DataFrame) -> DataFrame:
    """Join the global run calendar of `offers`, which is safe to broadcast with at most one row per day."""
    return df.join(broadcast(build_run_calendar(offers)), "run_date")


def _with_previous_price(prices: DataFrame) -> DataFrame:
    """Add the shop's previous price for the product as `last_price`, and its run date as `last_date`."""
    window = Window.partitionBy(*PRODUCT_KEY, "shop").orderBy("run_date")
    return prices.withColumns(
        {
            "last_date": lag("run_date").over(window),
            "last_price": lag("price").over(window),
        }
    )


def detect_report_changes(gaps: DataFrame, manufacturer_runs: DataFrame) -> DataFrame:
    """Return the products whose `compute_price_gaps` row changed since their manufacturer's previous run."""
    window = Window.partitionBy(*PRODUCT_KEY).orderBy("run_date")
    state = struct("gap_pct", is_undercut().alias("undercut"))
    previous_state = when(
        lag("run_date").over(window) == col("previous_date"), lag(state).over(window)
    )
    is_removed_next_run = ~lead("run_date").over(window).eqNullSafe(col("next_date"))
    kind = (
        when(col("before").isNull(), "added")
        .when(is_undercut() & ~col("before.undercut"), "now_undercut")
        .when(~is_undercut() & col("before.undercut"), "no_longer_undercut")
        .when(~col("gap_pct").eqNullSafe(col("before.gap_pct")), "gap_moved")
    )

    def build_change(
        run_date: str,
        previous_date: str,
        change_kind: Column,
        old_gap: Column,
        new_gap: Column,
    ) -> Column:
        return struct(
            col(run_date).alias("run_date"),
            *PRODUCT_KEY,
            col(previous_date).alias("previous_date"),
            change_kind.alias("change_kind"),
            old_gap.alias("old_gap_pct"),
            new_gap.alias("new_gap_pct"),
        )

    current_change = build_change(
        "run_date", "previous_date", kind, col("before.gap_pct"), col("gap_pct")
    )
    removal = build_change(
        "next_date",
        "run_date",
        when(col("leaves"), "removed"),
        col("gap_pct"),
        lit(None),
    )
    return (
        join_lookup(gaps, manufacturer_runs, _REPORT_KEY, "inner")
        .withColumns({"before": previous_state, "leaves": is_removed_next_run})
        .select(inline(array(current_change, removal)))
        .dropna(subset=["previous_date", "change_kind"])
    )


def find_undercut_streaks(gaps: DataFrame, manufacturer_runs: DataFrame) -> DataFrame:
    """Return each streak of consecutive manufacturer runs in which a product was undercut."""
    undercut_run_no = row_number().over(
        Window.partitionBy(*PRODUCT_KEY).orderBy("run_date")
    )
    return (
        join_lookup(gaps.filter(is_undercut()), manufacturer_runs, _REPORT_KEY, "inner")
        .withColumn("streak", col("run_no") - undercut_run_no)
        .groupBy(*PRODUCT_KEY, "streak")
        .agg(
            F.min("run_date").alias("start_date"),
            F.max("run_date").alias("end_date"),
            count("*").cast("int").alias("n_runs"),
            F.min("gap_pct").alias("worst_gap_pct"),
            bool_or(col("next_date").isNull()).alias("ongoing"),
        )
        .drop("streak")
    )


def compute_assortment_churn(
    prices: DataFrame, manufacturer_runs: DataFrame
) -> DataFrame:
    """Count the kept, added and dropped titles per run, manufacturer and shop, given `get_non_null_prices` output."""
    counts = (
        _with_previous_price(prices)
        .groupBy(*_REPORT_KEY, "shop", "last_date")
        .agg(count("*").alias("n"))
    )
    n_titles = col("n")
    zero = lit(0).cast("bigint")
    n_kept = when(col("last_date") == col("previous_date"), n_titles).otherwise(zero)
    current_run_date = when(col("previous_date").isNotNull(), col("run_date"))
    # Emit each count twice: as the shop's new assortment in this run and as its old assortment in the next.
    stacked_counts = stack(
        lit(2),
        current_run_date,
        n_kept,
        n_titles,
        zero,
        "next_date",
        zero,
        zero,
        n_titles,
    )
    return (
        counts.join(manufacturer_runs, list(_REPORT_KEY))
        .select(
            "manufacturer",
            "shop",
            stacked_counts.alias("run_date", "kept", "new", "old"),
        )
        .dropna(subset="run_date")
        .groupBy("run_date", "manufacturer", "shop")
        .agg(
            F.sum("kept").alias("n_kept"),
            (F.sum("new") - F.sum("kept")).alias("n_added"),
            (F.sum("old") - F.sum("kept")).alias("n_dropped"),
        )
    )


def trend_index(prices: DataFrame) -> DataFrame:
    """Compute a chained price index per shop from `get_positive_prices` output.

    Consecutive runs of a shop are linked by the products priced in both.
    """
    log_change = log(col("price").cast("double") / col("last_price").cast("double"))
    window = Window.partitionBy("shop").orderBy(unix_date("run_date"))
    previous_run = F.max("run_date").over(
        window.rangeBetween(Window.unboundedPreceding, -1)
    )
    is_matched = col("last_date") == col("previous_run")
    log_link = coalesce(F.max(when(is_matched, col("mean_change"))), lit(0.0))
    return (
        _with_previous_price(prices)
        .groupBy("shop", "run_date", "last_date")
        .agg(count("*").alias("n"), avg(log_change).alias("mean_change"))
        .withColumn("previous_run", previous_run)
        .groupBy("shop", "run_date")
        .agg(
            F.sum(when(is_matched, col("n")).otherwise(0)).alias("n_matched"),
            log_link.alias("log_link"),
        )
        .withColumns(
            {
                "link_ratio": exp("log_link"),
                "trend_index": 100 * exp(F.sum("log_link").over(window)),
            }
        )
        .drop("log_link")
    )


def find_price_cut_followers(prices: DataFrame, offers: DataFrame) -> DataFrame:
    """For each pair of shops, measure how often one cut a price in the run after the other did.

    `prices` is the output of `get_positive_prices`. Pairs are generated only for products with a price cut,
    and the fan-out per product is bounded by the number of shops.
    """
    window = Window.partitionBy(*PRODUCT_KEY, "shop").orderBy("run_date")
    price = col("price")
    has_previous_price = lag("run_date").over(window) == col("previous_date")
    has_next_price = lead("run_date").over(window) == col("next_date")
    response = struct(
        col("shop").alias("follower"),
        (lead(price).over(window) < price).alias("followed"),
    )
    return (
        with_adjacent_runs(prices.repartition(*PRODUCT_KEY), offers)
        .select(
            *PRODUCT_RUN_KEY,
            when(
                has_previous_price & (price < lag(price).over(window)), col("shop")
            ).alias("leader"),
            when(has_next_price, response).alias("answer"),
        )
        .groupBy(*PRODUCT_RUN_KEY)
        .agg(
            collect_list("leader").alias("leaders"),
            collect_list("answer").alias("answers"),
        )
        .select(explode("leaders").alias("leader"), "answers")
        .select("leader", inline("answers"))
        .filter(col("leader") != col("follower"))
        .groupBy("leader", "follower")
        .agg(count("*").alias("n_chances"), count_if("followed").alias("n_followed"))
        .withColumn("follow_rate", col("n_followed") / col("n_chances"))
    )
