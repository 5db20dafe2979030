"""Compute exact medians for groups too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, log, shiftright, when

from pricelens.partitioning import broadcast_if_small

# Each bin spans 0.4% of its value, so even ratios from 1e-12 to 1e12 need fewer than 15,000 bins.
_BINS_PER_LOG_UNIT = 256


def compute_median_bounds(
    df: DataFrame, keys: Sequence[str], value_col: str, **conditions: Column
) -> DataFrame:
    """Return each group's row count `n` and the lower and upper medians of the positive column `value_col`.

    `low_middle` and `high_middle` are equal when `n` is odd. Each entry in `conditions` adds a count of matching rows.

    Spark's `percentile` holds a group's distinct values in memory. This function instead uses a histogram
    to locate the median bins and sorts only their values. `df` is scanned twice.
    """
    binned = df.withColumn("bin", floor(log(value_col) * _BINS_PER_LOG_UNIT))
    low_rank = shiftright(col("n") + 1, 1)
    high_rank = shiftright(col("n") + 2, 1)

    def contains_rank(rank: Column) -> Column:
        return (col("last_rank") - col("rows") < rank) & (rank <= col("last_rank"))

    bin_window = Window.partitionBy(*keys).orderBy("bin")
    group_window = bin_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    median_bins = (
        binned.groupBy(*keys, "bin")
        .agg(
            count("*").alias("rows"),
            *(count_if(condition).alias(name) for name, condition in conditions.items())
        )
        .withColumns(
            {
                "last_rank": F.sum("rows").over(bin_window),
                "n": F.sum("rows").over(group_window),
                **{name: F.sum(name).over(group_window) for name in conditions},
            }
        )
        .filter(contains_rank(low_rank) | contains_rank(high_rank))
        .select(
            *keys,
            "bin",
            "n",
            *conditions,
            (col("last_rank") - col("rows")).alias("before")
        )
    )
    value_window = Window.partitionBy(*keys).orderBy(value_col)
    return (
        binned.join(broadcast_if_small(median_bins), [*keys, "bin"])
        .groupBy(*keys, "n", *conditions, "before", value_col)
        .agg(count("*").alias("rows"))
        .withColumn(
            "last_rank",
            F.min("before").over(value_window) + F.sum("rows").over(value_window),
        )
        .groupBy(*keys, "n", *conditions)
        .agg(
            F.max(when(contains_rank(low_rank), col(value_col))).alias("low_middle"),
            F.max(when(contains_rank(high_rank), col(value_col))).alias("high_middle"),
        )
    )
