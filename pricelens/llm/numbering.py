"""Consecutive row numbering within groups of any size, in a reproducible pseudo-random order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from pricelens.workspace import materialize

# A bucket is skewed if its row count exceeds factor * mean bucket size + margin.
_CROWDED_FACTOR, _CROWDED_MARGIN = 4, 1000


def _rebalance_buckets(df: DataFrame, lanes: int) -> DataFrame:
    """Redistribute rows in skewed buckets by row position, since hashing cannot separate identical keys."""
    sizes = dict(df.groupBy("lane").count().collect())
    skew_threshold = _CROWDED_FACTOR * sum(sizes.values()) / lanes + _CROWDED_MARGIN
    if not (
        skewed := [bucket for bucket, size in sizes.items() if size > skew_threshold]
    ):
        return df
    new_bucket = pmod(xxhash64(monotonically_increasing_id()), lit(lanes))
    # Materialize the new bucket assignments because row positions can change between scans.
    return materialize(
        df.withColumn(
            "lane", when(col("lane").isin(skewed), new_bucket).otherwise(col("lane"))
        )
    )


def with_row_number(
    df: DataFrame, output_col: str, group_col: str, keys: Sequence[str], lanes: int
) -> DataFrame:
    """Add `output_col`, a zero-based bigint row number within each `group_col` value, which must be non-null.

    Each group is hashed on `keys` into `lanes` buckets. Buckets are numbered independently and offset by the
    sizes of the preceding buckets, so no task holds an entire group. Rows with identical `keys` are numbered in
    arbitrary order. If they skew a bucket, its rows are redistributed across all buckets, and the order then
    also depends on partitioning. `df` is scanned several times and must return the same rows on every scan.
    """
    key_cols = [col(column) for column in keys]
    bucket = pmod(xxhash64(*key_cols), lit(lanes))
    hashed = df.select(
        struct("*").alias("row"),
        col(group_col).alias("group"),
        bucket.alias("lane"),
        struct(*key_cols).alias("key"),
    )
    balanced = _rebalance_buckets(hashed, lanes)
    running_count = F.sum("count").over(Window.partitionBy("group").orderBy("lane"))
    offsets = (
        balanced.groupBy("group", "lane")
        .count()
        .withColumn("start", running_count - col("count"))
    )
    row_number = (
        col("start")
        + F.row_number().over(Window.partitionBy("group", "lane").orderBy("key"))
        - 1
    )
    numbered = balanced.join(offsets, ["group", "lane"]).select(
        "row", row_number.alias("number")
    )
    return numbered.select(
        col("row").withField(output_col, col("number")).alias("row")
    ).select("row.*")
