"""Partitioning helpers for balancing expensive work across tasks and joining on skewed keys."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, struct

from pricelens.session import session_option
from pricelens.workspace import materialize

_MAX_SHARDS = 8
_MIN_SHARD_BYTES = 48 << 10
_MAX_SCANNED_BYTES = 128 << 20
_ROWS_PER_TASK = 500_000
_TASK_COUNT_UPPER_BOUND = 1 << 24


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for a stage whose cost depends on computation or output size rather than input size."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def repartition_for_fanout(df: DataFrame) -> DataFrame:
    """Repartition before a fan-out, where Spark would otherwise use too few tasks based on the input size."""
    return df.repartition(get_task_count(df.sparkSession))


def materialize_in_small_tasks(df: DataFrame, source: DataFrame) -> DataFrame:
    """Materialize joins and high-cardinality aggregations of `source`, scaling the task count with its row count.

    Spark sizes tasks by compressed bytes, but narrow rows take over ten times that in sorts and hash tables.
    The partition count is set temporarily on the session, because a `repartition` would prevent partial
    aggregation of skewed groups and splitting of skewed join keys.
    """
    spark = df.sparkSession
    n_tasks = source.count() // _ROWS_PER_TASK + 1
    if n_tasks <= min(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    ):
        return materialize(df)
    with (
        session_option(
            spark, "spark.sql.shuffle.partitions", max(n_tasks, get_task_count(spark))
        ),
        session_option(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        return materialize(df)


def count_input_files(df: DataFrame) -> int:
    """Count the input files of `df`. `len(df.inputFiles())` would fetch each name from the JVM separately."""
    return len(df._jdf.inputFiles())


def read_in_shards(df: DataFrame, key: str) -> DataFrame:
    """Increase read parallelism, without a shuffle, for a table with too few file splits to use the available cores.

    Each shard scans the full table and filters on a hash of `key`. The combined scan is capped at the input size
    of one regular task, so larger tables are returned unchanged.
    """
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    cores_per_file = df.sparkSession.sparkContext.defaultParallelism // max(
        count_input_files(df), 1
    )
    n_shards = min(
        cores_per_file,
        _MAX_SHARDS,
        size_bytes // _MIN_SHARD_BYTES,
        _MAX_SCANNED_BYTES // max(size_bytes, 1),
    )
    if n_shards < 2:
        return df
    shards = (
        df.filter(f"pmod(hash({key}), {n_shards}) = {shard_id}")
        for shard_id in range(n_shards)
    )
    # This coalesce merges no partitions, but prevents Spark from planning downstream operators once per shard.
    return reduce(DataFrame.union, shards).coalesce(
        n_shards * get_task_count(df.sparkSession)
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df`, whose join key may be skewed, to a lookup aggregated by that key.

    Spark broadcasts the lookup if it is small enough. Otherwise adaptive query execution (AQE) splits the
    skewed key across tasks, but only if both sides come directly from a shuffle. A freshly aggregated
    lookup doesn't, because the join would reuse its partitioning. The coalesce merges no partitions and moves
    no data, but discards that partitioning, so the lookup is shuffled once, by the join.
    """
    return df.join(
        lookup.coalesce(_TASK_COUNT_UPPER_BOUND),
        on if isinstance(on, str) else list(on),
        how,
    )


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, how: str = "left_semi", max_broadcast: int = 0
) -> DataFrame:
    """Return the rows that match `keys_df`, a table of key columns, or the unmatched rows with `left_anti`.

    The key columns are joined as a single struct. Otherwise a downstream aggregation that includes them would
    reuse the join's partitioning, and Spark would leave a skewed key in one task for both steps.
    If `max_broadcast` is set, the keys are counted first and broadcast when within that limit, to avoid shuffling `df`.
    """
    join_key = struct(*keys_df.columns)
    distinct_keys = keys_df.distinct().select(join_key.alias("_group"))
    lookup = (
        broadcast_if_small(distinct_keys, max_broadcast)
        if max_broadcast
        else distinct_keys.hint("rebalance")
    )
    return df.join(lookup, join_key == col("_group"), how)


def broadcast_if_small(lookup: DataFrame, max_rows: int = 500_000) -> DataFrame:
    """Materialize a narrow lookup table and add a broadcast hint if it has at most `max_rows` rows.

    AQE would also choose a broadcast join, but only after shuffling the other side.
    """
    materialized = materialize(lookup)
    return broadcast(materialized) if materialized.count() <= max_rows else materialized
