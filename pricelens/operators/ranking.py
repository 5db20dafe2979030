"""Compute row numbers and running totals for groups too large for a single task.

A window sorts each group in a single task, and an unpartitioned window does so for the whole table. This
module range-partitions the rows evenly instead. Each partition computes local results, then adds an offset
for the preceding partitions, derived by collecting one summary row per partition. The partitions are
materialized between these steps because range boundaries are sampled and could change on recomputation.
"""

import decimal
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    split,
    struct,
    when,
)

from pricelens.partitioning import get_task_count
from pricelens.workspace import materialize


def _range_partition_with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], num_partitions: int | None = None
) -> DataFrame:
    """Sort and add the partition id `_slice` and 1-based local `_row`. Spark picks `num_partitions` by default."""
    sorted_df = (
        df.repartitionByRange(num_partitions, *order_by).sortWithinPartitions(*order_by)
        if num_partitions
        else df.orderBy(*order_by)
    )
    # The lower 33 bits of this id hold the row index within the partition.
    row_number = monotonically_increasing_id() % (1 << 33) + 1
    return sorted_df.withColumns({"_slice": spark_partition_id(), "_row": row_number})


def _lookup_by_partition(values: dict, data_type: str) -> Column:
    """Look up the row's partition id (`_slice`) in `values`, using a constant array."""
    values_csv = ",".join(
        str(values.get(partition_id, 0))
        for partition_id in range(max(values, default=0) + 1)
    )
    return get(split(lit(values_csv), ",").cast(f"array<{data_type}>"), "_slice")


def with_position(
    df: DataFrame,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
    overall: str | None = None,
) -> DataFrame:
    """Add `position`, a 1-based bigint row number ordered by `order_by` that restarts for each `within` group.

    `order_by` must break all ties for the result to be deterministic. If given, `overall` names an additional global
    row number column. The output is range-partitioned, so groups are ordered across partitions.
    """
    if within:
        num_partitions = get_task_count(df.sparkSession)
        partitioned = _range_partition_with_row_number(
            df, [*within, *order_by], num_partitions
        ).repartitionById(num_partitions, "_slice")
        local_rank = F.row_number().over(
            Window.partitionBy("_slice", *within).orderBy("_row")
        )
    else:
        partitioned = _range_partition_with_row_number(df, order_by)
        local_rank = col("_row")
    partitioned = materialize(partitioned.withColumn("_rank", local_rank))
    group_key = struct(lit(0), *within)
    partition_stats = partitioned.groupBy("_slice").agg(
        min_by(group_key, "_row"),
        max_by(group_key, "_row"),
        max_by("_rank", "_row"),
        F.max("_row"),
    )

    rank_offsets = {}
    row_offsets = {}
    prev_group = None
    prev_rank = 0
    total_rows = 0
    for partition_id, first_group, last_group, last_rank, size in sorted(
        partition_stats.collect()
    ):
        rank_offsets[partition_id], row_offsets[partition_id] = (
            prev_rank if first_group == prev_group else 0
        ), total_rows
        prev_group = last_group
        prev_rank = last_rank + (
            rank_offsets[partition_id] if last_group == first_group else 0
        )
        total_rows += size

    # Only a partition's first group (where `_rank` equals `_row`) can have started in an earlier partition.
    rank_offset = when(
        col("_rank") == col("_row"), _lookup_by_partition(rank_offsets, "bigint")
    ).otherwise(0)
    overall_cols = (
        [(_lookup_by_partition(row_offsets, "bigint") + col("_row")).alias(overall)]
        if overall
        else []
    )
    return partitioned.select(
        *df.columns, (col("_rank") + rank_offset).alias("position"), *overall_cols
    )


def with_running_total(
    df: DataFrame, order_by: Sequence[Column | str], value_col: str
) -> DataFrame:
    """Add the global `position`, and the `running_total` and `grand_total` of a decimal column."""
    # Reserve one digit of precision so that two sums can be added without rounding.
    sum_type = f"decimal(37,{df.schema[value_col].dataType.scale})"
    running_subtotal = coalesce(
        F.sum(value_col).over(Window.partitionBy("_slice").orderBy("_row")), lit(0)
    ).cast(sum_type)
    partitioned = materialize(
        _range_partition_with_row_number(df, order_by).withColumn(
            "_subtotal", running_subtotal
        )
    )
    partition_stats = partitioned.groupBy("_slice").agg(
        F.max("_row"), max_by("_subtotal", "_row")
    )

    row_offsets = {}
    sum_offsets = {}
    total_rows = 0
    total = 0
    with decimal.localcontext(prec=decimal.MAX_PREC):
        for partition_id, size, subtotal in sorted(partition_stats.collect()):
            row_offsets[partition_id], sum_offsets[partition_id] = total_rows, total
            total_rows, total = total_rows + size, total + subtotal

    return partitioned.select(
        *df.columns,
        (_lookup_by_partition(row_offsets, "bigint") + col("_row")).alias("position"),
        (_lookup_by_partition(sum_offsets, sum_type) + col("_subtotal")).alias(
            "running_total"
        ),
        lit(str(total)).cast(sum_type).alias("grand_total"),
    )
