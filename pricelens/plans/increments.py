"""Incremental loading of stored tables from a growing input.

Progress is checkpointed by file or by id. Timestamps are only used to assign new rows to batches, so rows
may arrive in any order and with any timestamp.
"""

import hashlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, trunc

from pricelens.sources.batch_tables import BatchTable
from pricelens.sources.outputs import Output


class FileIncrement(NamedTuple):
    """The `rows` of a set of files, and a `name` that uniquely identifies that set."""

    rows: DataFrame
    name: str


def period_start(timestamp_col: str, period: str) -> Column:
    """Truncate a timestamp to the first day of its `month`, `quarter` or `year`, as a string."""
    return coalesce(
        trunc(col(timestamp_col).cast("date"), period).cast("string"), lit("undated")
    )


def _collect_distinct_values(rows: DataFrame, column: Column | str) -> list:
    return sorted(value for (value,) in rows.select(column).distinct().collect())


@contextmanager
def unconsumed_rows(
    rows: DataFrame, output: Output, consumer: str
) -> Iterator[FileIncrement]:
    """Yield the rows from input files that are new or modified since `consumer`'s last checkpoint.

    Only row counts are read from the other files. Files are marked as consumed once the `with` block succeeds.
    An interruption or a rewritten file therefore redelivers rows, so the consumer must be idempotent.
    """
    checkpoint = output.batch_table(f"progress/{consumer}", "file_version bigint")
    version_expr = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"
    current_versions = rows.selectExpr(f"{version_expr} AS file_version").distinct()
    new_versions = _collect_distinct_values(
        current_versions.join(checkpoint.read(), "file_version", "left_anti"),
        "file_version",
    )
    versions_sql = ", ".join(f"{version}L" for version in new_versions)
    batch_id = hashlib.sha256(versions_sql.encode()).hexdigest()[:32]
    yield FileIncrement(
        rows.filter(f"{version_expr} IN ({versions_sql})" if new_versions else "false"),
        batch_id,
    )
    if new_versions:
        checkpoint.apply(
            batch_id,
            rows.sparkSession.sql(
                f"SELECT explode(array({versions_sql})) AS file_version"
            ),
        )


def apply_by_period(
    increment: FileIncrement,
    period: Column,
    table: BatchTable,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Transform and apply one batch per `period` value, oldest first, skipping batches already committed."""
    for value in _collect_distinct_values(increment.rows, period):
        table.apply(
            f"{value}_{increment.name}",
            transform(increment.rows.filter(period == value)),
        )


def get_pending_batches(
    rows: DataFrame, key: str, period: Column, batch_log: BatchTable, table: BatchTable
) -> tuple[list[str], DataFrame]:
    """Return the batch ids not yet applied to `table`, oldest first, and their rows with a `batch` column.

    Use this for tables that need exactly-once processing. Each new `key` is first permanently assigned to a
    batch in `batch_log`, so a restart finds the same batches regardless of what has arrived since.
    """
    sequence_id = f"{len(batch_log.batches()):09}"
    new_keys = rows.join(batch_log.read(), key, "left_anti").select(
        key, concat(lit(f"{sequence_id}_"), period).alias("batch")
    )
    if not new_keys.isEmpty():
        batch_log.apply(sequence_id, new_keys)
    pending_keys = batch_log.read().filter(~col("batch").isin(table.batches()))
    return _collect_distinct_values(pending_keys, "batch"), rows.join(pending_keys, key)
