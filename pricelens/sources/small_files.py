"""Read and write large numbers of small files in a folder mounted on every node.

Hadoop adds many milliseconds of overhead per file, far more than it takes to process the rows. Here Spark still
partitions and sorts the rows, but tasks open the files directly. The layout is compatible with Spark's own.
"""

import os
import re
import sys
import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import chain, groupby, islice
from pathlib import Path
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricelens.partitioning import get_task_count

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
_UNSAFE_PARTITION_CHARS = re.compile(r"""["#%'*/:=?\\{\[\]^\x00-\x1f\x7f]""")
_BATCH_ROWS = 10_000
_MIN_DICTIONARY_ROWS = 200

Batches = Iterator[pa.RecordBatch]


def percent_encode(name: str, unsafe_pattern: re.Pattern) -> str:
    """Percent-encode the characters in `name` that match `unsafe_pattern`."""
    return unsafe_pattern.sub(lambda match: quote(match[0], safe=""), name)


def _iter_key_groups(
    batches: Batches, keys: list[str]
) -> Iterator[tuple[list[str], pa.RecordBatch]]:
    """Yield (key values as strings, non-key columns) for each run of rows with equal `keys` within a batch."""
    for batch in filter(len, batches):
        ends = sorted(
            {
                end
                for key in keys
                for end in pc.run_end_encode(batch[key]).run_ends.to_pylist()
            }
        )
        starts, rows = [0, *ends[:-1]], batch.drop_columns(keys)
        key_columns = (
            batch[key].take(starts).cast("string").cast("binary").to_pylist()
            for key in keys
        )
        for start, end, *values in zip(starts, ends, *key_columns):
            yield [
                value.decode(errors="replace") if value else _NULL_PARTITION_VALUE
                for value in values
            ], rows[start:end]


def write_groups(
    df: DataFrame,
    folder: str,
    keys: list[str],
    build_path: Callable[..., str],
    write: Callable[[str, Batches], None],
) -> None:
    """In each task, `write` every key group to the relative path that `build_path` returns for its key values.

    Every partition must be sorted by `keys`. Each file is written to a temporary path and renamed atomically,
    so task retries cannot produce partial or duplicate output.
    """

    def write_files(batches: Batches) -> Batches:
        written_paths = set()
        for key_values, runs in groupby(
            _iter_key_groups(batches, keys), lambda run: run[0]
        ):
            if (path := f"{folder}/{build_path(*key_values)}") in written_paths:
                raise FileExistsError(f"The rows for {path} do not lie together")
            written_paths.add(path)
            os.makedirs(parent := os.path.dirname(path), exist_ok=True)
            write(
                temp_path := f"{parent}/.attempt-{TaskContext.get().taskAttemptId()}",
                (run[1] for run in runs),
            )
            os.replace(temp_path, path)
        yield from ()

    os.makedirs(folder)
    df.mapInArrow(write_files, "nothing int").collect()


def write_partitioned(df: DataFrame, folder: str, keys: list[str]) -> None:
    """Write Parquet like `df.write.partitionBy(keys).parquet(folder)`. Every partition must be sorted by `keys`."""
    write_id = uuid.uuid4().hex

    def build_path(*values: str) -> str:
        segments = (
            f"{key}={percent_encode(value, _UNSAFE_PARTITION_CHARS)}"
            for key, value in zip(keys, values)
        )
        return "/".join(
            [
                *segments,
                f"part-{TaskContext.get().partitionId():05}-{write_id}.snappy.parquet",
            ]
        )

    def write_parquet(path: str, batches: Batches) -> None:
        first_batches = list(islice(batches, 2))
        options = {
            "use_dictionary": sum(map(len, first_batches)) >= _MIN_DICTIONARY_ROWS,
            "store_schema": False,
        }
        with (
            pa.output_stream(path, compression=None, buffer_size=1 << 16) as file,
            pq.ParquetWriter(file, first_batches[0].schema, **options) as writer,
        ):
            for batch in chain(first_batches, batches):
                writer.write_batch(batch)

    write_groups(df, folder, keys, build_path, write_parquet)
    Path(folder, "_SUCCESS").touch()


def iter_paths_at_depth(folder: str, subdir: str, depth: int) -> Iterator[str]:
    """Yield paths `depth` levels below `subdir`, relative to `folder`, skipping hidden and metadata entries."""
    for name in os.listdir(f"{folder}/{subdir}"):
        if not name.startswith((".", "_")):
            child_path = os.path.join(subdir, name)
            yield from (
                iter_paths_at_depth(folder, child_path, depth - 1)
                if depth > 1
                else [child_path]
            )


def _parse_partition_values(path: str) -> dict[str, str | None]:
    pairs = (segment.split("=", 1) for segment in path.split("/")[:-1])
    return {
        key: None if value == _NULL_PARTITION_VALUE else unquote(value)
        for key, value in pairs
    }


def _concat_with_partition_columns(
    chunks: list[tuple[str, pa.RecordBatch]], schema: pa.Schema
) -> list[pa.RecordBatch]:
    """Concatenate batches from multiple files and add the partition columns parsed from their paths."""
    rows = pa.concat_tables(
        [pa.Table.from_batches([batch]) for _, batch in chunks],
        promote_options="default",
    )
    chunk_indices = np.repeat(
        np.arange(len(chunks)), [len(batch) for _, batch in chunks]
    )
    partition_values = pa.Table.from_pylist(
        [_parse_partition_values(path) for path, _ in chunks]
    ).take(chunk_indices)
    columns_by_name = {
        name: table[name]
        for table in (rows.combine_chunks(), partition_values)
        for name in table.column_names
    }
    columns = [
        columns_by_name.get(field.name, pa.nulls(len(rows))).cast(field.type)
        for field in schema
    ]
    return pa.table(columns, schema=schema).to_batches()


def read_partitioned(
    spark: SparkSession,
    folder: str,
    partition_dirs: Sequence[str],
    depth: int,
    schema: StructType,
) -> DataFrame:
    """Read the Parquet files `depth` levels below `partition_dirs`. Files are listed and read lazily on executors."""
    arrow_schema = to_arrow_schema(schema)

    def iter_paths(batches: Batches) -> Iterator[str]:
        return (path for batch in batches for path in batch["path"].to_pylist())

    def list_files(batches: Batches) -> Batches:
        for subdir in iter_paths(batches):
            yield pa.record_batch(
                {
                    "path": pa.array(
                        iter_paths_at_depth(folder, subdir, depth), pa.string()
                    )
                }
            )

    def read_files(batches: Batches) -> Batches:
        chunks, n_rows = [], 0
        for path in iter_paths(batches):
            with pa.OSFile(f"{folder}/{path}") as file:
                for batch in pq.ParquetFile(file).iter_batches(
                    _BATCH_ROWS, use_threads=False
                ):
                    chunks.append((path, batch))
                    if (n_rows := n_rows + len(batch)) >= _BATCH_ROWS:
                        yield from _concat_with_partition_columns(chunks, arrow_schema)
                        chunks, n_rows = [], 0
        if chunks:
            yield from _concat_with_partition_columns(chunks, arrow_schema)

    # Use an RDD, which has no size statistics. Otherwise Spark would estimate the result
    # to be as small as the directory list and broadcast it.
    dirs_rdd = spark.sparkContext.parallelize(
        [(subdir,) for subdir in partition_dirs], len(partition_dirs)
    )
    files = spark.createDataFrame(dirs_rdd, "path string").mapInArrow(
        list_files, "path string"
    )
    return files.repartition(get_task_count(spark), "path").mapInArrow(
        read_files, schema
    )
