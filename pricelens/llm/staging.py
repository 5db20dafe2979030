"""Staging tables in the cluster's shared directory, which survive executor loss.

Unlike a checkpoint, a staging table is computed only once, is compressed, and supports column pruning.
"""

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from pricelens.session import session_option
from pricelens.sources.folders import Folder
from pricelens.workspace import new_scratch_path, get_checkpoint_dir

Store = Callable[[DataFrame], DataFrame]


def _materialize(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    with (
        # Shuffle files are not needed after the write, so clean them up without waiting for garbage collection.
        session_option(
            spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
        ),
        # Tasks process small chunks anyway, and sending a batch to Python keeps several copies in memory.
        session_option(spark, "spark.sql.execution.arrow.maxBytesPerBatch", 8 << 20),
    ):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def stored(rows: DataFrame) -> DataFrame:
    """Eagerly materialize `rows` to a new table that persists for the lifetime of the shared directory."""
    return _materialize(rows, new_scratch_path(rows.sparkSession, "corpus"))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like `stored` whose tables are deleted when the context exits."""
    checkpoint_dir = Folder(spark, get_checkpoint_dir(spark))
    table_ids = itertools.count()
    with checkpoint_dir.scratch() as scratch_name:
        yield lambda rows: _materialize(
            rows, f"{checkpoint_dir.path}/{scratch_name}/table-{next(table_ids)}"
        )
