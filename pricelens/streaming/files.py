"""Read input tables as file streams and run streaming queries until all available data is processed."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame

from pricelens.partitioning import count_input_files
from pricelens.sources.folders import Folder
from pricelens.sources.inputs import Inputs

MAX_FILES_PER_BATCH = 10_000


def stream_table(
    inputs: Inputs, name: str, landing_dir: str, n_batches: int = 3
) -> DataFrame:
    """Stream an input table, splitting its existing rows into about `n_batches` micro-batches.

    A folder is streamed in place. A single file cannot span micro-batches, so the first run splits it
    into part files under `landing_dir`. Later runs raise ValueError if the source file has changed.
    """
    source = Folder(inputs.spark, inputs.path(name))
    if not source.is_file():
        files_per_batch = math.ceil(count_input_files(inputs.read(name)) / n_batches)
        return inputs.read_stream(
            name, min(max(files_per_batch, 1), MAX_FILES_PER_BATCH)
        )
    files_per_batch = math.ceil(inputs.spark.sparkContext.defaultParallelism / 2)
    landing = Folder(inputs.spark, landing_dir)
    version_marker = f"_source-{source.version()}"
    if not landing.exists(f"{name}.parquet"):
        with landing.replacing(f"{name}.parquet") as path:
            inputs.read(name).repartition(n_batches * files_per_batch).write.parquet(
                path
            )
            Folder(inputs.spark, path).mark(version_marker)
    elif not landing.exists(f"{name}.parquet/{version_marker}"):
        raise ValueError(
            f"{source.path} has changed since it was streamed, and its new rows cannot be told from the old. "
            "Deliver new rows as new files in a folder, or start over with a new output folder."
        )
    return Inputs(inputs.spark, landing_dir).read_stream(name, files_per_batch)


def catch_up(
    stream: DataFrame,
    checkpoint_dir: str,
    write_batch: Callable[[DataFrame, int], object],
) -> None:
    """Resume from `checkpoint_dir`, pass each available micro-batch to `write_batch`, then stop.

    Batch ids restart with a new `checkpoint_dir`, so the checkpoint and output tables must be kept or reset together.
    """
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_dir
    )
    query = writer.foreachBatch(write_batch).trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
