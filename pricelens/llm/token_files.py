"""Read and write a tokenized corpus as compressed, seekable files in ascending `doc_id` order.

The output directory contains the files under `tokens` and a Parquet `manifest` that lists them in order. Each
task attempt uses unique file names, and only attempts that Spark commits are added to the manifest. Executor
loss can therefore leave an orphaned file, but never a missing, duplicated or partially written document.
"""

import io
import itertools
import uuid
from collections.abc import Collection, Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from pricelens.llm.arrays import lengths_to_offsets, slice_by_size
from pricelens.llm.seekable import TokenFileReader, TokenFileWriter
from pricelens.llm.staging import scratch_tables
from pricelens.llm.tokenizing import DocumentTokenizer, as_token_bytes
from pricelens.llm.words import chunk_slices, sanitize_text
from pricelens.partitioning import repartition_for_fanout
from pricelens.sources.folders import Folder

_FILE_SCHEMA = (
    "file string, first_doc_id long, last_doc_id long, n_docs long, n_tokens long"
)
_BUFFER_BYTES = 1 << 18
_TOKENS_PER_BATCH = 1 << 20


def _resolve_tokens_dir(folder_uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(f"{folder_uri}/tokens", safe=":/@"))


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], tokenizer: DocumentTokenizer
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for chunk in chunk_slices(batch["text"]):
            token_ids, offsets = tokenizer.encode(batch["text"][chunk])
            yield from zip(
                batch["doc_id"][chunk].to_pylist(), np.split(token_ids, offsets[1:-1])
            )


def write_token_files(
    docs: DataFrame,
    tokenizer: DocumentTokenizer,
    path: str,
    docs_per_file: int = 250_000,
) -> DataFrame:
    """Tokenize each `text`, write the token ids to a new directory at `path`, and return its manifest.

    Each text is stored as one frame regardless of length; a null or empty text contains only the end token.
    Every row is written: null `doc_id` values sort first, and duplicate ids are ordered by a hash of the text.
    Empty input produces an empty manifest. Executors access `path` through PyArrow, which supports local,
    HDFS, S3 and GCS paths.
    """
    spark = docs.sparkSession
    folder = Folder(docs.sparkSession, path)
    if folder.exists("manifest"):
        raise FileExistsError(f"{path} already holds token files")
    uri = folder.uri()
    id_bytes = 2 if tokenizer.largest_id < 1 << 16 else 4

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = _tokenize_batches(batches, tokenizer)
        for first_doc in documents:
            (fs, tokens_dir), name = _resolve_tokens_dir(uri), f"{uuid.uuid4().hex}.zst"
            fs.create_dir(tokens_dir)
            with fs.open_output_stream(
                f"{tokens_dir}/{name}", compression=None, buffer_size=_BUFFER_BYTES
            ) as stream:
                writer = TokenFileWriter(stream, id_bytes)
                for doc_id, token_ids in itertools.chain(
                    [first_doc], itertools.islice(documents, docs_per_file - 1)
                ):
                    writer.add(doc_id, token_ids)
                writer.finish()
            file_stats = (
                writer.doc_ids[0],
                writer.doc_ids[-1],
                len(writer.doc_ids),
                writer.n_tokens,
            )
            columns = [
                pa.array([name]),
                *(pa.array([stat], pa.int64()) for stat in file_stats),
            ]
            yield pa.record_batch(
                columns, ["file", "first_doc_id", "last_doc_id", "n_docs", "n_tokens"]
            )

    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )
    # The source partition id salts the sort key, so even duplicate rows can be distributed across tasks.
    sorted_docs = texts.withColumn("origin", spark_partition_id()).orderBy(
        "doc_id", xxhash64("text"), "origin"
    )
    with scratch_tables(spark) as store:
        files = store(
            sorted_docs.mapInArrow(write_partition, _FILE_SCHEMA).withColumn(
                "place", monotonically_increasing_id()
            )
        )
        start_offset = F.sum("n_tokens").over(
            Window.partitionBy(lit(0)).orderBy("place")
        ) - col("n_tokens")
        files.withColumn("start", start_offset).drop("place").write.parquet(
            f"{folder.path}/manifest"
        )
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per `file` with its `doc_id` range, `n_docs`, `n_tokens` and global token offset `start`."""
    return spark.read.schema(f"{_FILE_SCHEMA}, start long").parquet(f"{path}/manifest")


def _read_file(
    reader: TokenFileReader, start_offset: int, requested_ids: frozenset[int] | None
) -> Iterator[pa.RecordBatch]:
    doc_ids = pa.array(reader.doc_ids, pa.int64())
    offsets = start_offset + lengths_to_offsets(reader.n_tokens)
    doc_indices = np.flatnonzero(
        [requested_ids is None or doc_id in requested_ids for doc_id in reader.doc_ids]
    )
    for chunk in slice_by_size(reader.n_tokens[doc_indices], _TOKENS_PER_BATCH):
        indices = doc_indices[chunk]
        ids = np.concatenate([reader.ids(index) for index in indices])
        n_tokens = reader.n_tokens[indices]
        columns = [
            doc_ids.take(indices),
            offsets[indices],
            n_tokens,
            as_token_bytes(ids, lengths_to_offsets(n_tokens)),
        ]
        yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])


def read_token_files(
    spark: SparkSession, path: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read the stored documents, optionally filtered by `doc_ids`. Only matching frames are decompressed.

    Returns `doc_id`, `start` (the document's token offset in the corpus), `n_tokens`, and `ids` as little-endian
    unsigned 32-bit integers. A corrupt frame fails the job.
    """
    files, uri = read_manifest(spark, path), Folder(spark, path).uri()
    requested_ids = None if doc_ids is None else frozenset(doc_ids)
    if requested_ids is not None:
        requested_ids_col = lit(np.array(sorted(requested_ids), np.int64))
        in_range = exists(
            requested_ids_col,
            lambda doc_id: doc_id.between(files.first_doc_id, files.last_doc_id),
        )
        files = files.filter(in_range | files.first_doc_id.isNull())

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (row for batch in batches for row in batch.to_pylist()):
            fs, tokens_dir = _resolve_tokens_dir(uri)
            with io.BufferedReader(
                fs.open_input_file(f"{tokens_dir}/{entry['file']}"), _BUFFER_BYTES
            ) as stream:
                yield from _read_file(
                    TokenFileReader(stream), entry["start"], requested_ids
                )

    return repartition_for_fanout(files.select("file", "start")).mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )
