"""Jobs that run the corpus operators on a directory of Parquet tables with production parameters.

The input tables are `documents` (doc_id, text, lang, ...), `labels` (doc_id, quality) and `embeddings` (vec_id,
embedding, label). When an operator produces text or token ids, its job returns checksums instead so that
runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
)

from pricelens.llm import byte_bpe, language, packing, quality, sharding, token_files
from pricelens.llm.grid_join import near_duplicate_vectors
from pricelens.llm.jaccard_join import near_duplicate_groups
from pricelens.llm.staging import stored
from pricelens.llm.tokenizing import DocumentTokenizer, load_tokenizer, vocabulary_file
from pricelens.llm.top_k import top_k_search
from pricelens.partitioning import read_in_shards
from pricelens.workspace import new_scratch_path

MIN_QUALITY = 0.3
SEQUENCE_TOKENS = 4096


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` from a Parquet file or directory."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table in parallel, even if it is a single small file."""
    return read_in_shards(read_table(spark, data_dir, "documents"), "doc_id")


def word_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> DocumentTokenizer:
    """Load the training data tokenizer, which uses id 1 as the end-of-document token."""
    return load_tokenizer(
        spark,
        vocabulary_file("word_bpe_49k.json", tokenizer_dir),
        end_id=1,
        by_word=True,
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold`. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def _is_quality_holdout() -> Column:
    return _in_fold(0, 5)


def _is_language_holdout() -> Column:
    return _in_fold(2, 4)


def build_quality_model(docs: DataFrame, data_dir: str) -> quality.QualityModel:
    """Train the quality model on the `labels` table, holding out 20% of the documents."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return quality.train_quality_model(docs, labels.filter(~_is_quality_holdout()))


def build_language_model(docs: DataFrame) -> language.LanguageModel:
    """Train the language classifier on the `lang` column, holding out 25% of the documents."""
    return language.train_language_model(docs.filter(~_is_language_holdout()))


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Return each document's shard, its slot in that shard, and its assignment if one more shard were added."""
    sharded = sharding.assign_shards(
        read_documents(spark, data_dir), sharding.even_layout(shards)
    )
    text_bytes = coalesce(col("text").cast("binary"), lit(b""))
    metadata = sharded.select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
        "shard",
    )
    assignments = sharding.with_slots(
        stored(metadata), ["doc_id", "text_crc32", "size"]
    )
    return assignments.withColumn(
        "grown_shard", sharding.shard_of("doc_id", sharding.even_layout(shards + 1))
    )


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag the documents held out from training."""
    docs = read_documents(spark, data_dir)
    scored = quality.score_quality(docs, build_quality_model(docs, data_dir))
    predicted = (col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _is_quality_holdout().alias("held_out"), "score", predicted
    )


def search_embeddings(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Run a top-k search over all embeddings, using those whose id is divisible by 50 as queries."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return top_k_search(embeddings.filter(col("vec_id") % 50 == 0), embeddings, k)


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group."""
    return near_duplicate_groups(read_documents(spark, data_dir))


def group_similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings within each label and flag the one to keep in each group."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def export_token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files and return a summary. Defaults to a new shared scratch directory."""
    path = output_dir or new_scratch_path(spark, "tokens")
    token_files.write_token_files(
        read_documents(spark, data_dir), word_tokenizer(spark, tokenizer_dir), path
    )
    written = token_files.read_token_files(spark, path)
    return written.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag the documents held out from training."""
    docs = read_documents(spark, data_dir)
    predictions = language.identify_language(docs, build_language_model(docs))
    return predictions.select(
        "doc_id", _is_language_holdout().alias("held_out"), "lang_pred", "score"
    )


def pack_documents(
    spark: SparkSession,
    data_dir: str,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Pack document chunks into training sequences and return each chunk's sequence and position."""
    docs = read_documents(spark, data_dir)
    chunks = packing.split_into_pieces(
        docs, word_tokenizer(spark, tokenizer_dir), capacity
    )
    return packing.pack_pieces(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def encode_and_decode(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through the multilingual byte-level BPE tokenizer."""
    ranks = byte_bpe.load_ranks(
        spark, vocabulary_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )
    encoded = byte_bpe.encode_texts(read_documents(spark, data_dir), ranks)
    return byte_bpe.decode_ids(encoded, ranks).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
