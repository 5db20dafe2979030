"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function of `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the `documents` and
`labels` tables. A stage consumes the full output of the previous one, and all but the last preserve the input schema.
No stage truncates long texts, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, struct

from pricelens.llm import jobs
from pricelens.llm.jaccard_join import drop_near_duplicates
from pricelens.llm.language import UNDETERMINED, identify_language
from pricelens.llm.packing import split_into_pieces, pack_pieces
from pricelens.llm.quality import score_quality
from pricelens.llm.staging import scratch_tables, stored

MIN_LANGUAGE_SCORE = 0.3


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select `text` and nest the full row in a `doc` struct, so added columns cannot overwrite the originals."""
    return docs.select("text", struct("*").alias("doc"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below 0.3, including null and empty texts.

    Duplicate rows are kept or dropped together, and nulls in other columns are ignored. If there are no usable
    labels, every text with at least one word is kept.
    """
    scored_df = score_quality(
        _wrap_documents(docs), jobs.build_quality_model(docs, sf_dir)
    )
    return scored_df.filter(col("score") >= jobs.MIN_QUALITY).select("doc.*")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the corpus languages, including null texts and texts without letters.

    The model is trained on documents that have a `lang`; if there are none, every text with a letter is kept.
    Duplicate rows are kept or dropped together, and a document's own `lang` may be null.
    """
    model = jobs.build_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    predictions_df = identify_language(_wrap_documents(docs), model)
    is_known_language = (col("lang_pred") != UNDETERMINED) & (
        col("score") >= MIN_LANGUAGE_SCORE
    )
    return predictions_df.filter(is_known_language).select("doc.*")


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that share at least 75% of their shingles, keeping the row with the smallest id per group.

    Texts without words and rows without an id are never grouped and are always kept.
    """
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token `ids`, their checksum, its `sequence_id` and its `offset`.

    Only `doc_id` and `text` are read. Every row is packed; a null or empty text yields only the end token id.
    """
    pieces_df = split_into_pieces(
        docs, jobs.word_tokenizer(spark), jobs.SEQUENCE_TOKENS
    )
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", crc32("ids")), jobs.SEQUENCE_TOKENS
    )


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output in the shared directory."""
    docs = jobs.read_documents(spark, sf_dir)
    *filter_stages, (_, final_stage) = STAGES
    with scratch_tables(spark) as materialize:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir))
