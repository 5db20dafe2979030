import random

import pytest

import corpus_pipeline
from pricelens.llm.staging import stored
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    documents,
    generate_text,
    with_clashing_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN, JUNK = range(80), range(100, 130)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write synthetic tables with clean text, junk, numeric text labelled as good quality, and duplicates."""
    rng = random.Random(12)
    path = tmp_path_factory.mktemp("corpus")
    rows = [
        (n, generate_text(rng, 100 if n else 9000, lang), lang)
        for n, lang in zip(CLEAN, ["en", "fr"] * 40)
    ]
    rows += [
        (n, "!! ".join(generate_text(rng, 80).upper().split()), "en") for n in JUNK
    ]
    rows += [
        (200, "12 345 6", "en"),
        (300, rows[1][1], "fr"),
        (301, rows[2][1] + " more", None),
        rows[3],
    ]
    rows += [(400, None, None), (401, "", "en")]
    documents(spark, [(*row, None, None) for row in rows], SCHEMA).write.parquet(
        str(path / "documents.parquet")
    )
    labels = [
        (n, int(n not in JUNK)) for n in (*CLEAN[::2], *CLEAN[1::4], *JUNK[::2], 200)
    ]
    documents(spark, labels, "doc_id long, quality int").write.parquet(
        str(path / "labels.parquet")
    )
    return str(path)


def test_each_stage_filters_expected_rows_and_preserves_columns(spark, folder):
    docs_df = with_clashing_columns(spark.read.parquet(f"{folder}/documents.parquet"))
    expected_ids_by_stage = ([*CLEAN, 3, 200, 300, 301], [*CLEAN, 3, 300, 301], CLEAN)
    for (_, stage), expected in zip(corpus_pipeline.STAGES, expected_ids_by_stage):
        columns, docs_df = docs_df.columns, stored(stage(spark, docs_df, folder))
        actual = docs_df.collect()
        assert docs_df.columns == columns and sorted(
            row.doc_id for row in actual
        ) == sorted(expected)
        assert_clashing_columns_preserved(actual)
    assert {
        row.doc_id
        for row in corpus_pipeline.pack_sequences(spark, docs_df, folder).collect()
    } == set(CLEAN)


def test_pipeline_packs_all_tokens_of_clean_documents(spark, folder, plain_ids):
    texts = dict(
        spark.read.parquet(f"{folder}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    token_counts = dict(
        corpus_pipeline.run(spark, folder).groupBy("doc_id").sum("length").collect()
    )
    assert token_counts == {doc_id: len(plain_ids(texts[doc_id])) for doc_id in CLEAN}


@pytest.mark.parametrize(
    "name, kept",
    [("quality", 1), ("language", 1), ("near_duplicates", 3), ("packing", 3)],
)
def test_stage_handles_empty_input_and_nulls(spark, folder, name, kept):
    stage = dict(corpus_pipeline.STAGES)[name]
    rows = [
        (None,) * 5,
        (1, generate_text(random.Random(1), 50), "en", None, None),
        (2, "", None, None, None),
    ]
    assert stage(spark, documents(spark, [], SCHEMA), folder).collect() == []
    assert stage(spark, documents(spark, rows, SCHEMA), folder).count() == kept


def test_unlabelled_input_drops_only_texts_without_words_or_letters(spark, folder):
    docs_df = documents(
        spark,
        [
            (900 + n, text, None, None, None)
            for n, text in enumerate(["word", "12", " "])
        ],
        SCHEMA,
    )
    assert [
        row.text
        for row in corpus_pipeline.keep_good_quality(spark, docs_df, folder).collect()
    ] == ["word", "12"]
    assert [
        row.text
        for row in corpus_pipeline.keep_known_languages(
            spark, docs_df, folder
        ).collect()
    ] == ["word"]
