import random

import numpy as np
import pyarrow as pa
import pytest

from pricelens.llm import quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    documents,
    get_physical_plan,
    generate_text,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def corrupt_text(rng, text):
    """Apply a random corruption to produce synthetic low-quality text."""
    words = text.split()
    variants = (
        " | ".join(words),
        "!! ".join(words).upper(),
        "### ".join(words),
        " ".join(sorted(words[:6] * 15)),
    )
    return rng.choice(variants)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(2)
    texts = (
        generate_text(rng, rng.randint(20, 150), rng.choice(["en", "fr"]))
        for _ in range(300)
    )
    return [
        (n, text if n % 4 else corrupt_text(rng, text), int(n % 4 > 0))
        for n, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def model(spark, corpus):
    train_df = documents(spark, corpus[:200], "doc_id long, text string, quality int")
    return quality.train_quality_model(
        with_clashing_columns(train_df), with_clashing_columns(train_df)
    )


def test_classifies_quality_of_held_out_texts(spark, corpus, model):
    scored_df = quality.score_quality(
        documents(spark, corpus[200:], "doc_id long, text string, quality int"), model
    )
    assert all((row.score >= 0.3) == row.quality for row in scored_df.collect())
    assert "Exchange" not in get_physical_plan(scored_df)


def test_knn_score_matches_brute_force(spark, corpus, model):
    texts = [
        good[1] + " " + bad[1] for good, bad in zip(corpus[201::4], corpus[200::4])
    ]
    scored_df = quality.score_quality(
        documents(spark, list(enumerate(texts))), model, neighbours=60, sharpness=3.0
    )
    vectors = quality._project_to_latent(
        quality._build_term_matrix(pa.array(texts)), model.basis
    )
    for row in scored_df.collect():
        cosines = np.array([vectors[row.doc_id] @ example for example in model.vectors])
        nearest = np.argsort(-cosines)[:60]
        assert row.score == pytest.approx(
            np.average(model.labels[nearest], weights=np.exp(3 * cosines[nearest]))
        )


def test_knn_includes_all_ties_for_kth_neighbour():
    tied_model = quality.QualityModel(
        np.eye(2), np.array([[1.0, 0.0]] * 4), np.array([1.0, 0.0, 0.0, 0.0])
    )
    assert quality._predict_knn(
        np.array([[1.0, 0.0]]), tied_model, neighbours=1, sharpness=20.0
    ).tolist() == [0.25]


def test_edge_cases_are_scored_on_full_text_and_preserve_columns(spark, model):
    clean_text = generate_text(random.Random(1), 2000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, clean_text),
        (20, clean_text),
        (None, clean_text),
        (21, clean_text + " SPAM!!" * 300_000),
    ]
    actual = quality.score_quality(
        with_clashing_columns(documents(spark, rows)), model
    ).collect()
    scores = {row.doc_id: row.score for row in actual}
    assert len(actual) == len(rows) and all(0 <= row.score <= 1 for row in actual)
    assert scores[0] == scores[1] == scores[2] == 0
    assert scores[20] == scores[None] > 0.9 and scores[21] < 0.3
    assert_clashing_columns_preserved(actual, "score")


def test_training_deduplicates_examples_and_drops_invalid_rows(spark):
    docs_df = documents(
        spark,
        [
            (1, "a b"),
            (1, "a b"),
            (2, "a b"),
            (3, None),
            (4, "c"),
            (None, "d"),
            (5, "e f"),
        ],
    )
    labels_df = documents(
        spark,
        [(1, 1), (2, 1), (3, 0), (4, None), (None, 0), (5, 1), (5, 0), (9, 1)],
        LABELS_SCHEMA,
    )
    assert sorted(quality.train_quality_model(docs_df, labels_df).labels) == [0.5, 1.0]


def test_training_sample_is_bounded_and_independent_of_partitioning(spark, corpus):
    train_df = documents(spark, corpus, "doc_id long, text string, quality int")
    baseline, repartitioned = (
        quality.train_quality_model(df, df, max_examples=25)
        for df in (train_df, train_df.repartition(7))
    )
    assert len(baseline.labels) == 25 and np.array_equal(
        baseline.vectors, repartitioned.vectors
    )


def test_empty_inputs(spark):
    untrained = quality.train_quality_model(
        documents(spark, []), documents(spark, [], LABELS_SCHEMA)
    )
    assert quality.score_quality(documents(spark, []), untrained).collect() == []
    scored_df = quality.score_quality(
        documents(spark, [(1, "word"), (2, None)]), untrained
    )
    assert [row.score for row in scored_df.collect()] == [0.5, 0.0]
