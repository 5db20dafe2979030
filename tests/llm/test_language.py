import random

import numpy as np
import pyarrow as pa
import pytest

from pricelens.llm import language
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    assert_clashing_columns_preserved,
    documents,
    generate_text,
    with_clashing_columns,
)

SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(8)
    return [
        (n, generate_text(rng, rng.randint(5, 120), lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * 75)
    ]


@pytest.fixture(scope="module")
def model(spark, corpus):
    unusable_rows = [
        (None, None, "xx"),
        (900, "123", "yy"),
        (901, "unlabelled words", None),
        *corpus[:5],
    ]
    train_df = with_clashing_columns(
        documents(spark, corpus[:200] + unusable_rows, SCHEMA)
    )
    return language.train_language_model(train_df, n_landmarks=40)


def test_identifies_language_of_held_out_texts(spark, corpus, model):
    assert model.languages == sorted(SYLLABLES)
    actual = language.identify_language(
        documents(spark, corpus[200:], SCHEMA), model
    ).collect()
    assert all(row.lang_pred == row.lang and row.score > 0.5 for row in actual)


def test_kernel_counts_distinct_shared_ngrams_of_all_lengths():
    texts = ["the cat the cat", "that hat", "zz"]
    ngrams = [
        {f" {text} "[i : i + n] for n in (1, 2, 3) for i in range(len(text) + 3 - n)}
        for text in texts
    ]
    expected = [[len(a & b) / (len(a) * len(b)) ** 0.5 for b in ngrams] for a in ngrams]
    ngram_matrix = language._build_ngram_matrix(
        [passage for (passage,) in language._split_passages(pa.array(texts))], 3
    )
    assert language.Landmarks(ngram_matrix, 3).kernel(pa.array(texts)) == pytest.approx(
        np.array(expected)
    )


def test_matches_exact_kernel_ridge_regression_when_all_examples_are_landmarks(
    spark, corpus
):
    fitted = language.train_language_model(
        documents(spark, corpus[:24], SCHEMA), ridge=0.5
    )
    texts = pa.array(row[1] for row in corpus[:24])
    ngram_matrix = language._build_ngram_matrix(
        [passage for (passage,) in language._split_passages(texts)], 4
    )
    kernel = language.Landmarks(ngram_matrix, 4).kernel(texts)
    targets = np.array(
        [[row[2] == lang for lang in fitted.languages] for row in corpus[:24]], float
    )
    expected = kernel @ np.linalg.solve(kernel + 0.5 * np.eye(24), targets)
    assert fitted.landmarks.kernel(texts) @ fitted.weights == pytest.approx(
        expected, abs=1e-3
    )


def test_edge_cases_are_classified_on_full_text_and_preserve_columns(spark, model):
    rng = random.Random(1)
    mostly_german = generate_text(rng, 2000, "fr") + generate_text(rng, 100_000, "de")
    french = generate_text(rng, 30, "fr")
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, mostly_german),
        (21, french),
        (21, french),
        (None, french),
        (22, "日本語"),
    ]
    actual = language.identify_language(
        with_clashing_columns(documents(spark, rows)), model
    ).collect()
    predictions = {row.doc_id: (row.lang_pred, row.score) for row in actual}
    assert len(actual) == len(rows) and all(0 <= row.score <= 1 for row in actual)
    assert [
        doc_id for doc_id, prediction in predictions.items() if prediction == ("und", 0)
    ] == [0, 1, 2, 4]
    assert (
        predictions[20][0] == "de"
        and predictions[21] == predictions[None]
        and predictions[22][1] < 0.3
    )
    assert_clashing_columns_preserved(actual, "lang_pred", "score")


def test_training_sample_is_bounded_stratified_and_independent_of_partitioning(
    spark, corpus
):
    train_df = documents(spark, corpus[::4] + corpus[1:2], SCHEMA)
    baseline, repartitioned = (
        language.train_language_model(df, max_examples=20)
        for df in (train_df, train_df.repartition(7))
    )
    assert baseline.languages == ["de", "en"] and len(baseline.weights) == 11
    assert np.array_equal(baseline.weights, repartitioned.weights)


def test_language_ties_are_broken_alphabetically(spark):
    df = documents(spark, [(1, "same", "b"), (2, "same", "a")], SCHEMA)
    actual = language.identify_language(df, language.train_language_model(df)).collect()
    assert [row.lang_pred for row in actual] == ["a", "a"]


def test_empty_inputs(spark):
    untrained = language.train_language_model(documents(spark, [], SCHEMA))
    assert language.identify_language(documents(spark, []), untrained).collect() == []
    assert language.identify_language(
        documents(spark, [(1, "word")]), untrained
    ).first()[2:] == ("und", 0)
