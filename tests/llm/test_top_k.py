import math
import random

import pytest

from pricelens.llm.top_k import _replicate_to_tiles, top_k_search
from tests.llm.corpus import documents, with_clashing_columns

SCHEMA = "vec_id long, embedding array<double>"
INT64_MAX = 2**63 - 1


def brute_force(queries, candidates, k):
    def quantize_valid_rows(rows):
        non_null_rows = (
            (n, vector)
            for n, vector in rows
            if n is not None and vector is not None and None not in vector
        )
        return [
            (n, tuple(math.floor(256 * x) for x in v))
            for n, v in non_null_rows
            if all(map(math.isfinite, v))
        ]

    results = []
    for query_id, query in set(quantize_valid_rows(queries)):
        dot_products = (
            (sum(a * b for a, b in zip(query, vector)), n)
            for n, vector in quantize_valid_rows(candidates)
            if n != query_id
        )
        top_k = sorted(
            (-max(-INT64_MAX, min(INT64_MAX, score)), n) for score, n in dot_products
        )[:k]
        results += [
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(top_k, 1)
        ]
    return sorted(results)


def assert_matches_brute_force(spark, queries, candidates, k=5, **options):
    input_dfs = (
        with_clashing_columns(documents(spark, rows, SCHEMA))
        for rows in (queries, candidates)
    )
    assert sorted(top_k_search(*input_dfs, k, **options).collect()) == brute_force(
        queries, candidates, k
    )


@pytest.mark.parametrize("density, block_rows", [(1.0, 16_384), (1.0, 16), (0.05, 300)])
def test_matches_brute_force(spark, density, block_rows):
    rng = random.Random(3)
    rows = [
        (n, [rng.gauss(0, 0.3) * (rng.random() < density) for _ in range(24)])
        for n in range(-50, 350)
    ]
    assert_matches_brute_force(spark, rows[::10], rows, block_rows=block_rows)


def test_breaks_ties_by_smallest_id_across_blocks(spark):
    rows = [(n, [0.5, float(n % 2)]) for n in range(200)]
    assert_matches_brute_force(spark, rows[::50], rows[::-1], block_rows=20)


def test_duplicate_rows_do_not_skew_blocks(spark):
    vectors_df = spark.range(3000, numPartitions=30).selectExpr(
        "if(id % 3 = 0, 0, id) AS id", "array(1d) AS vector"
    )
    block_sizes = (
        _replicate_to_tiles(vectors_df, ("block", 30), ("query_block", 1))
        .groupBy("block")
        .count()
        .collect()
    )
    assert max(size for _, size in block_sizes) < 400
    embeddings_df = vectors_df.toDF("vec_id", "embedding")
    result_df = top_k_search(
        embeddings_df.filter("vec_id < 2"), embeddings_df, 2, block_rows=100
    ).drop("score")
    assert sorted(result_df.collect()) == [(0, 1, 1), (0, 2, 2), (1, 1, 0), (1, 2, 0)]


def test_handles_invalid_and_edge_case_rows(spark):
    edge_case_vectors = [
        None,
        [],
        [0.0, 0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [-math.inf],
        [-0.001],
        [1.0] * 5000,
    ]
    rows = [
        *enumerate(edge_case_vectors),
        (None, [9.0, 9.0]),
        (20, [1.0, -2.0]),
        (20, [1.0, -2.0]),
        (21, [-1.0, -1.0]),
    ]
    assert_matches_brute_force(spark, rows, rows, k=50)


@pytest.mark.parametrize("size", [300.0, 4.1e6, 1e30])
def test_large_components_do_not_overflow(spark, size):
    rows = [
        (0, [size, size]),
        (1, [size, -size]),
        (2, [size + 1, size]),
        (3, [-size, -size]),
        (4, [0.01, 0.02]),
    ]
    assert_matches_brute_force(spark, rows, rows)


@pytest.mark.parametrize(
    "queries, candidates",
    [([], []), ([(1, [1.0])], []), ([], [(1, [1.0])]), [[(1, [1.0])]] * 2],
)
def test_empty_inputs_and_self_matches_return_no_rows(spark, queries, candidates):
    assert_matches_brute_force(spark, queries, candidates)
