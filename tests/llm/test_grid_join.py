import itertools
import math
from collections import Counter

import numpy as np
import pytest

from pricelens.llm import grid_join
from tests.llm.corpus import documents, brute_force_components, with_clashing_columns

SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force(rows, threshold):
    non_null_indices = [
        n for n, row in enumerate(rows) if None not in row and None not in row[1]
    ]
    valid_indices = [
        n
        for n in non_null_indices
        if all(map(math.isfinite, rows[n][1])) and any(rows[n][1])
    ]
    unit_vecs = {
        n: np.array(rows[n][1]) / math.hypot(*rows[n][1]) for n in valid_indices
    }
    candidates = (
        (a, b)
        for a, b in itertools.combinations(valid_indices, 2)
        if rows[a][2] == rows[b][2]
    )
    edges = [
        (a, b)
        for a, b in candidates
        if len(unit_vecs[a]) == len(unit_vecs[b])
        and unit_vecs[a] @ unit_vecs[b] >= threshold
    ]
    degrees = Counter(itertools.chain(*edges))
    ids = [row[0] for row in rows]
    components = brute_force_components(ids, [(ids[a], ids[b]) for a, b in edges])
    return Counter(
        (vec_id, degrees[n], components[vec_id], components[vec_id] == vec_id)
        for n, vec_id in enumerate(ids)
    )


def assert_matches_brute_force(spark, rows, threshold=0.98, **options):
    df = with_clashing_columns(documents(spark, rows, SCHEMA))
    actual = grid_join.near_duplicate_vectors(df, threshold, **options).collect()
    assert Counter(map(tuple, actual)) == brute_force(rows, threshold)


@pytest.mark.parametrize("width, block_rows", [(3, 25), (4, 600), (32, 4096)])
def test_matches_brute_force(spark, width, block_rows):
    rng = np.random.default_rng(6)
    vectors = (
        rng.normal(size=(300, width))[rng.integers(0, 300, 900)]
        + rng.normal(size=(900, width)) * 0.14
    )
    labels = rng.choice(4, 900, p=[0.8, 0.1, 0.09, 0.01])
    rows = list(zip(rng.permutation(900).tolist(), vectors.tolist(), labels.tolist()))
    assert_matches_brute_force(
        spark,
        rows + [(1000 + n, *rows[0][1:]) for n in range(200)],
        block_rows=block_rows,
        sample_rows=50,
    )


def test_edge_cases_match_brute_force(spark):
    edge_cases = [
        None,
        [],
        [0.0, -0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 1.0, 0.0],
        [1.0] * 5000,
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(edge_cases * 2)]
    rows += [
        (20, [1.0, 1.0], 1),
        (20, [1.0, 1.0], 1),
        (21, [1e300, 1e300], 1),
        (22, [1e-300, 1e-300], 1),
    ]
    rows += [
        (23, [1.0, 1.0], None),
        (24, [1.0, 1.0], None),
        (None, [1.0, 1.0], 1),
        (25, [1.0, 1.0], 2),
    ]
    assert_matches_brute_force(
        spark,
        rows
        + [
            (22, [-1.0, 5.0], 3),
            (26, [-1.0, 5.1], 3),
            (27, [0.0, 1.0], 4),
            (28, [-0.0, 1.0], 4),
        ],
    )


@pytest.mark.parametrize("rows", [[], [(1, [1.0], 1)]])
def test_empty_and_single_row_inputs(spark, rows):
    assert_matches_brute_force(spark, rows)


def test_non_adjacent_leaves_are_pruned():
    cells = np.repeat(np.arange(16), 256)[:, None]
    leaf_pairs = grid_join._find_adjacent_leaves(cells, range(4096), range(4096))
    expected = [(a, b) for a in range(16) for b in (a, a + 1) if b < 16]
    assert sorted((a.start // 256, b.start // 256) for a, b in leaf_pairs) == expected
