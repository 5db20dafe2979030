import itertools
import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricelens.llm import jaccard_join, segments
from pricelens.llm.arrays import lengths_to_offsets, concat_parts, mix64, spanning_edges
from pricelens.llm.signature_exchange import find_matching_entries
from pricelens.llm.staging import stored
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    documents,
    brute_force_components,
    with_clashing_columns,
)


def brute_force(rows, threshold, width):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[n : n + width])
            for n in range(max(len(words) - width + 1, bool(words)))
        }

    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    min_jaccard = Fraction(str(threshold))
    pairs = itertools.combinations(
        [
            (doc_id, shingles)
            for doc_id, shingles in shingle_sets
            if shingles and doc_id is not None
        ],
        2,
    )
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if (overlap := len(a & b)) >= min_jaccard * (len(a) + len(b) - overlap)
    ]
    components = brute_force_components([doc_id for doc_id, _ in rows], edges)
    return Counter(
        (doc_id, len(shingles), components[doc_id]) for doc_id, shingles in shingle_sets
    )


def assert_matches_brute_force(spark, rows, threshold=0.75, width=5, **options):
    df = with_clashing_columns(documents(spark, rows))
    actual = jaccard_join.near_duplicate_groups(
        df, threshold, width, **options
    ).collect()
    assert Counter(map(tuple, actual)) == brute_force(rows, threshold, width)


def words(rng, count):
    return [f"w{rng.randrange(10**6)}" for _ in range(count)]


def apply_random_edits(rng, tokens, n_edits):
    tokens = list(tokens)
    for _ in range(n_edits):
        tokens[rng.randrange(len(tokens))] = words(rng, 1)[0]
    return tokens


def assign_random_ids(rng, texts):
    return list(zip(rng.sample(range(-100, 10_000), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize(
    "threshold, width, block_tokens",
    [(0.75, 5, 20_000), (0.5, 2, 1_000_000), (0.9, 1, 50_000)],
)
def test_matches_brute_force_near_threshold(spark, threshold, width, block_tokens):
    rng, texts = random.Random(4), []
    for length in [*range(1, 45), *range(45, 400, 9)]:
        base = words(rng, length)
        prefix_len = max(1, round((length - width + 1) * threshold) + width - 1)
        texts += [
            base,
            base[: prefix_len + rng.randint(-1, 1)],
            apply_random_edits(rng, base, rng.randint(0, 1 + length // 25)),
        ]
    template = words(rng, 150)
    shared_prefix = words(rng, 60)
    texts += [apply_random_edits(rng, template, rng.randint(2, 7)) for _ in range(150)]
    texts += [shared_prefix + words(rng, rng.randint(6, 60)) for _ in range(150)]
    assert_matches_brute_force(
        spark,
        assign_random_ids(rng, texts),
        threshold,
        width,
        block_tokens=block_tokens,
    )


def test_grouping_is_transitive_and_threshold_is_inclusive(spark):
    rng = random.Random(5)
    chain_base = words(rng, 400)
    pair_base = words(rng, 104)
    texts = [chain_base[start : start + 39] for start in range(0, 300, 5)] + [
        pair_base,
        pair_base[:79],
        pair_base[26:],
    ]
    assert_matches_brute_force(spark, assign_random_ids(rng, texts))


def test_edge_cases_match_brute_force(spark):
    rng = random.Random(6)
    long_doc = words(rng, 60_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "One TWO",
        "one\n two ",
        "two one",
        "É",
        "é",
        "x " * 50_000,
        "x x x x x",
        "x x x x",
    ]
    rows = list(
        enumerate(
            [
                *texts,
                " ".join(long_doc),
                " ".join(long_doc[:30_000]),
                " ".join(apply_random_edits(rng, long_doc, 900)),
            ]
        )
    )
    assert_matches_brute_force(
        spark,
        rows
        + [
            (None, "one two"),
            (50, "b"),
            (50, "b"),
            (60, "c"),
            (60, "one two"),
            (61, "c"),
        ],
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (3, "a b"),
        (2, "A B"),
        (2, "A B"),
        (4, None),
        (5, None),
        (None, "a b"),
        (6, "x"),
        (6, "y"),
    ]
    actual = jaccard_join.drop_near_duplicates(
        with_clashing_columns(documents(spark, rows))
    ).collect()
    assert Counter(row[:2] for row in actual) == Counter(
        [(2, "A B"), (4, None), (5, None), (None, "a b"), (6, "y")]
    )
    assert_clashing_columns_preserved(actual)


def test_empty_input_returns_no_rows(spark):
    assert_matches_brute_force(spark, [])


def test_near_duplicate_cluster_avoids_all_pairs_comparison(spark):
    rng = random.Random(7)
    bands = segments.SizeBands(0.75)
    base = words(rng, 200)
    docs_df = documents(
        spark,
        assign_random_ids(rng, [apply_random_edits(rng, base, 1) for _ in range(1500)]),
    )
    sets_df = stored(jaccard_join._build_distinct_sets(docs_df, bands, 5))
    probes_df = stored(
        jaccard_join._allocate_probes(
            sets_df, jaccard_join._compute_entry_costs(sets_df, bands, stored), bands
        )
    )
    assert (
        jaccard_join._find_candidate_groups(probes_df)
        .join(probes_df.select("group"), "group")
        .count()
        < 10 * 1500
    )


@pytest.mark.parametrize("max_fan_out", [2, 8192])
def test_frequent_and_rare_signatures_match_across_partitions_and_shuffle_rounds(
    spark, max_fan_out
):
    def generate_entries(batch):
        owners = np.asarray(batch["id"])
        signatures = mix64(
            np.select(
                [(owners < 50) | (owners == 150), owners % 100 == 99], [-1, -2], owners
            )
        )
        yield owners, signatures, np.zeros(len(owners), np.uint32)

    actual = find_matching_entries(
        spark.range(0, 200, 1, 2), generate_entries, 200, max_fan_out
    ).collect()
    assert sorted(row.owner for row in actual) == [*range(50), 99, 150, 199]
    assert len({row.signature for row in actual}) == 2


@settings(max_examples=400, deadline=None)
@given(
    st.integers(1, 300),
    st.floats(0, 1),
    st.sampled_from([0.3, 0.5, 0.75, 0.9]),
    st.integers(0),
    st.integers(0, 6),
)
def test_any_probe_allocation_finds_match_at_threshold(
    overlap, split_ratio, threshold, seed, skew_bits
):
    rng = np.random.default_rng(seed)
    bands = segments.SizeBands(threshold)
    n_differing = int(overlap / Fraction(str(threshold))) - overlap
    tokens = rng.integers(0, 2**64, overlap + n_differing, np.uint64) >> np.uint64(
        skew_bits
    )
    split_index = int(split_ratio * n_differing / 2)
    larger = np.sort(tokens[split_index:])
    smaller = np.sort(tokens[: split_index + overlap])

    def segment_set(token_set):
        return [
            segments.segment(
                token_set, lengths_to_offsets([len(token_set)]), bands, below
            )
            for below in (False, True)
        ]

    index = defaultdict(int, {-bands.home(len(smaller)): 1})
    for _, signature, tag in zip(*segments.entries(segment_set(smaller)[0], True)):
        index[
            segments.posting_list_key(
                int(signature) >> 2, bool(tag & segments.DELETION)
            )
        ] += 1
    _, signatures, tags = concat_parts(
        segments.entries(segmented, True) for segmented in segment_set(larger)
    )
    signatures, counts = (signatures >> np.uint64(2)).astype(np.int64), []
    for is_deletion in (False, True):
        self_matches = (tags & (segments.BELOW | segments.DELETION)) == is_deletion
        noise_counts = rng.integers(0, 5, len(tags)) * (rng.random(len(tags)) < 0.2)
        counts.append(
            self_matches
            + noise_counts
            + [
                index[key]
                for key in segments.posting_list_key(signatures, is_deletion).tolist()
            ]
        )
    slack = [
        segments.spare_units(segmented, np.array([len(larger)]), bands, n)[0]
        for n, segmented in enumerate(segment_set(larger))
    ]
    self_matches = {"set": 0, "spare": slack[0], "spare_below": slack[1]}
    _, probes, *_ = jaccard_join._plan_probes(
        self_matches, bands.home(len(larger)), [signatures, tags, *counts, signatures]
    )
    assert any(index[key] for key in probes.tolist())


@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20))))
def test_spanning_edges_preserve_connected_components(edges):
    members, roots = spanning_edges(*np.array(edges, np.int64).reshape(-1, 2).T)
    components = brute_force_components(list(itertools.chain(*edges)), edges)
    assert dict(zip(members.tolist(), roots.tolist())) == {
        node: root for node, root in components.items() if node != root
    }
