import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricelens.llm.configurations import count_tokens, plan_sequences
from pricelens.llm.jobs import word_tokenizer
from pricelens.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    documents,
    generate_text,
    with_clashing_columns,
)

PIECES_SCHEMA = "doc_id long, piece int, length long"


def count_planned_sequences(demand):
    """Assert that the packing plan covers `demand` exactly and return its sequence count."""
    plan = plan_sequences(demand)
    covered = np.zeros_like(demand)
    for configuration, count in plan:
        assert count > 0 and 0 < count_tokens(configuration) < len(demand)
        for length, copies in configuration:
            covered[length] += copies * count
    assert covered.tolist() == demand.tolist()
    return sum(count for _, count in plan)


def assert_gapless(packed_rows, capacity):
    end_offsets = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert (
        sorted(end_offsets) == list(range(len(end_offsets)))
        and max(end_offsets.values()) <= capacity
    )
    return len(end_offsets)


@settings(deadline=None)
@given(st.lists(st.integers(0, 5) | st.integers(0, 10**11), min_size=1, max_size=40))
def test_plan_covers_each_piece_exactly_once(counts):
    count_planned_sequences(np.array([0, *counts]))


def test_plan_is_optimal_on_best_fit_decreasing_worst_case():
    demand = np.zeros(401, np.int64)
    demand[[201, 102, 101, 98]] = [600, 600, 600, 1200]
    assert count_planned_sequences(demand) == 900


@pytest.mark.parametrize("copies", [1, 10**6])
def test_lognormal_lengths_pack_close_to_lower_bound(copies):
    lengths = np.random.default_rng(9).lognormal(4.5, 1, 20_000).astype(int) % 512 + 1
    demand = np.bincount(lengths, minlength=513) * copies
    assert count_planned_sequences(demand) <= 1.001 * lengths.sum() * copies / 512


def test_edge_cases_round_trip_through_split_pack_and_assemble(spark, plain_ids):
    rng = random.Random(9)
    texts = [
        *EDGE_CASE_TEXTS,
        *("a " * n for n in (62, 63, 64, 127)),
        *(generate_text(rng, n) for n in (*range(40), 20_000)),
    ]
    rows = [*enumerate(texts), (None, "no id"), *[(3, "a")] * 30]
    pieces_df = split_into_pieces(
        with_clashing_columns(documents(spark, rows)), word_tokenizer(spark), 64
    )
    packed_df = pack_pieces(pieces_df, 64, lanes=5)

    expected = Counter()
    for doc_id, ids in ((doc_id, plain_ids(text)) for doc_id, text in rows):
        expected.update(
            (doc_id, start // 64, tuple(ids[start : start + 64]))
            for start in range(0, len(ids), 64)
        )
    packed_rows = packed_df.collect()
    assert all(
        row.start == 64 * row.piece and 4 * row.length == len(row.ids)
        for row in packed_rows
    )
    assert (
        assert_gapless(packed_rows, 64)
        <= math.ceil(sum(row.length for row in packed_rows) / 64) + 1
    )

    assembled = Counter()
    for sequence in assemble_sequences(packed_df).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assembled.update(
            (p.doc_id, p.piece, tuple(ids[p.offset : p.offset + p.length]))
            for p in sequence.pieces
        )
    assert assembled == expected


def test_packing_preserves_columns_and_is_independent_of_partitioning(spark):
    pieces_df = with_clashing_columns(
        documents(spark, [(n, 0, n % 7 + 1) for n in range(300)], PIECES_SCHEMA)
    )
    baseline, repartitioned = (
        sorted(pack_pieces(df, 10).collect())
        for df in (pieces_df, pieces_df.repartition(7))
    )
    assert baseline == repartitioned and assert_gapless(baseline, 10) <= 121
    assert_clashing_columns_preserved(baseline, "sequence_id", "offset")


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_pieces(
            split_into_pieces(documents(spark, []), word_tokenizer(spark), 8), 8
        ).collect()
        == []
    )


def test_rejects_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            documents(
                spark, [(1, 0, 11), (2, 0, None), (3, 0, 0), (4, 0, 5)], PIECES_SCHEMA
            ),
            10,
        )
