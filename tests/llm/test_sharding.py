from collections import Counter
from dataclasses import replace

import pytest

from pricelens.llm.sharding import (
    ShardLocation,
    assign_shards,
    even_layout,
    shard_of,
    with_slots,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    documents,
    get_physical_plan,
    with_clashing_columns,
)

N_KEYS = 12_000


def compute_shard_assignments(spark, layouts):
    columns = (
        shard_of("id", layout).alias(f"layout{n}") for n, layout in enumerate(layouts)
    )
    return list(zip(*spark.range(N_KEYS).select(*columns).collect()))


def test_adding_shard_rebalances_by_moving_keys_only_to_new_shard(spark):
    shard_counts = range(1, 11)
    assignments = compute_shard_assignments(spark, map(even_layout, shard_counts))
    for n_shards, before, after in zip(shard_counts, assignments, assignments[1:]):
        assert {new for old, new in zip(before, after) if old != new} == {n_shards}
        assert sorted(Counter(after)) == list(range(n_shards + 1))
        assert all(
            size == pytest.approx(N_KEYS / (n_shards + 1), rel=0.12)
            for size in Counter(after).values()
        )


def test_reweighting_is_proportional_and_moves_no_keys_within_other_subtrees(spark):
    layout = even_layout(8)
    before, after = compute_shard_assignments(
        spark, [layout, [replace(layout[0], weight=3.0), *layout[1:]]]
    )
    assert after.count(0) == pytest.approx(0.3 * N_KEYS, rel=0.06)
    moves = {(old, new) for old, new in zip(before, after) if old != new}
    cross_region_moves = {(old, new) for old in range(4, 8) for new in range(4)}
    cross_rack_moves = {(2, 0), (2, 1), (3, 0), (3, 1)}
    assert moves <= cross_region_moves | cross_rack_moves | {(1, 0)}


def test_draining_shard_moves_only_its_rows(spark):
    layout = even_layout(8)
    before, after = compute_shard_assignments(
        spark, [layout, [replace(layout[0], shard=None), *layout[1:]][::-1]]
    )
    assert {old for old, new in zip(before, after) if old != new} == {0}
    assert set(after) == set(range(1, 8))


def test_edge_cases_get_contiguous_slots_and_preserve_columns(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "long " * 200_000]),
        *[(7, "again")] * 40,
        *[(None, "no id")] * 5,
    ]
    df = with_clashing_columns(
        documents(spark, rows + [(n, "") for n in range(100, 400)])
    )
    slotted_df = with_slots(assign_shards(df, even_layout(8)), lanes=7)
    actual = slotted_df.collect()
    assert len(actual) == len(rows) + 300
    assert_clashing_columns_preserved(actual, "shard", "slot")
    for shard, size in Counter(row.shard for row in actual).items():
        assert sorted(row.slot for row in actual if row.shard == shard) == list(
            range(size)
        )
    assert len({(row.doc_id, row.shard) for row in actual}) == len(
        {row.doc_id for row in actual}
    )
    assert "Python" not in get_physical_plan(
        slotted_df
    ) and "Arrow" not in get_physical_plan(slotted_df)


def test_slots_are_independent_of_partitioning(spark):
    df = assign_shards(spark.range(500).toDF("doc_id"), even_layout(3))
    assert sorted(with_slots(df.coalesce(1)).collect()) == sorted(
        with_slots(df.repartition(5)).collect()
    )


def test_written_shards_contain_all_rows(spark, tmp_path):
    df = documents(spark, list(enumerate(EDGE_CASE_TEXTS)))
    write_shards(df, even_layout(4), str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(written_df.collect()) == sorted(
        assign_shards(df, even_layout(4)).collect()
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        with_slots(assign_shards(documents(spark, []), even_layout(8))).collect() == []
    )


@pytest.mark.parametrize(
    "layout",
    [
        [],
        [ShardLocation("r", "k", "p", 0, weight=0)],
        [ShardLocation("r", "k", "p", n) for n in (0, 1)],
    ],
)
def test_rejects_invalid_layouts(spark, layout):
    with pytest.raises(ValueError):
        shard_of("id", layout)
