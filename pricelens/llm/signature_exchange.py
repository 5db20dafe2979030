"""Find the small fraction of signatures that are shared by multiple sets.

Shuffling one row per signature would move several times more data than the corpus. Instead, each task packs
its entries into one row of arrays per bucket, and signatures are truncated to a bucket id plus 32 bits.
A hash collision only adds a candidate. With very many buckets these rows would be nearly empty, so entries
are then shuffled in multiple stages, each narrowing the range of buckets that a task handles.

A hot signature (one that is frequent within a task) is kept without checking other tasks: its entries take a
bypass route independent of the signature, and its bucket receives a single sentinel entry. This prevents
bucket skew when a large part of the corpus shares a passage.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pricelens.llm.arrays import concat_parts
from pricelens.llm.memory import release_memory, with_memory_release
from pricelens.llm.segments import BELOW, DELETION
from pricelens.partitioning import get_task_count

# Parallel arrays of owners (int64), signatures (uint64) and tags (uint32).
Entries = tuple[np.ndarray, np.ndarray, np.ndarray]

_ENTRIES_PER_BATCH = 750_000
_MAX_LOCAL_REPEATS = 8
_SENTINEL = np.iinfo(np.int64).min
_PACKED_SCHEMA = "route long, owners binary, signatures binary, tags binary"


def _batch_entries(parts: Iterator[Entries]) -> Iterator[Entries]:
    buffer, count = [], 0
    for part in parts:
        buffer.append(part)
        if (count := count + len(part[0])) >= _ENTRIES_PER_BATCH:
            yield concat_parts(buffer)
            buffer, count = [], 0
    if count:
        yield concat_parts(buffer)


def _group_signatures(
    signatures: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort the signatures, and the start and length of each run of equal sorted values."""
    order = np.argsort(signatures)
    sorted_signatures = signatures[order]
    starts = np.flatnonzero(
        np.append(True, sorted_signatures[1:] != sorted_signatures[:-1])
    )
    return order, starts, np.diff(starts, append=len(order))


def _pack_entries(
    owners: np.ndarray, signatures: np.ndarray, tags: np.ndarray, span: int
) -> pa.Table:
    """Pack entries into one row per range of `span` buckets, salted across that range's `span` routes."""
    order, starts, lengths = _group_signatures(signatures)
    is_hot = lengths > _MAX_LOCAL_REPEATS
    salt = int(signatures.view(np.uint64).sum() >> np.uint64(2))
    hot_indices = order[np.repeat(is_hot, lengths)]
    rows = []
    if len(hot_indices):
        bypass = hot_indices[owners[hot_indices] != _SENTINEL]
        rows.append(
            (
                -1 - salt,
                owners[bypass].tobytes(),
                signatures[bypass].tobytes(),
                tags[bypass].tobytes(),
            )
        )
        common_bits = np.bitwise_and.reduceat(tags[order], starts)[is_hot]
        sentinels = (
            np.full(len(common_bits), _SENTINEL),
            signatures[order[starts[is_hot]]],
            common_bits,
        )
        cold_entries = tuple(
            np.delete(column, hot_indices) for column in (owners, signatures, tags)
        )
        owners, signatures, tags = concat_parts([cold_entries, sentinels])

    # The stable sort keeps each owner's entries adjacent, which compresses well.
    range_ids = (signatures >> 32) // span
    order = np.argsort(
        range_ids.astype(np.min_scalar_type(range_ids.max())), kind="stable"
    )
    out_signatures = signatures if span > 1 else signatures.astype(np.uint32)
    for indices in np.split(order, np.flatnonzero(np.diff(range_ids[order])) + 1):
        route = int(range_ids[indices[0]]) * span + salt % span
        rows.append(
            (
                route,
                owners[indices].tobytes(),
                out_signatures[indices].tobytes(),
                tags[indices].tobytes(),
            )
        )
    return pa.table(
        list(map(list, zip(*rows))), ["route", "owners", "signatures", "tags"]
    )


def _unpack_entries(packed: pa.Table, signature_type: type) -> Entries:
    dtypes = {"owners": np.int64, "signatures": signature_type, "tags": np.int32}
    return tuple(
        np.frombuffer(b"".join(packed[name].to_pylist()), dtype)
        for name, dtype in dtypes.items()
    )


def _relay_entries(packed: DataFrame, span: int) -> DataFrame:
    def repack(group: pa.Table) -> pa.Table:
        return (
            group
            if group["route"][0].as_py() < 0
            else _pack_entries(*_unpack_entries(group, np.int64), span)
        )

    return packed.groupBy("route").applyInArrow(
        with_memory_release(repack), _PACKED_SCHEMA
    )


def _match_signatures(packed: pa.Table) -> pa.Table:
    if (route := packed["route"][0].as_py()) < 0:
        return pa.table(
            list(_unpack_entries(packed, np.int64)), ["owner", "signature", "tag"]
        )

    owners, low_bits, tags = _unpack_entries(packed, np.uint32)
    order, starts, lengths = _group_signatures(low_bits)
    grouped_owners = owners[order]
    is_shared = np.minimum.reduceat(grouped_owners, starts) != np.maximum.reduceat(
        grouped_owners, starts
    )
    has_whole_and_indexed = (
        np.bitwise_and.reduceat(tags[order], starts) & (DELETION | BELOW) == 0
    )
    matched = np.sort(
        order[
            np.repeat(is_shared & has_whole_and_indexed, lengths)
            & (grouped_owners != _SENTINEL)
        ]
    )
    return pa.table(
        {
            "owner": owners[matched],
            "signature": low_bits[matched] + np.int64(route << 32),
            "tag": tags[matched],
        }
    )


def find_matching_entries(
    df: DataFrame,
    make_entries: Callable[[pa.RecordBatch], Iterator[Entries]],
    expected_entries: int,
    max_fan_out: int = 8192,
) -> DataFrame:
    """Return `owner`, `signature` and `tag` for every entry that can match another owner's, plus a few false positives.

    Entries can match if their signatures are equal, one of them is a whole segment and one is indexed.
    `expected_entries` determines the bucket count, so that each bucket fits in a task's memory. Each shuffle
    stage splits a task's entries into at most `max_fan_out` rows.
    """
    n_buckets = max(
        get_task_count(df.sparkSession),
        math.ceil(expected_entries / _ENTRIES_PER_BATCH),
    )
    spans = [1]
    while spans[0] * max_fan_out < n_buckets:
        spans.insert(0, spans[0] * max_fan_out)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for owners, signatures, tags in _batch_entries(
            part for batch in batches for part in make_entries(batch)
        ):
            truncated = (signatures % np.uint64(n_buckets << 32)).view(np.int64)
            yield from _pack_entries(owners, truncated, tags, spans[0]).to_batches()
        release_memory()

    packed = reduce(
        _relay_entries, spans[1:], df.mapInArrow(pack_batches, _PACKED_SCHEMA)
    )
    return packed.groupBy("route").applyInArrow(
        with_memory_release(_match_signatures), "owner long, signature long, tag int"
    )
