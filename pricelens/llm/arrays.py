"""Array helpers for the work inside tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, followed by where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """For each element, the number of the run that holds it."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into spans whose sizes add up to `limit` at most. A larger item gets its own span."""
    bounds, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def unpack_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of a column of number lists end to end, and each list's bounds. Null counts as empty."""
    lengths = pc.list_value_length(lists).fill_null(0)
    return np.asarray(pc.list_flatten(lists)), lengths_to_offsets(np.asarray(lengths))


def pack_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """The inverse of `unpack_lists`."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def concat_parts(parts: Iterable[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """Join tuples of parallel arrays into one such tuple."""
    return tuple(np.concatenate(column) for column in zip(*parts))


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of 64-bit numbers, with the shifts and multipliers of SplitMix64."""
    values = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def spanning_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same ids as the given ones: one from each id to the smallest it can reach."""
    ids, ends = np.unique(np.concatenate((left, right)), return_inverse=True)
    roots = np.arange(len(ids))
    ends = ends.reshape(2, -1)
    while ends.size:
        np.minimum.at(roots, ends.max(axis=0), ends.min(axis=0))
        while not np.array_equal(onward := roots[roots], roots):
            roots = onward
        ends = roots[ends]
        ends = ends[:, ends[0] != ends[1]]
    linked = roots != np.arange(len(ids))
    return ids[linked], ids[roots[linked]]
