"""Near-duplicate embedding detection using an epsilon grid order join (Böhm et al., SIGMOD 2001).

Unit vectors with cosine similarity of at least t lie within epsilon = sqrt(2 - 2t) of each other, as do their
projections onto any unit axis. Vectors are projected onto the leading principal axes, assigned to grid cells
of width epsilon, and sorted by cell. Two intervals of the sorted data can contain a similar pair only if their
cell ranges overlap or are adjacent on every axis. The join recursively splits intervals and prunes pairs that
fail this check: first in Spark, down to block pairs, then within each task, down to small matrix products.

The result is exact for any choice of axes. Pruning efficiency depends on the variance along those axes.
"""

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    exists,
    explode,
    expr,
    floor,
    lit,
    struct,
    when,
    xxhash64,
    zip_with,
)

from pricelens.llm.arrays import (
    concat_parts,
    pack_lists,
    offsets_to_row_indices,
    spanning_edges,
    unpack_lists,
)
from pricelens.llm.sampling import sample_by_hash
from pricelens.llm.staging import Store, scratch_tables, stored
from pricelens.llm.vectors import as_vectors, is_finite
from pricelens.operators.components import component_roots
from pricelens.operators.ranking import with_position
from pricelens.partitioning import join_lookup

_FAN_OUT = 16
_LEAF_ROWS = 256


def _rescale_vectors(
    vectors: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scale vectors by powers of two to avoid overflow and return their flattened values, offsets and norms."""
    values, offsets = unpack_lists(vectors)
    _, exponents = np.frexp(np.maximum.reduceat(np.abs(values), offsets[:-1]))
    values = np.ldexp(values, -exponents[offsets_to_row_indices(offsets)])
    return values, offsets, np.sqrt(np.add.reduceat(values * values, offsets[:-1]))


def _to_unit_vectors(vectors: pa.Array, dim: int) -> np.ndarray:
    """Normalize vectors, then truncate or zero-pad them to `dim` components. Truncation never increases distances."""
    values, offsets, norms = _rescale_vectors(vectors)
    rows = offsets_to_row_indices(offsets)
    columns = np.arange(len(values)) - offsets[rows]
    unit_vectors = np.zeros((len(vectors), dim))
    in_range = columns < dim
    unit_vectors[rows[in_range], columns[in_range]] = (
        values[in_range] / norms[rows[in_range]]
    )
    return unit_vectors


def _fit_principal_axes(points: DataFrame, n_axes: int, sample_rows: int) -> np.ndarray:
    vectors = (
        sample_by_hash(points, "point", sample_rows)
        .select("vector")
        .toArrow()["vector"]
        .combine_chunks()
    )
    ((dim, _),) = Counter(vectors.value_lengths().to_pylist()).most_common(1)
    unit_vectors = _to_unit_vectors(vectors, dim)
    return (
        np.linalg.svd(unit_vectors - unit_vectors.mean(axis=0), full_matrices=False)
        .Vh[:n_axes]
        .T
    )


def _assign_grid_blocks(
    points: DataFrame, axes: np.ndarray, threshold: float, block_rows: int
) -> DataFrame:
    # The tolerance prevents rounding errors from placing similar vectors more than one cell apart.
    epsilon = math.sqrt(2 - 2 * threshold) + 1e-6

    @arrow_udf("array<int>")
    def compute_cells(vectors: pa.Array) -> pa.Array:
        cells = np.floor(_to_unit_vectors(vectors, len(axes)) @ axes / epsilon).astype(
            np.int32
        )
        return pack_lists(cells.ravel(), np.arange(len(cells) + 1) * axes.shape[1])

    ranked = with_position(
        points.withColumn("cells", compute_cells("vector")),
        ["group", "cells", "id", "point"],
    )
    return ranked.withColumn("block", floor((col("position") - 1) / block_rows))


def _find_candidate_block_pairs(
    grid_points: DataFrame, n_blocks: int, n_axes: int, store: Store
) -> DataFrame:
    """Return the block pairs, with `left` <= `right`, that may contain similar vectors."""

    def merge_boxes(boxes: DataFrame, interval_size: int) -> DataFrame:
        return boxes.groupBy(
            floor(col("interval") / interval_size).alias("interval")
        ).agg(
            F.min("first_group").alias("first_group"),
            F.max("last_group").alias("last_group"),
            array(*(F.min(col("low")[axis]) for axis in range(n_axes))).alias("low"),
            array(*(F.max(col("high")[axis]) for axis in range(n_axes))).alias("high"),
        )

    box_columns = ("interval", "first_group", "last_group", "low", "high")
    blocks = store(
        merge_boxes(
            grid_points.select("block", "group", "group", "cells", "cells").toDF(
                *box_columns
            ),
            1,
        )
    )
    gaps = concat(
        *(
            zip_with(f"{a}.low", f"{b}.high", lambda low, high: low - high)
            for a, b in ("ab", "ba")
        )
    )
    is_adjacent = expr("a.interval <= b.interval AND a.last_group >= b.first_group") & (
        array_max(gaps) <= 1
    )

    size = 1
    while size < n_blocks:
        size *= _FAN_OUT
    pairs = blocks.filter("interval = 0").select(
        col("interval").alias("left"), col("interval").alias("right")
    )
    while (size := size // _FAN_OUT) >= 1:
        children = merge_boxes(blocks, size).select(
            floor(col("interval") / _FAN_OUT), struct("*")
        )
        child_pairs = pairs.join(children.toDF("left", "a"), "left").join(
            children.toDF("right", "b"), "right"
        )
        pairs = store(
            child_pairs.filter(is_adjacent)
            .select("a.interval", "b.interval")
            .toDF("left", "right")
        )
    return pairs


def _find_adjacent_leaves(
    cells: np.ndarray, left: range, right: range
) -> Iterator[tuple[slice, slice]]:
    """Yield the pairs of leaf intervals to compare. `left` and `right` must be identical or disjoint."""
    if not left or not right:
        return
    a = slice(left.start, left.stop)
    b = slice(right.start, right.stop)
    if (
        max(
            (cells[a].min(0) - cells[b].max(0)).max(),
            (cells[b].min(0) - cells[a].max(0)).max(),
        )
        > 1
    ):
        return
    if max(len(left), len(right)) <= _LEAF_ROWS:
        yield a, b
        return
    for left_half in (left[: len(left) // 2], left[len(left) // 2 :]):
        for right_half in (right[: len(right) // 2], right[len(right) // 2 :]):
            if left_half.start <= right_half.start:
                yield from _find_adjacent_leaves(cells, left_half, right_half)


def _find_similar_pairs(
    tile: pa.Table, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of similar pairs within one sorted block or between two."""
    values, offsets, norms = _rescale_vectors(tile["vector"])
    cells = unpack_lists(tile["cells"])[0].reshape(len(tile), -1)
    blocks = np.asarray(tile["block"])
    groups = np.asarray(tile["group"])
    right_start = int(np.searchsorted(blocks, blocks[-1]))
    group_offsets = [
        0,
        *(np.flatnonzero(groups[1:] != groups[:-1]) + 1).tolist(),
        len(tile),
    ]

    def to_matrix(rows: slice) -> np.ndarray:
        return values[offsets[rows.start] : offsets[rows.stop]].reshape(
            rows.stop - rows.start, -1
        )

    for start, stop in zip(group_offsets, group_offsets[1:]):
        left = range(start, min(stop, right_start or stop))
        right = range(max(start, right_start), stop)
        for a, b in _find_adjacent_leaves(cells, left, right):
            is_similar = (
                to_matrix(a) @ to_matrix(b).T / np.outer(norms[a], norms[b])
                >= threshold
            )
            a_indices, b_indices = np.nonzero(
                np.triu(is_similar, 1) if a == b else is_similar
            )
            if len(a_indices):
                yield a.start + a_indices, b.start + b_indices


def _join_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the link count and tile-local component `root` for each point with a match in the tile."""
    tile = tile.sort_by("position")
    copies = np.asarray(tile["copies"])
    ids = np.asarray(tile["id"])
    parents = np.arange(len(tile))
    n_links = np.zeros(len(tile), np.int64)
    forest = [(parents[:0], parents[:0])]
    for left, right in _find_similar_pairs(tile, threshold):
        np.add.at(n_links, left, copies[right])
        np.add.at(n_links, right, copies[left])
        forest.append(spanning_edges(left, right))
    members, roots = spanning_edges(*concat_parts(forest))
    parents[members] = roots
    return pa.table(
        {"point": tile["point"], "id": ids, "root": ids[parents], "n_links": n_links}
    ).filter(n_links > 0)


def _build_similarity_edges(
    points: DataFrame,
    threshold: float,
    n_axes: int,
    sample_rows: int,
    block_rows: int,
    store: Store,
) -> DataFrame:
    schema = "point string, id long, root long, n_links long"
    if not (n_points := points.count()):
        return points.sparkSession.createDataFrame([], schema)
    axes = _fit_principal_axes(points, n_axes, sample_rows)
    grid_points = _assign_grid_blocks(points, axes, threshold, block_rows)
    pairs = _find_candidate_block_pairs(
        grid_points, math.ceil(n_points / block_rows), axes.shape[1], store
    )
    tile_blocks = pairs.withColumn(
        "block", explode(array_distinct(array("left", "right")))
    )
    tiles = grid_points.join(tile_blocks, "block").groupBy("left", "right")
    return store(tiles.applyInArrow(lambda tile: _join_tile(tile, threshold), schema))


def near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.98,
    n_axes: int = 12,
    sample_rows: int = 4096,
    block_rows: int = 4096,
) -> DataFrame:
    """Link rows with the same `label` whose `embedding`s have a cosine similarity of at least `threshold`.

    Returns one row per input row with `vec_id`, `n_links` (the number of other rows linked to it), `component_id`
    (the smallest id in its connected component) and `kept` (whether `vec_id` equals `component_id`). The axes
    are fitted on `sample_rows` vectors; neither the axes nor `block_rows` affect the result. Identical vectors
    are deduplicated into one weighted point before the join.

    A row has no links if its id, label or vector is null, or if the vector is empty, is all zeros, or contains
    a null or non-finite value. Vectors of different lengths never match. Duplicate rows link to each other, and
    rows with the same id belong to the same component. Rows with a null id have no component and are kept.
    Empty input produces an empty result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("A cosine lies between -1 and 1")
    vector = col("vector")
    rows = as_vectors(embeddings, col("label").cast("string").alias("label"))
    group = concat(F.size(vector).cast("string"), lit(":"), "label")
    is_valid = (
        col("id").isNotNull()
        & group.isNotNull()
        & is_finite(vector)
        & exists(vector, lambda x: x != 0)
    )
    point_key = concat_ws(
        ":", *(F.hex(xxhash64(lit(seed), group, vector)) for seed in range(2))
    )
    rows = rows.select(
        "id", "vector", group.alias("group"), when(is_valid, point_key).alias("point")
    )

    with scratch_tables(embeddings.sparkSession) as store:
        by_point = rows.filter("point IS NOT NULL").groupBy("point", "group", "vector")
        points = store(
            by_point.agg(F.min("id").alias("id"), count("*").alias("copies"))
        )
        edges = _build_similarity_edges(
            points, threshold, n_axes, sample_rows, block_rows, store
        )

        duplicate_counts = points.select(
            "point", "id", (col("copies") - 1).alias("n_links")
        )
        totals = duplicate_counts.unionByName(edges.drop("root")).groupBy("point")
        totals = totals.agg(
            F.min("id").alias("root"), F.sum("n_links").alias("n_links")
        )
        members = store(
            join_lookup(rows.select("id", "point"), totals, "point").drop("point")
        )
        roots = component_roots(
            members.select("id", "root").union(edges.select("id", "root"))
        )

        component_id = coalesce("root", "id")
        with_roots = members.drop("root").join(
            roots.withColumnRenamed("node", "id"), "id", "left"
        )
        return stored(
            with_roots.select(
                col("id").alias("vec_id"),
                coalesce("n_links", lit(0)).alias("n_links"),
                component_id.alias("component_id"),
                component_id.eqNullSafe(col("id")).alias("kept"),
            )
        )
