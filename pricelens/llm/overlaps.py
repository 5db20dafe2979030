"""Exact similarity verification of sets against their candidate groups, in tiles of bounded size."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from pricelens.llm.arrays import offsets_to_row_indices, spanning_edges, unpack_lists
from pricelens.llm.memory import with_memory_release
from pricelens.llm.segments import SizeBands
from pricelens.partitioning import join_lookup

# Fixed overhead added to each set's token count, so the number of sets per tile is bounded too.
_SET_WEIGHT = 1000
_TOKENS_PER_MATMUL = 2048


def _count_overlaps(
    tokens: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the tokens shared by each pair of distinct `left` and `right` sets by multiplying incidence matrices."""
    order = np.argsort(tokens)
    is_duplicate = np.append(False, tokens[order[1:]] == tokens[order[:-1]])
    is_shared = is_duplicate | np.append(is_duplicate[1:], False)
    rows = offsets_to_row_indices(offsets)[order[is_shared]]
    columns = np.cumsum(~is_duplicate[is_shared]) - 1

    overlaps = np.zeros((len(left), len(right)), np.int64)
    n_columns = columns.max(initial=-1) + 1
    for start in range(0, n_columns, _TOKENS_PER_MATMUL):
        chunk = slice(*np.searchsorted(columns, [start, start + _TOKENS_PER_MATMUL]))
        incidence = np.zeros(
            (len(offsets) - 1, min(_TOKENS_PER_MATMUL, n_columns - start)), np.float32
        )
        incidence[rows[chunk], columns[chunk] - start] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int32)
    return overlaps


def _find_tile_edges(tile: pa.Table, bands: SizeBands) -> pa.Table:
    _, first_rows, set_indices = np.unique(
        np.asarray(tile["set"]), return_index=True, return_inverse=True
    )
    tokens, offsets = unpack_lists(tile["tokens"].take(first_rows))
    sizes = np.diff(offsets)
    is_probe = np.asarray(tile["visiting"])
    probe_sets = set_indices[is_probe]
    indexed_sets = set_indices[~is_probe]
    overlaps = _count_overlaps(tokens, offsets, probe_sets, indexed_sets)
    left, right = np.nonzero(
        bands.are_similar(overlaps, sizes[probe_sets, None], sizes[indexed_sets])
    )
    members, roots = spanning_edges(
        probe_sets[left].astype(np.int32), indexed_sets[right].astype(np.int32)
    )
    doc_ids = np.asarray(tile["doc_id"])[first_rows]
    return pa.table({"doc_id": doc_ids[members], "linked_id": doc_ids[roots]})


def verify_candidates(
    sets: DataFrame, probes: DataFrame, bands: SizeBands, block_tokens: int
) -> DataFrame:
    """Compare each probe set with every set in its candidate group.

    `sets` has `set`, `group`, `size`, `doc_id` and `tokens`; `probes` has the first three. A group's probe sets and
    indexed sets are each split into blocks of about `block_tokens`. Each tile (a pair of blocks) emits fewer edges
    than it has sets: a spanning forest of (`doc_id`, `linked_id`) pairs that connects the similar ones.
    """
    is_probe = col("visiting")
    indexed_sets = sets.select(
        "set", "group", "size", "doc_id", "tokens", lit(False).alias("visiting")
    )
    probes = probes.select("set", "group", "size", lit(True).alias("visiting"))

    def count_blocks(on_side: Column) -> Column:
        return ceil(
            F.sum(when(on_side, least(col("size") + _SET_WEIGHT, lit(block_tokens))))
            / block_tokens
        )

    by_group = probes.unionByName(indexed_sets.select(*probes.columns)).groupBy("group")
    # In a similar pair, it is the larger set that is guaranteed to probe the other's group.
    has_pairs = expr(
        "min(set) != max(set) AND max(if(visiting, size, 0)) >= min(if(visiting, null, size))"
    )
    grids = by_group.agg(
        count_blocks(is_probe).alias("n_rows"),
        when(has_pairs, count_blocks(~is_probe)).alias("n_columns"),
    )
    probe_sets = probes.join(sets.select("set", "doc_id", "tokens"), "set")
    candidates = join_lookup(
        probe_sets.unionByName(indexed_sets), grids.dropna(), "group", "inner"
    )

    def explode_block_ids(is_partitioned: Column, n_blocks: Column) -> Column:
        hashed_block = array(pmod(xxhash64("set"), n_blocks))
        all_blocks = sequence(lit(0), n_blocks - 1)
        return explode(when(is_partitioned, hashed_block).otherwise(all_blocks))

    tiles = candidates.withColumn("row", explode_block_ids(is_probe, col("n_rows")))
    tiles = tiles.withColumn(
        "column", explode_block_ids(~is_probe, col("n_columns"))
    ).groupBy("group", "row", "column")
    return tiles.applyInArrow(
        with_memory_release(lambda tile: _find_tile_edges(tile, bands)),
        "doc_id long, linked_id long",
    )
