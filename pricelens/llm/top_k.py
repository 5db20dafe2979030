"""Exact top-k inner product search using term-at-a-time scoring over an inverted index.

Queries and candidates are hash-partitioned into blocks of bounded size, and each pair of query block and
candidate block forms a tile. A tile indexes its candidates with one posting list per dimension. Each non-zero
query term then adds its weighted postings to the query's dense score array. A partial sort selects each
query's top k per tile, and only those results are merged. Neither side is broadcast or collected.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    xxhash64,
)

from pricelens.llm.arrays import concat_parts, offsets_to_row_indices, unpack_lists
from pricelens.llm.vectors import as_vectors, is_finite
from pricelens.partitioning import get_task_count

_LONG = np.iinfo(np.int64)
# Sized so that one batch of score arrays fits in the CPU cache.
_SCORES_PER_BATCH = 1 << 17

Postings = dict[int, tuple[np.ndarray | None, np.ndarray]]


def _quantize_vectors(
    vectors: pa.ChunkedArray, scale: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Quantize vectors to integer values and return the rows, dimensions and weights of the non-zero entries."""
    values, offsets = unpack_lists(vectors)
    limit = np.finfo(np.float64).max / max(2 * scale, 1)
    weights = np.floor(scale * values.clip(-limit, limit))
    rows = offsets_to_row_indices(offsets)
    nonzero = np.flatnonzero(weights)
    return rows[nonzero], nonzero - offsets[rows[nonzero]], weights[nonzero]


def _group_by_dimension(
    rows: np.ndarray, dimensions: np.ndarray, weights: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    order = np.argsort(dimensions, kind="stable")
    unique_dimensions, starts = np.unique(dimensions[order], return_index=True)
    return zip(
        unique_dimensions.tolist(),
        np.split(rows[order], starts[1:]),
        np.split(weights[order], starts[1:]),
    )


def _downcast_weights(*weights: np.ndarray, terms: int) -> list[np.ndarray]:
    """Cast the weights to the narrowest dtype that can sum `terms` products without overflow."""
    max_score = terms * math.prod(
        int(np.abs(array).max(initial=1)) for array in weights
    )
    for dtype in (np.int32, np.int64):
        if max_score < np.iinfo(dtype).max:
            return [array.astype(dtype) for array in weights]
    return [np.array(list(map(int, array)), object) for array in weights]


def _build_inverted_index(
    rows: np.ndarray, dimensions: np.ndarray, weights: np.ndarray, n_rows: int
) -> Postings:
    """Map each dimension to its rows and weights. Long posting lists are stored dense, with `None` for the rows."""
    postings = {}
    for dimension, posting_rows, values in _group_by_dimension(
        rows, dimensions, weights
    ):
        postings[dimension] = (posting_rows, values)
        if len(posting_rows) > n_rows // 8:
            postings[dimension] = (
                None,
                dense_weights := np.zeros(n_rows, weights.dtype),
            )
            dense_weights[posting_rows] = values
    return postings


def _select_top_k(
    scores: np.ndarray, mask: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the rows, columns and values of each row's top `k` scores in `mask`. Ties go to the lowest column."""
    scores = scores.clip(-_LONG.max, _LONG.max) if scores.dtype == object else scores
    scores = np.where(mask, scores.astype(np.int64), _LONG.min)
    kth = -min(k, scores.shape[1])
    threshold = np.partition(scores, kth, axis=1)[:, [kth]]
    above = scores > threshold
    tied = scores == threshold
    remaining_slots = k - above.sum(axis=1, keepdims=True)
    rows, columns = np.nonzero(
        mask & (above | (tied & (tied.cumsum(axis=1) <= remaining_slots)))
    )
    return rows, columns, scores[rows, columns]


def _search_tile(
    queries: pa.Table, candidates: pa.Table, k: int, scale: float
) -> Iterator[tuple[np.ndarray, ...]]:
    candidates = candidates.sort_by("id")
    query_ids = np.asarray(queries["id"])
    candidate_ids = np.asarray(candidates["id"])
    query_rows, terms, query_weights = _quantize_vectors(queries["vector"], scale)
    rows, dimensions, weights = _quantize_vectors(candidates["vector"], scale)
    query_weights, weights = _downcast_weights(
        query_weights, weights, terms=int(terms.max(initial=0)) + 1
    )
    postings = _build_inverted_index(rows, dimensions, weights, len(candidate_ids))

    batch_size = max(1, _SCORES_PER_BATCH // len(candidate_ids))
    for start in range(0, len(query_ids), batch_size):
        batch_ids = query_ids[start : start + batch_size]
        span = slice(*np.searchsorted(query_rows, [start, start + batch_size]))
        scores = np.zeros((len(batch_ids), len(candidate_ids)), weights.dtype)
        for term, term_rows, term_weights in _group_by_dimension(
            query_rows[span] - start, terms[span], query_weights[span]
        ):
            if term in postings:
                posting_rows, values = postings[term]
                scores[
                    (
                        term_rows
                        if posting_rows is None
                        else np.ix_(term_rows, posting_rows)
                    )
                ] += (term_weights[:, None] * values)
        top_rows, top_columns, top_scores = _select_top_k(
            scores, batch_ids[:, None] != candidate_ids, k
        )
        yield batch_ids[top_rows], candidate_ids[top_columns], top_scores


def _replicate_to_tiles(
    vectors: DataFrame, this_side: tuple[str, int], other_side: tuple[str, int]
) -> DataFrame:
    """Hash each vector to one block of `this_side` and replicate it for every block of `other_side`."""
    (block_col, n_blocks), (other_block_col, n_other_blocks) = this_side, other_side
    # Salt the hash with the partition id so that even duplicate rows are distributed across blocks.
    block_id = pmod(xxhash64("id", "vector", spark_partition_id()), lit(n_blocks)).cast(
        "int"
    )
    other_block_id = explode(sequence(lit(0), lit(n_other_blocks - 1)))
    return vectors.withColumn(block_col, block_id).withColumn(
        other_block_col, other_block_id
    )


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    scale: float = 256.0,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return the `k` highest-scoring candidates per query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs require `vec_id` and `embedding`. Each component x is quantized to floor(scale * x). The score is
    the exact inner product of the quantized vectors, clipped to +/-(2^63 - 1). Shorter vectors are zero-padded.
    Ties go to the smaller id, and candidates with the same id as the query are excluded.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Queries are deduplicated,
    but a duplicate candidate can be returned once per occurrence. Different queries with the same id share one
    ranking. A query with fewer than `k` candidates returns all of them, and one with none returns no rows.
    """
    if k < 1:
        raise ValueError("k must be positive")
    is_valid = col("id").isNotNull() & is_finite(col("vector"))
    valid_queries = as_vectors(queries).filter(is_valid).distinct()
    valid_candidates = as_vectors(candidates).filter(is_valid)
    n_queries = queries.count()
    n_candidates = candidates.count()
    n_query_blocks = max(1, math.ceil(n_queries / block_rows))
    # Smaller candidate blocks improve parallelism, but the queries are replicated once per block.
    min_blocks = min(
        get_task_count(candidates.sparkSession) // n_query_blocks,
        16 * n_candidates // block_rows,
    )
    sides = ("query_block", n_query_blocks), (
        "block",
        max(1, min_blocks, math.ceil(n_candidates / block_rows)),
    )

    def search(tile_queries: pa.Table, tile_candidates: pa.Table) -> pa.Table:
        results = (
            list(_search_tile(tile_queries, tile_candidates, k, scale))
            if len(tile_candidates)
            else []
        )
        columns = concat_parts(results) or [np.empty(0, np.int64)] * 3
        return pa.table(list(columns), ["query_id", "vec_id", "score"])

    tile_keys = ("query_block", "block")
    tiles = (
        _replicate_to_tiles(valid_queries, *sides)
        .groupBy(*tile_keys)
        .cogroup(
            _replicate_to_tiles(valid_candidates, *reversed(sides)).groupBy(*tile_keys)
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    tile_top_k = tiles.applyInArrow(search, "query_id long, vec_id long, score long")
    return tile_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
