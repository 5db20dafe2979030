"""Bin packing of tokenised documents into fixed-capacity sequences, splitting only those that exceed the capacity.

The driver builds the plan from just the histogram of piece lengths, whose size is bounded by the capacity.
Each piece then gets a row number among the pieces of the same length, which is used to look up its
placement in the plan.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    arrow_udf,
    col,
    collect_list,
    concat,
    lit,
    struct,
    transform,
    when,
)

from pricelens.llm.arrays import lengths_to_offsets, offsets_to_row_indices
from pricelens.llm.configurations import Configuration, plan_sequences
from pricelens.llm.numbering import with_row_number
from pricelens.llm.staging import stored
from pricelens.llm.tokenizing import DocumentTokenizer, as_token_bytes
from pricelens.llm.words import chunk_slices, sanitize_text


def split_into_pieces(
    docs: DataFrame, tokenizer: DocumentTokenizer, capacity: int
) -> DataFrame:
    """Tokenise each `text` and split it into pieces of `capacity` tokens; the last piece may be shorter.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length`, and `ids` as
    little-endian uint32. A null or empty text yields one piece containing the end token. Rows are processed
    independently, so null and duplicate document ids pass through. Empty input yields no pieces.
    """
    if capacity < 1:
        raise ValueError("The capacity must be positive")

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch["text"]):
                token_ids, doc_offsets = tokenizer.encode(batch["text"][chunk])
                first_pieces = lengths_to_offsets(-(-np.diff(doc_offsets) // capacity))
                rows = offsets_to_row_indices(first_pieces)
                piece_indices = np.arange(len(rows)) - first_pieces[rows]
                piece_offsets = np.append(
                    doc_offsets[rows] + piece_indices * capacity, len(token_ids)
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk].take(rows),
                        "piece": piece_indices.astype(np.int32),
                        "start": piece_indices * capacity,
                        "length": np.diff(piece_offsets),
                        "ids": as_token_bytes(token_ids, piece_offsets),
                    }
                )

    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )
    return texts.mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _plan_to_placements(plan: list[tuple[Configuration, int]]) -> np.ndarray:
    """Convert the plan to a lookup array with one column per run of placements, sorted by piece length.

    The rows are: piece length, copies per sequence, first sequence id, offset of the first copy, and the
    number of placements in all preceding runs.
    """
    runs, sequence_id = [], 0
    for configuration, count in plan:
        offset = 0
        for length, copies in configuration:
            runs.append((length, copies, sequence_id, offset, count * copies))
            offset += length * copies
        sequence_id += count
    placements = np.array(sorted(runs), np.int64).reshape(-1, 5).T.copy()
    placements[-1] = lengths_to_offsets(placements[-1])[:-1]
    return placements


def pack_pieces(pieces: DataFrame, capacity: int, lanes: int = 1024) -> DataFrame:
    """Add or replace each piece's `sequence_id` and its `offset` in that sequence; both are contiguous from 0.

    `pieces` needs `doc_id`, `piece` and a `length` from 1 to `capacity`; any other length raises ValueError.
    Duplicate rows are packed separately, pieces of equal length are ordered by a hash of their id, and empty
    input gives empty output. Up to `lanes` tasks process the pieces of each length.
    """
    pieces = stored(pieces)
    valid_length = when(col("length").between(1, capacity), col("length")).alias(
        "length"
    )
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(f"{count} pieces have no length from 1 to {capacity}")
        histogram[length] = count
    broadcast_plan = pieces.sparkSession.sparkContext.broadcast(
        _plan_to_placements(plan_sequences(histogram))
    )

    @arrow_udf("sequence_id long, offset long")
    def lookup_placement(lengths: pa.Array, row_numbers: pa.Array) -> pa.Array:
        piece_lengths, copies, first_sequence_ids, offsets, run_starts = (
            broadcast_plan.value
        )
        lengths = np.asarray(lengths)
        positions = run_starts[np.searchsorted(piece_lengths, lengths)] + np.asarray(
            row_numbers
        )
        runs = np.searchsorted(run_starts, positions, "right") - 1
        sequence_indices, copy_indices = np.divmod(
            positions - run_starts[runs], copies[runs]
        )
        fields = [
            first_sequence_ids[runs] + sequence_indices,
            offsets[runs] + copy_indices * lengths,
        ]
        return pa.StructArray.from_arrays(fields, ["sequence_id", "offset"])

    numbered = with_row_number(
        pieces, "sequence_id", "length", ["doc_id", "piece"], lanes
    )
    placement = lookup_placement("length", "sequence_id")
    return numbered.withColumns(
        {"sequence_id": placement["sequence_id"], "offset": placement["offset"]}
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its concatenated `ids` and its ordered `pieces` for attention masks."""
    sorted_pieces = array_sort(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )
