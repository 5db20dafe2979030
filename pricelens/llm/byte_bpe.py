"""Byte-level BPE encoding and decoding as DuckDB queries inside each task, with no shuffle.

A word starts as one row per byte. A recursive query joins the rows to the merge table and merges each
word's leftmost lowest-rank pair until no mergeable pair remains. Decoding joins ids to their bytes and
concatenates them in an ordered aggregation. The ids match those produced by the `tiktoken` library.
"""

import base64
from collections.abc import Iterator
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from pricelens.llm.arrays import (
    lengths_to_offsets,
    concat_parts,
    pack_lists,
    offsets_to_row_indices,
    slice_by_size,
    unpack_lists,
)
from pricelens.llm.long_words import encode_long_words
from pricelens.llm.words import (
    WordEncoder,
    words_from_lists,
    chunk_slices,
    sanitize_text,
)

# The pre-tokenization pattern that GPT-2 and its successors use to split text into words.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The query applies one merge per word per iteration, so its cost is quadratic in word length.
# Longer words are encoded in chunks, and the chunk boundaries are re-encoded with the same query.
_MAX_QUERY_WORD_BYTES = 256
_BYTES_PER_QUERY = 1 << 18
_IDS_PER_QUERY = 1 << 18

# Each row holds the token spanning a word's bytes from `start` to `stop`, plus the next token.
# `merge` packs a pair's rank and start into the high and low 32 bits, so `min` selects the next pair to merge.
# The pair's left row is dropped, its right row becomes the merged token, and the previous row's `following` is updated.
# When a word has no mergeable pair, its rows are emitted once more with `done` set.
_ENCODE_SQL = """
WITH RECURSIVE parts(word, start, stop, token, following, done) AS (
    SELECT word, start, start + 1, token, following, false FROM word_bytes
    UNION ALL (
        WITH mergeable AS (
            SELECT word, stop, (rank::BIGINT << 32) + start AS merge
            FROM parts JOIN merges ON token = left_token AND following = right_token
        ), pairs AS (
            SELECT word, (min(merge) >> 32)::INT AS rank, (min(merge) & 4294967295)::INT AS left_start,
                   arg_min(stop, merge) AS right_start
            FROM mergeable
            GROUP BY word
        )
        SELECT word,
               CASE start WHEN right_start THEN left_start ELSE start END,
               stop,
               CASE start WHEN right_start THEN rank ELSE token END,
               CASE stop WHEN left_start THEN rank ELSE following END,
               rank IS NULL
        FROM parts LEFT JOIN pairs USING (word)
        WHERE NOT done AND start IS DISTINCT FROM left_start
    )
)
SELECT word, token FROM parts WHERE done ORDER BY word, start
"""

# `string_agg` only accepts text and a token may be a partial character, so token bytes are concatenated as hex.
_DECODE_SQL = """
SELECT doc, CASE WHEN count(digits) = count(*) THEN unhex(string_agg(digits, '' ORDER BY place)) END AS bytes
FROM doc_ids LEFT JOIN tokens USING (token)
GROUP BY doc
"""


class _BpeCodec:
    """Per-worker BPE codec backed by an in-memory database of the token and merge tables."""

    def __init__(self, ranks: dict[bytes, int], merges: pa.Table, pattern: str):
        self._token_bytes = dict(zip(ranks.values(), ranks))
        self._pattern = regex.compile(pattern)
        self._tokens = pa.table(
            {"token": pa.array(ranks.values(), pa.int32()), "bytes": list(ranks)}
        )
        self._byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._encode_words = WordEncoder(self._encode_new_words)
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._database.from_arrow(merges).create("merges")
        self._database.from_arrow(self._tokens).select(
            "token, hex(bytes) AS digits"
        ).create("tokens")

    def _query(
        self, sql: str, view_name: str, columns: dict[str, np.ndarray]
    ) -> pa.Table:
        self._database.register(
            view_name,
            pa.table({key: values.astype(np.int32) for key, values in columns.items()}),
        )
        return self._database.sql(sql).to_arrow_table()

    def _contract(
        self, words: pa.Array, word_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        selected_words = words.take(word_indices).to_numpy(zero_copy_only=False)
        offsets = lengths_to_offsets(np.fromiter(map(len, selected_words), np.int64))
        rows = offsets_to_row_indices(offsets)
        tokens = self._byte_tokens[np.frombuffer(b"".join(selected_words), np.uint8)]
        next_tokens = np.roll(tokens, -1)
        next_tokens[offsets[1:] - 1] = -1
        starts = np.arange(len(tokens)) - offsets[rows]
        word_bytes = {
            "word": word_indices[rows],
            "start": starts,
            "token": tokens,
            "following": next_tokens,
        }
        result = self._query(_ENCODE_SQL, "word_bytes", word_bytes)
        return np.asarray(result["word"]), np.asarray(result["token"])

    def _contract_stretches(self, chunks: list[bytes]) -> list[list[int]]:
        words = pa.array(chunks, pa.binary())
        lengths = np.fromiter(map(len, chunks), np.int64)
        batches = (
            np.arange(span.start, span.stop)
            for span in slice_by_size(lengths, _BYTES_PER_QUERY)
        )
        word_indices, ids = concat_parts(
            self._contract(words, batch_indices) for batch_indices in batches
        )
        return pack_lists(
            ids, lengths_to_offsets(np.bincount(word_indices))
        ).to_pylist()

    def _encode_new_words(self, words: pa.Array) -> pa.ListArray:
        words = words.cast(pa.binary())
        lengths = np.asarray(pc.binary_length(words))
        # A word already in the vocabulary is encoded as that token, even if no merge sequence produces it.
        vocab_ids = np.asarray(
            self._tokens["token"]
            .take(pc.index_in(words, self._tokens["bytes"]))
            .fill_null(-1)
        )
        parts = [(np.flatnonzero(vocab_ids >= 0), vocab_ids[vocab_ids >= 0])]
        short_indices = np.flatnonzero(
            (vocab_ids < 0) & (lengths <= _MAX_QUERY_WORD_BYTES)
        )
        parts += [
            self._contract(words, short_indices[span])
            for span in slice_by_size(lengths[short_indices], _BYTES_PER_QUERY)
        ]
        long_indices = np.flatnonzero(
            (vocab_ids < 0) & (lengths > _MAX_QUERY_WORD_BYTES)
        )
        long_encodings = encode_long_words(
            words.take(long_indices).to_pylist(),
            self._contract_stretches,
            self._token_bytes,
        )
        parts += [
            (np.full(len(ids), word_index), ids)
            for word_index, ids in zip(long_indices, long_encodings)
        ]
        word_indices, ids = concat_parts(parts)
        return pack_lists(
            ids[np.argsort(word_indices, kind="stable")].astype(np.int32),
            lengths_to_offsets(np.bincount(word_indices)),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words = pa.array(
            [self._pattern.findall(text) for text in texts.to_pylist()],
            pa.list_(pa.string()),
        )
        return self._encode_words(words_from_lists(words))

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids, offsets = unpack_lists(id_lists)
        doc_tokens = {
            "doc": offsets_to_row_indices(offsets),
            "place": np.arange(len(ids)),
            "token": np.nan_to_num(ids, nan=-1),
        }
        result = self._query(_DECODE_SQL, "doc_ids", doc_tokens).to_pydict()
        bytes_by_doc = dict(zip(result["doc"], result["bytes"]))
        decoded = [bytes_by_doc.get(doc, b"") for doc in range(len(id_lists))]
        return pa.array(decoded, pa.binary(), mask=np.asarray(id_lists.is_null()))


def load_ranks(
    spark: SparkSession, path: str | Path, pattern: str = SPLIT_PATTERN
) -> Broadcast:
    """Load a `.tiktoken` file (one Base64 token and its rank per line) and broadcast it with its merge table.

    Any two tokens whose concatenation is also a token can be merged. `pattern` must have no capturing groups.
    """
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some single byte")
    if regex.compile(pattern).groups:
        raise ValueError("Write the groups of the split pattern as (?:…)")
    candidates = (
        (token[:i], token[i:], token) for token in ranks for i in range(1, len(token))
    )
    merges = [
        [ranks[part] for part in parts]
        for parts in candidates
        if parts[0] in ranks and parts[1] in ranks
    ]
    merge_table = pa.table(
        list(np.array(merges, np.int32).reshape(-1, 3).T),
        ["left_token", "right_token", "rank"],
    )
    return spark.sparkContext.broadcast({"vocabulary": (ranks, merge_table, pattern)})


def _get_codec(ranks: Broadcast) -> _BpeCodec:
    """Return the worker's codec, cached on the broadcast value to reuse its database and word cache across tasks."""
    state = ranks.value
    if "coder" not in state:
        state["coder"] = _BpeCodec(*state["vocabulary"])
    return state["coder"]


def encode_texts(docs: DataFrame, ranks: Broadcast) -> DataFrame:
    """Add or replace `ids` with the token ids of the full `text`, treating special tokens as ordinary text.

    A null or empty text yields an empty array. Rows are encoded independently, so duplicate rows and other columns
    pass through, and empty input produces empty output. Among pairs of equal rank, the leftmost merges first.
    """

    @arrow_udf("array<int>")
    def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (
                _get_codec(ranks).encode(texts[span]) for span in chunk_slices(texts)
            )

    # Mark the UDF nondeterministic so Spark doesn't re-evaluate it for each downstream expression that uses `ids`.
    return docs.withColumn("ids", bpe_encode.asNondeterministic()(sanitize_text()))


def decode_ids(encoded_df: DataFrame, ranks: Broadcast) -> DataFrame:
    """Add or replace `decoded` with the bytes for `ids`; null if `ids` is null or contains a null or unknown id."""

    @arrow_udf("binary")
    def bpe_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            sizes = np.asarray(pc.list_value_length(id_lists).fill_null(0))
            yield from (
                _get_codec(ranks).decode(id_lists[span])
                for span in slice_by_size(sizes, _IDS_PER_QUERY)
            )

    return encoded_df.withColumn("decoded", bpe_decode(col("ids").cast("array<int>")))
