"""Executor-side text processing that works in bounded chunks and handles each distinct word once."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from pricelens.llm.arrays import lengths_to_offsets, pack_lists, slice_by_size
from pricelens.llm.memory import release_memory

CHUNK_BYTES = 2 << 20
CHUNK_ROWS = 1024


def sanitize_text(column: str = "text") -> Column:
    """Cast `column` to string, replacing nulls with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of whole texts that keep task memory usage low regardless of batch size."""
    yield from slice_by_size(
        np.maximum(np.asarray(pc.binary_length(texts)), CHUNK_BYTES // CHUNK_ROWS),
        CHUNK_BYTES,
    )
    release_memory()


class Words(NamedTuple):
    """Dictionary-encoded words for a batch of texts: text `i` is `distinct[codes[bounds[i]:bounds[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, in text order."""
        return hash_strings(self.distinct)[self.codes]


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, deterministic across machines."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64)


def words_from_lists(word_lists: pa.ListArray) -> Words:
    """Dictionary-encode per-text word lists, dropping empty strings."""
    words = word_lists.flatten().cast(pa.string())
    non_empty = np.asarray(pc.binary_length(words)) > 0
    encoded = words.filter(non_empty).dictionary_encode()
    offsets = lengths_to_offsets(non_empty)[
        lengths_to_offsets(np.asarray(word_lists.value_lengths()))
    ]
    return Words(encoded.dictionary, np.asarray(encoded.indices), offsets)


def split_words(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace (space and U+0009 to U+000D)."""
    return words_from_lists(pc.ascii_split_whitespace(texts))


class WordEncoder:
    """Encodes words as token ids, calling `encode` only on cache misses.

    The cache is cleared once the cached words and their ids exceed `max_bytes`.
    """

    def __init__(
        self, encode: Callable[[pa.Array], pa.ListArray], max_bytes: int = 48 << 20
    ):
        self._encode, self._max_bytes = encode, max_bytes
        self._forget()

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.int32())
        )

    def __call__(self, words: Words) -> pa.ListArray:
        """Return the concatenated token ids of each text's words."""
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            self._forget()
        # Look up the cached words in the batch's smaller set of distinct words to keep the hash table small.
        batch_indices = np.asarray(
            pc.index_in(self._words, words.distinct).fill_null(-1)
        )
        cache_indices = np.full(len(words.distinct), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        if len(uncached_words := words.distinct.filter(cache_indices < 0)):
            cache_indices[cache_indices < 0] = len(self._words) + np.arange(
                len(uncached_words)
            )
            self._words = pa.concat_arrays([self._words, uncached_words])
            self._ids = pa.concat_arrays([self._ids, self._encode(uncached_words)])
        ids_per_word = self._ids.take(cache_indices[words.codes])
        return pack_lists(
            ids_per_word.values, np.asarray(ids_per_word.offsets)[words.bounds]
        )
