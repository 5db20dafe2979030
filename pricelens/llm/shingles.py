"""Sets of word shingles (n-grams), with each shingle stored as a 64-bit hash."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pricelens.llm.arrays import lengths_to_offsets, mix64
from pricelens.llm.words import split_words

# 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def distinct_shingles(
    word_hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, deduplicated shingle hashes as a flat array with per-text offsets.

    A text with fewer than `width` words yields a single shingle of all its words. An empty text yields none.
    """
    counts = np.diff(offsets)
    words_left = np.repeat(offsets[1:], counts) - np.arange(len(word_hashes))
    padded = np.concatenate((word_hashes, np.zeros(width, np.uint64)))
    shingles = np.zeros(len(word_hashes), np.uint64)
    for shift in range(width):
        shingles = shingles * _HASH_MULTIPLIER + padded[
            shift : shift + len(word_hashes)
        ] * (words_left > shift)

    is_shingle_start = words_left >= width
    is_shingle_start[offsets[:-1][counts > 0]] = True
    shingles = mix64(shingles[is_shingle_start])
    offsets = lengths_to_offsets(is_shingle_start)[offsets]
    for start, stop in zip(offsets[:-1], offsets[1:]):
        shingles[start:stop].sort()

    is_new = shingles != np.roll(shingles, 1)
    is_new[offsets[:-1][counts > 0]] = True
    return shingles[is_new], lengths_to_offsets(is_new)[offsets]


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the `distinct_shingles` of each full text after ASCII lowercasing."""
    words = split_words(pc.ascii_lower(texts))
    return distinct_shingles(words.hashes(), words.bounds, width)
