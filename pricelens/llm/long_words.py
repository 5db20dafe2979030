"""Exact BPE encoding of very long words using short chunks.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair re-encodes to itself: the
first merge across a token boundary would also occur for that pair in isolation. Each word is therefore encoded
in chunks, and a growing window around each chunk boundary is re-encoded until its outermost tokens are unchanged.
"""

import itertools
from collections.abc import Callable, Iterable, Iterator, Mapping

_CHUNK_BYTES = 64
# Tokens to re-encode on each side of a chunk boundary. This is enough for nearly all boundaries.
_INITIAL_WINDOW = 4


def encode_long_words(
    words: Iterable[bytes],
    encode_batch: Callable[[list[bytes]], list[list[int]]],
    token_bytes: Mapping[int, bytes],
) -> Iterator[list[int]]:
    """Yield the token ids `encode_batch` would produce for each word, calling it only on batches of short chunks."""
    cache = {}

    def populate_cache(spans: Iterable[bytes]) -> None:
        if uncached := list({span for span in spans if span not in cache}):
            cache.update(zip(uncached, encode_batch(uncached)))

    def get_window(left: list[int], right: list[int], radius: int) -> bytes:
        return b"".join(token_bytes[token] for token in left[-radius:] + right[:radius])

    def append_chunk(
        ids: list[int], next_ids: list[int], radius: int = _INITIAL_WINDOW
    ) -> None:
        populate_cache([span := get_window(ids, next_ids, radius)])
        merged = cache[span]
        if (radius >= len(ids) or merged[0] == ids[-radius]) and (
            radius >= len(next_ids) or merged[-1] == next_ids[radius - 1]
        ):
            ids[-radius:] = merged + next_ids[radius:]
        else:
            append_chunk(ids, next_ids, 2 * radius)

    chunked = [
        [
            word[start : start + _CHUNK_BYTES]
            for start in range(0, len(word), _CHUNK_BYTES)
        ]
        for word in words
    ]
    populate_cache(itertools.chain.from_iterable(chunked))
    populate_cache(
        get_window(cache[a], cache[b], _INITIAL_WINDOW)
        for chunks in chunked
        for a, b in itertools.pairwise(chunks)
    )
    for first, *rest in chunked:
        ids = cache[first].copy()
        for chunk in rest:
            append_chunk(ids, cache[chunk])
        yield ids
