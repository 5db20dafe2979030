"""Encode text as token ids using a vocabulary file from the `tokenizers` library."""

import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from pricelens.llm.arrays import (
    lengths_to_offsets,
    concat_parts,
    pack_lists,
    unpack_lists,
)
from pricelens.llm.words import WordEncoder, split_words

_SPACING_PROBE = " It's  12 \t3,\n\n(a) \x0b\x0c\r\N{COMBINING ACUTE ACCENT}b. "
_SEPARATOR = "`"
_WORDS_PER_CALL = 256


def vocabulary_file(name: str, folder: str | None = None) -> Path:
    """Return the path to `name` in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(folder, name)


def _encode(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int32
    )


def _encode_joined_words(
    tokenizer: Tokenizer, words: list[str], separator_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of `words` and the token count per word.

    Encoding all words in one call costs about half as much as one call per word. Falls back to per-word
    calls only if the separator cannot be distinguished from the words.
    """
    if len(separator_ids) == 1:
        ids = _encode(tokenizer, f" {_SEPARATOR} ".join(words))
        separator_indices = np.flatnonzero(ids == separator_ids[0])
        if len(separator_indices) == len(words) - 1:
            return (
                np.delete(ids, separator_indices),
                np.diff(separator_indices, prepend=-1, append=len(ids)) - 1,
            )
    ids_per_word = [_encode(tokenizer, word) for word in words]
    return np.concatenate(ids_per_word), np.array([len(ids) for ids in ids_per_word])


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    separator_ids = _encode(tokenizer, _SEPARATOR)
    word_list = words.to_numpy(zero_copy_only=False).tolist()
    batches = (
        word_list[start : start + _WORDS_PER_CALL]
        for start in range(0, len(word_list), _WORDS_PER_CALL)
    )
    ids, counts = concat_parts(
        _encode_joined_words(tokenizer, batch, separator_ids) for batch in batches
    )
    return pack_lists(ids, lengths_to_offsets(counts))


@dataclass(frozen=True)
class DocumentTokenizer:
    """A tokenizer broadcast to the executors, so they do not need a copy of the tokenizer file."""

    _shared: Broadcast
    by_word: bool
    end_id: int
    largest_id: int

    def _encoder(self) -> Callable[[pa.Array], pa.ListArray]:
        # Spark allocates one core per task, so disable tokenizer parallelism by default.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        state = self._shared.value
        tokenizer = state["tokenizer"]
        if not self.by_word:
            return lambda texts: pa.array(
                [_encode(tokenizer, text) for text in texts.to_pylist()]
            )
        # Workers reuse broadcast values, so a word cache stored here persists across tasks.
        encode_words = state.setdefault(
            "words", WordEncoder(lambda words: _encode_words(tokenizer, words))
        )
        return lambda texts: encode_words(split_words(texts))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` appended to each text, and the per-text offsets."""
        ids, offsets = unpack_lists(self._encoder()(texts))
        return np.insert(
            ids.astype("<u4"), offsets[1:], self.end_id
        ), offsets + np.arange(len(offsets))


def load_tokenizer(
    spark: SparkSession, path: str | Path, end_id: int, by_word: bool = False
) -> DocumentTokenizer:
    """Load and broadcast a tokenizer with truncation, padding and special token insertion disabled.

    Set `by_word` if the tokenizer discards whitespace and encodes whitespace-separated words independently.
    Each distinct word is then encoded once, which produces the same ids several times faster. Raises
    `ValueError` if the tokenizer fails a basic check of this assumption.
    """
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if by_word:
        per_word_ids = np.concatenate(
            [_encode(tokenizer, word) for word in _SPACING_PROBE.split()]
        )
        if not np.array_equal(per_word_ids, _encode(tokenizer, _SPACING_PROBE)):
            raise ValueError(
                f"The ids of {path} depend on white space, so it cannot encode word by word"
            )
    largest_id = max(end_id, max(tokenizer.get_vocab().values()))
    return DocumentTokenizer(
        spark.sparkContext.broadcast({"tokenizer": tokenizer}),
        by_word,
        end_id,
        largest_id,
    )


def as_token_bytes(ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Serialize each token id sequence as little-endian uint32, readable with `np.frombuffer(..., "<u4")`."""
    buffers = [
        None,
        pa.py_buffer((4 * offsets).astype(np.int32)),
        pa.py_buffer(ids.astype("<u4", copy=False)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
