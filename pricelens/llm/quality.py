"""Text quality scoring with k-nearest neighbours (k-NN) in a latent semantic analysis (LSA) space.

A text's terms are its words, word shapes ("Aa," for "Well,") and repetitions, mapped to a fixed number
of slots by feature hashing. The space comes from a truncated singular value decomposition of the labelled
texts' term matrix (Deerwester et al., 1990). The labelled vectors are broadcast, and documents are
compared with all of them in blocks, so scoring needs no shuffle.
"""

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, xxhash64

from pricelens.llm.arrays import offsets_to_row_indices
from pricelens.llm.sampling import sample_by_hash
from pricelens.llm.shingles import distinct_shingles
from pricelens.llm.words import hash_strings, chunk_slices, sanitize_text, split_words

# The last two slots count consecutive duplicate words and repeated phrases (n-grams).
_WORD_SLOTS, _SHAPE_SLOTS = 767, 255
_SLOTS = _WORD_SLOTS + _SHAPE_SLOTS + 2
_PHRASE_WORDS = 3
# Maps a run of each character class to its word-shape symbol.
_SHAPES = {r"[\p{Ll}\p{Lo}\p{Lm}\pM]+": "a", r"[\p{Lu}\p{Lt}]+": "A", r"\pN+": "0"}
_BLOCK_ROWS = 128


class QualityModel(NamedTuple):
    """The `basis` of the latent space, with the training examples' unit `vectors` and `labels`."""

    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def _quantize(values: np.ndarray) -> np.ndarray:
    """Round to multiples of 2^-24, so dot products of unit vectors are exact regardless of summation order."""
    return np.rint(values.astype(np.float64) * 2.0**24) / 2.0**24


def _build_term_matrix(texts: pa.Array) -> np.ndarray:
    """Return a matrix of sqrt(term count / word count), with one row per text and one column per slot."""
    words = split_words(texts)
    shapes = words.distinct
    for pattern, symbol in _SHAPES.items():
        shapes = pc.replace_substring_regex(shapes, pattern, symbol)
    word_hashes = words.hashes()
    row_offsets = offsets_to_row_indices(words.bounds) * _SLOTS
    slots = (
        word_hashes % _WORD_SLOTS,
        (_WORD_SLOTS + hash_strings(shapes) % _SHAPE_SLOTS)[words.codes],
    )
    repeat_indices = (
        row_offsets[1:][(np.diff(words.codes) == 0) & (np.diff(row_offsets) == 0)]
        + _SLOTS
        - 2
    )
    flat_indices = np.concatenate(
        [repeat_indices, *(row_offsets + slot.astype(np.int64) for slot in slots)]
    )
    counts = np.bincount(flat_indices, minlength=len(texts) * _SLOTS).reshape(
        -1, _SLOTS
    )

    n_words = np.diff(words.bounds)
    _, phrase_offsets = distinct_shingles(word_hashes, words.bounds, _PHRASE_WORDS)
    counts[:, -1] = np.maximum(
        n_words - (_PHRASE_WORDS - 1) - np.diff(phrase_offsets), 0
    )
    return np.sqrt(counts / np.maximum(n_words, 1)[:, None]).astype(np.float16)


def _split_blocks(rows: np.ndarray) -> list[np.ndarray]:
    return np.split(rows, range(_BLOCK_ROWS, len(rows), _BLOCK_ROWS))


def _project_to_latent(terms: np.ndarray, basis: np.ndarray) -> np.ndarray:
    vectors = _quantize(terms) @ basis
    return _quantize(
        vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct term vectors and their mean labels for a deterministic sample of labelled documents."""

    @arrow_udf("binary")
    def encode_terms(texts: pa.Array) -> pa.Array:
        rows = (
            row
            for chunk in chunk_slices(texts)
            for row in _build_term_matrix(texts[chunk])
        )
        return pa.array(
            [zlib.compress(row.tobytes(), level=1) for row in rows], pa.binary()
        )

    valid_labels = labels.select(
        "doc_id", col("quality").cast("double").alias("label")
    ).filter("label BETWEEN 0 AND 1")
    mean_labels = valid_labels.groupBy("doc_id").agg(avg("label").alias("label"))
    matched_labels = mean_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = sample_by_hash(matched_labels, "doc_id", max_examples)
    texts = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    by_terms = (
        texts.select(encode_terms(sanitize_text()).alias("terms"), "label")
        .groupBy("terms")
        .agg(avg("label"))
    )
    sample = by_terms.orderBy(xxhash64("terms")).limit(max_examples).collect()

    terms = np.frombuffer(
        b"".join(zlib.decompress(terms) for terms, _ in sample), np.float16
    ).reshape(-1, _SLOTS)
    has_words = terms.any(axis=1)
    return terms[has_words], np.array([label for _, label in sample])[has_words]


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 8192, dimensions: int = 32
) -> QualityModel:
    """Train on the `text` of the `docs` whose `doc_id` has a `quality` between 0 and 1 in `labels`.

    At most `max_examples` documents are sampled by a hash of their id, which bounds the model size.
    Null ids, null labels and texts without words are excluded. Examples are deduplicated by id and by text,
    and their labels are averaged.
    """
    terms, targets = _sample_examples(docs, labels, max_examples)
    gram = sum(block.T @ block for block in map(_quantize, _split_blocks(terms)))
    _, eigenvectors = np.linalg.eigh(gram)
    basis = _quantize(eigenvectors[:, ::-1][:, : min(dimensions, len(terms))])
    return QualityModel(
        basis,
        np.vstack([_project_to_latent(block, basis) for block in _split_blocks(terms)]),
        targets,
    )


def _predict_knn(
    vectors: np.ndarray, model: QualityModel, neighbours: int, sharpness: float
) -> np.ndarray:
    cosines = vectors @ model.vectors.T
    kth = -min(neighbours, len(model.labels))
    rows, neighbour_indices = np.nonzero(
        cosines >= np.partition(cosines, kth, axis=1)[:, [kth]]
    )
    weights = np.exp(
        sharpness * (cosines[rows, neighbour_indices] - cosines.max(axis=1)[rows])
    )
    return np.bincount(rows, weights * model.labels[neighbour_indices]) / np.bincount(
        rows, weights
    )


def _score_texts(
    texts: pa.Array, model: QualityModel, neighbours: int, sharpness: float
) -> np.ndarray:
    terms = _build_term_matrix(texts)
    if not len(model.labels):
        return np.where(terms.any(axis=1), 0.5, 0.0)
    blocks = _split_blocks(_project_to_latent(terms, model.basis))
    scores = np.concatenate(
        [_predict_knn(block, model, neighbours, sharpness) for block in blocks]
    )
    return np.where(terms.any(axis=1), scores, 0.0)


def score_quality(
    docs: DataFrame, model: QualityModel, neighbours: int = 15, sharpness: float = 20.0
) -> DataFrame:
    """Add or replace `score` (0 to 1), the weighted mean label of the nearest neighbours of the full `text`.

    Each neighbour has weight `exp(sharpness * cosine)`, and all examples tied at rank `neighbours` are
    included. Identical texts get identical scores. Null, empty and whitespace-only texts score 0.
    A model with no examples scores all other texts 0.5. Empty input gives empty output.
    """
    if neighbours < 1:
        raise ValueError("At least one neighbour must vote")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @arrow_udf("double")
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = QualityModel(*broadcast_model.value)
        for texts in batches:
            for chunk in chunk_slices(texts):
                yield pa.array(
                    _score_texts(texts[chunk], local_model, neighbours, sharpness)
                )

    return docs.withColumn("score", score_batches(sanitize_text()))
