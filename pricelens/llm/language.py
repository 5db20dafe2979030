"""Language identification using kernel ridge regression with a string kernel.

The blended-spectrum presence kernel counts the distinct byte n-grams, up to a maximum length, that two texts
share, regardless of frequency (Ionescu, Popescu and Cahill, EMNLP 2014). N-grams are hashed into a fixed
number of slots, and the kernel is normalized to 1 for identical texts. Long texts would saturate the slots,
so they are split into passages whose kernel values are averaged.

The Nyström method restricts the solution to a few landmark passages. Training therefore aggregates small
normal equations on the executors, and scoring takes two matrix products per batch with no shuffle.
"""

import itertools
import json
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, from_json, lit, try_element_at

from pricelens.llm.sampling import uniform_hash, oversample_fraction
from pricelens.llm.staging import Store, scratch_tables
from pricelens.llm.words import chunk_slices, sanitize_text

UNDETERMINED = "und"

_SLOT_BITS = 14
# 2^32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Map non-letter ASCII bytes to spaces, since they carry little information about the language.
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
_PASSAGE_BYTES = 4096
_PASSAGES_PER_MATMUL = 256
_TRAINING_TASKS = 16


class Landmarks(NamedTuple):
    """Presence matrix of the landmark passages' hashed n-grams of 1 to `longest_gram` bytes."""

    presence: np.ndarray
    longest_gram: int

    def kernel(self, texts: pa.Array) -> np.ndarray:
        """Compute the kernel matrix between the texts and the landmarks."""
        by_text = _split_passages(texts)
        rows = np.repeat(
            np.arange(len(texts)), counts := np.fromiter(map(len, by_text), np.int64)
        )
        passages = list(itertools.chain(*by_text))
        sizes = self.presence.sum(axis=1).astype(np.float64)
        total = np.zeros((len(texts), len(sizes)))
        for start in range(0, len(passages), _PASSAGES_PER_MATMUL):
            block = slice(start, start + _PASSAGES_PER_MATMUL)
            presence = _build_ngram_matrix(passages[block], self.longest_gram)
            np.add.at(
                total,
                rows[block],
                presence
                @ self.presence.T
                / np.sqrt(np.outer(presence.sum(axis=1), sizes)),
            )
        return total / counts[:, None]


class LanguageModel(NamedTuple):
    """One-vs-rest language classifier. `weights` has one row per landmark and one column per language."""

    languages: list[str]
    weights: np.ndarray
    landmarks: Landmarks


def _split_passages(texts: pa.Array) -> list[list[np.ndarray]]:
    """Lowercase and space-pad each text, then split its bytes into passages of roughly equal length."""
    lowercased = pc.utf8_lower(texts).cast(pa.binary()).to_pylist()
    normalized = (
        np.frombuffer(b" " + text.translate(_LETTERS_ONLY) + b" ", np.uint8)
        for text in lowercased
    )
    return [
        np.array_split(text, math.ceil(len(text) / _PASSAGE_BYTES))
        for text in normalized
    ]


def _build_ngram_matrix(passages: list[np.ndarray], longest_gram: int) -> np.ndarray:
    presence = np.zeros((len(passages), 1 << _SLOT_BITS), np.float32)
    for slots, passage in zip(presence, passages):
        hashes = np.zeros(len(passage) + 1, np.uint32)
        for offset in range(longest_gram):
            hashes = (hashes[:-1] + passage[offset:]) * _HASH_MULTIPLIER
            slots[hashes >> (32 - _SLOT_BITS)] = 1
    return presence


def _has_letter(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, r"\pL")


def _within_sample_bound(bounds: dict[str, float]) -> Column:
    """Check whether a row's sampling hash (`draw`) is at or below the bound for its `lang`."""
    return col("draw") <= try_element_at(
        from_json(lit(json.dumps(bounds)), "map<string, double>"), "lang"
    )


def _sample_examples(
    labelled: DataFrame, max_examples: int, store: Store
) -> tuple[DataFrame, dict[str, list[float]]]:
    """Return a deterministic sample of distinct labelled texts with `draw`, and the sorted draws per language."""
    counts = (
        labelled.groupBy("lang")
        .count()
        .filter("lang IS NOT NULL")
        .limit(max_examples + 1)
        .collect()
    )
    if len(counts) > max_examples:
        raise ValueError(
            f"There are more languages than the {max_examples} examples allowed"
        )
    quota = max_examples // max(len(counts), 1)
    fractions = {lang: oversample_fraction(quota, count) for lang, count in counts}
    sampled = labelled.withColumn("draw", uniform_hash("text")).filter(
        _within_sample_bound(fractions)
    )
    texts = store(
        sampled.withColumn("text", sanitize_text())
        .filter(col("text").rlike(r"\p{L}"))
        .distinct()
    )

    by_language = itertools.groupby(
        sorted(texts.select("lang", "draw").collect()), lambda row: row.lang
    )
    draws = {lang: [row.draw for row in rows][:quota] for lang, rows in by_language}
    return (
        texts.filter(
            _within_sample_bound(
                {lang: lang_draws[-1] for lang, lang_draws in draws.items()}
            )
        ),
        draws,
    )


def _select_landmarks(
    examples: DataFrame, draws: dict[str, list[float]], count: int, longest_gram: int
) -> Landmarks:
    """Build landmarks from the middle passages of `count` examples, selected round-robin across languages."""

    @arrow_udf("binary")
    def pack_presence_bits(texts: pa.Array) -> pa.Array:
        presence = _build_ngram_matrix(
            [passages[len(passages) // 2] for passages in _split_passages(texts)],
            longest_gram,
        )
        return pa.array(
            [np.packbits(row > 0).tobytes() for row in presence], pa.binary()
        )

    interleaved = [
        draw
        for group in itertools.zip_longest(*draws.values())
        for draw in group
        if draw is not None
    ]
    selected = examples.filter(col("draw").isin(interleaved[:count])).select(
        pack_presence_bits("text")
    )
    bits = np.frombuffer(
        b"".join(sorted(row[0] for row in selected.collect())), np.uint8
    )
    return Landmarks(
        np.unpackbits(bits).reshape(-1, 1 << _SLOT_BITS).astype(np.float32),
        longest_gram,
    )


def _build_normal_equations(
    examples: DataFrame, landmarks: Landmarks, languages: list[str]
) -> np.ndarray:
    """Compute [K^T K | K^T Y], where K is the example-landmark kernel matrix and Y holds one-hot language labels."""
    shape = (len(landmarks.presence), len(landmarks.presence) + len(languages))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            targets = np.eye(len(languages))[
                np.asarray(pc.index_in(batch["lang"], pa.array(languages)))
            ]
            for chunk in chunk_slices(batch["text"]):
                # Quantize to multiples of 2^-18 so the sums are exact and the model is independent of partitioning.
                kernel = (
                    np.rint(landmarks.kernel(batch["text"][chunk]) * 2.0**18) / 2.0**18
                )
                total += kernel.T @ np.hstack((kernel, targets[chunk]))
        yield pa.record_batch({"total": [total.tobytes()]})

    partial_sums = (
        examples.repartition(_TRAINING_TASKS)
        .mapInArrow(sum_partition, "total binary")
        .collect()
    )
    return sum(
        (np.frombuffer(row.total).reshape(shape) for row in partial_sums),
        np.zeros(shape),
    )


def train_language_model(
    docs: DataFrame,
    max_examples: int = 16_000,
    n_landmarks: int = 256,
    longest_gram: int = 4,
    ridge: float = 0.01,
) -> LanguageModel:
    """Train a language classifier on the `text` of rows with a non-null `lang`.

    At most `max_examples` distinct texts are sampled by hash, with an equal quota per language. Texts without
    letters are excluded. If no examples remain, the returned model has no languages.
    """
    with scratch_tables(docs.sparkSession) as store:
        examples, draws = _sample_examples(
            docs.select(col("lang").cast("string"), "text"), max_examples, store
        )
        languages = list(draws)
        landmarks = _select_landmarks(examples, draws, n_landmarks, longest_gram)
        if not languages:
            return LanguageModel([], np.zeros((0, 0)), landmarks)
        gram, moments = np.hsplit(
            _build_normal_equations(examples, landmarks, languages),
            [len(landmarks.presence)],
        )

    overlaps = (landmarks.presence @ landmarks.presence.T).astype(np.float64)
    landmark_kernel = overlaps / np.sqrt(
        np.outer(overlaps.diagonal(), overlaps.diagonal())
    )
    weights, *_ = np.linalg.lstsq(gram + ridge * landmark_kernel, moments, rcond=1e-12)
    return LanguageModel(languages, weights, landmarks)


def _predict_languages(texts: pa.Array, model: LanguageModel) -> pa.StructArray:
    labels = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    if model.languages:
        has_letter = np.asarray(_has_letter(texts))
        # Round off floating-point noise that depends on a text's position in the batch.
        class_scores = (
            model.landmarks.kernel(texts.filter(has_letter)) @ model.weights
        ).round(8)
        labels[has_letter] = np.array(model.languages, object)[
            class_scores.argmax(axis=1)
        ]
        scores[has_letter] = class_scores.max(axis=1).clip(0, 1)
    return pa.StructArray.from_arrays(
        [pa.array(labels, pa.string()), pa.array(scores)], ["lang_pred", "score"]
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace `lang_pred`, the top-scoring language for the full `text`, and its `score` in [0, 1].

    Ties go to the language that sorts first, and identical texts get identical results. The result is `und` with
    score 0 if the text is null or has no letters, or if the model has no languages. Empty input produces no rows.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        (model.languages, model.weights, tuple(model.landmarks))
    )

    @arrow_udf("lang_pred string, score double")
    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        languages, weights, landmarks = model_broadcast.value
        local_model = LanguageModel(languages, weights, Landmarks(*landmarks))
        for texts in batches:
            for chunk in chunk_slices(texts):
                yield _predict_languages(texts[chunk], local_model)

    prediction = predict_language(sanitize_text())
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )
