"""Near-duplicate text detection using an exact Jaccard self-join on word shingles.

The join uses the pigeonhole filter in `segments` and does not cap the number of candidates:

1. Deduplicate texts with identical shingle sets.
2. Look up each set's segments. Most sets have enough unique segments to allocate all their probe units at
   zero cost, which proves that they have no match.
3. Index only the remaining sets, including their one-deletion subsets, and allocate probe units by cost.
4. Verify each set against its head, the set that comes first in most of its posting lists. Sets similar to
   the same head are connected through it and need no pairwise comparison, regardless of group size.
5. Verify the remaining candidates group against group, in tiles, without materializing candidate pairs.

Shingles are compared by 64-bit hash, so the collision probability for two texts of n words is n^2 / 2^64.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    desc,
    explode,
    flatten,
    inline,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from pricelens.llm import segments
from pricelens.llm.arrays import (
    lengths_to_offsets,
    pack_lists,
    slice_by_size,
    unpack_lists,
)
from pricelens.llm.overlaps import verify_candidates
from pricelens.llm.segments import BELOW, DELETION, SizeBands
from pricelens.llm.shingles import shingle_sets
from pricelens.llm.signature_exchange import Entries, find_matching_entries
from pricelens.llm.staging import Store, scratch_tables, stored
from pricelens.llm.words import chunk_slices, sanitize_text
from pricelens.operators.components import component_roots
from pricelens.partitioning import join_lookup

_FINGERPRINT = ["digest", "second_digest"]
_TOKENS_PER_CHUNK = 300_000
# Split long posting lists into buckets so that no single row or task holds an entire list.
_SETS_PER_BUCKET = 100_000
_BAND_BUCKETS = 100_000


def _shingle_batch(
    batch: pa.RecordBatch, width: int
) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
    """Yield the metadata columns, tokens and offsets of the shingle sets in each chunk of the batch."""
    for chunk in chunk_slices(batch["text"]):
        tokens, offsets = shingle_sets(batch["text"][chunk], width)
        fingerprint = dict(
            zip(_FINGERPRINT, segments.compute_fingerprints(tokens, offsets))
        )
        yield {
            "doc_id": batch["doc_id"][chunk],
            **fingerprint,
            "size": np.diff(offsets),
        }, tokens, offsets


def _summarize_sets(texts: DataFrame, bands: SizeBands, width: int) -> DataFrame:
    """Compute each row's fingerprint, set `size` and required match counts for its size band and the one below."""

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns, tokens, offsets in (
            chunk for batch in batches for chunk in _shingle_batch(batch, width)
        ):
            for name, below in (("needed", False), ("needed_below", True)):
                segmented = segments.segment(tokens, offsets, bands, below)
                columns[name] = segments.matches_needed(
                    segmented, columns["size"], bands, below
                )
            yield pa.record_batch(columns)

    schema = "doc_id long, digest long, second_digest long, size long, needed long, needed_below long"
    return texts.mapInArrow(summarize, schema)


def _find_candidate_docs(
    texts: DataFrame, sets: DataFrame, bands: SizeBands, width: int, n_tokens: int
) -> DataFrame:
    """Return the representative `doc_id` of each distinct set with enough shared segments to be a candidate."""

    def build_segment_entries(batch: pa.RecordBatch) -> Iterator[Entries]:
        for columns, tokens, offsets in _shingle_batch(batch, width):
            digests, first_indices = np.unique(columns["digest"], return_index=True)
            distinct = unpack_lists(pack_lists(tokens, offsets).take(first_indices))
            for below in (False, True):
                rows, signatures, tags = segments.entries(
                    segments.segment(*distinct, bands, below), False
                )
                yield digests[rows], signatures, tags & BELOW

    # Duplicates across tasks can overcount shared segments. This may add candidates but never drops any.
    matches = find_matching_entries(texts, build_segment_entries, n_tokens).groupBy(
        col("owner").alias("digest")
    )
    counts = matches.agg(
        count_if(col("tag") == 0).alias("n"),
        count_if(col("tag") == BELOW).alias("n_below"),
    )
    with_counts = sets.join(counts, "digest", "left").fillna(0, ["n", "n_below"])
    return with_counts.filter("n >= needed OR n_below >= needed_below").select("doc_id")


def _build_distinct_sets(texts: DataFrame, bands: SizeBands, width: int) -> DataFrame:
    """Return the distinct shingle sets, each with a `set` id, its `tokens` and its spare probe unit counts."""

    def build_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns, tokens, offsets in (
            chunk for batch in batches for chunk in _shingle_batch(batch, width)
        ):
            for name, below in (("spare", False), ("spare_below", True)):
                segmented = segments.segment(tokens, offsets, bands, below)
                columns[name] = segments.spare_units(
                    segmented, columns["size"], bands, below
                )
            yield pa.record_batch(
                {**columns, "tokens": pack_lists(tokens.view(np.int64), offsets)}
            )

    schema = "doc_id long, digest long, second_digest long, size long, spare long, spare_below long, tokens array<long>"
    distinct = (
        texts.mapInArrow(build_sets, schema)
        .filter("size > 0")
        .dropDuplicates(_FINGERPRINT)
    )
    return distinct.drop(*_FINGERPRINT).withColumn("set", monotonically_increasing_id())


def _compute_entry_costs(sets: DataFrame, bands: SizeBands, store: Store) -> DataFrame:
    """Return the matched `entries` for each `set`, with the lengths and smallest set id of their posting lists."""

    def build_entries(batch: pa.RecordBatch) -> Iterator[Entries]:
        for chunk in slice_by_size(np.asarray(batch["size"]), _TOKENS_PER_CHUNK):
            tokens, offsets = unpack_lists(batch["tokens"][chunk])
            for below in (False, True):
                segmented = segments.segment(
                    tokens.view(np.uint64), offsets, bands, below
                )
                rows, signatures, tags = segments.entries(segmented, True)
                yield np.asarray(batch["set"][chunk])[rows], signatures, tags

    matches = store(
        find_matching_entries(
            sets.select("set", "size", "tokens"), build_entries, 2 * _total_size(sets)
        )
    )
    is_deletion = col("tag").bitwiseAND(DELETION) > 0
    indexed = matches.filter(col("tag").bitwiseAND(BELOW) == 0)
    posting_stats = indexed.groupBy("signature").agg(
        count_if(~is_deletion).alias("n_whole"),
        count_if(is_deletion).alias("n_deleted"),
        F.min("owner").alias("head"),
    )
    entry = struct("signature", "tag", "n_whole", "n_deleted", "head")
    by_set = join_lookup(matches, posting_stats, "signature", "inner").groupBy(
        col("owner").alias("set")
    )
    return by_set.agg(collect_list(entry).alias("entries"))


def _plan_probes(
    set_row: dict, band: int, entries: list[np.ndarray]
) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """Return a set's head, the posting lists to probe, the lists containing it, and the latter's bucket counts.

    Posting list `-b` contains every set in band `b`.
    """
    signatures, tags, n_whole, n_deleted, heads = entries
    is_indexed = tags & BELOW == 0
    is_deletion = tags & DELETION > 0
    postings = np.append(
        segments.posting_list_key(signatures[is_indexed], is_deletion[is_indexed]),
        -band,
    )
    n_buckets = np.append(
        np.where(is_deletion, n_deleted, n_whole)[is_indexed] // _SETS_PER_BUCKET + 1,
        _BAND_BUCKETS,
    )
    head_ids, head_counts = np.unique(
        np.append(heads[~is_deletion], set_row["set"]), return_counts=True
    )

    n_whole = n_whole - (is_indexed & ~is_deletion)
    n_deleted = n_deleted - (is_indexed & is_deletion)
    probes = [signatures[:0]]
    for probed_band, mask, spare in (
        (band, is_indexed, set_row["spare"]),
        (band - 1, ~is_indexed, set_row["spare_below"]),
    ):
        if spare < 0:
            # Very rarely (one in many millions), a small set has too few segments for its units. Probe the whole band.
            probes.append([-probed_band])
        elif mask.any():
            probes.append(
                segments.select_cheapest_probes(
                    signatures[mask], tags[mask], n_whole[mask], n_deleted[mask], spare
                )
            )
    return head_ids[head_counts.argmax()], np.concatenate(probes), postings, n_buckets


def _allocate_probes(
    sets: DataFrame, entry_costs: DataFrame, bands: SizeBands
) -> DataFrame:
    """Add `probes` and `postings` to each set and verify it against its head.

    A set similar to its head gets the head's `doc_id` as `linked_id` and the head's set id as `group`. The
    remaining sets with that head form a separate group with a negative id.
    """
    base_columns = ["set", "doc_id", "size", "tokens"]

    def allocate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fields = [
                np.asarray(field) for field in batch["entries"].flatten().flatten()
            ]
            offsets = lengths_to_offsets(
                np.asarray(batch["entries"].value_lengths().fill_null(0))
            )
            banded_sets = zip(
                batch.select(["set", "spare", "spare_below"]).to_pylist(),
                bands.home(batch["size"]),
            )
            plans = (
                _plan_probes(set_row, band, [field[start:stop] for field in fields])
                for (set_row, band), start, stop in zip(
                    banded_sets, offsets, offsets[1:]
                )
            )
            columns = [*batch.select(base_columns).columns, *map(pa.array, zip(*plans))]
            yield pa.record_batch(
                columns, [*base_columns, "head", "probes", "postings", "lanes"]
            )

    array_fields = "probes array<long>, postings array<long>, lanes array<long>"
    schema = f"set long, doc_id long, size long, tokens array<long>, head long, {array_fields}"
    planned = sets.join(entry_costs, "set", "left").mapInArrow(allocate, schema)
    heads = sets.select(*base_columns).toDF(
        "head", "head_id", "head_size", "head_tokens"
    )
    with_overlap = planned.join(heads, "head").withColumn(
        "overlap", size(array_intersect("tokens", "head_tokens"))
    )
    is_similar = bands.are_similar(
        col("overlap").cast("long"), col("size"), col("head_size")
    )
    group = when(is_similar, col("head")).otherwise(-1 - col("head")).alias("group")
    linked_id = when(is_similar, col("head_id")).alias("linked_id")
    return with_overlap.select(
        *base_columns, "probes", "postings", "lanes", group, linked_id
    )


def _find_candidate_groups(sets: DataFrame) -> DataFrame:
    """Pair each `set` with every `group` containing a candidate not already connected to it through its head."""
    postings = sets.select(
        "group", inline(arrays_zip("postings", "lanes")).alias("list", "n_lanes")
    )
    index = postings.groupBy("list", pmod(xxhash64("group"), "n_lanes")).agg(
        collect_set("group").alias("groups")
    )
    probes = sets.select(
        "set", "size", col("group").alias("own_group"), explode("probes").alias("list")
    )
    matches = join_lookup(probes, index.select("list", "groups"), "list", "inner")
    by_set = matches.filter("own_group < 0 OR groups != array(own_group)").groupBy(
        "set", "size", "own_group"
    )
    candidates = by_set.agg(
        array_distinct(flatten(collect_set("groups"))).alias("groups")
    )
    candidates = candidates.withColumn("group", explode("groups"))
    return candidates.filter("group < 0 OR group != own_group").select(
        "set", "group", "size"
    )


def _total_size(sets: DataFrame) -> int:
    return sets.agg(F.sum("size")).first()[0] or 0


def near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    block_tokens: int = 1_000_000,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (the smallest id in its connected component).

    Two texts are linked if their sets of `width`-word shingles have a Jaccard similarity of at least `threshold`.
    Texts are split on ASCII whitespace, with A to Z lowercased, and are never truncated. A text with fewer than
    `width` words forms one shingle. Null texts and texts without words have no shingles and no links.

    Rows with the same id count as one document with the combined links of their texts. Rows with a null id have
    no links and no component. Empty input produces an empty result. `block_tokens` limits memory use per
    verification task and does not affect the result. `docs` is scanned three times, and again on task retries,
    so it must return the same rows in the same order on every scan, as a materialized table does.
    """
    if width < 1:
        raise ValueError("A shingle needs at least one word")
    bands = SizeBands(threshold)
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )
    with scratch_tables(docs.sparkSession) as store:
        summaries = store(_summarize_sets(texts, bands, width))
        valid_docs = summaries.filter("doc_id IS NOT NULL AND size > 0")
        by_set = valid_docs.groupBy(*_FINGERPRINT, "needed", "needed_below")
        distinct_sets = store(
            by_set.agg(
                F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last_id")
            )
        )
        duplicates = distinct_sets.filter("doc_id != last_id").select(
            *_FINGERPRINT, col("doc_id").alias("linked_id")
        )

        candidates = store(
            _find_candidate_docs(
                texts, distinct_sets, bands, width, _total_size(summaries)
            )
        )
        sets = store(
            _build_distinct_sets(
                texts.join(candidates, "doc_id", "left_semi"), bands, width
            )
        )
        sets = store(
            _allocate_probes(sets, _compute_entry_costs(sets, bands, store), bands)
        )
        edges = verify_candidates(
            sets, store(_find_candidate_groups(sets)), bands, block_tokens
        )
        for known_edges in (sets, valid_docs.join(duplicates, _FINGERPRINT)):
            edges = edges.union(known_edges.select("doc_id", "linked_id"))

        roots = component_roots(edges).withColumnRenamed("node", "doc_id")
        columns = (
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("root", "doc_id").alias("component_id"),
        )
        return stored(summaries.join(roots, "doc_id", "left").select(*columns))


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Keep the row with the smallest id in each group from `near_duplicate_groups`, preserving all columns.

    If several rows share that id, keep the one whose text sorts last. All rows with a null id are kept.
    """
    duplicate_ids = (
        near_duplicate_groups(docs, threshold, width)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    rows = docs.filter("doc_id IS NOT NULL").select("doc_id", struct("*").alias("row"))
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("row.text"))
    )
    deduplicated = (
        rows.withColumn("place", row_number)
        .filter("place = 1")
        .join(duplicate_ids, "doc_id", "left_anti")
    )
    return deduplicated.select("row.*").union(docs.filter("doc_id IS NULL"))
