"""The pigeonhole filter for Jaccard similarity of Deng, Li, Wen and Feng (VLDB 2015).

Sets are grouped into bands by size, and each band hashes the universe of tokens into a number of segments.
Two similar sets differ in at most H tokens. Let one of them give each segment 0, 1 or 2 units, H + 1 in all:
then some segment differs in fewer tokens than it has units. So either it has a unit and is the same in both
sets, or it has two and becomes the same when one token is deleted. A set is indexed under its segments and
all their one-deletion subsets, and may spend its units wherever the index lists are shortest.

A pair is sought in the band of its smaller set, so a set near its band's lower end also probes the band below.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np

from pricelens.llm.arrays import concat_parts, offsets_to_row_indices, mix64

# The bits of an entry's tag: it lacks one token; it only probes, in the band below; its segment has
# several tokens, and so can take a second unit. The segment's number follows.
DELETION, BELOW, SEVERAL = 1, 2, 4
SEGMENT_SHIFT = 3

# Empty segments would match everywhere and take no units, so there are more segments than differences.
_SEGMENTS_PER_DIFFERENCE = 1.35
_MIN_SEGMENTS = 16


class SizeBands:
    """The size bands for a similarity threshold. Band `b` holds the sizes above `tops[b - 1]` up to `tops[b]`."""

    def __init__(self, threshold: float):
        if not 0.1 <= threshold <= 1:
            raise ValueError("The threshold must lie between 0.1 and 1")
        self.shared, self.total = (
            Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
        )
        tops = [0, 8]
        while tops[-1] < 1 << 31:
            tops.append(max(2 * tops[-1], tops[-1] * self.total // self.shared))
        self.tops = np.array(tops)
        wanted = _SEGMENTS_PER_DIFFERENCE * self.max_difference(
            self.tops, self.largest_partner(self.tops)
        )
        self.n_segments = np.maximum(wanted, _MIN_SEGMENTS).astype(np.uint64)

    def home(self, sizes: np.ndarray) -> np.ndarray:
        """The band in which sets of these sizes are indexed."""
        return np.searchsorted(self.tops, sizes)

    def largest_partner(self, sizes: np.ndarray) -> np.ndarray:
        """The size of the largest set that can be similar to one of these sizes."""
        return sizes * self.total // self.shared

    def reaches_below(self, sizes: np.ndarray) -> np.ndarray:
        """Whether a set of this size can be similar to one in the band below its own."""
        return sizes <= self.largest_partner(self.tops[self.home(sizes) - 1])

    def max_difference(self, sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
        """The most tokens that similar sets of these sizes can fail to share."""
        return (
            (self.total - self.shared)
            * (sizes + other_sizes)
            // (self.total + self.shared)
        )

    def are_similar(self, overlaps, sizes, other_sizes):
        """The exact test, in whole numbers, for arrays or columns."""
        return overlaps * self.total >= (sizes + other_sizes - overlaps) * self.shared


class SegmentedSets(NamedTuple):
    """The filled segments of several sets in one band each, one after another.

    `rows` says whose segment it is, and `bounds` where its tokens lie in `tokens`.
    """

    rows: np.ndarray
    signatures: np.ndarray
    tags: np.ndarray
    tokens: np.ndarray
    bounds: np.ndarray


def segment(
    tokens: np.ndarray, bounds: np.ndarray, bands: SizeBands, below: bool
) -> SegmentedSets:
    """Cut sorted sets into the segments of their own band, or of the one below if they reach it."""
    sizes = np.diff(bounds)
    rows = offsets_to_row_indices(bounds)
    band = bands.home(sizes) - below
    if below:
        taking_part = bands.reaches_below(sizes)[rows]
        tokens = tokens[taking_part]
        rows = rows[taking_part]
    # Segments are ranges of hash values, so a sorted set is already grouped by them.
    numbers = (
        (tokens >> np.uint64(36)) * bands.n_segments[band][rows] >> np.uint64(28)
    ).astype(np.int64)
    starts = np.flatnonzero(np.diff(numbers, prepend=-1) | np.diff(rows, prepend=-1))
    rows = rows[starts]
    numbers = numbers[starts]
    cuts = np.append(starts, len(tokens))
    # A signature is a sum, so that deleting a token is a subtraction.
    signatures = np.add.reduceat(tokens, starts) + mix64(numbers << 8 | band[rows])
    tags = numbers << SEGMENT_SHIFT | (np.diff(cuts) > 1) * SEVERAL | below * BELOW
    return SegmentedSets(rows, signatures, tags.astype(np.uint32), tokens, cuts)


def entries(
    parts: SegmentedSets, with_deletions: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The row, signature and tag of each segment and, if wanted, of each non-empty one-deletion subset."""
    whole = (parts.rows, parts.signatures, parts.tags)
    if not with_deletions:
        return whole
    owners = offsets_to_row_indices(parts.bounds)
    several = parts.tags[owners] & SEVERAL > 0
    owners = owners[several]
    deleted = (
        parts.rows[owners],
        parts.signatures[owners] - parts.tokens[several],
        parts.tags[owners] | DELETION,
    )
    return concat_parts([whole, deleted])


def matches_needed(
    parts: SegmentedSets, sizes: np.ndarray, bands: SizeBands, below: bool
) -> np.ndarray:
    """How many of a set's filled segments must be the same in any similar set, larger or smaller, of that band."""
    partners = (
        bands.tops[bands.home(sizes) - 1] if below else bands.largest_partner(sizes)
    )
    needed = np.bincount(parts.rows, minlength=len(sizes)) - bands.max_difference(
        sizes, partners
    )
    return np.where(bands.reaches_below(sizes), needed, 1) if below else needed


def spare_units(
    parts: SegmentedSets, sizes: np.ndarray, bands: SizeBands, below: bool
) -> np.ndarray:
    """How many units a set can do without and still find all similar sets of that band that are no larger."""
    partners = bands.tops[bands.home(sizes) - 1] if below else sizes
    units = np.bincount(
        parts.rows, np.minimum(np.diff(parts.bounds), 2), len(sizes)
    ).astype(np.int64)
    spare = units - bands.max_difference(sizes, partners) - 1
    return np.where(bands.reaches_below(sizes), spare, 0) if below else spare


def posting_list_key(
    signatures: np.ndarray, of_deletions: np.ndarray | bool
) -> np.ndarray:
    """A signature has two index lists: of the sets that hold it as a segment, and as a one-deletion subset."""
    return signatures * 2 + of_deletions


def select_cheapest_probes(
    signatures: np.ndarray,
    tags: np.ndarray,
    n_whole: np.ndarray,
    n_deleted: np.ndarray,
    spare: int,
) -> np.ndarray:
    """Allocate a set's units in one band by giving up the `spare` dearest ones.

    The arguments describe the set's entries that have any match: how many other sets are indexed under each
    signature, whole and with a deletion. Returns the keys of the lists to probe.
    """
    _, segments = np.unique(tags >> SEGMENT_SHIFT, return_inverse=True)
    is_whole = tags & DELETION == 0
    several = tags & SEVERAL > 0
    first = np.bincount(segments, n_whole * is_whole)
    second = np.bincount(segments, np.where(is_whole, n_deleted, n_whole))
    has_second = np.bincount(segments, several) > 0

    # A second unit needs the first. If it is the cheaper one, both are priced at their mean and go together.
    mean = (first + second) / 2
    second_price = np.where(has_second, np.maximum(second, mean), -1)
    first_price = np.where(has_second, np.minimum(first, mean), first)
    prices = np.column_stack((second_price, first_price))
    kept = prices > 0
    kept.ravel()[np.argsort(-prices.ravel(), kind="stable")[:spare]] = False

    keeps_second, keeps_first = kept[segments].T
    whole_lists = np.where(is_whole, keeps_first, keeps_second) & (n_whole > 0)
    deletion_lists = is_whole & keeps_second & (n_deleted > 0)
    return np.concatenate(
        (
            posting_list_key(signatures[whole_lists], False),
            posting_list_key(signatures[deletion_lists], True),
        )
    )


def compute_fingerprints(
    tokens: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit sums that together identify each set."""
    running = (
        np.concatenate(([np.uint64(0)], np.cumsum(values)))
        for values in (tokens, mix64(tokens))
    )
    return tuple(np.diff(sums[bounds]).view(np.int64) for sums in running)
