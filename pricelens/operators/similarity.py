"""Exact Jaccard similarity join of token sets, using prefix filtering.

Tokens are sorted by ascending frequency, so the first few common tokens of two similar sets fall in a
short prefix of both (Bayardo, Ma and Srikant, WWW 2007; Wang, Li and Feng, SIGMOD 2012). Product titles
have a small vocabulary, so joining on single tokens would still pair each title with a constant fraction
of all others. The join key is therefore a signature of up to three tokens. There are no false negatives.

To limit the number of triples in a large set, tokens are hashed into `g` groups, where `g` grows with the
set size, and triples are formed only within a group. By the pigeonhole principle, three of the first
`2g + 1` common tokens must share a group.

Exploded token and signature rows carry only a digest of their set. Carrying the full set would take
space quadratic in the length of the text.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_position,
    bit_count,
    call_function,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    first,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    sequence,
    sha1,
    shiftright,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
)

from pricelens.partitioning import join_lookup, repartition_for_fanout

_MAX_SIGNATURE_WIDTH = 3

# Use at most one group per this many tokens of slack (set size minus required overlap).
_SLACK_PER_GROUP = 4


def _with_digest(sets: DataFrame, name: str) -> DataFrame:
    """Pack each row into the struct `name` and add its SHA-1 digest as the identifier `<name>_id`."""
    row = struct(*sets.columns)
    return sets.select(unhex(sha1(to_json(row))).alias(f"{name}_id"), row.alias(name))


def sort_tokens_by_frequency(sets: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Add `size` (token count) and `shared` (tokens by ascending `frequency`) to distinct rows with `tokens`.

    `frequencies` lists the tokens that a pair can have in common. Sets containing none of them are dropped.
    """
    tokens = (
        _with_digest(sets, "row")
        .select("*", posexplode("row.tokens").alias("index", "token"))
        .withColumn("row", when(col("index") == 0, col("row")))
    )
    ranked = sort_array(
        collect_list(when(col("frequency").isNotNull(), struct("frequency", "token")))
    )
    return (
        join_lookup(tokens, frequencies, "token")
        .groupBy("row_id")
        .agg(first("row", ignorenulls=True).alias("row"), ranked.token.alias("shared"))
        .filter(F.size("shared") > 0)
        .select("row.*", "shared", F.size("row.tokens").alias("size"))
    )


def _to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("The similarity threshold must lie above 0 and at most at 1")
    return Fraction(threshold).limit_denominator(10_000)


def _ceil_fraction_of(size: Column, fraction: Fraction) -> Column:
    return ceil(size.cast("bigint") * fraction.numerator / fraction.denominator).cast(
        "int"
    )


def _signature_scheme(larger_size: Column, threshold: Fraction) -> Column:
    """Return the signature `width` and number of `groups` for a pair, given the size of its larger set."""
    min_overlap = _ceil_fraction_of(larger_size, threshold)
    max_groups = least(
        (larger_size - min_overlap) / _SLACK_PER_GROUP,
        (min_overlap - 1) / (_MAX_SIGNATURE_WIDTH - 1),
    )
    # Round down to a power of two so that a few schemes cover all of a set's possible matches.
    n_groups = F.pow(2, floor(log2(greatest(max_groups, lit(1))))).cast("int")
    return struct(
        least(min_overlap, lit(_MAX_SIGNATURE_WIDTH)).alias("width"),
        n_groups.alias("groups"),
    )


def _parity_bits(tokens: Column) -> Column:
    """Return a 64-bit bitmap in which each token flips one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
    """

    def flip_bit(bits: Column, token: Column) -> Column:
        return bits.bitwiseXOR(
            call_function("shiftleft", lit(1).cast("bigint"), pmod(F.hash(token), 64))
        )

    return aggregate(tokens, lit(0).cast("bigint"), flip_bit)


def _generate_signatures(
    sets: DataFrame, threshold: Fraction, side: str, larger_sides: list[str]
) -> DataFrame:
    """Hash every combination of tokens that could be the first ones a set shares with a similar set.

    The smaller set of a pair must share a higher fraction of its tokens, so it needs fewer signatures. Signatures
    are generated separately for each of `larger_sides`, the join sides that may hold a pair's larger set.
    `reach` is an upper bound on the overlap, given the signature's position in the set.
    """
    size = col("size")
    width = col("width")
    index = col("at")
    shared = col("row.shared")
    is_larger = col("larger_side") == side
    larger_sizes = sequence(
        size, when(is_larger, size).otherwise(_ceil_fraction_of(size, 1 / threshold))
    )
    min_overlap = when(is_larger, _ceil_fraction_of(size, threshold)).otherwise(
        _ceil_fraction_of(size, 2 * threshold / (1 + threshold))
    )
    prefix_overlap = (width - 1) * col("groups") + 1
    # Positions that can hold one of the first `prefix_overlap` common tokens, sorted descending by group and position.
    prefix_expr = """sort_array(transform(sequence(1, front_size),
        place -> struct(pmod(hash(get(shared, place - 1)), groups) AS group, place AS place)), false)"""
    signatures = (
        _with_digest(repartition_for_fanout(sets), "row")
        .select(
            col("row_id").alias("id"),
            "row.size",
            shared,
            _parity_bits(shared).alias("bits"),
        )
        .withColumn("larger_side", explode(lit(larger_sides)))
        .select(
            "*",
            inline(
                array_distinct(
                    transform(larger_sizes, lambda m: _signature_scheme(m, threshold))
                )
            ),
        )
        .withColumn(
            "front_size",
            F.size("shared") - greatest(min_overlap, prefix_overlap) + prefix_overlap,
        )
        .filter(col("front_size") >= prefix_overlap)
        .withColumns(
            {
                "front": expr(prefix_expr),
                "signature": xxhash64("larger_side", width, "groups"),
            }
        )
        .withColumns({"places": col("front.place"), "group_of": col("front.group")})
        .select("*", posexplode("group_of").alias("at", "group"))
        .withColumn(
            "group_start", array_position("group_of", col("group")).cast("int") - 1
        )
    )
    extended_signature = xxhash64("signature", get("shared", get("places", index) - 1))
    signatures = signatures.withColumn("signature", extended_signature)
    for step in range(2, _MAX_SIGNATURE_WIDTH + 1):
        remaining_indices = when(
            index > col("group_start"), sequence("group_start", index - 1)
        )
        next_indices = when(width >= step, remaining_indices).otherwise(array(index))
        signatures = signatures.withColumn("at", explode(next_indices)).withColumn(
            "signature", extended_signature
        )
    max_overlap = prefix_overlap + F.size("shared") - get("places", index)
    bounds = [
        "size",
        F.size("shared").alias("n_shared"),
        "bits",
        max_overlap.alias("reach"),
    ]
    return signatures.select("signature", struct("id", *bounds).alias(side))


def _meets_threshold(overlap: Column, threshold: Fraction) -> Column:
    union_size = col("left.size").cast("bigint") + col("right.size") - overlap
    return (
        overlap.cast("bigint") * threshold.denominator
        >= union_size * threshold.numerator
    )


def _generate_candidate_pairs(
    left: DataFrame, right: DataFrame, threshold: Fraction, larger_sides: list[str]
) -> DataFrame:
    """Join on signature and prune the pairs using upper bounds on their overlap.

    The result includes every similar pair whose larger set is on one of `larger_sides`.
    """
    hamming_distance = bit_count(col("left.bits").bitwiseXOR(col("right.bits")))
    bitmap_bound = shiftright(
        col("left.n_shared") + col("right.n_shared") - hamming_distance, 1
    )
    # Force a sort-merge join: Spark underestimates the signatures' size from the input sets and might broadcast them.
    return (
        _generate_signatures(left, threshold, "left", larger_sides)
        .join(
            _generate_signatures(right, threshold, "right", larger_sides).hint("merge"),
            "signature",
        )
        .filter(
            _meets_threshold(
                least("left.reach", "right.reach", bitmap_bound), threshold
            )
        )
    )


def _verify_candidate_pairs(
    candidates: DataFrame, left: DataFrame, right: DataFrame, threshold: Fraction
) -> DataFrame:
    overlap = F.size(array_intersect("left.shared", "right.shared"))
    return (
        candidates.select(
            col("left.id").alias("left_id"), col("right.id").alias("right_id")
        )
        .distinct()
        .join(_with_digest(left, "left"), "left_id")
        .join(_with_digest(right, "right"), "right_id")
        .filter(_meets_threshold(overlap, threshold))
        .select(
            "left",
            "right",
            (overlap / (col("left.size") + col("right.size") - overlap)).alias("score"),
        )
    )


def similarity_join(left: DataFrame, right: DataFrame, threshold: float) -> DataFrame:
    """Return the distinct pairs with a Jaccard `score` of at least `threshold`, as structs `left` and `right`.

    Both inputs must come from `sort_tokens_by_frequency`.
    """
    min_score = _to_fraction(threshold)
    return _verify_candidate_pairs(
        _generate_candidate_pairs(left, right, min_score, ["left", "right"]),
        left,
        right,
        min_score,
    )


def similarity_self_join(sets: DataFrame, threshold: float) -> DataFrame:
    """Self-join `sets` as in `similarity_join`, returning each unordered pair once and excluding self-matches."""
    min_score = _to_fraction(threshold)
    is_ordered = struct("left.size", "left.id") > struct("right.size", "right.id")
    return _verify_candidate_pairs(
        _generate_candidate_pairs(sets, sets, min_score, ["left"]).filter(is_ordered),
        sets,
        sets,
        min_score,
    )
