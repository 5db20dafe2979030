"""A title-to-SKU matcher trained on the results of earlier searches.

Catalog names may contain abbreviations, missing accents and extra words. Abbreviations are first expanded
using the title vocabulary. An exact similarity join on whole words then generates candidates, and a logistic
model ranks them by how well the original, unexpanded words match.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_union,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    exists,
    explode,
    expr,
    least,
    left,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from pricelens.functions.text import fold_accents, words
from pricelens.models.logistic import LogisticModel
from pricelens.operators.matching import (
    deduplicate_token_sets,
    tokenize_titles_and_catalog,
    find_shared_tokens,
)
from pricelens.operators.similarity import sort_tokens_by_frequency, similarity_join
from pricelens.partitioning import join_lookup, repartition_for_fanout
from pricelens.workspace import materialize

MIN_SIMILARITY = 0.5

# Abbreviations are assumed to be at most this many characters long.
_LONGEST_ABBREVIATION = 64

# Used until labels are available: expanded words dominate the score and the original words break ties.
DEFAULT_MODEL = LogisticModel(
    {
        "spelled_score": 10.0,
        "word_score": 2.0,
        "title_words_left": 0.0,
        "name_words_left": 0.0,
        "title_letters_left": 0.0,
        "name_letters_left": 0.0,
        "title_sizes_left": -2.0,
        "name_sizes_left": 0.0,
    },
    intercept=-8.0,
)


def label_titles(
    titles: DataFrame, skus: DataFrame, catalog: DataFrame, test_modulus: int = 5
) -> DataFrame:
    """Return each distinct title with a `data_split` and its searched SKU, if in the catalog, as `label_sku`.

    Labelled titles whose length is a multiple of `test_modulus` are held out for evaluation.
    """
    labels = join_lookup(skus, catalog.select("sku").distinct(), "sku", "inner")
    data_split = (
        when(col("label_sku").isNull(), "unlabelled")
        .when(F.length("title") % test_modulus == 0, "test")
        .otherwise("train")
    )
    return (
        titles.select("title")
        .distinct()
        .join(labels.select("title", col("sku").alias("label_sku")), "title", "left")
        .withColumn("data_split", data_split)
    )


def _normalize_words(text: Column) -> Column:
    """Tokenize text into sorted, distinct words without accents, keeping sizes such as `7,5 ml` as one token."""
    cleaned = regexp_replace(fold_accents(text), r"(?<=[0-9])[.,](?=[0-9])", "p")
    return sort_array(
        array_distinct(
            words(regexp_replace(cleaned, r"(?iU)(?<=[0-9])\s+(?=(ml|mg|g)\b)", ""))
        )
    )


def _is_size(word: Column) -> Column:
    return word.rlike("[0-9]")


def _expand_abbreviations(token_sets: DataFrame) -> DataFrame:
    """Expand abbreviations in the `tokens` from `deduplicate_token_sets`, keeping the originals as `words`.

    A word that appears in no title is replaced by the most frequent title word with that prefix, if any.
    """
    word_rows = token_sets.select(
        xxhash64("tokens").alias("digest"), "in_titles", explode("tokens").alias("word")
    )
    word_counts = (
        word_rows.filter(~_is_size(col("word")))
        .groupBy("word")
        .agg(count_if("in_titles").alias("n_titles"))
    )
    prefix_lengths = sequence(
        lit(1), least(F.length("word"), lit(_LONGEST_ABBREVIATION))
    )
    prefixes = explode(transform(prefix_lengths, lambda length: left("word", length)))
    expansions = (
        word_counts.select(
            col("word").alias("whole"), "n_titles", prefixes.alias("word")
        )
        .groupBy("word")
        .agg(
            F.max(when(col("n_titles") > 0, struct("n_titles", "whole"))).whole.alias(
                "whole"
            ),
            bool_or(expr("word = whole AND n_titles = 0")).alias("is_abbreviation"),
        )
        .filter("is_abbreviation AND whole IS NOT NULL")
    )
    by_token_set = join_lookup(word_rows, expansions, "word", "inner").groupBy("digest")
    replacements = by_token_set.agg(
        collect_list("word").alias("short"), collect_list("whole").alias("long")
    )
    expanded_tokens = coalesce(
        sort_array(array_union(array_except("tokens", "short"), "long")), "tokens"
    )
    joined = token_sets.join(replacements, xxhash64("tokens") == col("digest"), "left")
    return joined.withColumns({"words": col("tokens"), "tokens": expanded_tokens}).drop(
        *replacements.columns
    )


def _unmatched_word_features(
    side: str, side_words: Column, other_words: Column
) -> dict[str, Column]:
    """Build features from the `side_words` with no match in `other_words`.

    Words match if either is a prefix of the other. Sizes must match exactly.
    """
    diff = array_except(side_words, other_words)
    unmatched = F.filter(
        diff,
        lambda a: ~_is_size(a)
        & ~exists(other_words, lambda b: a.startswith(b) | b.startswith(a)),
    )
    return {
        f"{side}_words_left": size(unmatched),
        f"{side}_letters_left": F.length(array_join(unmatched, "")),
        f"{side}_sizes_left": size(F.filter(diff, _is_size)),
    }


def _find_closest_pairs(token_sets: DataFrame) -> DataFrame:
    """Pair titles with catalog names on identical shared tokens, falling back to a similarity join.

    Tokens that occur only in titles or only in the catalog are excluded from the join key, as they can never match.
    Large groups of near-duplicates therefore pair one to one, despite abbreviations or extra words. Names that
    differ only in such tokens, with the same token count and length, are deduplicated to the smallest SKU.
    """
    dedup_keys = [
        "shared",
        "size",
        array_intersect("words", "shared"),
        F.length(array_join("words", " ")),
    ]
    names = (
        token_sets.filter("in_catalog")
        .groupBy(*dedup_keys)
        .agg(F.min(struct("sku", "words")).alias("first"))
    )
    titles = token_sets.filter("in_titles").select(
        "shared", struct("words", "shared", "size").alias("left")
    )
    catalog = names.select(
        "shared", struct("first.words", "first.sku", "shared", "size").alias("right")
    )
    jaccard = size("shared") / (col("left.size") + col("right.size") - size("shared"))
    matched = titles.join(catalog, "shared").select(
        "left", "right", jaccard.alias("score")
    )
    unmatched = titles.join(catalog, "shared", "left_anti").select("left.*")
    return repartition_for_fanout(
        matched.unionByName(
            similarity_join(unmatched, catalog.select("right.*"), MIN_SIMILARITY)
        )
    )


def generate_candidates(titles: DataFrame, catalog: DataFrame) -> DataFrame:
    """Pair each distinct `title` with the `sku` of its closest catalog names and compute the model features."""
    tokenized = tokenize_titles_and_catalog(titles, catalog, _normalize_words)
    token_sets = materialize(_expand_abbreviations(deduplicate_token_sets(tokenized)))
    pairs = _find_closest_pairs(
        materialize(
            sort_tokens_by_frequency(token_sets, find_shared_tokens(token_sets))
        )
    )
    title_words = col("left.words")
    name_words = col("right.words")
    features = {
        "spelled_score": col("score"),
        "word_score": size(array_intersect(title_words, name_words))
        / size(array_union(title_words, name_words)),
        **_unmatched_word_features("title", title_words, name_words),
        **_unmatched_word_features("name", name_words, title_words),
    }
    pair_features = pairs.withColumns(features).select(
        title_words.alias("tokens"), "right.sku", *features
    )
    return (
        tokenized.filter(col("sku").isNull())
        .drop("sku")
        .join(pair_features, "tokens")
        .drop("tokens")
    )


def fit(title_candidates: DataFrame, labels: DataFrame) -> LogisticModel:
    """Train the model to identify each title's correct candidate, using the `train` split from `label_titles`."""
    train_labels = labels.filter(col("data_split") == "train")
    return DEFAULT_MODEL.refit(
        title_candidates.join(train_labels, "title"), col("sku") == col("label_sku")
    )


def predict(title_candidates: DataFrame, model: LogisticModel) -> DataFrame:
    """Return each title's top candidate as `predicted_sku` with its `confidence`, breaking ties by smallest SKU."""
    return (
        title_candidates.withColumn("confidence", model.probability())
        .groupBy("title")
        .agg(
            F.min(struct(-col("confidence"), "sku")).sku.alias("predicted_sku"),
            F.max("confidence").alias("confidence"),
        )
    )
