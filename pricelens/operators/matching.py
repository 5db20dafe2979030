"""Entity resolution: match titles, catalog names and listings that refer to the same product."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    nullif,
    struct,
    when,
)

from pricelens.functions.text import token_set
from pricelens.operators.components import component_roots
from pricelens.operators.similarity import (
    sort_tokens_by_frequency,
    similarity_join,
    similarity_self_join,
)
from pricelens.partitioning import join_lookup, repartition_for_fanout
from pricelens.workspace import materialize

DEFAULT_THRESHOLD = 0.7


def tokenize_titles_and_catalog(
    titles: DataFrame, catalog: DataFrame, tokenize: Callable[[Column], Column]
) -> DataFrame:
    """Materialize the `tokens` of each `title` and each catalog name, the latter keyed by `sku`."""
    catalog_names = catalog.dropna(subset=["sku", "product_name"]).select(
        "sku", "product_name"
    )
    texts = repartition_for_fanout(
        titles.select("title").unionByName(catalog_names, allowMissingColumns=True)
    )
    return materialize(
        texts.select(
            "title", "sku", tokenize(coalesce("title", "product_name")).alias("tokens")
        )
    )


def deduplicate_token_sets(texts: DataFrame) -> DataFrame:
    """Deduplicate `tokenize_titles_and_catalog` rows by `tokens`.

    Keeps the smallest `sku` and adds the `in_titles` and `in_catalog` flags.
    """
    return (
        texts.groupBy("tokens")
        .agg(bool_or(col("sku").isNull()).alias("in_titles"), F.min("sku").alias("sku"))
        .withColumn("in_catalog", col("sku").isNotNull())
    )


def find_shared_tokens(token_sets: DataFrame) -> DataFrame:
    """Return the tokens found in both titles and the catalog, with their candidate pair count as `frequency`."""
    return (
        token_sets.select("*", explode("tokens").alias("token"))
        .groupBy("token")
        .agg(
            (count_if("in_titles").cast("double") * count_if("in_catalog")).alias(
                "frequency"
            )
        )
        .filter(col("frequency") > 0)
    )


def match_titles(
    titles: DataFrame, catalog: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return each distinct `title` with the `sku` and `score` of its best catalog match, or nulls if unmatched.

    The score is the Jaccard similarity of the token sets; ties go to the smallest SKU. To avoid
    comparing near-duplicates pairwise, identical sets are deduplicated, exact matches skip the
    similarity join, and sets that differ only in tokens absent from the other side are joined as one row.
    """
    texts = tokenize_titles_and_catalog(
        titles.select("title").distinct(), catalog, token_set
    )
    token_sets = deduplicate_token_sets(texts)
    sorted_sets = materialize(
        sort_tokens_by_frequency(token_sets, find_shared_tokens(token_sets))
    )

    exact_matches = sorted_sets.filter("in_titles AND in_catalog").select(
        "tokens", "sku", lit(1.0).alias("score")
    )
    title_sets = sorted_sets.filter("NOT in_catalog").select("tokens", "shared", "size")
    catalog_sets = (
        sorted_sets.filter("in_catalog")
        .groupBy("shared", "size")
        .agg(F.min("sku").alias("sku"))
    )
    best_matches = (
        similarity_join(title_sets.drop("tokens").distinct(), catalog_sets, threshold)
        .groupBy("left.shared", "left.size")
        .agg(
            F.min(struct(-col("score"), "right.sku")).sku.alias("sku"),
            F.max("score").alias("score"),
        )
    )
    fuzzy_matches = join_lookup(
        title_sets, best_matches, ["shared", "size"], "inner"
    ).select("tokens", "sku", "score")
    title_tokens = texts.filter(col("sku").isNull()).drop("sku")
    return join_lookup(
        title_tokens, exact_matches.unionByName(fuzzy_matches), "tokens"
    ).select("title", "sku", "score")


def find_similar_titles(
    titles: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return all pairs of distinct titles with token set similarity of at least `threshold`, and the exact `score`."""
    tokens = materialize(
        repartition_for_fanout(titles.select("title").distinct()).withColumn(
            "tokens", token_set(col("title"))
        )
    )
    shared_tokens = (
        tokens.select(explode("tokens").alias("token"))
        .groupBy("token")
        .agg(count("*").alias("frequency"))
        .filter(col("frequency") > 1)
    )
    sorted_sets = materialize(
        sort_tokens_by_frequency(tokens, shared_tokens).drop("tokens")
    )
    title_cols = ["left.title", "right.title"]
    pairs = similarity_self_join(sorted_sets, threshold)
    return pairs.select(
        least(*title_cols).alias("title_a"),
        greatest(*title_cols).alias("title_b"),
        "score",
    )


def audit_sku_matches(
    matches: DataFrame, skus: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Reconcile each title's search SKU with its `match_titles` SKU, the catalog and the other titles."""
    search_sku = col("search_sku")
    matched_sku = col("matched_sku")
    title_skus = materialize(
        matches.select("title", col("sku").alias("matched_sku")).join(
            skus.select("title", col("sku").alias("search_sku")), "title", "left"
        )
    )
    sku_stats = (
        title_skus.select("search_sku", lit(False).alias("in_catalog"))
        .unionByName(
            catalog.select(
                col("sku").alias("search_sku"), lit(True).alias("in_catalog")
            )
        )
        .groupBy("search_sku")
        .agg(
            bool_or("in_catalog").alias("in_catalog"),
            count_if(~col("in_catalog")).alias("n_titles"),
        )
    )
    verdict = (
        when(search_sku == matched_sku, "agree")
        .when(search_sku != matched_sku, "differ")
        .when(search_sku.isNotNull(), "search_only")
        .when(matched_sku.isNotNull(), "match_only")
        .otherwise("neither")
    )
    return (
        join_lookup(title_skus, sku_stats, "search_sku")
        .fillna({"in_catalog": False, "n_titles": 0})
        .select(
            "title",
            "search_sku",
            "matched_sku",
            verdict.alias("verdict"),
            "in_catalog",
            "n_titles",
        )
    )


def build_identity_groups(offers: DataFrame, skus: DataFrame) -> DataFrame:
    """Group distinct (title, URL) pairs into connected components by shared URL, non-empty title or SKU.

    Each URL is linked only to the smallest URL with the same SKU or title, so the edge count is
    linear rather than quadratic in the number of listings.
    """
    # Identical titles have the same SKU, so the title is only needed as a key when the SKU is null.
    link_key = coalesce(
        concat(lit("sku "), "sku"), concat(lit("title "), nullif("title", lit("")))
    )
    listings = offers.select("title", "url").distinct()
    keyed_listings = materialize(
        join_lookup(listings, skus, "title").select(
            "title", "url", link_key.alias("link")
        )
    )
    hubs = keyed_listings.groupBy("link").agg(F.min("url").alias("hub"))
    roots = component_roots(
        join_lookup(keyed_listings, hubs, "link", "inner").select("url", "hub")
    )
    grouped = join_lookup(
        keyed_listings, roots.withColumnRenamed("node", "url"), "url"
    ).select("title", "url", coalesce("root", "url").alias("group_url"))
    group_sizes = grouped.groupBy("group_url").agg(count("*").alias("n_listings"))
    return join_lookup(grouped, group_sizes, "group_url", "inner").select(
        "title", "url", "group_url", "n_listings"
    )
