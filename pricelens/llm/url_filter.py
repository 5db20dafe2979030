"""Filter URLs with allow/block rules, falling back to boosted trees on lexical features when no rule matches.

Classification uses only built-in Spark expressions and needs no shuffle, so it is unaffected by host skew.
"""

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get,
    greatest,
    length,
    lit,
    log2,
    lower,
    regexp_count,
    regexp_extract,
    replace,
    split,
    substring_index,
    translate,
    try_element_at,
    when,
)

from pricelens.llm.boosting import BoostedTrees, fit_boosted_trees
from pricelens.llm.sampling import uniform_hash, presample_by_hash
from pricelens.llm.staging import scratch_tables

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SUFFIXES = ("host_suffix", "path_suffix")
# Pseudo-count used to smooth each suffix's block rate toward the overall rate.
_SMOOTHING = 20


class Rule(NamedTuple):
    """A rule that applies `verdict` to a host and all its subdomains, for paths starting with `path`."""

    verdict: str
    host: str
    path: str


class UrlModel(NamedTuple):
    """Boosted trees with per-suffix `blocked_share` and `count` statistics from the training data."""

    trees: BoostedTrees
    suffixes: dict[str, dict[str, float]]
    blocked_share: float


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host from the first `://` up to `/`, `?`, `#` or the end; empty if absent."""
    return translate(
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 1),
        _LETTERS,
        _LETTERS.lower(),
    )


def url_path(url: Column) -> Column:
    """Extract the path after the host up to `?`, `#` or the end; empty if there is no `://`."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 2)


def _entropy(text: Column) -> Column:
    """Compute the character-level Shannon entropy of `text`, in bits."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - length(replace(text, character)) / length(text)
        return acc - coalesce(probability * log2(probability), lit(0.0))

    return when(text == "", 0.0).otherwise(
        aggregate(array_distinct(split(text, "")), lit(0.0), add_entropy_term)
    )


def _parse_urls(urls: DataFrame, *passthrough_cols: str) -> DataFrame:
    url = coalesce(col("url").cast("string"), lit(""))
    parsed = urls.select(
        *passthrough_cols,
        url.alias("url"),
        url_host(url).alias("host"),
        url_path(url).alias("path"),
    )
    return parsed.withColumns(
        {
            "host_suffix": concat(lit("host:"), substring_index("host", ".", -1)),
            "path_suffix": concat(
                lit("path:"), lower(regexp_extract("path", r"(\.\w{1,8}|/)\z", 1))
            ),
        }
    )


def _build_features(
    suffix_stats: dict[str, dict[str, float]], blocked_share: float
) -> dict[str, Column]:
    url, host, path = map(col, ("url", "host", "path"))

    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    features = {
        "url_length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "host_depth": count_matches(host, "[^.]+"),
        "path_depth": count_matches(path, "[^/]+"),
        "host_hyphens": count_matches(host, "-"),
        "unusual_characters": count_matches(url, r"[^\w./:?=&#-]"),
        "digit_ratio": count_matches(url, "[0-9]") / greatest(length(url), lit(1)),
        "host_digit_ratio": count_matches(host, "[0-9]")
        / greatest(length(host), lit(1)),
        "url_entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "n_parameters": count_matches(
            regexp_extract(url, r"^[^?#]*\?([^#]*)", 1), "[^&]+"
        ),
    }
    lookup = from_json(
        lit(json.dumps(suffix_stats)),
        "map<string, struct<blocked_share: double, count: double>>",
    )
    for suffix in _SUFFIXES:
        stats = try_element_at(lookup, col(suffix))
        features[f"{suffix}_blocked"] = coalesce(
            stats["blocked_share"], lit(blocked_share)
        )
        features[f"{suffix}_count"] = coalesce(stats["count"], lit(0))
    return {name: value.cast("double") for name, value in features.items()}


def _compute_suffix_stats(
    examples: DataFrame, blocked_share: float, min_count: int
) -> dict[str, dict[str, float]]:
    by_suffix = examples.select(
        explode(array(*_SUFFIXES)).alias("suffix"), "label"
    ).groupBy("suffix")
    frequent_suffixes = by_suffix.agg(
        F.sum("label"), F.count("*").alias("count")
    ).filter(col("count") >= min_count)
    return {
        suffix: {
            "blocked_share": (n_blocked + _SMOOTHING * blocked_share)
            / (count + _SMOOTHING),
            "count": count,
        }
        for suffix, n_blocked, count in sorted(
            frequent_suffixes.collect(), key=lambda row: (-row["count"], row.suffix)
        )
    }


def train_url_model(
    labeled_urls: DataFrame,
    max_examples: int = 100_000,
    n_trees: int = 10,
    depth: int = 3,
    learning_rate: float = 0.5,
    min_suffix_count: int = 10,
) -> UrlModel:
    """Train a URL classifier on a DataFrame with `url` and a boolean `blocked` label.

    Samples at most `max_examples` distinct URLs by hash. Rows with a null URL or label are dropped, and URLs
    are deduplicated by averaging their labels. Suffixes with fewer than `min_suffix_count` examples are
    treated as unknown, since their statistics would leak the labels.
    """
    labels = labeled_urls.select(
        "url", col("blocked").cast("double").alias("label")
    ).dropna()
    deduplicated = (
        presample_by_hash(labels, "url", max_examples)
        .groupBy("url")
        .agg(avg("label").alias("label"))
    )
    with scratch_tables(labeled_urls.sparkSession) as store:
        sample = store(
            _parse_urls(
                deduplicated.orderBy(uniform_hash("url"), "url").limit(max_examples),
                "label",
            )
        )
        blocked_share = sample.agg(avg("label")).first()[0] or 0.0
        suffix_stats = _compute_suffix_stats(sample, blocked_share, min_suffix_count)
        features = _build_features(suffix_stats, blocked_share)
        examples = store(sample.withColumns(features).select("label", *features))
        trees = fit_boosted_trees(
            examples, list(features), n_trees, depth, learning_rate
        )
    return UrlModel(trees, suffix_stats, blocked_share)


def _find_matching_rule(rules: Sequence[Rule]) -> Column:
    if any(
        rule.verdict not in (ALLOW, BLOCK)
        or not rule.host
        or rule.host != rule.host.lower()
        for rule in rules
    ):
        raise ValueError(
            f"A rule needs a host in lower case and the verdict {ALLOW!r} or {BLOCK!r}"
        )
    ranked = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        reverse=True,
    )
    rules_json = json.dumps([rule._asdict() for rule in ranked])
    dotted_host = concat(lit("."), "host")

    def matches_url(rule: Column) -> Column:
        return dotted_host.endswith(concat(lit("."), rule["host"])) & col(
            "path"
        ).startswith(rule["path"])

    schema = "array<struct<verdict: string, host: string, path: string>>"
    return get(F.filter(from_json(lit(rules_json), schema), matches_url), 0)


def judge_urls(
    pages: DataFrame, rules: Sequence[Rule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Classify each `url`, adding or replacing `host`, `path`, the matching `rule`, `verdict` and `block_score`.

    The longest matching rule takes precedence; ties go to the longer host, then to the blocking rule. If no
    rule matches, a URL is blocked when the model's `block_score` exceeds `threshold`. A null URL is treated as
    empty, and a URL without `://` has an empty host and path, which match no rule. Each row is classified
    independently and in full, so duplicates are preserved and empty input produces empty output.
    """
    features = _build_features(model.suffixes, model.blocked_share)
    # Alias input columns by position to avoid name collisions with features while preserving column pruning.
    aliases = {f"own{index}": name for index, name in enumerate(pages.columns)}
    parsed = _parse_urls(pages.select("*", "url").toDF(*aliases, "url"), *aliases)
    featurized = parsed.withColumns({**features, "fit": _find_matching_rule(rules)})
    scored = featurized.withColumn(
        "block_score", model.trees.probability(list(features))
    )
    result_cols = {
        "host": col("host"),
        "path": col("path"),
        "rule": concat("fit.host", "fit.path"),
        "verdict": coalesce(
            "fit.verdict", when(col("block_score") > threshold, BLOCK).otherwise(ALLOW)
        ),
        "block_score": col("block_score"),
    }
    passthrough_cols = (
        col(alias).alias(name)
        for alias, name in aliases.items()
        if name.lower() not in result_cols
    )
    return scored.select(
        *passthrough_cols, *(value.alias(name) for name, value in result_cols.items())
    )
