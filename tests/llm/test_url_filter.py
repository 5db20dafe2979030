import math
import random

import pytest

from pricelens.llm import url_filter
from pricelens.llm.boosting import fit_boosted_trees
from pricelens.llm.url_filter import Rule, judge_urls, train_url_model
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    documents,
    get_physical_plan,
    with_clashing_columns,
)

LABELLED_SCHEMA = "url string, blocked boolean"
RULES = [
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("allow", "a.example.org", "/e"),
    Rule("allow", "example.com", "/x"),
    Rule("block", "example.com", "/x"),
]


def generate_labelled_url(rng):
    """Return a synthetic (url, blocked) pair; blocked URLs have a random host, a bad suffix or many parameters."""
    host = rng.choice(["news", "library", "blog"])
    suffix = rng.choice(["example", "test"])
    query = ""
    kind = rng.randrange(6)
    if kind == 0:
        host = "".join(rng.choices("abcdef0123456789", k=14))
    elif kind == 1:
        suffix = "invalid"
    elif kind == 2:
        query = "?" + "&".join(f"p{n}={n}" for n in range(rng.randint(4, 8)))
    return (
        f"https://{host}.{suffix}/{'story/' * rng.randint(0, 3)}{rng.randrange(10**4)}{query}",
        kind < 3,
    )


@pytest.fixture(scope="module")
def urls():
    rng = random.Random(5)
    return [generate_labelled_url(rng) for _ in range(900)]


@pytest.fixture(scope="module")
def model(spark, urls):
    rows = urls[:600] + urls[:50] + [(None, True), ("https://blog.test/", None)]
    return train_url_model(
        with_clashing_columns(documents(spark, rows, LABELLED_SCHEMA)),
        max_examples=500,
        n_trees=4,
    )


def test_classifies_unseen_urls_by_lexical_features_without_udfs_or_shuffle(
    spark, urls, model
):
    classified_df = judge_urls(documents(spark, urls[600:], LABELLED_SCHEMA), [], model)
    assert (
        sum((row.verdict == "block") == row.blocked for row in classified_df.collect())
        >= 297
    )
    assert not any(
        node in get_physical_plan(classified_df)
        for node in ("Python", "Arrow", "Exchange")
    )
    assert (
        sum(
            stats["count"]
            for suffix, stats in model.suffixes.items()
            if suffix.startswith("host")
        )
        == 500
    )


def test_html_column_is_pruned_from_scan(spark, model, tmp_path):
    documents(
        spark, [("http://a.test/", "<p>")], "url string, html string"
    ).write.parquet(f"{tmp_path}/pages")
    verdicts_df = judge_urls(
        spark.read.parquet(f"{tmp_path}/pages"), RULES, model
    ).select("url", "verdict")
    assert "ReadSchema: struct<url:string>" in get_physical_plan(verdicts_df)


def test_applies_rules_to_edge_case_urls(spark, model):
    long_path = "/es/" + "é/" * 100_000
    expected = {
        "http://Example.ORG/es/1?x#y": (
            "example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://www.example.org/ES/": ("www.example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://a.example.org/es/": (
            "a.example.org",
            "/es/",
            "a.example.org/e",
            "allow",
        ),
        "x://example.com/xy\nz://b": (
            "example.com",
            "/xy\nz://b",
            "example.com/x",
            "block",
        ),
        f"://example.org{long_path}": (
            "example.org",
            long_path,
            "example.org/es/",
            "block",
        ),
        "http://example.org": ("example.org", "", None),
        "http://example.org?/es/": ("example.org", "", None),
        "http://example.org:80/es/": ("example.org:80", "/es/", None),
        "http://É.Borg/": ("É.borg", "/", None),
        "example.org/es/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    pages_df = with_clashing_columns(
        documents(
            spark, [(None, url) for url in expected] * 2, "page_id long, url string"
        )
    )
    results = judge_urls(pages_df, RULES, model).collect()
    assert len(results) == 2 * len(expected)
    for row in results:
        model_verdict = "block" if row.block_score > 0.5 else "allow"
        assert (row.host, row.path, row.rule, row.verdict) == (
            *expected[row.url],
            model_verdict,
        )[:4]
    assert_clashing_columns_preserved(results, "host", "path", "rule", "verdict")


def test_extracts_url_features(spark):
    features = url_filter._build_features(
        {"path:.html": {"blocked_share": 0.25, "count": 12}}, 0.5
    )
    parsed_df = url_filter._parse_urls(
        documents(spark, [("h://a-1.bb.c/x/y.HTML?k=1&m#n&o",)], "url string")
    )
    row = parsed_df.withColumns(features).first()
    assert (
        row.url_length,
        row.host_depth,
        row.path_depth,
        row.host_hyphens,
        row.n_parameters,
    ) == (31, 3, 2, 1, 2)
    assert (row.digit_ratio, row.host_entropy) == pytest.approx((2 / 31, 2.5))
    assert (
        row.path_suffix_blocked,
        row.path_suffix_count,
        row.host_suffix_blocked,
    ) == (0.25, 12, 0.5)


def test_decision_stump_leaf_values_match_newton_step(spark):
    training_df = spark.range(8).selectExpr("double(id) AS x", "int(id > 3) AS label")
    (tree,) = fit_boosted_trees(
        training_df, ["x"], n_trees=1, depth=1, learning_rate=1.0
    ).trees
    assert 3 <= tree.splits[1][1] < 4 and (tree.values[2], tree.values[3]) == (
        -1.0,
        1.0,
    )


def test_handles_empty_tables_and_single_class(spark):
    untrained_model = train_url_model(documents(spark, [], LABELLED_SCHEMA))
    pages_df = documents(spark, [("http://a.test/", True)], LABELLED_SCHEMA)
    assert (
        judge_urls(
            documents(spark, [], LABELLED_SCHEMA), RULES, untrained_model
        ).collect()
        == []
    )
    assert judge_urls(pages_df, RULES, untrained_model).first().verdict == "allow"
    assert train_url_model(pages_df).trees == (math.log(3), [])


def test_rejects_malformed_rule(spark, model):
    with pytest.raises(ValueError, match="lower case"):
        judge_urls(
            documents(spark, [], LABELLED_SCHEMA),
            [Rule("block", "Example.org", "/")],
            model,
        )
