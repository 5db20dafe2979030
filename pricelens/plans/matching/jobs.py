"""Jobs that match titles to the catalog and to each other."""

from pyspark.sql import DataFrame, SparkSession

from pricelens.models import title_matcher
from pricelens.models.logistic import LogisticModel
from pricelens.operators import matching
from pricelens.plans.run import RunContext
from pricelens.settings import DEFAULTS, Settings
from pricelens.workspace import materialize


def match_titles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find each logged title's most similar catalog product, without needing a search response.

    `score` is the token overlap between the title and the product name, ignoring case and order. If no name
    scores at least 0.7, both `sku` and `score` are null.
    """
    run = RunContext(spark, data_dir, settings)
    return matching.match_titles(run.offer_log, run.table("product_catalog"))


def sku_match_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Audit the SKUs from search results against the catalog and against title matching.

    A wrong SKU gives a product another product's revenue and own price. For each title, `verdict` shows
    whether the two methods agree, and `n_titles` counts the titles mapped to the same SKU.
    """
    run = RunContext(spark, data_dir, settings)
    catalog = run.table("product_catalog")
    return matching.audit_sku_matches(
        matching.match_titles(run.offer_log, catalog), run.skus(), catalog
    )


def approx_similar_titles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find pairs of near-duplicate titles, which split one product's offers across several report rows.

    Titles are near-duplicates if their token overlap is at least 0.7. Every such pair is returned, with its
    exact score.
    """
    return matching.find_similar_titles(RunContext(spark, data_dir, settings).offer_log)


def product_identity_groups(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group listings of the same product across title changes, URL changes and shared SKUs.

    One row per distinct title and URL. `group_url`, the minimum URL in the group, can serve as a product id
    that is stable across renames.
    """
    run = RunContext(spark, data_dir, settings)
    return matching.build_identity_groups(run.offer_log, run.skus())


def learned_title_matcher(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    model_path: str = "",
) -> DataFrame:
    """Train a title-to-SKU matcher on search hits, with a holdout set. Writes `title_matcher_model`.

    Unlike `match_titles`, it handles abbreviations and missing accents. Every title with a candidate gets a
    `predicted_sku` and `confidence`; the `test` split is for evaluation. If `model_path` is given, the saved
    model is loaded and training is skipped.
    """
    run = RunContext(spark, data_dir, settings)
    catalog = run.table("product_catalog")
    labels = materialize(title_matcher.label_titles(run.offer_log, run.skus(), catalog))
    candidates = materialize(title_matcher.generate_candidates(labels, catalog))
    if model_path:
        model = LogisticModel.from_table(spark.read.parquet(model_path))
    else:
        model = title_matcher.fit(candidates, labels)
        run.write("title_matcher_model", model.to_table(spark))
    return labels.join(title_matcher.predict(candidates, model), "title", "left")
