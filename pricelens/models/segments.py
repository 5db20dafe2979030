"""Cluster products by their historical price position relative to competitors."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, get, least, lit

from pricelens.operators.prices import PRODUCT_KEY
from pricelens.session import run_concurrently
from pricelens.workspace import materialize

FEATURES = ("undercut_share", "lead_share", "mean_distance")


def price_positions(prices: DataFrame, min_runs: int = 3) -> DataFrame:
    """Compute `FEATURES` for products with both an own and a competitor price in at least `min_runs` runs."""
    own_price = col("own_price")
    competitor_price = col("rival_price")
    relative_gap = least(
        F.abs(competitor_price - own_price).cast("double") / own_price.cast("double"),
        lit(1.0),
    )
    return (
        prices.dropna(subset=["own_price", "rival_price"])
        .groupBy(*PRODUCT_KEY)
        .agg(
            count("*").alias("n_runs"),
            avg((competitor_price < own_price).cast("double")).alias("undercut_share"),
            avg((competitor_price > own_price).cast("double")).alias("lead_share"),
            avg(relative_gap).alias("mean_distance"),
        )
        .filter(col("n_runs") >= min_runs)
        .drop("n_runs")
    )


def assign_segments(
    positions: DataFrame, n_segments: int = 4, n_init: int = 3
) -> DataFrame:
    """Add a `segment` column from the best of `n_init` k-means fits. Segment 0 is undercut least often."""
    features_df = materialize(
        positions.withColumn("features", array_to_vector(array(*FEATURES)))
    )
    if features_df.isEmpty():
        return positions.withColumn("segment", lit(0))
    estimators = (
        KMeans(k=n_segments, seed=seed, initSteps=n_segments, maxIter=100)
        for seed in range(n_init)
    )
    models = run_concurrently(
        features_df.sparkSession,
        *(partial(kmeans.fit, features_df) for kmeans in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    return best_model.transform(features_df).select(
        *positions.columns, get(segment_ids, "prediction").alias("segment")
    )
