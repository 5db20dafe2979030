"""Prepare and validate embedding DataFrames for the vector operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, forall, lit


def as_vectors(embeddings: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select `vec_id` as `id` and `embedding` as a `vector` of doubles, plus any `extra_cols`."""
    vector = col("embedding").cast("array<double>")
    return embeddings.select(
        col("vec_id").cast("long").alias("id"), vector.alias("vector"), *extra_cols
    )


def is_finite(vector: Column) -> Column:
    """Return whether the vector is non-null and all its components are finite numbers."""
    # Spark orders NaN above infinity, so this comparison also rejects NaN.
    return coalesce(
        forall(vector, lambda component: F.abs(component) < float("inf")), lit(False)
    )
