"""Logistic regression over named feature columns, fitted with Spark ML and scored as a column expression."""

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    exp,
    explode,
    lit,
    map_from_arrays,
)

from pricelens.workspace import materialize

_INTERCEPT = "(intercept)"

# Task completion order affects the last digits of the coefficients, so round them for reproducibility.
_DIGITS = 4


@dataclass(frozen=True)
class LogisticModel:
    """One weight per feature column and an intercept. `trained` is false if they were set manually."""

    weights: dict[str, float]
    intercept: float
    trained: bool = False

    def probability(self) -> Column:
        """Return the predicted probability as an expression over the feature columns."""
        logit = sum(
            (
                col(name).cast("double") * weight
                for name, weight in self.weights.items()
            ),
            self.intercept,
        )
        return 1 / (1 + exp(-logit))

    def refit(
        self, examples: DataFrame, label: Column, reg_param: float = 1e-4
    ) -> "LogisticModel":
        """Fit a new model with the same features on `examples`, or return this one if either class is missing."""
        features = array_to_vector(
            array(*(col(name).cast("double") for name in self.weights))
        )
        training = materialize(
            examples.select(
                features.alias("features"), label.cast("double").alias("label")
            )
        )
        class_counts = training.agg(
            count_if(col("label") == 0), count_if(col("label") == 1)
        ).first()
        if not min(class_counts):
            return self
        model = GeneralizedLinearRegression(
            family="binomial", regParam=reg_param, tol=1e-4
        ).fit(training)
        weights = {
            name: round(float(weight), _DIGITS)
            for name, weight in zip(self.weights, model.coefficients)
        }
        return LogisticModel(weights, round(model.intercept, _DIGITS), trained=True)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a DataFrame with `feature`, `weight` and `trained` columns."""
        entries = {**self.weights, _INTERCEPT: self.intercept}
        weight_map = map_from_arrays(
            lit(list(entries)), lit([float(weight) for weight in entries.values()])
        )
        df = spark.range(0, 1, 1, 1).select(
            explode(weight_map).alias("feature", "weight")
        )
        return df.withColumn("trained", lit(self.trained))

    @classmethod
    def from_table(cls, df: DataFrame) -> "LogisticModel":
        """Load a model serialized by `to_table`."""
        rows = df.select("feature", "weight", "trained").collect()
        weights = {row.feature: row.weight for row in rows}
        if len(weights) < len(rows):
            raise ValueError(
                "The table holds several models; name the folder of one run date"
            )
        intercept = weights.pop(_INTERCEPT)
        return cls(weights, intercept, rows[0].trained)
