"""Estimate the price elasticity of weekly demand."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    log,
    regr_intercept,
    regr_slope,
    trunc,
    when,
)

MIN_WEEKS = 8
MIN_PRICE_SPREAD = 1.05


def weekly_demand(sale_lines: DataFrame) -> DataFrame:
    """Aggregate `demand` and the quantity-weighted mean `price` by product and week (starting Monday)."""
    sale_date = col("op_date").cast("date")
    demand = F.sum("quantity").cast("double")
    return (
        sale_lines.filter(
            col("op_date").isNotNull() & (col("quantity") > 0) & (col("unit_price") > 0)
        )
        .groupBy("product_id", trunc(sale_date, "week").alias("week"))
        .agg(
            demand.alias("demand"),
            (F.sum("amount").cast("double") / demand).alias("price"),
        )
    )


def has_evidence() -> Column:
    """Return an aggregate expression that checks `weekly_demand` for enough weeks and price variation."""
    # Round so that floating-point error cannot push a spread of exactly 5% over the threshold.
    return (count("*") >= MIN_WEEKS) & (
        F.round(F.max("price") / F.min("price"), 12) > MIN_PRICE_SPREAD
    )


def _snap_to_zero(value: Column) -> Column:
    return when(F.abs(value) <= 1e-9, 0.0).otherwise(value)


def fit_elasticities(weekly_sales: DataFrame) -> DataFrame:
    """Fit a least-squares regression of log demand on log price for each product that passes `has_evidence`."""
    log_demand = log("demand")
    log_price = log("price")
    return (
        weekly_sales.groupBy("product_id")
        .agg(
            count("*").cast("int").alias("n_weeks"),
            _snap_to_zero(regr_slope(log_demand, log_price)).alias("elasticity"),
            _snap_to_zero(regr_intercept(log_demand, log_price)).alias("intercept"),
            has_evidence().alias("has_evidence"),
        )
        .filter("has_evidence")
        .drop("has_evidence")
    )
