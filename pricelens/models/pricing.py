"""Recommend the price that maximizes each SKU's expected revenue.

The model estimates each SKU's own-price elasticity, the cross-price elasticity with respect to the
cheapest competitor, and the follow share (the fraction of our price change that competitors match).
At `m` times the current price, demand is assumed to scale by `exp(slope * (m - 1))`, where `slope` is
the own-price elasticity plus the follow share times the cross-price elasticity. Revenue then peaks at
`m = -1 / slope`. Price changes are capped because extrapolating far from the current price is unreliable.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    exp,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    log,
    next_day,
    regr_sxx,
    regr_sxy,
    regr_syy,
    struct,
    trunc,
    try_divide,
    when,
)

from pricelens.functions.dates import day
from pricelens.functions.money import PRICE
from pricelens.partitioning import join_lookup
from pricelens.workspace import materialize

RECENT_WEEKS = 13

# Prior standard deviation of true SKU elasticities around the pooled elasticity.
_ELASTICITY_SPREAD = 0.75

# A price change of more than this factor between runs is treated as a data error.
MAX_PLAUSIBLE_RATIO = 2.0


def sku_standings(prices: DataFrame, skus: DataFrame) -> DataFrame:
    """Aggregate the output of `get_own_and_competitor_prices` to the lowest prices per SKU and run."""
    return (
        join_lookup(prices, skus.dropna(subset="sku"), "title", "inner")
        .groupBy("sku", "run_date")
        .agg(
            F.min("own_price").alias("own_price"),
            F.min("rival_price").alias("rival_price"),
        )
    )


def estimate_follow_shares(
    sku_prices: DataFrame, max_ratio: float = MAX_PLAUSIBLE_RATIO
) -> tuple[float, float]:
    """Estimate the fractions of our price cut and increase that the cheapest competitor matches by the next run."""
    sku_window = Window.partitionBy("sku").orderBy("run_date")
    change, response = col("move"), col("answer")
    changes = sku_prices.select(
        log(col("own_price") / lag("own_price").over(sku_window)).alias("move"),
        log(lead("rival_price").over(sku_window) / col("rival_price")).alias("answer"),
    ).dropna()

    def fit_share(condition: Column) -> Column:
        return try_divide(
            F.sum(when(condition, change * response)),
            F.sum(when(condition, change * change)),
        )

    valid_changes = changes.filter(
        exp(greatest(F.abs(change), F.abs(response))) <= max_ratio
    )
    cut_share, increase_share = (
        min(max(value or 0.0, 0.0), 1.0)
        for value in valid_changes.agg(
            fit_share(change < 0), fit_share(change > 0)
        ).first()
    )
    return round(cut_share, 4), round(increase_share, 4)


def sku_demand(weekly_sales: DataFrame, as_of: date | None) -> DataFrame:
    """Estimate the recent `weekly_revenue` and the `elasticity` of each SKU.

    Elasticities of SKUs with little price variation are unreliable, so they shrink toward the pooled slope.
    """
    y, x = log("demand"), log("price")
    is_recent = datediff(trunc(day(as_of), "week"), "week").between(1, 7 * RECENT_WEEKS)
    sku_stats = materialize(
        weekly_sales.groupBy("sku", "product_id")
        .agg(
            regr_sxx(y, x).alias("xx"),
            regr_sxy(y, x).alias("xy"),
            regr_syy(y, x).alias("yy"),
            (count("*") - 1).alias("freedom"),
            F.sum(when(is_recent, col("demand") * col("price") / RECENT_WEEKS)).alias(
                "weekly_revenue"
            ),
        )
        .groupBy("sku")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("xx", "xy", "yy", "freedom", "weekly_revenue")
            )
        )
    )
    sxx, sxy, syy, dof = sku_stats.agg(
        *(F.sum(name) for name in ("xx", "xy", "yy", "freedom"))
    ).first()
    # With no price variation, fall back to unit elasticity, which leaves prices unchanged.
    pooled_slope = sxy / sxx if sxx and sxx > 1e-9 else -1.0
    residual_variance = max((syy - pooled_slope * sxy) / dof, 1e-6) if dof else 1.0
    prior_weight = residual_variance / _ELASTICITY_SPREAD**2
    elasticity = F.round(
        (col("xy") + prior_weight * pooled_slope) / (col("xx") + prior_weight), 4
    )
    return sku_stats.select("sku", elasticity.alias("elasticity"), "weekly_revenue")


def cross_elasticity(
    weekly_sales: DataFrame,
    elasticities: DataFrame,
    sku_prices: DataFrame,
    max_ratio: float = MAX_PLAUSIBLE_RATIO,
) -> float:
    """Estimate cross-price elasticity by regressing own-price demand residuals on log competitor price."""
    residual = log("demand") - col("elasticity") * log("price")
    competitor_prices = sku_prices.groupBy(
        "sku", next_day("run_date", "Mon").alias("week")
    ).agg(avg(log("rival_price")).alias("rival"))
    (slope,) = (
        join_lookup(weekly_sales, competitor_prices, ["sku", "week"], "inner")
        .filter(exp(F.abs(col("rival") - log("price"))) <= max_ratio)
        .join(elasticities, "sku")
        .groupBy("product_id")
        .agg(
            regr_sxy(residual, "rival").alias("xy"),
            regr_sxx(residual, "rival").alias("xx"),
        )
        .agg(try_divide(F.sum("xy"), F.sum("xx")))
        .first()
    )
    return round(max(slope or 0.0, 0.0), 4)


def optimize_prices(
    current_prices: DataFrame,
    cross_slope: float,
    cut_share: float,
    increase_share: float,
    max_change: Decimal = Decimal("0.10"),
) -> DataFrame:
    """Choose the revenue-maximizing price (hold, cut or raise) per row of `sku_standings` joined to `sku_demand`."""
    own_price = col("own_price")
    max_delta = floor(own_price * max_change, lit(2))

    def optimize_in_range(
        follow_share: float, min_price: Column, max_price: Column
    ) -> Column:
        effective_share = when(col("rival_price").isNotNull(), follow_share).otherwise(
            0.0
        )
        slope = col("elasticity") + cross_slope * effective_share
        optimal_price = when(slope < 0, -own_price / slope).otherwise(max_price)
        price = least(greatest(optimal_price, min_price), max_price).cast(PRICE)
        change = price.cast("double") / own_price.cast("double") - 1
        return struct(
            (col("weekly_revenue") * (1 + change) * exp(slope * change)).alias(
                "expected_weekly_revenue"
            ),
            price.alias("recommended_price"),
            (col("rival_price") * (1 + effective_share * change))
            .try_cast(PRICE)
            .alias("expected_rival_price"),
        )

    best = greatest(
        optimize_in_range(cut_share, own_price - max_delta, own_price),
        optimize_in_range(increase_share, own_price, own_price + max_delta),
    )
    return (
        current_prices.filter(own_price.isNotNull() & (col("weekly_revenue") > 0))
        .withColumn("best", best)
        .select(
            "sku", "own_price", "rival_price", "elasticity", "weekly_revenue", "best.*"
        )
    )
