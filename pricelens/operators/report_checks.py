"""Data quality checks that detect missing pages or misparsed prices by comparing a run with the previous one.

An item is a title and raw shop id (including our own shop) at its lowest positive price. Items without
a positive price are excluded, and duplicate offers count once.
"""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from pricelens.functions.dates import day
from pricelens.operators.prices import PRODUCT_KEY
from pricelens.partitioning import broadcast_if_small

PASSED = "passed"

_COUNT_COLUMNS = ["n_before", "n_now", "n_compared", "n_jumped"]


@dataclass(frozen=True)
class ValidationThresholds:
    """Allowed deviation from a manufacturer's previous run. Values exactly at a threshold pass.

    A report needs at least `min_item_share` of its previous item count. A price jump is an increase or decrease
    by more than a factor of `max_price_ratio`. At most `max_jumped_share` of the compared items may have one.
    """

    min_item_share: Decimal = Decimal("0.5")
    max_price_ratio: Decimal = Decimal(3)
    max_jumped_share: Decimal = Decimal("0.1")

    def __post_init__(self):
        if (
            self.min_item_share < 0
            or self.max_jumped_share < 0
            or self.max_price_ratio < 1
        ):
            raise ValueError(
                "The shares cannot be negative, nor the price ratio below 1"
            )


def get_previous_runs(offer_log: DataFrame, run_date: date) -> DataFrame:
    """Return each logged manufacturer's latest run before `run_date`, even if that run found no prices."""
    earlier_offers = offer_log.filter(col("run_date") < day(run_date))
    return earlier_offers.groupBy("manufacturer").agg(
        F.max("run_date").alias("run_date")
    )


def compare_item_counts(
    previous_offers: DataFrame, current_offers: DataFrame, max_price_ratio: Decimal
) -> DataFrame:
    """Count previous items, current items, items in both inputs and price jumps per manufacturer.

    The inputs are unioned rather than joined, so matching items takes one shuffle with partial aggregation.
    """

    def select_positive_prices(offers: DataFrame, alias: str) -> DataFrame:
        return offers.filter(col("price") > 0).select(
            *PRODUCT_KEY, "shop", col("price").alias(alias)
        )

    old_price, new_price = col("old"), col("new")
    return (
        select_positive_prices(previous_offers, "old")
        .unionByName(
            select_positive_prices(current_offers, "new"), allowMissingColumns=True
        )
        .groupBy(*PRODUCT_KEY, "shop")
        .agg(F.min(old_price).alias("old"), F.min(new_price).alias("new"))
        .groupBy("manufacturer")
        .agg(
            count(old_price).alias("n_before"),
            count(new_price).alias("n_now"),
            count_if(old_price.isNotNull() & new_price.isNotNull()).alias("n_compared"),
            count_if(
                (new_price > old_price * max_price_ratio)
                | (old_price > new_price * max_price_ratio)
            ).alias("n_jumped"),
        )
    )


def _validation_status(thresholds: ValidationThresholds) -> Column:
    return (
        when(col("n_now") == 0, "empty")
        .when(col("n_now") < col("n_before") * thresholds.min_item_share, "shrunk")
        .when(
            col("n_jumped") > col("n_compared") * thresholds.max_jumped_share, "jumped"
        )
        .otherwise(PASSED)
    )


def validate_offers(
    manufacturers: DataFrame,
    offers: DataFrame,
    offer_log: DataFrame,
    run_date: date,
    thresholds: ValidationThresholds = ValidationThresholds(),
) -> DataFrame:
    """Validate `offers`, returning each manufacturer's `previous_date`, `compare_item_counts` metrics and `verdict`.

    The verdict is the first matching status of `empty`, `shrunk`, `jumped` and `passed`. A manufacturer with no
    previous run passes if it has at least one item.
    """
    previous_runs = broadcast_if_small(get_previous_runs(offer_log, run_date))
    # Collect the few distinct dates so the scan can use them as literals to prune all other runs in the log.
    previous_dates = [
        row.run_date for row in previous_runs.select("run_date").distinct().collect()
    ]
    previous_offers = offer_log.filter(col("run_date").isin(previous_dates)).join(
        previous_runs, ["manufacturer", "run_date"], "left_semi"
    )
    return (
        manufacturers.select("manufacturer")
        .distinct()
        .join(
            previous_runs.withColumnRenamed("run_date", "previous_date"),
            "manufacturer",
            "left",
        )
        .join(
            compare_item_counts(previous_offers, offers, thresholds.max_price_ratio),
            "manufacturer",
            "left",
        )
        .fillna(0, _COUNT_COLUMNS)
        .withColumn("verdict", _validation_status(thresholds))
    )
