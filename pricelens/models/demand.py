"""Four-week demand forecasting with exponential smoothing, tuned by backtesting across all products."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    datediff,
    desc,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    map_from_entries,
    reverse,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)

from pricelens.functions.dates import day
from pricelens.functions.money import QUANTITY_TOTAL, total

PERIOD_DAYS = 28

_DECAYS = [0.0, 0.5, 0.7, 0.9, 1.0]
_SCALES = [0.8, 0.9, 1.0, 1.1, 1.2, 1.3]
_OFFSETS = [0.0, 0.5, 1.0, 2.0]
_BACKTEST_PERIODS = 4


@dataclass(frozen=True)
class Smoothing:
    """Exponential smoothing parameters. The forecast is the weighted mean times `scale`, minus `offset`.

    Each period has `decay` times the weight of the following one. `scale` captures a trend shared by all
    products. `offset` corrects for slow-moving products: absolute error is minimized at the median, which
    for them is well below the mean. The `peaks` highest periods are capped at the next highest value.
    """

    decay: float = 0.8
    scale: float = 1.0
    offset: float = 0.0
    peaks: int = 1


def demand_histories(sale_lines: DataFrame, cutoff: date) -> DataFrame:
    """Build the per-period demand `history`, newest first, for each product sold before `cutoff`.

    `baseline_qty` and `actual_qty` are the totals for the periods just before and starting at `cutoff`.
    """
    age = floor(
        (datediff(day(cutoff), col("op_date").cast("date")) - 1) / PERIOD_DAYS
    ).cast("int")
    quantity = col("quantity")
    is_past = col("age") >= 0
    history = transform(
        sequence(lit(0), "oldest"),
        lambda period: coalesce(try_element_at("sold", period), lit(0.0)),
    )
    return (
        sale_lines.filter((quantity > 0) & (age >= -1))
        .groupBy("product_id", age.alias("age"))
        .agg(F.sum(quantity).alias("quantity"))
        .groupBy("product_id")
        .agg(
            total(when(col("age") == -1, quantity), QUANTITY_TOTAL).alias("actual_qty"),
            total(when(col("age") == 0, quantity), QUANTITY_TOTAL).alias(
                "baseline_qty"
            ),
            map_from_entries(
                collect_list(when(is_past, struct("age", quantity.cast("double"))))
            ).alias("sold"),
            F.max("age").alias("oldest"),
        )
        .filter(col("oldest") >= 0)
        .select("product_id", "actual_qty", "baseline_qty", history.alias("history"))
    )


def _cap_peaks(history: Column, peaks: int) -> Column:
    """Cap the `peaks` highest periods at the next highest value so that bulk orders do not inflate the level."""

    def apply_cap(cap: Column) -> Column:
        return transform(history, lambda quantity: least(quantity, cap))

    cap = when(size(history) >= peaks + 2, get(sort_array(history, asc=False), peaks))
    # Wrap the cap in a single-element array so it is evaluated once rather than once per period.
    return transform(array(cap), apply_cap)[0]


def _smoothed_level(history: Column, decay: Column, peaks: int) -> Column:
    """Return the exponentially weighted mean of a non-empty history after capping its peaks."""
    weight_sum = coalesce(
        try_divide(1 - F.pow(decay, size(history)), 1 - decay), size(history)
    )
    oldest_first = reverse(_cap_peaks(history, peaks))
    return (
        aggregate(oldest_first, lit(0.0), lambda acc, quantity: acc * decay + quantity)
        / weight_sum
    )


def _adjust_level(
    level: Column, scale: Column | float, offset: Column | float
) -> Column:
    return greatest(level * scale - offset, lit(0.0))


def fit(histories: DataFrame, peaks: int = 1) -> Smoothing:
    """Grid-search the smoothing parameters that minimize absolute backtest error over the most recent periods."""
    target = col("target")
    training_history = F.slice("history", target + 2, size("history"))
    level = _smoothed_level(training_history, col("decay"), peaks)
    error = _adjust_level(col("level"), col("scale"), col("offset")) - col("sold")
    best = (
        histories.withColumn("target", explode(lit(list(range(_BACKTEST_PERIODS)))))
        .filter(target + 1 < size("history"))
        .withColumn("decay", explode(lit(_DECAYS)))
        .select("decay", get("history", target).alias("sold"), level.alias("level"))
        .withColumn("scale", explode(lit(_SCALES)))
        .withColumn("offset", explode(lit(_OFFSETS)))
        .groupBy("decay", "scale", "offset")
        # Sum integer thousandths for a deterministic total; floating-point sums depend on row order.
        .agg(F.sum((F.abs(error) * 1000).cast("bigint")).alias("error"))
        .orderBy("error", desc("decay"), "offset", "scale")
        .first()
    )
    return (
        Smoothing(best.decay, best.scale, best.offset, peaks)
        if best
        else Smoothing(peaks=peaks)
    )


def forecast(histories: DataFrame, smoothing: Smoothing) -> DataFrame:
    """Replace each `history` with its `forecast_qty` for the next period."""
    level = _smoothed_level(col("history"), lit(smoothing.decay), smoothing.peaks)
    return histories.withColumn(
        "forecast_qty", _adjust_level(level, smoothing.scale, smoothing.offset)
    ).drop("history")
