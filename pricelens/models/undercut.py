"""Predict the probability that a product will be undercut in the next run."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, desc, lead, log, tanh, when

from pricelens.functions.dates import day
from pricelens.models.logistic import LogisticModel
from pricelens.operators.prices import PRODUCT_KEY, get_own_and_competitor_prices
from pricelens.operators.ranking import with_position
from pricelens.operators.trends import with_adjacent_runs
from pricelens.partitioning import join_lookup
from pricelens.settings import Shops

# Used until training history is available: a product keeps its current state with about 80% probability.
DEFAULT_MODEL = LogisticModel(
    {
        "undercut": 2.8,
        "margin": 0.0,
        "undercut_share": 0.0,
        "usual_margin": 0.0,
        "own_lift": 0.0,
        "rival_lift": 0.0,
    },
    intercept=-1.4,
)

# Scale for squashing log price ratios with tanh, so a misparsed price weighs no more than a clear price advantage.
_MARGIN_SCALE = 0.15


def build_history_features(offers: DataFrame, shops: Shops) -> DataFrame:
    """Build point-in-time features for each product and run with both an own and a competitor price.

    The `undercut_next` label is the product's state in the next run, or null if either price is missing there.
    """
    log_own = log("own_price")
    log_competitor = log("rival_price")
    history_window = Window.partitionBy(*PRODUCT_KEY).orderBy("run_date")
    comparable_prices = get_own_and_competitor_prices(offers, shops).dropna(
        subset=["own_price", "rival_price"]
    )
    is_in_next_run = lead("run_date").over(history_window) == col("next_date")
    return (
        with_adjacent_runs(comparable_prices, offers)
        .withColumn("undercut", col("rival_price") < col("own_price"))
        .withColumn("margin", tanh((log_competitor - log_own) / _MARGIN_SCALE))
        .withColumns(
            {
                "undercut_share": avg(col("undercut").cast("double")).over(
                    history_window
                ),
                "usual_margin": avg("margin").over(history_window),
                "own_lift": tanh(
                    (log_own - avg(log_own).over(history_window)) / _MARGIN_SCALE
                ),
                "rival_lift": tanh(
                    (log_competitor - avg(log_competitor).over(history_window))
                    / _MARGIN_SCALE
                ),
                "undercut_next": when(
                    is_in_next_run, lead("undercut").over(history_window)
                ),
            }
        )
        .select(
            *PRODUCT_KEY,
            "run_date",
            "next_date",
            *DEFAULT_MODEL.weights,
            "undercut_next",
        )
    )


def fit(
    product_histories: DataFrame, held_out_run: date | None = None
) -> LogisticModel:
    """Train on all labelled run-to-run transitions, or only those ending before `held_out_run` if given."""
    train_df = product_histories.dropna(subset="undercut_next")
    if held_out_run:
        train_df = train_df.filter(col("next_date") < day(held_out_run))
    return DEFAULT_MODEL.refit(train_df, col("undercut_next"))


def backtest(
    product_histories: DataFrame, model: LogisticModel, held_out_run: date | None
) -> DataFrame:
    """Return the `probability` predicted for `held_out_run` from the previous run, with the actual outcome."""
    test_df = product_histories.filter(
        col("undercut_next").isNotNull() & (col("next_date") == day(held_out_run))
    )
    return test_df.select(
        *PRODUCT_KEY,
        col("undercut").alias("was_undercut"),
        col("undercut_next").alias("is_undercut"),
        model.probability().alias("probability"),
    )


def score_next_run(product_histories: DataFrame, model: LogisticModel) -> DataFrame:
    """Predict the `probability` that each product in the latest run is undercut in the next one."""
    latest = product_histories.filter(col("next_date").isNull())
    return latest.select(
        *PRODUCT_KEY,
        col("undercut").alias("is_undercut"),
        model.probability().alias("probability"),
    )


def build_watchlist(scores: DataFrame, title_revenue: DataFrame) -> DataFrame:
    """Rank products with positive revenue that aren't currently undercut by revenue times undercut probability."""
    at_risk_products = (
        join_lookup(
            scores.filter(~col("is_undercut")),
            title_revenue.filter(col("revenue") > 0),
            "title",
            "inner",
        )
        .select(*PRODUCT_KEY, "sku", "revenue", "probability")
        .withColumn("exposed_revenue", col("revenue") * col("probability"))
    )
    return with_position(at_risk_products, [desc("exposed_revenue"), *PRODUCT_KEY])
