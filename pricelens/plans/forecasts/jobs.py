"""Jobs that fit models to sales and prices."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pricelens.functions.dates import day
from pricelens.models import (
    demand,
    elasticity,
    pricing,
    segments,
    shop_levels,
    undercut,
)
from pricelens.models.logistic import LogisticModel
from pricelens.operators import prices, sales
from pricelens.partitioning import materialize_in_small_tasks
from pricelens.plans.run import RunContext
from pricelens.settings import DEFAULTS, Settings
from pricelens.workspace import materialize


def price_elasticity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the price elasticity of weekly demand for each product.

    An `elasticity` of -1.5 means demand falls 1.5% for each 1% price increase. A product needs eight weeks
    of sales, with prices more than 5% apart.
    """
    tables = RunContext(spark, data_dir, settings).sales
    weekly_demand = elasticity.weekly_demand(
        sales.get_sale_lines(tables, settings.kinds)
    )
    return materialize_in_small_tasks(
        sales.in_catalog(elasticity.fit_elasticities(weekly_demand), tables),
        tables.operation_lines,
    )


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    cutoff: date = date(2024, 5, 13),
    peaks: int = 1,
) -> DataFrame:
    """Forecast each product's sales for the four weeks from `cutoff`, with actuals and a baseline.

    The model trains only on sales before `cutoff`, so `actual_qty` is the holdout value. `baseline_qty`, the
    previous four weeks' sales, is the naive baseline. A product's `peaks` highest periods are treated as bulk
    orders and capped at its next highest value; 0 disables capping.
    """
    tables = RunContext(spark, data_dir, settings).sales
    histories = demand.demand_histories(
        sales.get_sale_lines(tables, settings.kinds), cutoff
    )
    histories = materialize_in_small_tasks(
        sales.in_catalog(histories, tables), tables.operation_lines
    )
    return demand.forecast(histories, demand.fit(histories, peaks))


def undercut_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train the undercut model on earlier runs and backtest it on the latest. Writes `undercut_model`.

    The latest run is held out: each product that is comparable in the last two runs gets a `probability`
    alongside the actual outcome. `undercut_watchlist` uses the same features to score the next run.
    """
    run = RunContext(spark, data_dir, settings)
    features = materialize(
        undercut.build_history_features(run.offer_log, settings.shops)
    )
    model = undercut.fit(features, held_out_run=run.latest_date)
    run.write("undercut_model", model.to_table(spark))
    return undercut.backtest(features, model, run.latest_date)


def undercut_watchlist(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    model_path: str = "",
) -> DataFrame:
    """Rank products that are not currently undercut by expected revenue at risk in the next run.

    `exposed_revenue` is the year's revenue times the `probability` of being undercut in the next run. The model
    is trained on all logged runs and written to `watchlist_model`, or loaded from `model_path` if given.
    """
    run = RunContext(spark, data_dir, settings)
    features = materialize(
        undercut.build_history_features(run.offer_log, settings.shops)
    )
    if model_path:
        model = LogisticModel.from_table(spark.read.parquet(model_path))
    else:
        model = undercut.fit(features)
        run.write("watchlist_model", model.to_table(spark))
    scores = undercut.score_next_run(features, model)
    return undercut.build_watchlist(scores, run.title_revenue(run.latest_date))


def price_position_segments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster products into four segments by their historical price position against competitors.

    A product needs three runs with both an own and a competitor price. Its features are the shares of those
    runs in which it was undercut and cheapest, and its mean price gap. Segment 0 is the least undercut.
    """
    comparisons = prices.get_own_and_competitor_prices(
        RunContext(spark, data_dir, settings).offer_log, settings.shops
    )
    return segments.assign_segments(segments.price_positions(comparisons))


def shop_price_levels(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each shop's price level relative to the own shop, controlling for product mix.

    A simple average would make a shop look cheap for carrying cheap products. Here 1.05 means 5% more expensive
    than the own shop on the same products; the level is null if no shared products link the two.
    """
    positive_prices = prices.get_positive_prices(
        RunContext(spark, data_dir, settings).offer_log, settings.shops
    )
    return shop_levels.estimate_price_levels(positive_prices, settings.shops.own)


def revenue_maximizing_prices(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    max_ratio: float = pricing.MAX_PLAUSIBLE_RATIO,
) -> DataFrame:
    """Recommend the price that maximizes each SKU's expected revenue, given the likely competitor response.

    One row per SKU with an own price in the latest run and recent sales, including the expected weekly revenue
    and competitor price. Price changes are capped at 10%. Costs are unknown, so this does not optimize profit.
    Price pairs whose ratio exceeds `max_ratio` are excluded from estimation as parse errors; `inf` keeps them all.
    """
    run = RunContext(spark, data_dir, settings)
    weekly_demand = elasticity.weekly_demand(
        sales.get_sale_lines(run.sales, settings.kinds)
    )
    skus = run.sales.product_catalog.select("product_id", "sku").dropna(subset="sku")
    weekly_sku_demand = materialize_in_small_tasks(
        weekly_demand.join(skus, "product_id"), run.sales.operation_lines
    )
    comparisons = materialize(
        pricing.sku_standings(
            prices.get_own_and_competitor_prices(run.offer_log, settings.shops),
            run.skus(),
        )
    )
    sku_demand = pricing.sku_demand(weekly_sku_demand, run.latest_date)
    cross_elasticity = pricing.cross_elasticity(
        weekly_sku_demand, sku_demand, comparisons, max_ratio
    )
    current = comparisons.filter(col("run_date") == day(run.latest_date)).join(
        sku_demand, "sku"
    )
    return pricing.optimize_prices(
        current,
        cross_elasticity,
        *pricing.estimate_follow_shares(comparisons, max_ratio)
    )
