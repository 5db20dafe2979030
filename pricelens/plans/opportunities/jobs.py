"""Jobs that build action lists from prices and revenue."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from pricelens.functions.dates import day
from pricelens.operators import opportunities, prices, sales
from pricelens.plans.run import RunContext
from pricelens.settings import DEFAULTS, Settings


def undercut_best_sellers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List each manufacturer's top ten undercut products by revenue in the latest run.

    These are the products to review first. They are ranked by their SKU's revenue this year and shown with
    the cheapest shop and the gap to its price.
    """
    run = RunContext(spark, data_dir, settings)
    return opportunities.undercut_best_sellers(
        run.gaps(run.latest_offers()), run.title_revenue(run.latest_date)
    )


def revenue_at_risk(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate revenue on undercut products and the cost of price matching by manufacturer.

    `match_cost` assumes the same quantities would have sold at the cheapest competitor's price.
    `unknown_revenue` is the revenue from SKUs whose gap could not be computed.
    """
    run = RunContext(spark, data_dir, settings)
    return opportunities.compute_revenue_at_risk(
        run.gaps(run.latest_offers()), run.title_revenue(run.latest_date)
    )


def unlisted_best_sellers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find SKUs that have revenue this year but are missing from the latest comparison.

    Their prices are not monitored. SKUs are ranked by revenue, with the last run that listed them, if any.
    """
    run = RunContext(spark, data_dir, settings)
    revenue = run.revenue(settings.run_date)
    return opportunities.find_unlisted_best_sellers(
        run.offer_log, run.skus(), revenue, run.latest_date
    )


def assortment_gaps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find products with several competitor prices but no own price in the latest run.

    Each row includes the minimum and median market price. The last own price, if any, distinguishes
    out-of-stock products from those never carried.
    """
    run = RunContext(spark, data_dir, settings)
    return opportunities.find_assortment_gaps(
        run.offer_log, run.latest_date, settings.shops
    )


def repricing_proposals(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    max_move: Decimal = Decimal("0.10"),
) -> DataFrame:
    """Propose prices one cent below the cheapest competitor, capping the relative change at `max_move`.

    Prices from the latest run can go up or down, and only products whose price would change are returned.
    `limited` flags proposals that were capped before reaching the target price.
    """
    comparisons = prices.get_own_and_competitor_prices(
        RunContext(spark, data_dir, settings).latest_offers(), settings.shops
    )
    return opportunities.repricing_proposals(comparisons, max_move)


def pack_unit_prices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse pack sizes from titles and compare the latest prices per millilitre, gram or piece.

    The last size in a title is used, such as `40ml`, `4,5 g` or `N30`. Products without a size are excluded.
    """
    comparisons = prices.get_own_and_competitor_prices(
        RunContext(spark, data_dir, settings).latest_offers(), settings.shops
    )
    return opportunities.compute_unit_prices(comparisons)


def sales_by_price_position(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate each SKU's sales by whether the own shop was undercut, tied or cheapest at the time.

    Each sale is as-of joined to the SKU's worst gap in the latest run on the sale date or in the preceding 13
    days. Sales without such a run are excluded.
    """
    run = RunContext(spark, data_dir, settings)
    sale_lines = sales.get_sale_lines(
        sales.filter_to_period(run.sales, sales.is_on_or_after(day(run.first_date))),
        settings.kinds,
    )
    return opportunities.aggregate_sales_by_price_position(
        sale_lines, run.sales.product_catalog, run.gaps(run.offer_log), run.skus()
    )
