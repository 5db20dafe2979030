"""Streaming jobs. Each processes the files added since its previous run and returns its output table."""

from pyspark.sql import DataFrame, SparkSession

from pricelens.operators.prices import PRODUCT_KEY
from pricelens.plans.run import RunContext
from pricelens.settings import DEFAULTS, Settings
from pricelens.streaming import offers, pages, sales
from pricelens.streaming.files import stream_table


def _read_input_stream(run: RunContext, name: str) -> DataFrame:
    return stream_table(run.inputs, name, run.output.path("landing"))


def stream_offer_extraction(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract offers from product pages as they arrive. Maintains `page_offers` and `offer_rejects`.

    Returns the valid offers from each page's latest snapshot. A newer snapshot replaces all of a page's
    offers; older or failed fetches are ignored.
    """
    run = RunContext(spark, data_dir, settings)
    current_offers = pages.upsert_page_offers(
        _read_input_stream(run, "offer_pages"),
        run.output,
        settings.shops,
        settings.site,
    )
    return current_offers.select(
        "url", "offer_pos", "fetch_id", "shop", "href", "listed_price"
    )


def stream_price_gap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert each product's latest price gap into `newest_gaps` as offers arrive.

    An offer from a newer run resets the product's state. A late offer still counts toward its own run, unless
    a newer run has started.
    """
    run = RunContext(spark, data_dir, settings)
    gaps = offers.upsert_latest_gaps(
        _read_input_stream(run, "offer_log"), run.output, settings.shops
    )
    return gaps.select(
        *PRODUCT_KEY, "run_date", "own_price", "cheapest_shop", "ref_price", "gap_pct"
    )


def stream_net_sales(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update the year-to-date sales summary in `net_sales_totals` as lines arrive.

    The totals match `net_sales_ytd`. Operations, catalog, types and partners must be fully loaded before the
    lines that reference them arrive.
    """
    run = RunContext(spark, data_dir, settings)
    tables = run.sales._replace(
        operation_lines=_read_input_stream(run, "operation_lines")
    )
    totals = sales.track_net_sales(
        tables, run.output, settings.run_date, settings.kinds
    )
    return totals.select("product_id", "sku", "n_lines", "net_quantity", "net_revenue")


def stream_undercut_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Append to `undercut_alerts` when a competitor's price is more than 5% below the own-shop price.

    The two observations must be within ten minutes in event time, but may arrive in either order and
    arbitrarily late. Each pair of observations emits one alert.
    """
    run = RunContext(spark, data_dir, settings)
    return offers.emit_undercut_alerts(
        _read_input_stream(run, "offer_log"), run.output, settings.shops
    )


def stream_dedup_offers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate incoming offers and write them to `observations`.

    Offers are duplicates if they match on every column except `logged_at`.
    """
    run = RunContext(spark, data_dir, settings)
    return offers.land_observations(_read_input_stream(run, "offer_log"), run.output)


def stream_crawl_health(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count missing prices and late records per shop and hour in `collection_health`.

    A row is unpriced if it has no positive price, and late if logged more than 24 hours after it was observed.
    Rows are grouped by the hour of observation (event time).
    """
    run = RunContext(spark, data_dir, settings)
    return offers.monitor_collection_health(
        _read_input_stream(run, "offer_log"), run.output
    )
