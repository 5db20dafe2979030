"""Individual report building and formatting steps, for tracing a cell back to its source value."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from pricelens.functions import dates, sheet_text
from pricelens.operators import report, sheets
from pricelens.operators.prices import PRODUCT_RUN_KEY
from pricelens.partitioning import join_lookup
from pricelens.plans.reports.daily_run import get_report_store
from pricelens.plans.reports.jobs import build_latest_report
from pricelens.plans.run import RunContext
from pricelens.settings import DEFAULTS, Settings


def attach_revenue(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join SKU and revenue onto the products of the latest logged run."""
    run = RunContext(spark, data_dir, settings)
    products = run.latest_offers().select(*PRODUCT_RUN_KEY).distinct()
    return join_lookup(products, run.title_revenue(run.latest_date), "title").select(
        *PRODUCT_RUN_KEY, "sku", "revenue"
    )


def rank_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank the products of the latest logged run by revenue."""
    return report.rank_products(attach_revenue(spark, data_dir, settings))


def order_report_columns(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the ordered shop columns of each manufacturer's latest sheet."""
    products = build_latest_report(RunContext(spark, data_dir, settings))
    return sheets.get_shop_columns(
        products, settings.shops, ["report_date", "manufacturer"]
    )


def write_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the latest logged run to `reports` and return product and row counts for every stored report."""
    run = RunContext(spark, data_dir, settings)
    store = get_report_store(run)
    store.replace_reports(report.flatten_report(build_latest_report(run)))
    by_report = store.read().groupBy("report_date", "manufacturer")
    return by_report.agg(
        F.max("position").alias("n_products"), count("*").alias("n_rows")
    )


def format_gap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each logged product's price gap and its formatted sheet text."""
    run = RunContext(spark, data_dir, settings)
    gap_text = sheet_text.format_gap(col("gap_pct")).alias("gap_text")
    return run.gaps(run.offer_log).select(*PRODUCT_RUN_KEY, "gap_pct", gap_text)


def format_revenue(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each SKU's revenue and its formatted sheet text."""
    revenue_text = sheet_text.format_revenue(col("revenue")).alias("revenue_text")
    return (
        RunContext(spark, data_dir, settings)
        .revenue(settings.run_date)
        .select("sku", "revenue", revenue_text)
    )


def format_sku(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each logged title's SKU and its formatted sheet text."""
    run = RunContext(spark, data_dir, settings)
    titles = run.offer_log.select("title").distinct().join(run.skus(), "title", "left")
    return titles.withColumn("sku_text", sheet_text.format_sku(col("sku")))


def report_dates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the revenue period start and file date stamps for each logged run."""
    run_date = col("run_date")
    runs = RunContext(spark, data_dir, settings).offer_log.select(run_date).distinct()
    return runs.withColumns(
        {
            "year_start": dates.year_start(run_date),
            "day_stamp": dates.day_stamp(run_date),
            "month_stamp": dates.month_stamp(run_date),
        }
    )


def manufacturer_from_path(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse the manufacturer and date from each report file name. Non-report files yield nulls."""
    name = col("file_name")
    parsed = {
        "manufacturer": sheet_text.manufacturer_from_name(name),
        "report_date": sheet_text.date_from_name(name),
    }
    return (
        RunContext(spark, data_dir, settings)
        .table("report_files")
        .select(name)
        .withColumns(parsed)
    )
