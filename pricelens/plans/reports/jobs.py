"""Jobs that build the price reports and handle their files."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pricelens.functions.dates import day, year_start
from pricelens.operators import archive, prices, report, sales, sheets
from pricelens.operators.report_checks import ValidationThresholds
from pricelens.plans.reports.daily_run import DailyRun, ResumableRun, get_report_store
from pricelens.plans.reports.late_offers import GapReports
from pricelens.plans.reports.publishing import ValidatedRun
from pricelens.plans.run import RunContext
from pricelens.settings import DEFAULTS, Settings
from pricelens.sources.report_folder import (
    list_report_folder,
    get_sheet_folder,
    write_sheets,
)
from pricelens.workspace import materialize


def build_latest_report(run: RunContext) -> DataFrame:
    """Build the report for the latest logged run, with revenue as of that run's date."""
    title_facts = report.join_sku_price(
        run.title_revenue(run.latest_date), run.own_prices(), run.settings.site
    )
    return report.build_report(
        run.gaps(run.latest_offers()), title_facts, run.settings.shops
    )


def price_comparison(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the latest run's report of prices, gap, SKU and revenue, ranked by revenue. Writes `reports`.

    A product has a row for each competitor that prices it and always one for the own shop, whose price is
    refreshed from the SKU's page. `position` orders a manufacturer's products, and `is_cheapest` flags every
    row with the lowest price.
    """
    run = RunContext(spark, data_dir, settings)
    report_rows = report.flatten_report(build_latest_report(run))
    if run.latest_date:
        get_report_store(run).replace_date(report_rows, run.latest_date)
    return report_rows


def full_run(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the run date's reports from stored pages and sales, and return the written rows.

    The rows are those of `price_comparison`, built from the output of `collect_offers`. Writes `offers`,
    `rejects`, `reports` and `combined_sheets`. A rerun overwrites only that date.
    """
    return DailyRun(RunContext(spark, data_dir, settings)).run_through()


def resume_full_run(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    stop_before: str = "m",
) -> DataFrame:
    """Run the daily pipeline in two attempts and return each manufacturer's attempt and report statistics.

    The first attempt stops after the manufacturers that sort before `stop_before`. The second resumes from
    the checkpoint alone, as it would after a failure.
    """
    run = RunContext(spark, data_dir, settings)
    ResumableRun(run, wave_bounds=[stop_before]).start(max_waves=1)
    resumed_run = ResumableRun(run, wave_bounds=[stop_before])
    resumed_run.start()
    return resumed_run.summary()


def publish_checked_reports(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    min_item_share: Decimal = ValidationThresholds.min_item_share,
    max_price_ratio: Decimal = ValidationThresholds.max_price_ratio,
    max_jumped_share: Decimal = ValidationThresholds.max_jumped_share,
) -> DataFrame:
    """Validate each daily report against its previous run, then publish or quarantine it.

    The reports are those of `full_run`. A report fails if it is `empty`, has `shrunk` below `min_item_share` of its
    items, or has `jumped`: over `max_jumped_share` of its prices changed by more than a factor of `max_price_ratio`.
    Writes `published_reports`, `quarantined_reports` and the returned `report_checks`, one row per manufacturer.
    `n_published` counts its published rows for the run date; a quarantined rerun keeps previously published rows.
    """
    thresholds = ValidationThresholds(min_item_share, max_price_ratio, max_jumped_share)
    return ValidatedRun(RunContext(spark, data_dir, settings)).publish(thresholds)


def export_report_sheets(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Export the latest run's report to `sheets`, as one CSV file per manufacturer.

    Returns one row per product with its file, that file's `header`, the formatted `cells` and the `cheapest`
    shops. A sheet has columns only for the shops that occur in it.
    """
    run = RunContext(spark, data_dir, settings)
    sheet_rows = sheets.build_manufacturer_sheets(
        build_latest_report(run), settings.shops
    )
    if run.latest_date:
        write_sheets(sheet_rows, run.output.path("sheets"), run.latest_date)
    return sheet_rows


def deliver_reports(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the daily pipeline, export `sheets` and write the `deliveries` manifest. Sends nothing.

    This is the job to schedule: it runs end to end, from stored pages to email attachments. It writes one file
    per manufacturer, plus a multi-part combined sheet that also lists each product's cheapest shops.
    """
    run = RunContext(spark, data_dir, settings)
    stored_reports = report.report_from_rows(DailyRun(run).run_through())
    sheet_rows = sheets.build_manufacturer_sheets(
        materialize(stored_reports), settings.shops
    )
    write_sheets(sheet_rows, run.output.path("sheets"), settings.run_date)
    folders = [
        get_sheet_folder(run.output.path(name), settings.run_date)
        for name in ("sheets", "combined_sheets")
    ]
    return run.write(
        "deliveries",
        archive.build_delivery_manifest(
            list_report_folder(spark, *folders), settings.run_date
        ),
    )


def refresh_own_price(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Show how refreshing each own price from its SKU's page changes the latest price and gap.

    Reports show the refreshed price but compute the gap from the collected one, so use this job to debug
    mismatches. One row per product; `outcome` indicates whether the price stayed the `same`, `changed`, was
    `erased` or `gained`, or remained `unpriced`.
    """
    run = RunContext(spark, data_dir, settings)
    title_facts = report.join_sku_price(run.skus(), run.own_prices(), settings.site)
    return report.compare_refreshed_prices(
        run.gaps(run.latest_offers()), title_facts, settings.shops
    )


def backfill_reports(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backfill every logged run's ranked report with revenue as of its date. Writes `report_history`.

    One row per run and product. Own prices are not refreshed, because the own shop's historical pages are no
    longer available.
    """
    run = RunContext(spark, data_dir, settings)
    period_sales = sales.filter_to_period(
        run.sales, sales.is_on_or_after(year_start(day(run.first_date)))
    )
    revenue = sales.revenue_by_sku(
        sales.compute_net_sales_as_of_runs(period_sales, run.offer_log, settings.kinds),
        "run_date",
    )
    reports = report.build_historical_reports(
        run.gaps(prices.repartition_by_product(run.offer_log)), run.skus(), revenue
    )
    return run.output.write_dates(
        "report_history", reports, "report_date", in_order=True
    )


def rewrite_late_reports(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write `gap_reports` from on-time offers, then rebuild only the reports affected by late offers.

    A report is revision 1 when first written, and revision 2 once it is rebuilt from all its offers.
    """
    reports = GapReports(RunContext(spark, data_dir, settings))
    reports.catch_up()
    return reports.read()


def _read_report_files(run: RunContext, files_dir: str) -> DataFrame:
    """Read report files from `files_dir` if given, otherwise from the `report_files` input table."""
    return (
        list_report_folder(run.spark, files_dir)
        if files_dir
        else run.table("report_files")
    )


def reports_for_date(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    report_date: date = date(2023, 12, 2),
    files_dir: str = "",
) -> DataFrame:
    """Select the report files of `report_date` for delivery. Writes `deliveries` and sends nothing.

    Any CSV file with the date in its name is selected, regardless of content. Files are read from `files_dir`
    if given, otherwise from the `report_files` table.
    """
    run = RunContext(spark, data_dir, settings)
    manifest = archive.build_delivery_manifest(
        _read_report_files(run, files_dir), report_date
    )
    return run.output.write_day("deliveries", manifest, report_date)


def combine_reports(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    files_dir: str = "",
) -> DataFrame:
    """Combine each date's report files into one report. Writes `combined_reports` and `skipped_records`.

    Shop columns vary by file, so each record's `prices` are aligned with `shops`, the union of shops across
    that date's files. Cells remain strings. Files with an unexpected name or header, and records with the wrong
    field count, are skipped.
    """
    run = RunContext(spark, data_dir, settings)
    records = materialize(
        archive.parse_file_records(_read_report_files(run, files_dir))
    )
    run.write("skipped_records", archive.skipped(records))
    return run.output.write_dates(
        "combined_reports", archive.combine_records(records), "report_date"
    )


def import_report_archive(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    files_dir: str = "",
) -> DataFrame:
    """Parse archived report files into typed prices. Writes `archived_prices` and `unreadable_cells`.

    This extends the price history to dates before the offer log. One row per record and non-empty shop cell;
    non-numeric values become null.
    """
    run = RunContext(spark, data_dir, settings)
    cells = materialize(
        archive.unpivot_prices(
            archive.parse_file_records(_read_report_files(run, files_dir))
        )
    )
    invalid_cells = cells.filter(col("price").isNull())
    run.write(
        "unreadable_cells",
        invalid_cells.select("report_date", "manufacturer", "row_no", "shop", "cell"),
    )
    return run.output.write_dates("archived_prices", cells.drop("cell"), "report_date")
