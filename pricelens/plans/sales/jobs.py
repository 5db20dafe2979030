"""Jobs that load, validate and aggregate sales. Year to date (YTD) excludes the run date itself."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pricelens.operators import baskets, sales, sales_analysis, sales_audit
from pricelens.operators.ranking import with_position
from pricelens.plans.increments import get_pending_batches, period_start
from pricelens.plans.run import RunContext
from pricelens.settings import DEFAULTS, Settings
from pricelens.sources.inputs import SalesTables
from pricelens.sources.sales_database import (
    JdbcSource,
    FileSource,
    SourceNameMapping,
    read_source,
)
from pricelens.workspace import materialize


def load_sales_tables(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    source: JdbcSource | FileSource | None = None,
    name_mapping: SourceNameMapping | None = None,
) -> DataFrame:
    """Copy the five sales tables from their source and return control totals for the copies.

    `source` overrides the configured source, which defaults to the export in the input directory.
    A missing column or a null or duplicate primary key fails the job before anything is written.
    """
    run = RunContext(spark, data_dir, settings)
    default_source, default_mapping = run.sales_source()
    tables = read_source(
        spark, source or default_source, name_mapping or default_mapping
    )
    sales_audit.validate_primary_keys(tables)
    return sales_audit.compute_control_totals(
        SalesTables(*run.write_all(**tables._asdict()))
    )


def net_sales_ytd(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute YTD net quantity and revenue per product, ranked by descending revenue.

    Net is sales minus returns. Products with only other operation types get 0. Products whose line values
    are all null get null totals and rank last.
    """
    totals = sales.compute_net_sales(
        RunContext(spark, data_dir, settings).sales, settings.run_date, settings.kinds
    )
    return with_position(totals, sales.revenue_desc_order())


def revenue_by_sku(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the whole-euro revenue per SKU used to rank products in reports.

    Several catalog products may share a SKU. Their revenues are summed before truncating toward zero.
    """
    return RunContext(spark, data_dir, settings).revenue(settings.run_date)


def classify_sales_lines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join YTD lines to products and operations and split them into sold and returned. Writes `sales_lines`.

    Returns one row per line, with `kind` set to sale, return or other. Measures that don't apply to a line's
    kind are 0, so they can be summed without filtering.
    """
    run = RunContext(spark, data_dir, settings)
    lines = sales.classify_lines(
        sales.star_join(run.sales, settings.run_date, settings.kinds)
    )
    measure_cols = ["sold_qty", "returned_qty", "sold_amount", "returned_amount"]
    return run.write(
        "sales_lines",
        lines.select(
            "operation_id",
            "product_id",
            "sku",
            "partner_id",
            "op_date",
            "kind",
            *measure_cols
        ),
    )


def sales_join_losses(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile all lines against the YTD summary, giving a reason for each drop. Writes `broken_lines`.

    The summary's joins drop lines silently. Returns the line count and amount per `reason`. Lines with an
    invalid foreign key or a missing date are also quarantined for repair.
    """
    run = RunContext(spark, data_dir, settings)
    outcomes = materialize(
        sales_audit.classify_line_outcomes(run.sales, settings.run_date)
    )
    run.write(
        "broken_lines",
        outcomes.filter(col("reason").isin(*sales_audit.BROKEN_LINE_REASONS)),
    )
    return sales_audit.aggregate_line_outcomes(outcomes)


def duplicate_skus(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find SKUs shared by multiple catalog products, whose revenue reports cannot attribute separately.

    Returns one row per SKU with its `product_ids`, the number of distinct product names, and the number of
    products with YTD lines.
    """
    tables = RunContext(spark, data_dir, settings).sales
    subtotals = sales.compute_product_subtotals(
        tables, settings.run_date, settings.kinds
    )
    return sales_audit.find_duplicate_skus(tables.product_catalog, subtotals)


def net_sales_year_over_year(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each product's YTD net sales with the same period of the prior year.

    A period without lines yields nulls. `growth` is the revenue change as a fraction of prior-year revenue,
    and is only defined when that revenue is positive.
    """
    return sales_analysis.compare_year_over_year(
        RunContext(spark, data_dir, settings).sales, settings.run_date, settings.kinds
    )


def net_sales_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up YTD net sales by product, partner and operation type, per month and in total.

    `breakdown` is the dimension that `member_id` refers to: `product`, `partner`, `type`, or `all` (id 0).
    `sales_month` is yyyy-MM or `all`. Only sales and returns are included.
    """
    return sales_analysis.rollup_net_sales(
        RunContext(spark, data_dir, settings).sales, settings.run_date, settings.kinds
    )


def running_net_sales(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute daily net revenue per product with YTD and rolling 28-day totals.

    Returns one row per product and day with a sale or return, over the full history. The YTD total resets in
    January, while the 28-day window spans year boundaries.
    """
    return sales_analysis.compute_running_revenue(
        RunContext(spark, data_dir, settings).sales, settings.kinds
    )


def return_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each product's YTD ratio of returned to sold quantity.

    Only products with a return are included. The rate can exceed 1 when prior-year sales are returned, and is
    null if nothing was sold.
    """
    return sales_analysis.compute_return_rates(
        RunContext(spark, data_dir, settings).sales, settings.run_date, settings.kinds
    )


def revenue_abc_classes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign ABC classes by share of YTD revenue to identify the products whose prices matter most.

    In descending revenue order, products are class A until they reach 80% of cumulative revenue, B until 95%,
    and C after that. Products without positive revenue are excluded.
    """
    totals = sales.compute_net_sales(
        RunContext(spark, data_dir, settings).sales, settings.run_date, settings.kinds
    )
    return sales_analysis.assign_abc_classes(totals)


def bought_together(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find products frequently bought together, to show which other sales a price change may affect.

    Returns one row per product pair that shares at least three sale operations over the full history. A `lift`
    above 1 means the pair co-occurs more often than expected by chance.
    """
    return baskets.find_frequent_pairs(
        baskets.basket_members(
            RunContext(spark, data_dir, settings).sales, settings.kinds
        )
    )


def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each product's distinct buyers per year and overall. Writes mergeable `buyer_sketches`.

    Distinct counts are not additive across years, but sketches can be merged, so the `all` row needs no
    second scan of the lines. Estimates are typically within 1.2%.
    """
    run = RunContext(spark, data_dir, settings)
    sketches = run.write(
        "buyer_sketches", sales_analysis.buyer_sketches(run.sales, settings.kinds)
    )
    return sales_analysis.estimate_distinct_buyers(sketches)


def incremental_net_sales(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge newly posted operations into `monthly_net_sales`. Backdated ones update the month they are dated in.

    Lines are scanned once for all new operations, then applied in batches by posting quarter. An operation is
    new until its id is recorded, regardless of its timestamp, and its lines must be complete by then.
    """
    run = RunContext(spark, data_dir, settings)
    aggregate = sales_analysis.add_monthly_sales
    table = run.output.batch_table(
        "monthly_net_sales", sales_analysis.MONTHLY_SALES_SCHEMA, aggregate
    )
    ledger = run.output.batch_table(
        "progress/monthly_net_sales", "operation_id bigint, batch string"
    )
    quarter = period_start("posted_at", "quarter")
    batch_ids, operations = get_pending_batches(
        run.sales.sale_operations, "operation_id", quarter, ledger, table
    )
    new_sales = sales.filter_to_period(
        run.sales._replace(sale_operations=operations), lit(True)
    )
    deltas = aggregate(
        sales_analysis.get_monthly_lines(new_sales, settings.kinds, "batch"), "batch"
    )
    deltas = materialize(sales.in_catalog(deltas, new_sales))
    for batch_id in batch_ids:
        table.apply(batch_id, deltas.filter(col("batch") == batch_id))
    return table.read()
