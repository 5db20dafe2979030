"""Individual steps of the sales summary, for tracing a revenue figure back to its source lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pricelens.functions import money
from pricelens.operators import sales, sales_audit
from pricelens.plans.run import RunContext
from pricelens.settings import DEFAULTS, Settings
from pricelens.sources.sales_database import read_source


def _load_ytd_lines(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return sales.star_join(
        RunContext(spark, data_dir, settings).sales, settings.run_date, settings.kinds
    )


def _load_net_sales(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return sales.compute_net_sales(
        RunContext(spark, data_dir, settings).sales, settings.run_date, settings.kinds
    )


def scan_sales(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute control totals on the sales source, for reconciliation with a loaded copy."""
    return sales_audit.compute_control_totals(
        read_source(spark, *RunContext(spark, data_dir, settings).sales_source())
    )


def ytd_filter(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the year-to-date (YTD) operations as of the run date."""
    return (
        RunContext(spark, data_dir, settings)
        .table("sale_operations")
        .filter(sales.is_year_to_date(settings.run_date))
    )


def sales_star_join(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join YTD lines to their operation and product."""
    op_cols = ["operation_id", "op_type_id", "partner_id", "op_date"]
    product_cols = ["product_id", "product_name", "sku"]
    return _load_ytd_lines(spark, data_dir, settings).select(
        *op_cols, *product_cols, "quantity", "unit_price"
    )


def classify_operations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify each YTD line as a sale, return or other based on its operation type."""
    measure_cols = ["sold_qty", "returned_qty", "sold_amount", "returned_amount"]
    lines = sales.classify_lines(_load_ytd_lines(spark, data_dir, settings))
    return lines.select(
        "operation_id", "product_id", "op_type_id", "kind", *measure_cols
    )


def net_quantity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each product's net quantity (sold minus returned)."""
    return _load_net_sales(spark, data_dir, settings).drop("net_revenue")


def net_revenue(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each product's net revenue (sold minus returned amount)."""
    return _load_net_sales(spark, data_dir, settings).drop("net_quantity")


def sales_by_revenue(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the sales summary sorted by descending revenue."""
    return _load_net_sales(spark, data_dir, settings).orderBy(
        *sales.revenue_desc_order()
    )


def whole_revenue(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each product's net revenue before and after truncation to whole euros."""
    revenue = money.truncate_revenue(col("net_revenue")).alias("revenue")
    return _load_net_sales(spark, data_dir, settings).select(
        "product_id", "net_revenue", revenue
    )
