"""Net sales breakdowns, trends and ABC classification."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    count_distinct,
    create_map,
    explode,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    trunc,
    unix_date,
    when,
    year,
)

from pricelens.functions.dates import day, in_year_to_date, month_stamp
from pricelens.functions.money import (
    AMOUNT_TOTAL,
    QUANTITY_TOTAL,
    subtract_amounts,
    total,
)
from pricelens.operators import sales
from pricelens.operators.ranking import with_running_total
from pricelens.settings import OperationKinds
from pricelens.sources.inputs import SalesTables

# HyperLogLog with 2^13 registers estimates a distinct count with a standard error of about 1.2%.
_HLL_LG_CONFIG_K = 13

MONTHLY_SALES_SCHEMA = (
    f"product_id bigint, month_start date, n_lines bigint, net_quantity {QUANTITY_TOTAL}, "
    f"net_revenue {AMOUNT_TOTAL}, last_posted_at timestamp_ntz"
)


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return when(denominator > 0, numerator.cast("double") / denominator.cast("double"))


def compare_year_over_year(
    tables: SalesTables, as_of: date, kinds: OperationKinds
) -> DataFrame:
    """Compare each product's year-to-date net sales at `as_of` with the same period of the prior year."""
    is_current_ytd = sales.is_year_to_date(as_of)
    is_prior_ytd = in_year_to_date(col("op_date"), add_months(day(as_of), -12))
    lines = sales.get_valid_lines(
        sales.filter_to_period(tables, is_current_ytd | is_prior_ytd), kinds
    ).withColumn("current", is_current_ytd)
    period_subtotals = sales.aggregate_subtotals(
        sales.to_signed_subtotals(lines), "product_id", "current"
    )
    is_current = col("current")
    revenue = col("net_revenue")
    prior_revenue = col("prior_revenue")
    return (
        sales.compute_net_totals(period_subtotals)
        .groupBy("product_id")
        .agg(
            F.max(when(is_current, col("net_quantity"))).alias("net_quantity"),
            F.max(when(is_current, revenue)).alias("net_revenue"),
            F.max(when(~is_current, col("net_quantity"))).alias("prior_quantity"),
            F.max(when(~is_current, revenue)).alias("prior_revenue"),
        )
        .join(tables.product_catalog, "product_id")
        .select(
            "product_id",
            "sku",
            "net_quantity",
            "net_revenue",
            "prior_quantity",
            "prior_revenue",
        )
        .withColumn(
            "growth",
            _safe_divide(subtract_amounts(revenue, prior_revenue), prior_revenue),
        )
    )


def rollup_net_sales(
    tables: SalesTables, as_of: date, kinds: OperationKinds
) -> DataFrame:
    """Roll up year-to-date net sales by product, partner, type and overall, per month and for the whole period.

    An operation has one month, partner and type. After aggregating its lines to one row per product plus
    a total row, a plain count gives the number of distinct operations and is additive across months.
    """
    lines = sales.in_catalog(
        sales.get_sale_and_return_lines(
            sales.filter_to_period(tables, sales.is_year_to_date(as_of)), kinds
        ),
        tables,
    )
    operation_keys = ["operation_id", "partner_id", "op_type_id", "month"]
    sum_exprs = [F.sum("quantity").alias("quantity"), F.sum("amount").alias("amount")]
    operation_totals = (
        lines.withColumn("month", trunc(col("op_date").cast("date"), "month"))
        .groupingSets(
            [[*operation_keys, "product_id"], operation_keys],
            *operation_keys,
            "product_id",
        )
        .agg(*sum_exprs)
    )
    product_dims = create_map(lit("product"), "product_id")
    operation_dims = create_map(
        lit("partner"), "partner_id", lit("type"), "op_type_id", lit("all"), lit(0)
    )
    dimensions = when(col("product_id").isNotNull(), product_dims).otherwise(
        operation_dims
    )
    return (
        operation_totals.select(
            "month",
            "quantity",
            "amount",
            explode(dimensions).alias("breakdown", "member_id"),
        )
        .groupBy("breakdown", "member_id", "month")
        .agg(count("*").alias("n_operations"), *sum_exprs)
        .withColumn(
            "sales_month", explode(array(month_stamp(col("month")), lit("all")))
        )
        .groupBy("breakdown", "member_id", "sales_month")
        .agg(
            F.sum("n_operations").alias("n_operations"),
            total("quantity", QUANTITY_TOTAL).alias("net_quantity"),
            total("amount", AMOUNT_TOTAL).alias("net_revenue"),
        )
    )


def compute_running_revenue(tables: SalesTables, kinds: OperationKinds) -> DataFrame:
    """Compute each product's daily net revenue, with year-to-date and trailing 28-day totals."""
    daily_revenue = (
        sales.get_sale_and_return_lines(tables, kinds)
        .groupBy("product_id", col("op_date").cast("date").alias("sales_day"))
        .agg(total("amount", AMOUNT_TOTAL).alias("day_revenue"))
    )
    day_window = Window.partitionBy("product_id").orderBy(unix_date("sales_day"))
    ytd_window = Window.partitionBy("product_id", year("sales_day")).orderBy(
        "sales_day"
    )

    def cumulative_revenue(days_ago: int) -> Column:
        cumulative_window = day_window.rangeBetween(
            Window.unboundedPreceding, -days_ago
        )
        return coalesce(F.sum("day_revenue").over(cumulative_window), lit(0))

    # Subtract cumulative sums: Spark recomputes a sliding frame per row but updates an expanding frame incrementally.
    trailing_revenue = sales.in_catalog(daily_revenue, tables).withColumn(
        "revenue_28d", subtract_amounts(cumulative_revenue(0), cumulative_revenue(28))
    )
    return trailing_revenue.select(
        "product_id",
        "sales_day",
        "day_revenue",
        F.sum("day_revenue").over(ytd_window).alias("ytd_revenue"),
        "revenue_28d",
    )


def compute_return_rates(
    tables: SalesTables, as_of: date, kinds: OperationKinds
) -> DataFrame:
    """Compute year-to-date sold and returned totals, return rate and distinct returning partners per returned product."""
    lines = sales.get_valid_lines(
        sales.filter_to_period(tables, sales.is_year_to_date(as_of)), kinds
    )
    returning_partner_id = when(col("sign") == sales.RETURN, col("partner_id"))
    totals = (
        sales.classify_lines(lines)
        .groupBy("product_id")
        .agg(
            total("sold_qty", QUANTITY_TOTAL).alias("sold_qty"),
            total("returned_qty", QUANTITY_TOTAL).alias("returned_qty"),
            total("returned_amount", AMOUNT_TOTAL).alias("returned_amount"),
            count_distinct(returning_partner_id).alias("n_returning_partners"),
        )
    )
    returned_products = sales.in_catalog(
        totals.filter(col("n_returning_partners") > 0), tables
    )
    return returned_products.withColumn(
        "return_rate", _safe_divide(col("returned_qty"), col("sold_qty"))
    )


def assign_abc_classes(
    net_sales: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Assign ABC classes to products with positive revenue by the cumulative revenue share of higher-ranked products."""
    positive_sales = net_sales.filter(col("net_revenue") > 0).select(
        "product_id", "net_revenue"
    )
    running_total = col("running_total")
    grand_total = col("grand_total")
    # Reserve four digits of precision so both sides can be multiplied by a percentage without rounding.
    scaled_preceding = (
        subtract_amounts(running_total, col("net_revenue")).cast("decimal(34,7)") * 100
    )
    total_revenue = grand_total.cast("decimal(34,7)")
    abc_class = (
        when(scaled_preceding < total_revenue * a_percent, "A")
        .when(scaled_preceding < total_revenue * b_percent, "B")
        .otherwise("C")
    )
    return with_running_total(
        positive_sales, sales.revenue_desc_order(), "net_revenue"
    ).select(
        "product_id",
        "net_revenue",
        "position",
        _safe_divide(running_total, grand_total).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def buyer_sketches(tables: SalesTables, kinds: OperationKinds) -> DataFrame:
    """Compute the sale line count and a mergeable HyperLogLog sketch of `buyers` per product and year."""
    yearly_sketches = (
        sales.get_sale_lines(tables, kinds)
        .filter(col("op_date").isNotNull())
        .groupBy("product_id", year("op_date").alias("year"))
        .agg(
            count("*").alias("n_lines"),
            hll_sketch_agg("partner_id", _HLL_LG_CONFIG_K).alias("buyers"),
        )
    )
    return sales.in_catalog(yearly_sketches, tables)


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate each product's distinct buyers per year and across all years, using only `buyer_sketches` output."""
    sales_year = explode(array(format_string("%04d", "year"), lit("all")))
    return (
        sketches.withColumn("sales_year", sales_year)
        .groupBy("product_id", "sales_year")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("n_buyers"),
        )
    )


def add_monthly_sales(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate `get_monthly_lines` output, or earlier results of this function, by product, month and `keys`."""
    return rows.groupBy("product_id", "month_start", *keys).agg(
        F.sum("n_lines").alias("n_lines"),
        total("net_quantity", QUANTITY_TOTAL).alias("net_quantity"),
        total("net_revenue", AMOUNT_TOTAL).alias("net_revenue"),
        F.max("last_posted_at").alias("last_posted_at"),
    )


def get_monthly_lines(
    tables: SalesTables, kinds: OperationKinds, *extra_cols: str
) -> DataFrame:
    """Project sale and return lines to the monthly sales columns plus `extra_cols`, using the month of `op_date`."""
    return sales.get_sale_and_return_lines(tables, kinds).select(
        *extra_cols,
        "product_id",
        trunc(col("op_date").cast("date"), "month").alias("month_start"),
        "n_lines",
        col("quantity").alias("net_quantity"),
        col("amount").alias("net_revenue"),
        col("posted_at").alias("last_posted_at"),
    )
