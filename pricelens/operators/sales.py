"""Compute net sales from the five sales tables.

`operation_lines` is by far the largest table. Operations are filtered and validated before being joined to it,
and lines are aggregated per product before the catalog join, so best sellers do not skew that join.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    desc_nulls_last,
    explode,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    when,
    year,
)

from pricelens.functions.dates import day, first_as_of_date, in_year_to_date, year_start
from pricelens.functions.money import AMOUNT_TOTAL, QUANTITY_TOTAL, truncate_revenue
from pricelens.partitioning import join_lookup
from pricelens.settings import OperationKinds
from pricelens.sources.inputs import SalesTables

SALE, RETURN, OTHER = 1, -1, 0

# Maps each subtotal column to the function used to re-aggregate it.
_SUBTOTAL_AGGREGATES = {
    "n_lines": F.sum,
    "quantity": F.sum,
    "amount": F.sum,
    "low_sign": F.min,
    "high_sign": F.max,
}


def is_year_to_date(as_of: date | None) -> Column:
    """Return whether `op_date` is in the year-to-date period ending at 00:00 on `as_of`."""
    return in_year_to_date(col("op_date"), day(as_of))


def is_on_or_after(start_date: Column) -> Column:
    """Return whether `op_date` is on or after `start_date`."""
    return col("op_date") >= start_date.cast("timestamp_ntz")


def filter_to_period(tables: SalesTables, period: Column) -> SalesTables:
    """Filter operations to `period` and lines to the id range of those operations.

    Lines have no date column, but ids tend to increase over time, so the range filter lets the scan skip most of
    the history. If they don't, the result is unchanged and the only cost is one extra scan of the operations.
    """
    operations = tables.sale_operations.filter(period)
    min_id, max_id = operations.agg(
        F.min("operation_id"), F.max("operation_id")
    ).first()
    lines = tables.operation_lines.filter(
        col("operation_id").between(lit(min_id), lit(max_id))
    )
    return tables._replace(sale_operations=operations, operation_lines=lines)


def get_valid_operations(tables: SalesTables, kinds: OperationKinds) -> DataFrame:
    """Return operations whose type and partner exist, with a `sign` of 1 (sale), -1 (return) or 0 (other)."""
    op_type = col("op_type_id")
    sign = (
        when(op_type.isin(*kinds.sales), SALE)
        .when(op_type.isin(*kinds.returns), RETURN)
        .otherwise(OTHER)
    )
    return (
        tables.sale_operations.join(tables.operation_types, "op_type_id", "left_semi")
        .join(tables.partners, "partner_id", "left_semi")
        .withColumn("sign", sign)
    )


def join_operation_lines(tables: SalesTables, operations: DataFrame) -> DataFrame:
    """Join `operations` to their lines and add each line's unrounded `amount`."""
    lines = tables.operation_lines.join(operations, "operation_id")
    return lines.withColumn("amount", col("quantity") * col("unit_price"))


def get_valid_lines(tables: SalesTables, kinds: OperationKinds) -> DataFrame:
    """Join valid operations of any type to their lines."""
    return join_operation_lines(tables, get_valid_operations(tables, kinds))


def get_sale_lines(tables: SalesTables, kinds: OperationKinds) -> DataFrame:
    """Return valid sale lines, excluding returns."""
    return get_valid_lines(tables, kinds).filter(col("op_type_id").isin(*kinds.sales))


def get_sale_and_return_lines(tables: SalesTables, kinds: OperationKinds) -> DataFrame:
    """Return valid sale and return lines with a non-null `op_date`, negating `quantity` and `amount` for returns."""
    is_dated_sale_or_return = (
        col("op_type_id").isin(*kinds.sales, *kinds.returns)
        & col("op_date").isNotNull()
    )
    return to_signed_subtotals(
        get_valid_lines(tables, kinds).filter(is_dated_sale_or_return)
    )


def in_catalog(df: DataFrame, tables: SalesTables) -> DataFrame:
    """Filter to catalog products. Uses an inner join because Spark would push a semi-join below any aggregation."""
    return df.join(tables.product_catalog.select("product_id"), "product_id")


def star_join(tables: SalesTables, as_of: date, kinds: OperationKinds) -> DataFrame:
    """Join year-to-date lines to their operation and product, dropping lines with unmatched foreign keys."""
    return get_valid_lines(
        filter_to_period(tables, is_year_to_date(as_of)), kinds
    ).join(tables.product_catalog, "product_id")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add each line's `kind` and split its quantity and amount into sold and returned columns."""
    is_sale = col("sign") == SALE
    is_return = col("sign") == RETURN
    return lines.withColumns(
        {
            "kind": when(is_sale, "sale").when(is_return, "return").otherwise("other"),
            "sold_qty": when(is_sale, col("quantity")).otherwise(0),
            "returned_qty": when(is_return, col("quantity")).otherwise(0),
            "sold_amount": when(is_sale, col("amount")).otherwise(0),
            "returned_amount": when(is_return, col("amount")).otherwise(0),
        }
    )


def to_signed_subtotals(lines: DataFrame) -> DataFrame:
    """Convert each line to a signed subtotal: unchanged for sales, negated for returns and 0 for other types."""
    sign = col("sign")

    def apply_sign(value: Column) -> Column:
        return when(sign == SALE, value).when(sign == RETURN, -value).otherwise(0)

    return lines.withColumns(
        {
            "n_lines": lit(1).cast("bigint"),
            "quantity": apply_sign(col("quantity")),
            "amount": apply_sign(col("amount")),
            "low_sign": sign,
            "high_sign": sign,
        }
    )


def aggregate_subtotals(subtotals: DataFrame, *keys: str) -> DataFrame:
    """Aggregate `to_signed_subtotals` output, or earlier results of this function, by `keys`."""
    aggregated = subtotals.groupBy(*keys).agg(
        *(agg_func(name).alias(name) for name, agg_func in _SUBTOTAL_AGGREGATES.items())
    )
    return aggregated.withColumn("quantity", col("quantity").cast(QUANTITY_TOTAL))


def _accumulate_subtotals(subtotals: DataFrame, window: WindowSpec) -> DataFrame:
    return subtotals.withColumns(
        {
            name: agg_func(name).over(window)
            for name, agg_func in _SUBTOTAL_AGGREGATES.items()
        }
    )


def compute_net_totals(subtotals: DataFrame) -> DataFrame:
    """Convert subtotals to `net_quantity` and `net_revenue`.

    Each is the sum of sales minus the sum of returns, where lines of another kind contribute 0. A total
    is therefore null only if all its values are null and all lines are of the same kind.
    """
    null_fallback = when(col("low_sign") != col("high_sign"), 0)
    return subtotals.withColumns(
        {
            "net_quantity": coalesce("quantity", null_fallback).cast(QUANTITY_TOTAL),
            "net_revenue": coalesce("amount", null_fallback).cast(AMOUNT_TOTAL),
        }
    ).drop("quantity", "amount", "low_sign", "high_sign")


def compute_product_subtotals(
    tables: SalesTables, as_of: date | None, kinds: OperationKinds
) -> DataFrame:
    """Compute year-to-date subtotals per `product_id`, including products missing from the catalog."""
    return aggregate_subtotals(
        to_signed_subtotals(
            get_valid_lines(filter_to_period(tables, is_year_to_date(as_of)), kinds)
        ),
        "product_id",
    )


def compute_net_sales(
    tables: SalesTables, as_of: date | None, kinds: OperationKinds = OperationKinds()
) -> DataFrame:
    """Compute year-to-date net quantity and revenue for each catalog product that has a line of any type."""
    totals = compute_net_totals(compute_product_subtotals(tables, as_of, kinds)).join(
        tables.product_catalog, "product_id"
    )
    return totals.select(
        "product_id", "product_name", "sku", "net_quantity", "net_revenue"
    )


def revenue_desc_order() -> list[Column]:
    """Return the sort order for net sales: revenue descending with nulls last, then product id."""
    return [desc_nulls_last("net_revenue"), asc("product_id")]


def revenue_by_sku(sales: DataFrame, *keys: str) -> DataFrame:
    """Sum net revenue by SKU and any additional `keys`, then truncate it to whole euros as `revenue`."""
    return (
        sales.filter(col("sku").isNotNull())
        .groupBy(*keys, "sku")
        .agg(count("*").alias("n_products"), F.sum("net_revenue").alias("net_revenue"))
        .withColumn("revenue", truncate_revenue(col("net_revenue")))
    )


def compute_net_sales_as_of_runs(
    tables: SalesTables, runs: DataFrame, kinds: OperationKinds
) -> DataFrame:
    """Compute year-to-date net sales as of every `run_date` in `runs`, in a single pass over the lines.

    Each line is assigned to the first run of its year that includes it. Running totals carry it forward to later runs.
    """
    year_window = Window.partitionBy("year").orderBy("run_date")
    run_dates = runs.select("run_date", year("run_date").alias("year")).distinct()
    first_day = coalesce(
        date_add(lag("run_date").over(year_window), 1), year_start(col("run_date"))
    )
    numbered_runs = run_dates.withColumns(
        {"run_no": row_number().over(year_window), "first_day": first_day}
    )
    # Both lookups have at most one entry per calendar day, so they are safe to broadcast.
    run_by_day = numbered_runs.select(
        "year", "run_no", explode(sequence("first_day", "run_date")).alias("day")
    )
    runs_by_year = run_dates.groupBy("year").agg(
        sort_array(collect_list("run_date")).alias("runs")
    )

    operations = get_valid_operations(tables, kinds).withColumns(
        {"year": year("op_date"), "day": first_as_of_date(col("op_date"))}
    )
    lines = join_operation_lines(
        tables, operations.join(broadcast(run_by_day), ["year", "day"])
    )
    ytd_window = Window.partitionBy("product_id", "year").orderBy("run_no")
    running_totals = _accumulate_subtotals(
        aggregate_subtotals(to_signed_subtotals(lines), "product_id", "year", "run_no"),
        ytd_window,
    )
    num_runs_to_fill = coalesce("next_run_no", size("runs") + 1) - col("run_no")
    return (
        compute_net_totals(
            running_totals.withColumn("next_run_no", lead("run_no").over(ytd_window))
        )
        .join(tables.product_catalog, "product_id")
        .join(broadcast(runs_by_year), "year")
        .withColumn(
            "run_date", explode(F.slice("runs", col("run_no"), num_runs_to_fill))
        )
        .select(
            "run_date",
            "product_id",
            "product_name",
            "sku",
            "net_quantity",
            "net_revenue",
        )
    )


def join_revenue(products: DataFrame, revenue: DataFrame) -> DataFrame:
    """Add the whole-euro `revenue` for each row's `sku`, or null if that SKU has none."""
    return join_lookup(products, revenue.select("sku", "revenue"), "sku").select(
        *products.columns, "revenue"
    )
