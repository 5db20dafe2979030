"""Streaming job that aggregates sales lines into year-to-date totals per product."""

from datetime import date

from pyspark.sql import DataFrame

from pricelens.operators import sales
from pricelens.settings import OperationKinds
from pricelens.sources.inputs import SalesTables
from pricelens.sources.outputs import Output
from pricelens.streaming.files import catch_up
from pricelens.workspace import cached


def track_net_sales(
    tables: SalesTables, output: Output, as_of: date, kinds: OperationKinds
) -> DataFrame:
    """Add each `operation_lines` micro-batch to the year-to-date totals for `as_of` and return the totals.

    The other four tables are static, so the eligible operations are computed once and cached for all batches.
    """
    table_name = f"net_sales_totals/as_of={as_of}"
    eligible_df = (
        sales.get_valid_operations(tables, kinds)
        .filter(sales.is_year_to_date(as_of))
        .select("operation_id", "sign")
    )

    def sum_by_product(subtotals: DataFrame) -> DataFrame:
        return sales.aggregate_subtotals(subtotals, "product_id")

    with cached(eligible_df) as operations:

        def compute_subtotals(lines: DataFrame) -> DataFrame:
            return sum_by_product(
                sales.to_signed_subtotals(
                    sales.join_operation_lines(
                        tables._replace(operation_lines=lines), operations
                    )
                )
            )

        table = output.batch_table(
            table_name, compute_subtotals(tables.operation_lines).schema, sum_by_product
        )

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            table.apply(batch_id, compute_subtotals(batch_df))

        catch_up(
            tables.operation_lines, output.path(f"progress/{table_name}"), write_batch
        )
    return sales.compute_net_totals(table.read()).join(
        tables.product_catalog, "product_id"
    )
