"""Data quality checks for the sales tables: primary keys, control totals, lines dropped by joins and duplicate SKUs."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    grouping,
    inline,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import DecimalType

from pricelens.functions.money import AMOUNT_TOTAL, total
from pricelens.operators.sales import is_year_to_date
from pricelens.sources.inputs import SalesTables
from pricelens.sources.schemas import SALES_KEYS

BROKEN_LINE_REASONS = ("no_operation", "no_product", "no_type", "no_partner", "no_date")


def validate_primary_keys(tables: SalesTables) -> None:
    """Raise if a primary key is null or duplicated, since joins would then drop or duplicate lines."""
    key_dfs = (
        getattr(tables, name).select(
            lit(f"{name}.{key}").alias("column"), col(key).alias("id")
        )
        for name, key in SALES_KEYS.items()
    )
    key_counts = reduce(DataFrame.unionByName, key_dfs).groupBy("column", "id").count()
    violations = (
        key_counts.filter(col("id").isNull() | (col("count") > 1))
        .groupBy("column")
        .count()
        .collect()
    )
    if violations:
        raise ValueError(
            f"Keys are null or repeated; faulty values per column: {dict(sorted(violations))}"
        )


def _compute_column_totals(table_name: str, df: DataFrame) -> DataFrame:
    """Compute a table's control totals in a single scan, using one grouping set per column.

    The grouping yields one row per column and distinct value, with all other columns null. The first
    non-null column, if any, therefore holds the row's value.
    """
    columns = df.columns
    column_name = coalesce(*(when(grouping(column) == 0, column) for column in columns))
    value_counts = df.groupingSets([[column] for column in columns], *columns).agg(
        column_name.alias("column_name"), count("*").alias("n")
    )
    non_null_count = coalesce(
        *(when(col(column).isNotNull(), col("n")) for column in columns)
    )
    decimal_columns = [
        col(f.name) for f in df.schema if isinstance(f.dataType, DecimalType)
    ]
    amount = coalesce(*decimal_columns, lit(None).cast("decimal(15,4)")) * col("n")
    totals = value_counts.groupBy("column_name").agg(
        F.sum("n").alias("n_rows"),
        F.sum(when(non_null_count.isNull(), col("n"))).alias("n_null"),
        count(non_null_count).alias("n_distinct"),
        F.sum(amount).cast("decimal(38,4)").alias("total"),
    )
    return totals.withColumn("table_name", lit(table_name))


def compute_control_totals(tables: SalesTables) -> DataFrame:
    """Return row, null and exact distinct counts per table and column, plus exact sums for decimal columns."""
    tables_by_name = tables._asdict()
    totals = reduce(
        DataFrame.unionByName,
        (_compute_column_totals(name, df) for name, df in tables_by_name.items()),
    )
    columns = (
        struct(lit(name).alias("table_name"), lit(column).alias("column_name"))
        for name, df in tables_by_name.items()
        for column in df.columns
    )
    expected = totals.sparkSession.range(1).select(inline(array(*columns)))
    return expected.join(totals, ["table_name", "column_name"], "left").fillna(
        0, ["n_rows", "n_null", "n_distinct"]
    )


def classify_line_outcomes(tables: SalesTables, as_of: date) -> DataFrame:
    """Label each line with the first `reason` that excludes it from the year-to-date summary, or `counted`.

    Lines with one of the `BROKEN_LINE_REASONS` keep their columns, so only exact duplicates are grouped. The
    remaining majority is aggregated to one row per reason. Each row includes `n_lines` and their unsigned `amount`.
    """

    def with_match_flag(
        df: DataFrame, lookup: DataFrame, join_key: str, flag_name: str
    ) -> DataFrame:
        return df.join(
            lookup.select(join_key, lit(True).alias(flag_name)), join_key, "left"
        )

    operations = with_match_flag(
        tables.sale_operations, tables.operation_types, "op_type_id", "has_type"
    )
    operations = with_match_flag(
        operations, tables.partners, "partner_id", "has_partner"
    ).select(
        "operation_id",
        when(col("has_type").isNull(), "no_type")
        .when(col("has_partner").isNull(), "no_partner")
        .when(col("op_date").isNull(), "no_date")
        .when(~is_year_to_date(as_of), "out_of_period")
        .otherwise("counted")
        .alias("fate"),
    )
    lines = tables.operation_lines.join(operations, "operation_id", "left")
    reason = (
        when(col("fate").isNull(), "no_operation")
        .when(col("has_product").isNull(), "no_product")
        .otherwise(col("fate"))
    )
    is_broken = col("reason").isin(*BROKEN_LINE_REASONS)
    return (
        with_match_flag(lines, tables.product_catalog, "product_id", "has_product")
        .withColumns({"reason": reason, "amount": col("quantity") * col("unit_price")})
        .groupBy(
            *(
                when(is_broken, col(name)).alias(name)
                for name in tables.operation_lines.columns
            ),
            "reason",
        )
        .agg(count("*").alias("n_lines"), F.sum("amount").alias("amount"))
    )


def aggregate_line_outcomes(outcomes: DataFrame) -> DataFrame:
    """Sum the line counts and amounts from `classify_line_outcomes` by reason."""
    return outcomes.groupBy("reason").agg(
        F.sum("n_lines").alias("n_lines"), total("amount", AMOUNT_TOTAL).alias("amount")
    )


def find_duplicate_skus(catalog: DataFrame, net_sales: DataFrame) -> DataFrame:
    """Return SKUs shared by multiple products, with the product IDs and the number that have sales."""
    return (
        catalog.filter(col("sku").isNotNull())
        .join(
            net_sales.select("product_id", lit(True).alias("traded")),
            "product_id",
            "left",
        )
        .groupBy("sku")
        .agg(
            count("*").alias("n"),
            sort_array(collect_list("product_id")).alias("product_ids"),
            count_distinct("product_name").alias("n_names"),
            count("traded").alias("n_traded"),
        )
        .filter(col("n") > 1)
    )
