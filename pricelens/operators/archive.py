"""Select, parse and combine archived report files."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    collect_set,
    explode,
    explode_outer,
    get,
    lit,
    nullif,
    octet_length,
    posexplode,
    sort_array,
    transform,
    when,
)

from pricelens.functions import sheet_text
from pricelens.functions.csv_text import split_fields, split_records
from pricelens.functions.dates import day, month_stamp
from pricelens.partitioning import join_lookup, read_in_shards

_N_FIXED_COLUMNS = len(sheet_text.FIXED_HEADER)
_RECORD_KEY = ("report_date", "manufacturer", "row_no")


def build_delivery_manifest(report_files: DataFrame, report_date: date) -> DataFrame:
    """List the CSV files whose name contains `report_date`, with their manufacturer (if any) and size.

    The size comes from the `n_bytes` column when present, to avoid reading file contents.
    """
    name = col("file_name")
    size = (
        col("n_bytes")
        if "n_bytes" in report_files.columns
        else octet_length("file_text").cast("bigint")
    )
    matches_report_date = sheet_text.date_from_name(name) == day(report_date)
    return report_files.filter(
        name.endswith(sheet_text.FILE_SUFFIX) & name.contains(str(report_date))
    ).select(
        "file_name",
        when(matches_report_date, sheet_text.manufacturer_from_name(name)).alias(
            "manufacturer"
        ),
        month_stamp(day(report_date)).alias("month_stamp"),
        size.alias("n_bytes"),
    )


def parse_file_records(report_files: DataFrame) -> DataFrame:
    """Parse each file into one row per record, with its `fields`, its `row_no` and the file's `header`.

    Row 0 is the header and represents the file itself. `problem` gives the reason a file or record is
    invalid, and an invalid file yields only row 0. The raw `record` is kept only for invalid rows.
    """
    name = col("file_name")
    files = (
        read_in_shards(report_files, "file_name")
        .select(
            "file_name",
            sheet_text.date_from_name(name).alias("report_date"),
            sheet_text.manufacturer_from_name(name).alias("manufacturer"),
            split_records(col("file_text")).alias("records"),
        )
        .withColumn("header", split_fields(get("records", 0)))
    )
    file_error = (
        when(col("report_date").isNull(), "not_a_report_name")
        .when(col("records").isNull(), "unreadable")
        .when(
            ~F.slice("header", 1, _N_FIXED_COLUMNS).eqNullSafe(
                lit(list(sheet_text.FIXED_HEADER))
            ),
            "foreign_header",
        )
    )
    records_to_parse = when(col("problem").isNull(), col("records")).otherwise(
        array(get("records", 0))
    )
    records = (
        files.withColumn("problem", file_error)
        .select("*", posexplode(records_to_parse).alias("row_no", "record"))
        .drop("records")
    )
    record_error = when(F.size("fields") != F.size("header"), "wrong_field_count")
    return (
        records.withColumn("fields", split_fields(col("record")))
        .withColumn("problem", coalesce("problem", record_error))
        .withColumn("record", when(col("problem").isNotNull(), col("record")))
    )


def skipped(records: DataFrame) -> DataFrame:
    """Return the files and records that `parse_file_records` flagged as invalid."""
    return records.filter(col("problem").isNotNull()).select(
        "file_name", "row_no", "problem", "record"
    )


def _filter_product_records(records: DataFrame) -> DataFrame:
    return records.filter(col("problem").isNull() & (col("row_no") > 0))


def _file_shops() -> Column:
    return F.slice("header", _N_FIXED_COLUMNS + 1, F.size("header") - _N_FIXED_COLUMNS)


def _get_shop_cell(shop: Column) -> Column:
    """Return the record's text in the first column for `shop`, or null if it is empty or the column is missing."""
    shop_position = nullif(array_position(col("file_shops"), shop), lit(0)).cast("int")
    return nullif(get("fields", shop_position + (_N_FIXED_COLUMNS - 1)), lit(""))


def combine_records(records: DataFrame) -> DataFrame:
    """Combine valid rows from `parse_file_records`, aligning `prices` with all `shops` for their report date."""
    headers = records.filter(col("problem").isNull() & (col("row_no") == 0))
    shops_by_date = (
        headers.select("report_date", explode_outer(_file_shops()).alias("shop"))
        .groupBy("report_date")
        .agg(sort_array(collect_set("shop")).alias("shops"))
    )
    text_columns = ("title", "sku_text", "revenue_text", "change_text")
    products = _filter_product_records(records).withColumn("file_shops", _file_shops())
    return join_lookup(products, shops_by_date, "report_date", "inner").select(
        *_RECORD_KEY,
        *(get("fields", index).alias(name) for index, name in enumerate(text_columns)),
        "shops",
        transform("shops", _get_shop_cell).alias("prices"),
    )


def unpivot_prices(records: DataFrame) -> DataFrame:
    """Unpivot to one typed row per valid record and shop with a non-empty `cell`. `price` is null if not numeric."""
    title, sku, revenue, gap = (
        get("fields", index) for index in range(_N_FIXED_COLUMNS)
    )
    products = _filter_product_records(records).select(
        *_RECORD_KEY,
        title.alias("title"),
        sheet_text.parse_sku(sku).alias("sku"),
        sheet_text.parse_revenue(revenue).alias("revenue"),
        sheet_text.parse_gap(gap).alias("gap_pct"),
        _file_shops().alias("file_shops"),
        "fields",
    )
    return (
        products.withColumn("shop", explode(array_distinct("file_shops")))
        .withColumn("cell", _get_shop_cell(col("shop")))
        .filter(col("cell").isNotNull())
        .withColumn("price", sheet_text.parse_price(col("cell")))
        .drop("file_shops", "fields")
    )
