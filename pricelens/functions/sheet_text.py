"""Formatting and parsing of report sheet file names and cell values."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_string,
    lit,
    regexp_extract,
    regexp_replace,
    when,
)

from pricelens.functions.dates import day_stamp
from pricelens.functions.money import to_price
from pricelens.functions.text import extract_group

# Fixed strings used in report sheets and their file names.
FIXED_HEADER = ("title", "SKU", "Revenue", "Change (%)")
CHEAPEST_HEADER = "Cheapest"
MISSING_SKU = "Not found"
EURO_SUFFIX = " €"
FILE_PREFIX = "price_report_"
COMBINED_PREFIX = "price_report "
FILE_SUFFIX = ".csv"

_FILE_NAME = (
    rf"(?s)\A{FILE_PREFIX}(.+) ([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})\Q{FILE_SUFFIX}\E\z"
)


def sheet_file_name(manufacturer: Column, report_date: Column) -> Column:
    """Build the file name for a manufacturer's sheet."""
    return concat(
        lit(FILE_PREFIX),
        manufacturer,
        lit(" "),
        day_stamp(report_date),
        lit(FILE_SUFFIX),
    )


def combined_file_name(report_date: Column, part_number: Column) -> Column:
    """Build the file name for one part of the combined sheet covering all manufacturers."""
    return format_string(
        f"{COMBINED_PREFIX}%s part %05d{FILE_SUFFIX}",
        day_stamp(report_date),
        part_number,
    )


def manufacturer_from_name(file_name: Column) -> Column:
    """Extract the full manufacturer name from a `sheet_file_name`; null if the format doesn't match."""
    return extract_group(file_name, _FILE_NAME)


def date_from_name(file_name: Column) -> Column:
    """Extract the date from a `sheet_file_name`; null if the format doesn't match or the date is invalid."""
    return regexp_extract(file_name, _FILE_NAME, 2).try_cast("date")


def _or_empty(text: Column) -> Column:
    return coalesce(text, lit(""))


def format_sku(sku: Column) -> Column:
    """Return the SKU, or `Not found` if it is null."""
    return coalesce(sku, lit(MISSING_SKU))


def format_revenue(revenue: Column) -> Column:
    """Format whole euros as `1234 €`; null becomes an empty string."""
    return _or_empty(concat(revenue.cast("string"), lit(EURO_SUFFIX)))


def format_gap(gap: Column) -> Column:
    """Format a two-decimal gap as `3.12%` or `-20.0%`, dropping one trailing zero; null becomes an empty string."""
    return _or_empty(concat(regexp_replace(gap.cast("string"), "0$", ""), lit("%")))


def format_price(price: Column) -> Column:
    """Format a price with a decimal point and two decimal places; null becomes an empty string."""
    return _or_empty(price.cast("string"))


def _extract_number(cell: Column, suffix: str, whole_part: bool = False) -> Column:
    return regexp_extract(
        cell, rf"\A((-?[0-9]+)(?:\.[0-9]+)?){suffix}\z", 2 if whole_part else 1
    )


def parse_sku(cell: Column) -> Column:
    """Parse the SKU from a cell; null if the cell is empty or `Not found`."""
    return when(~cell.isin("", MISSING_SKU), cell)


def parse_revenue(cell: Column) -> Column:
    """Parse whole euros from a cell like `123 €` or `123.0 €`; null for any other format."""
    return _extract_number(cell, EURO_SUFFIX, whole_part=True).try_cast("bigint")


def parse_gap(cell: Column) -> Column:
    """Parse the price gap from a cell like `-3.5%`; null for any other format."""
    return to_price(_extract_number(cell, "%"), precision=18)


def parse_price(cell: Column) -> Column:
    """Parse the price from a cell containing only a plain number; null for any other format."""
    return to_price(_extract_number(cell, ""))
