"""Exact decimal arithmetic for prices, price gaps and revenue."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    lit,
    regexp_replace,
    split,
    translate,
    try_divide,
    try_element_at,
)

from pricelens.functions.text import NO_BREAK_SPACE, trim_white_space

PRICE = "decimal(12,2)"
PERCENT = "decimal(18,2)"
QUANTITY_TOTAL = "decimal(28,3)"
AMOUNT_TOTAL = "decimal(38,7)"

# Digits past the 20th decimal place only matter for distinguishing a rounding tie from a value just above it.
_LONG_FRACTION = r"(\.[0-9]{20})0*+[1-9][0-9]*+\z"

# Exponents that the decimal cast can't handle although the value is effectively zero, e.g. 0e99 or 1e-999999999.
_REDUNDANT_EXPONENT = r"(?:(\A[+-]?[0.]++)[eE]\+?[0-9]++|[eE]-0*+[1-9][0-9]{4,}+)\z"


def to_price(text: Column, precision: int = 12) -> Column:
    """Parse a number with a decimal point and round half to even to two places; null if invalid or on overflow."""
    normalized = regexp_replace(
        regexp_replace(text, _LONG_FRACTION, "$11"), _REDUNDANT_EXPONENT, "$1e-9999"
    )
    unrounded = normalized.try_cast(f"decimal(38,{40 - precision})")
    return bround(unrounded, 2).try_cast(f"decimal({precision},2)")


def extract_euro_amount(text: Column, from_last: int = 1) -> Column:
    """Extract the text before the nth-last euro sign, with a decimal point and no thousands separators."""
    raw_amount = try_element_at(split(text, "€"), lit(-1 - from_last))
    return translate(trim_white_space(raw_amount), f",{NO_BREAK_SPACE}", ".")


def parse_euro_price(text: Column, from_last: int = 1) -> Column:
    """Parse the price before the last euro sign; `from_last=2` returns the preceding strikethrough price."""
    return to_price(extract_euro_amount(text, from_last))


def gap_percent(own_price: Column, other_price: Column) -> Column:
    """Return the percentage by which `other_price` exceeds `own_price`; null if `own_price` is zero."""
    return bround(try_divide((other_price - own_price) * 100, own_price), 2).cast(
        PERCENT
    )


def truncate_revenue(amount: Column) -> Column:
    """Truncate an amount toward zero to whole euros; null on 64-bit overflow."""
    return amount.try_cast("bigint")


def subtract_amounts(minuend: Column, subtrahend: Column) -> Column:
    """Subtract two totals exactly. At maximum precision Spark would round off the seventh decimal place."""
    return minuend.cast("decimal(37,7)") - subtrahend.cast("decimal(37,7)")


def total(value: Column | str, data_type: str) -> Column:
    """Sum a column and cast the result to `data_type`, treating nulls as 0."""
    return coalesce(F.sum(value).cast(data_type), lit(0).cast(data_type))
