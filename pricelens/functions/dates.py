"""Reporting periods and date formatting. Timestamps are timezone-naive, so the session time zone has no effect."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    date_format,
    lit,
    make_dt_interval,
    trunc,
    when,
)


def day(value: date | None) -> Column:
    """Return a date literal, or a date-typed null for `None`."""
    return lit(value and value.isoformat()).cast("date")


def interval(duration: timedelta) -> Column:
    """Return a day-time interval literal."""
    return make_dt_interval(secs=lit(duration.total_seconds()))


def interval_since_epoch(timestamp: Column) -> Column:
    """Return the wall-clock interval since 1970-01-01; Spark's `unix_` functions would apply a time zone."""
    return timestamp - lit("1970-01-01").cast("timestamp_ntz")


def year_start(date_col: Column) -> Column:
    """Truncate a date to 1 January of its year."""
    return trunc(date_col, "year")


def in_year_to_date(timestamp: Column, as_of: Column) -> Column:
    """Check whether `timestamp` is between 00:00 on 1 January and 00:00 on `as_of`, inclusive."""
    return timestamp.between(
        year_start(as_of).cast("timestamp_ntz"), as_of.cast("timestamp_ntz")
    )


def first_as_of_date(timestamp: Column) -> Column:
    """Return the earliest `as_of` cutoff at or after `timestamp`: the same day at midnight, otherwise the next."""
    event_date = timestamp.cast("date")
    return when(timestamp == event_date.cast("timestamp_ntz"), event_date).otherwise(
        date_add(event_date, 1)
    )


def day_stamp(date_col: Column) -> Column:
    """Format a date as yyyy-MM-dd."""
    return date_format(date_col.cast("date"), "yyyy-MM-dd")


def month_stamp(date_col: Column) -> Column:
    """Format a date as yyyy-MM."""
    return date_format(date_col.cast("date"), "yyyy-MM")
