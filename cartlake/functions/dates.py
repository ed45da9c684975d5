"""Arithmetic on timezone-naive timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def month_label(timestamp: Column) -> Column:
    """Format a date or timestamp as 'yyyy-MM'."""
    return F.date_format(timestamp.cast("date"), "yyyy-MM")


def label_year(month: Column) -> Column:
    """Extract the year from a 'yyyy-MM' label."""
    return F.substring_index(month, "-", 1).cast("int")


def month_number(timestamp: Column) -> Column:
    """Return the number of months since year zero, for computing calendar month differences."""
    return F.year(timestamp) * 12 + F.month(timestamp) - 1


def numbered_month_label(month_index: Column) -> Column:
    """Convert a `month_number` value to a 'yyyy-MM' label."""
    return month_label(
        F.make_date(F.floor(month_index / 12), month_index % 12 + 1, F.lit(1))
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from `start` to `end`, including fractional seconds."""
    return (end - start).cast("decimal(18,6)")


def days_between(start: Column, end: Column) -> Column:
    """Return the number of days from `start` to `end`, including fractional days."""
    return seconds_between(start, end).cast("double") / SECONDS_PER_DAY


def plus_seconds(timestamp: Column, seconds: Column) -> Column:
    """Add a number of seconds to a timestamp."""
    return timestamp + F.make_dt_interval(secs=seconds)
