"""Checked narrowing casts, money totals and percentages."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(10,2)"
MONEY_TOTAL = "decimal(20,2)"
_MAX_CENTS = 10**10 - 1


def is_finite(value: Column) -> Column:
    """Check whether a number is neither infinite nor NaN (Spark orders NaN above infinity)."""
    return F.abs(value.cast("double")) < float("inf")


def to_smallint(name: str) -> Column:
    """Cast the column to a 16-bit integer, failing the job on overflow."""
    return _checked_cast(name, "smallint")


def to_money(name: str) -> Column:
    """Round the column to cents, half away from zero, failing the job on overflow.

    NaN and infinite values become null.
    """
    # Casting double to decimal goes through a string, which is slow and only needed near half-cent
    # rounding boundaries.
    cents = F.col(name) * 100
    use_fast_path = (F.abs(cents - F.rint(cents)) < 0.49) & (F.abs(cents) < _MAX_CENTS)
    rounded = F.rint(cents).cast("long").cast("decimal(10,0)") * Decimal("0.01")
    return F.when(use_fast_path, rounded.cast(MONEY)).otherwise(
        _checked_cast(name, MONEY)
    )


def _checked_cast(name: str, data_type: str) -> Column:
    # With ANSI mode off, a plain cast would silently wrap or return null on overflow.
    value = F.col(name)
    message = F.concat(
        F.lit(f"{name} does not fit {data_type}: "), value.cast("string")
    )
    return F.coalesce(
        value.try_cast(data_type), F.when(is_finite(value), F.raise_error(message))
    )


def money_sum(amount: Column | str) -> Column:
    """Sum amounts exactly, keeping a fixed decimal type across repeated aggregations."""
    return F.sum(amount).cast(MONEY_TOTAL)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with zero."""
    return F.coalesce(value, F.lit(0))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if either input is null or `denominator` is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(part: Column, total: Column) -> Column:
    """Return `part` as an unrounded percentage of `total`."""
    return ratio(part * 100, total)


def rounded_percent(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, rounded half up to two decimal places.

    Decimal division avoids floating-point error, which would round 1.005 down as 1.00499...
    """
    percentage = F.try_divide(part.cast(MONEY_TOTAL) * 100, total.cast(MONEY_TOTAL))
    return F.round(percentage, 2).cast("double")
