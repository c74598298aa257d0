"""Arithmetic helpers for reports that handle null aggregates and division by zero."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, try_divide


def zero_if_null(value: Column | str) -> Column:
    """Replace null with zero."""
    return coalesce(value, lit(0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, or null if the denominator is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def percentage(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is zero."""
    return safe_divide(part * 100, total)
