"""Calendar helpers for `timestamp_ntz` values, all independent of the session time zone."""

import calendar
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    datediff,
    extract,
    lit,
    make_dt_interval,
    month,
    substring,
    to_date,
    trunc,
    year,
)


def month_bounds(year_month: str) -> tuple[date, date]:
    """Return the first and last day of a `yyyy-MM` month."""
    first_day = date.fromisoformat(f"{year_month}-01")
    _, days_in_month = calendar.monthrange(first_day.year, first_day.month)
    return first_day, first_day.replace(day=days_in_month)


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(to_date(timestamp), "month")


def month_label(timestamp: Column | str) -> Column:
    """Format the month as `yyyy-MM`."""
    return substring(to_date(timestamp).cast("string"), 1, 7)


def month_number(date_col: Column | str) -> Column:
    """Return the month as the integer `yyyyMM`."""
    return year(date_col) * 100 + month(date_col)


def truncate_to_minute(timestamp: Column) -> Column:
    """Truncate to the minute. Avoids `date_trunc`, which converts via the session time zone."""
    return timestamp - make_dt_interval(secs=extract(lit("second"), timestamp))


def days_between(start: Column | str, end: Column | str) -> Column:
    """Count calendar days from `start` to `end`, ignoring the time of day."""
    return datediff(to_date(end), to_date(start))


def days_since(timestamp: Column | str, as_of: date) -> Column:
    """Count calendar days from `timestamp` to the `as_of` date."""
    return days_between(timestamp, lit(as_of))
