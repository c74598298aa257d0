"""Strict parsing of exported strings. Malformed values become null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, substring_index, trim, when

from cartload.functions.money import PRICE

# The only accepted timestamp and number formats. Spark's casts alone would also
# accept date-only values, time zones, exponents and 'NaN'.
TIME_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
NUMBER_PATTERN = r"\A *[+-]?[0-9]{1,9}([.][0-9]+)? *\z"


def to_time(text: Column) -> Column:
    """Parse `yyyy-MM-dd HH:mm:ss` text as a `timestamp_ntz`, or return null if it is invalid."""
    return when(text.rlike(TIME_PATTERN), text.try_cast("timestamp_ntz"))


def to_money(text: Column) -> Column:
    """Parse text as a decimal rounded to cents, with ties rounded away from zero."""
    return _numeric_text_or_null(text).cast(PRICE)


def to_whole(text: Column) -> Column:
    """Parse text as an integer, truncating towards zero."""
    return substring_index(_numeric_text_or_null(text), ".", 1).cast("int")


def to_double(text: Column) -> Column:
    """Parse text as a double."""
    return _numeric_text_or_null(text).cast("double")


def is_negative(text: Column) -> Column:
    """Check whether the text is a negative number before rounding. Never returns null."""
    return coalesce(_numeric_text_or_null(text).rlike(r"\A-.*[1-9]"), lit(False))


def is_between(text: Column, lower: int, upper: int) -> Column:
    """Check whether the unrounded number is within positive integer bounds. Never returns null."""
    int_part = to_whole(text)
    has_fraction = text.rlike(r"[.]0*[1-9]").cast("int")
    return coalesce(
        (int_part >= lower) & (int_part + has_fraction <= upper), lit(False)
    )


def _numeric_text_or_null(text: Column) -> Column:
    return when(text.rlike(NUMBER_PATTERN), trim(text))
