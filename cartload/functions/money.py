"""Money arithmetic. Sums use decimals, so they do not depend on how rows are partitioned."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide

PRICE = "decimal(12,2)"
TOTAL = "decimal(22,2)"


def line_amount() -> Column:
    """Return the line item amount: price plus freight."""
    return col("price") + col("freight_value")


def total(amount: Column | str) -> Column:
    """Aggregate amounts into an exact decimal sum, or null if there are no rows."""
    return F.sum(amount).cast(TOTAL)


def rounded_ratio(numerator: Column, count: Column, result_type: str = PRICE) -> Column:
    """Divide using decimals rather than doubles, rounding half up to two decimal places."""
    return try_divide(numerator.cast(TOTAL), count).cast(result_type)
