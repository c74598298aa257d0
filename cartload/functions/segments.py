"""Business rules for customer segmentation. Rules are checked in order; the first match wins."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

# (segment, minimum line items, minimum spend)
VALUE_TIERS = (("VIP", 3, 300), ("Regular", 2, 150))

# (segment, maximum days since the last purchase, minimum orders)
LOYALTY_TIERS = (("Champions", 90, 5), ("Loyal", 180, 3))

# (status, exclusive lower bound on days since the last purchase)
CHURN_TIERS = (("Churned", 180), ("At Risk", 90), ("Active", 30))


def value_segment(
    frequency: Column,
    spend: Column,
    tiers: Sequence[tuple[str, int, int]] = VALUE_TIERS,
) -> Column:
    """Segment by line item count and spend, falling back to 'One-time' or 'Low-value'."""
    rules = [
        (name, (frequency >= min_items) & (spend >= min_spend))
        for name, min_items, min_spend in tiers
    ]
    return _first_match([*rules, ("One-time", frequency == 1)], otherwise="Low-value")


def loyalty_segment(
    recency: Column,
    orders: Column,
    tiers: Sequence[tuple[str, int, int]] = LOYALTY_TIERS,
) -> Column:
    """Segment by days since the last purchase and order count, falling back to 'At Risk'."""
    rules = [
        (name, (recency <= max_days) & (orders >= min_orders))
        for name, max_days, min_orders in tiers
    ]
    return _first_match(rules, otherwise="At Risk")


def churn_label(
    recency: Column, tiers: Sequence[tuple[str, int]] = CHURN_TIERS
) -> Column:
    """Label by days since the last purchase; 'Very Active' if null or no tier matches."""
    return _first_match(
        [(name, recency > days) for name, days in tiers], otherwise="Very Active"
    )


def _first_match(rules: Iterable[tuple[str, Column]], otherwise: str) -> Column:
    return coalesce(
        *(when(condition, name) for name, condition in rules), lit(otherwise)
    )
