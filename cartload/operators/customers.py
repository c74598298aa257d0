"""Customer value, loyalty and location metrics."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, to_date

from cartload.functions import geo
from cartload.functions.arithmetic import zero_if_null, safe_divide
from cartload.functions.money import total
from cartload.functions.periods import days_since
from cartload.functions.segments import churn_label, loyalty_segment, value_segment
from cartload.operators.facts import PURCHASED_AT
from cartload.operators.joins import balanced_join
from cartload.operators.ranking import first_by_key


def customer_spend(sold_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate last purchase, line count (`frequency`), spend and order count per known customer.

    `sold_orders` is the output of `facts.sold_orders`, so orders without lines are excluded.
    """
    spend = sold_orders.groupBy("customer_id").agg(
        F.max(PURCHASED_AT).alias("last_purchase_date"),
        F.sum("line_count").alias("frequency"),
        total("total_amount").alias("monetary_value"),
        count("*").alias("order_count"),
    )
    return customers.select("customer_id", "customer_state").join(spend, "customer_id")


def customer_segments(spend: DataFrame, as_of: date) -> DataFrame:
    """Return each buyer's recency, frequency and monetary value (RFM) and value segment."""
    return spend.drop("order_count").withColumns(
        {
            "recency_days": days_since("last_purchase_date", as_of),
            "customer_segment": value_segment(col("frequency"), col("monetary_value")),
        }
    )


def segment_distribution(segments: DataFrame) -> DataFrame:
    """Return the customer count and average spend per value segment."""
    return segments.groupBy("customer_segment").agg(
        count("*").alias("customer_count"),
        safe_divide(F.sum("monetary_value"), count("*")).alias("avg_spend"),
    )


def churn_status(spend: DataFrame, as_of: date) -> DataFrame:
    """Assign each buyer a churn status based on the days since their last purchase."""
    recency_days = days_since("last_purchase_date", as_of)
    return spend.select(
        "customer_id",
        "last_purchase_date",
        recency_days.alias("days_since_last_purchase"),
        churn_label(recency_days).alias("status"),
    )


def customer_profiles(
    customers: DataFrame, order_totals: DataFrame, as_of: date
) -> DataFrame:
    """Add order metrics and a loyalty `segment` to all customers, including those without orders.

    `order_totals` is the output of `facts.order_totals`. A missing signup date falls back to the
    first purchase date.
    """
    order_history = order_totals.groupBy("customer_id").agg(
        count("*").alias("total_orders"),
        total("total_amount").alias("lifetime_value"),
        F.min(PURCHASED_AT).alias("first_purchase_date"),
        F.max(PURCHASED_AT).alias("last_purchase_date"),
    )
    recency = days_since("last_purchase_date", as_of)
    return customers.join(order_history, "customer_id", "left").withColumns(
        {
            "total_orders": zero_if_null("total_orders"),
            "lifetime_value": zero_if_null("lifetime_value"),
            "avg_order_value": safe_divide(col("lifetime_value"), col("total_orders")),
            "signup_date": coalesce("signup_date", to_date("first_purchase_date")),
            "recency": recency,
            "segment": loyalty_segment(recency, col("total_orders")),
        }
    )


def top_customers_by_lifetime_value(profiles: DataFrame, k: int = 100) -> DataFrame:
    """Return the top `k` customers by lifetime value, with their loyalty segment."""
    return (
        profiles.select(
            "customer_id",
            col("customer_city").alias("city"),
            col("customer_state").alias("state"),
            "recency",
            col("total_orders").alias("frequency"),
            col("lifetime_value").alias("monetary"),
            col("segment").alias("rfm_segment"),
        )
        .orderBy(desc("monetary"), "customer_id")
        .limit(k)
    )


def customers_near(
    customers: DataFrame, centre: geo.Point, radius_m: float = 50_000, k: int = 10
) -> DataFrame:
    """Return the `k` nearest customers within `radius_m` of `centre`."""
    lon, lat = col("lon"), col("lat")
    return (
        customers.filter(
            geo.is_valid_coordinate(lon, lat)
            & geo.in_bounding_box(lon, lat, centre, radius_m)
        )
        .select("customer_id", "customer_city", "customer_state", lon, lat)
        .withColumn("distance_m", geo.haversine_distance_m(lon, lat, centre))
        .filter(col("distance_m") <= radius_m)
        .orderBy("distance_m", "customer_id")
        .limit(k)
    )


def merge_accounts(
    customers: DataFrame, orders: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return customers and orders with `customer_id` remapped from account id to person id.

    A person with several accounts would otherwise look like several one-time buyers. Customers are
    deduplicated, keeping the first account's address. An account with no `customer_unique_id`
    keeps its own id. Orders with no matching account get a null `customer_id`.
    """
    person_id = coalesce("customer_unique_id", "customer_id")
    unique_customers = first_by_key(
        customers.withColumn("customer_id", person_id), ["customer_id"]
    )
    id_mapping = customers.select("customer_id", person_id.alias("person_id"))
    mapped_orders = balanced_join(orders, id_mapping, "customer_id", "left")
    return unique_customers, mapped_orders.withColumn(
        "customer_id", col("person_id")
    ).select(*orders.columns)
