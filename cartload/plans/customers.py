"""Queries on customer value, loyalty and growth."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cartload.functions.geo import Point
from cartload.marketplace import Marketplace
from cartload.operators import customers, growth, orders
from cartload.plans.defaults import AS_OF, SAO_PAULO
from cartload.sources.folders import read_input


def customer_segments(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each buyer's recency, frequency and monetary (RFM) metrics and value segment."""
    return customers.customer_segments(
        Marketplace(spark, data_dir).customer_spend, as_of
    )


def person_segments(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return value segments per person, merging their accounts to identify more repeat buyers."""
    spend = Marketplace(spark, data_dir).by_person().customer_spend
    return customers.customer_segments(spend, as_of).withColumnRenamed(
        "customer_id", "person_id"
    )


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count and average spend per value segment."""
    return customers.segment_distribution(customer_segments(spark, data_dir))


def loyalty_segments(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, k: int = 100
) -> DataFrame:
    """Return the top `k` customers by lifetime value, with their loyalty segment."""
    marketplace = Marketplace(spark, data_dir)
    profiles = customers.customer_profiles(
        marketplace.customers, marketplace.order_totals, as_of
    )
    return customers.top_customers_by_lifetime_value(profiles, k)


def churn_status(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Assign each buyer a churn status based on days since their last purchase."""
    return customers.churn_status(Marketplace(spark, data_dir).customer_spend, as_of)


def top_customers_by_orders(
    spark: SparkSession, data_dir: str, k: int = 100
) -> DataFrame:
    """Return the top `k` customers by order count, with their lifetime value."""
    return orders.top_customers_by_orders(Marketplace(spark, data_dir).order_totals, k)


def customers_near(
    spark: SparkSession,
    data_dir: str,
    lon: float = SAO_PAULO.lon,
    lat: float = SAO_PAULO.lat,
    radius_m: float = 50_000.0,
    k: int = 10,
) -> DataFrame:
    """Return the `k` nearest customers within `radius_m` metres of a point."""
    marketplace = Marketplace(spark, data_dir)
    return customers.customers_near(marketplace.customers, Point(lon, lat), radius_m, k)


def customer_acquisition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new customers per signup month."""
    marketplace = Marketplace(spark, data_dir)
    return growth.acquisition(marketplace.customers, marketplace.orders)


def customer_activation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of customers who have ordered and the average days to activation."""
    marketplace = Marketplace(spark, data_dir)
    return growth.activation(marketplace.customers, marketplace.orders)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly retention rate of each first-purchase cohort."""
    return growth.cohort_retention(Marketplace(spark, data_dir).orders)


def referral_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count referrals from one known customer to another."""
    referrals = read_input(spark, data_dir, "customer_referrals")
    return growth.referral_count(referrals, Marketplace(spark, data_dir).customers)


def growth_funnel_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly acquisition, activation, retention, revenue and referral metrics."""
    marketplace = Marketplace(spark, data_dir)
    referrals = read_input(spark, data_dir, "customer_referrals")
    return growth.monthly_funnel(
        marketplace.customers, marketplace.orders, marketplace.order_rollup, referrals
    )
