"""Growth funnel metrics: acquisition, activation, retention, revenue and referral.

A purchase is any order with a customer id and a purchase time, regardless of status or lines.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    create_map,
    explode,
    lit,
    months_between,
    to_date,
)

from cartload.functions.arithmetic import zero_if_null, percentage
from cartload.functions.money import total
from cartload.functions.periods import days_between, month_start
from cartload.operators.facts import PURCHASED_AT
from cartload.operators.joins import known, union_by_name


def acquisition(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Count new customers per signup month, which is null if there is no signup or purchase."""
    return (
        _build_customer_lifecycles(customers, orders)
        .groupBy(month_start("signup_date").alias("signup_month"))
        .agg(count("*").alias("new_customers"))
    )


def activation(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Count known customers with a purchase and average their days from signup to first order."""
    return _build_customer_lifecycles(customers, orders).agg(
        count("first_purchase").alias("customers_with_first_order"),
        avg(days_between("signup_date", "first_purchase")).alias(
            "avg_days_to_first_order"
        ),
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly active customers and retention for cohorts by first-purchase month."""
    active_months = _purchase_months(orders).select(
        month_start("first_purchase").alias("cohort_month"),
        explode("months").alias("month"),
    )
    month_offset = months_between("month", "cohort_month").cast("int")
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        active_months.groupBy("cohort_month", month_offset.alias("month_number"))
        .agg(count("*").alias("active_customers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn(
            "retention_rate", percentage(col("active_customers"), col("cohort_size"))
        )
    )


def referral_count(referrals: DataFrame, customers: DataFrame) -> DataFrame:
    """Return one row with the total and distinct referral counts between known customers."""
    pairs = referrals.groupBy("referrer_id", "referred_id").count()
    return _filter_known_referrals(pairs, customers).agg(
        zero_if_null(F.sum("count")).alias("total_referrals"),
        count("*").alias("distinct_referrals"),
    )


def monthly_funnel(
    customers: DataFrame, orders: DataFrame, rollup: DataFrame, referrals: DataFrame
) -> DataFrame:
    """Compute new, activated and returning customers, revenue and referrals per month.

    `rollup` is `facts.order_rollup`. Each stage is converted to dated events so that a single
    aggregation can count them all.
    """
    first_month = month_start("first_purchase")
    months_by_stage = create_map(
        *(lit("new"), array(month_start("signup_date"))),
        *(lit("activated"), array(first_month)),
        *(lit("returning"), array_remove("months", first_month)),
    )
    lifecycle_events = (
        _build_customer_lifecycles(customers, orders)
        .select(explode(months_by_stage).alias("stage", "months"))
        .select("stage", explode("months").alias("month_start"))
    )
    referral_events = _filter_known_referrals(referrals, customers).select(
        lit("referral").alias("stage"), month_start("referred_at").alias("month_start")
    )
    revenue = rollup.select(month_start("order_date").alias("month_start"), "revenue")
    stage = col("stage")
    return (
        union_by_name([lifecycle_events, referral_events, revenue])
        .filter(col("month_start").isNotNull())
        .groupBy("month_start")
        .agg(
            count_if(stage == "new").alias("new_customers"),
            count_if(stage == "activated").alias("activated_customers"),
            count_if(stage == "returning").alias("returning_customers"),
            zero_if_null(total("revenue")).alias("revenue"),
            count_if(stage == "referral").alias("referrals"),
        )
    )


def _purchase_months(orders: DataFrame) -> DataFrame:
    """Return each customer's first purchase date and distinct purchase months.

    The collected set is bounded by the number of calendar months.
    """
    return (
        orders.dropna(subset=["customer_id", PURCHASED_AT])
        .groupBy("customer_id")
        .agg(
            to_date(F.min(PURCHASED_AT)).alias("first_purchase"),
            collect_set(month_start(PURCHASED_AT)).alias("months"),
        )
    )


def _build_customer_lifecycles(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Add purchase months to each customer; a null signup date falls back to the first purchase."""
    return customers.join(_purchase_months(orders), "customer_id", "left").withColumn(
        "signup_date", coalesce("signup_date", "first_purchase")
    )


def _filter_known_referrals(referrals: DataFrame, customers: DataFrame) -> DataFrame:
    for key in ("referrer_id", "referred_id"):
        referrals = known(
            referrals, customers.withColumnRenamed("customer_id", key), key
        )
    return referrals
