"""Tables and reports that count each order once, regardless of its number of lines or reviews.

`totals` is `facts.order_totals`. Tables are sorted before writing to cluster rows that are read
together, so that readers can skip files using Parquet statistics.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, desc_nulls_last, hour, to_date

from cartload.functions.money import total
from cartload.functions.periods import month_label
from cartload.functions.text import unknown_if_null
from cartload.operators.facts import PURCHASED_AT, first_payments
from cartload.operators.joins import balanced_join
from cartload.operators.ranking import with_row_number


def orders_by_date(totals: DataFrame, payments: DataFrame) -> DataFrame:
    """Return each order with its total and first payment type, by date, then descending hour."""
    return (
        totals.join(first_payments(payments), "order_id", "left")
        .select(
            "order_id",
            to_date(PURCHASED_AT).alias("order_date"),
            hour(PURCHASED_AT).alias("order_hour"),
            "customer_id",
            "order_status",
            col(PURCHASED_AT).alias("purchase_timestamp"),
            col("order_approved_at").alias("approved_at"),
            col("order_delivered_customer_date").alias("delivered_at"),
            col("order_estimated_delivery_date").alias("estimated_delivery_date"),
            "total_amount",
            unknown_if_null("payment_type").alias("payment_type"),
        )
        .orderBy("order_date", desc("order_hour"), "order_id")
    )


def orders_by_customer(totals: DataFrame) -> DataFrame:
    """Rank each customer's orders from 1, newest first, with null timestamps last."""
    customer_orders = totals.filter(col("customer_id").isNotNull()).select(
        "customer_id",
        "order_id",
        col(PURCHASED_AT).alias("purchase_timestamp"),
        "order_status",
        "total_amount",
    )
    newest_first = [desc_nulls_last("purchase_timestamp"), "order_id"]
    ranked = with_row_number(
        customer_orders, newest_first, "order_rank", group_by=["customer_id"]
    )
    return ranked.sortWithinPartitions("customer_id", "order_rank")


def product_sales(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the quantity, total price and minimum seller id per product and order.

    Rows are sorted by product, newest order first.
    """
    sales = (
        lines.filter(col("product_id").isNotNull())
        .groupBy("product_id", "order_id")
        .agg(
            count("*").alias("quantity"),
            total("price").alias("price"),
            F.min("seller_id").alias("seller_id"),
        )
    )
    return (
        balanced_join(sales, orders, "order_id")
        .select(
            "product_id",
            "order_id",
            month_label(PURCHASED_AT).alias("year_month"),
            col(PURCHASED_AT).alias("purchase_timestamp"),
            "quantity",
            "price",
            "seller_id",
        )
        .orderBy("product_id", desc("purchase_timestamp"), "order_id")
    )


def orders_in_range(totals: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return order count and revenue per purchase date, `start_date` to `end_date` inclusive."""
    return (
        totals.groupBy(to_date(PURCHASED_AT).alias("order_date"))
        .agg(count("*").alias("total_orders"), total("total_amount").alias("revenue"))
        .filter(col("order_date").between(start_date, end_date))
    )


def orders_by_status(orders: DataFrame) -> DataFrame:
    """Count orders by status."""
    return orders.groupBy("order_status").agg(count("*").alias("order_count"))


def top_customers_by_orders(totals: DataFrame, k: int = 100) -> DataFrame:
    """Return the top `k` customer ids by order count, with their lifetime value."""
    return (
        totals.filter(col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            count("*").alias("order_count"),
            total("total_amount").alias("lifetime_value"),
        )
        .orderBy(desc("order_count"), "customer_id")
        .limit(k)
    )
