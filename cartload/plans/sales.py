"""Queries on sales, orders and deliveries."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from cartload.marketplace import Marketplace
from cartload.operators import facts, orders, sales
from cartload.plans.defaults import AS_OF, REPORT_FIRST_DAY, REPORT_LAST_DAY


def sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return known customers' order lines with order status, order time and customer address."""
    marketplace = Marketplace(spark, data_dir)
    return facts.sales_lines(
        marketplace.orders, marketplace.lines, marketplace.customers
    )


def delivery_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales fact table enriched with order date, total amount and delivery times."""
    return Marketplace(spark, data_dir).delivery_fact


def sales_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count, revenue and customer count per customer state."""
    marketplace = Marketplace(spark, data_dir)
    return sales.sales_by_state(marketplace.sold_orders, marketplace.customers)


def sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count, revenue and customer count per purchase month."""
    marketplace = Marketplace(spark, data_dir)
    return sales.sales_by_month(marketplace.sold_orders, marketplace.customers)


def global_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overall KPIs: order, customer and product counts, revenue and average amount."""
    marketplace = Marketplace(spark, data_dir)
    orders_df, lines_df = marketplace.cleaned_once(
        orders=facts.ORDER_COLUMNS, order_items=facts.LINE_COLUMNS
    )
    marketplace = marketplace.with_tables(orders=orders_df, order_items=lines_df)
    return sales.global_kpis(marketplace.order_rollup, marketplace.ordered_lines)


def approx_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overall KPIs, approximating only the customer count for speed."""
    return sales.approx_kpis(Marketplace(spark, data_dir).order_rollup)


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active customer counts by state and month, with subtotals and a grand total."""
    marketplace = Marketplace(spark, data_dir)
    return sales.approx_active_customers(marketplace.orders, marketplace.customers)


def recent_daily_sales(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int = 30
) -> DataFrame:
    """Return daily sales and customer counts, starting `days` days before `as_of`."""
    marketplace = Marketplace(spark, data_dir).purchased_between(
        as_of - timedelta(days)
    )
    return sales.sales_by_date(marketplace.order_rollup)


def daily_sales_trend(spark: SparkSession, data_dir: str, span: int = 7) -> DataFrame:
    """Return daily orders and revenue, with forward-looking and trailing moving averages."""
    daily_sales = sales.daily_sales(Marketplace(spark, data_dir).order_rollup)
    return sales.with_moving_average(daily_sales, span)


def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total orders, total revenue and the mean of the daily average amounts."""
    return sales.sales_summary(
        sales.daily_sales(Marketplace(spark, data_dir).order_rollup)
    )


def daily_anomalies(
    spark: SparkSession, data_dir: str, sigmas: float = 2.0
) -> DataFrame:
    """Return all sales days, flagging those whose average amount is an outlier."""
    return sales.daily_anomalies(Marketplace(spark, data_dir).order_rollup, sigmas)


def monthly_arpu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue, active customers and average revenue per user (ARPU)."""
    return sales.monthly_revenue(Marketplace(spark, data_dir).order_rollup)


def monthly_arpu_latest_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly ARPU using each order's latest review to avoid double-counting revenue."""
    marketplace = Marketplace(spark, data_dir).with_latest_reviews()
    return sales.monthly_revenue(marketplace.order_rollup)


def top_states_by_volume(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top `k` states by sales volume, with their average review score and revenue."""
    marketplace = Marketplace(spark, data_dir)
    return sales.top_states_by_volume(
        marketplace.order_rollup, marketplace.customers, k
    )


def state_delivery_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer count, revenue and average delivery time per state for delivered sales."""
    marketplace = Marketplace(spark, data_dir)
    return sales.state_delivery_stats(marketplace.order_rollup, marketplace.customers)


def on_time_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of deliveries in each state that arrived by the estimated date."""
    marketplace = Marketplace(spark, data_dir)
    return sales.on_time_rate(marketplace.order_rollup, marketplace.customers)


def orders_in_range(
    spark: SparkSession,
    data_dir: str,
    first_day: date = REPORT_FIRST_DAY,
    last_day: date = REPORT_LAST_DAY,
) -> DataFrame:
    """Return the distinct order count and revenue for each date in a range."""
    order_totals = (
        Marketplace(spark, data_dir).purchased_between(first_day, last_day).order_totals
    )
    return orders.orders_in_range(order_totals, first_day, last_day)


def orders_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by status."""
    return orders.orders_by_status(Marketplace(spark, data_dir).orders)
