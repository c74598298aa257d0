"""Sales reports, computed using only the stored fact and serving tables."""

from collections.abc import Callable
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cartload.functions.periods import month_label
from cartload.marketplace import Marketplace
from cartload.operators import facts, orders, products, sales
from cartload.session import run_concurrently
from cartload.sources.datasets import (
    DELIVERY_FACT,
    ORDERS_BY_CUSTOMER,
    ORDERS_BY_DATE,
    PRODUCT_SALES,
)
from cartload.sources.scratch import materialize
from cartload.sources.storage import Dataset

# The key columns of each report.
REPORT_KEYS = {
    "global_kpis": (),
    "recent_daily_sales": ("order_date",),
    "daily_sales_trend": ("order_date",),
    "monthly_arpu": ("year_month",),
    "top_products": ("product_id", "product_category"),
    "abc_segments": ("product_id",),
    "state_delivery_stats": ("customer_state",),
    "on_time_rate": ("customer_state",),
    "daily_anomalies": ("order_date",),
    "orders_in_range": ("order_date",),
    "orders_by_status": ("order_status",),
    "top_customers_by_orders": ("customer_id",),
    "top_products_in_month": ("product_id",),
}

RECENT_DAYS = 30


def load_delivery_fact(shop: Marketplace, root: str) -> DataFrame:
    """Overwrite the sales fact table, including delivery columns, partitioned by purchase month."""
    fact_df = shop.delivery_fact.withColumn(
        "order_month", month_label(facts.PURCHASED_AT)
    )
    return DELIVERY_FACT.replace(fact_df.hint("rebalance", "order_month"), root)


def load_orders_by_date(shop: Marketplace, root: str) -> DataFrame:
    """Overwrite the orders-by-date table, partitioned by month."""
    orders_df = orders.orders_by_date(shop.order_totals, shop.payments)
    with_month_df = orders_df.withColumn(
        "order_month", month_label("purchase_timestamp")
    )
    return ORDERS_BY_DATE.replace(with_month_df, root).drop("order_month")


def load_orders_by_customer(shop: Marketplace, root: str) -> DataFrame:
    """Overwrite the orders-by-customer table."""
    return ORDERS_BY_CUSTOMER.replace(
        orders.orders_by_customer(shop.order_totals), root
    )


def load_product_sales(shop: Marketplace, root: str) -> DataFrame:
    """Overwrite the product sales table, partitioned by month."""
    return PRODUCT_SALES.replace(orders.product_sales(shop.orders, shop.lines), root)


def load_report_stores(shop: Marketplace, root: str) -> None:
    """Overwrite the four tables that the reports read from."""
    shop.save("orders", "order_items", "payments")
    loaders = (
        load_delivery_fact,
        load_orders_by_customer,
        load_orders_by_date,
        load_product_sales,
    )
    run_concurrently(
        shop.spark, {load.__name__: partial(load, shop, root) for load in loaders}
    )


def recent_daily_sales(spark: SparkSession, root: str, as_of: date) -> DataFrame:
    """Return daily sales from 30 days before `as_of` onwards, pruning older month partitions."""
    recent_df = _filter_date_range(
        DELIVERY_FACT.read(spark, root), as_of - timedelta(RECENT_DAYS), date.max
    )
    return sales.sales_by_date(facts.rollup_fact_by_order(recent_df))


def orders_in_range(
    spark: SparkSession, root: str, first_day: date, last_day: date
) -> DataFrame:
    """Return daily orders and revenue for a date range, reading only its month partitions."""
    orders_df = _filter_date_range(
        ORDERS_BY_DATE.read(spark, root), first_day, last_day
    )
    totals_df = orders_df.withColumnRenamed("purchase_timestamp", facts.PURCHASED_AT)
    return orders.orders_in_range(totals_df, first_day, last_day)


def top_products_in_month(spark: SparkSession, root: str, month: str) -> DataFrame:
    """Return the best-selling products for a `yyyy-MM` month, reading only its partition."""
    sales_df = PRODUCT_SALES.read(spark, root).filter(col("year_month") == month)
    return products.best_sellers(sales_df).select(lit(month).alias("year_month"), "*")


def publish_reports(
    spark: SparkSession,
    store_dir: str,
    output_dir: str,
    as_of: date,
    first_day: date,
    last_day: date,
    month: str,
) -> dict[str, DataFrame]:
    """Overwrite each report under `<output_dir>/reports` and return the stored reports by name.

    The fact table is aggregated once by order and once by product; the reports share these rollups.
    """
    fact_df = DELIVERY_FACT.read(spark, store_dir)
    by_order_df = materialize(facts.rollup_fact_by_order(fact_df), "fact-by-order")
    by_product_df = materialize(
        facts.rollup_fact_by_product(fact_df), "fact-by-product"
    )
    customer_states_df = by_order_df.groupBy("customer_id").agg(
        F.min("customer_state").alias("customer_state")
    )
    builders = {
        "abc_segments": lambda: products.abc_segments(by_product_df),
        "global_kpis": lambda: sales.global_kpis(by_order_df, by_product_df),
        "recent_daily_sales": lambda: recent_daily_sales(spark, store_dir, as_of),
        "daily_sales_trend": lambda: sales.with_moving_average(
            sales.daily_sales(by_order_df)
        ),
        "monthly_arpu": lambda: sales.monthly_revenue(by_order_df),
        "top_products": lambda: products.top_products(by_product_df),
        "state_delivery_stats": lambda: sales.state_delivery_stats(
            by_order_df, customer_states_df
        ),
        "on_time_rate": lambda: sales.on_time_rate(by_order_df, customer_states_df),
        "daily_anomalies": lambda: sales.daily_anomalies(by_order_df),
        "orders_in_range": lambda: orders_in_range(
            spark, store_dir, first_day, last_day
        ),
        "orders_by_status": lambda: orders.orders_by_status(
            ORDERS_BY_DATE.read(spark, store_dir)
        ),
        "top_customers_by_orders": lambda: orders.top_customers_by_orders(
            ORDERS_BY_CUSTOMER.read(spark, store_dir)
        ),
        "top_products_in_month": lambda: top_products_in_month(spark, store_dir, month),
    }

    def publish(name: str, build_report: Callable[[], DataFrame]) -> DataFrame:
        report_df = build_report()
        return Dataset.shaped_like(report_df, "reports", name).replace(
            report_df, output_dir
        )

    return run_concurrently(
        spark, {name: partial(publish, name, builders[name]) for name in builders}
    )


def _filter_date_range(df: DataFrame, first_day: date, last_day: date) -> DataFrame:
    partition_filter = col("order_month").between(
        first_day.isoformat()[:7], last_day.isoformat()[:7]
    )
    return df.filter(partition_filter & col("order_date").between(first_day, last_day))
