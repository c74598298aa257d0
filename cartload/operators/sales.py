"""Sales and delivery reports over time and by state.

`rollup` is `facts.order_rollup`, the sales fact table aggregated per order. In reports built on it,
"orders" and means are based on fact rows unless stated otherwise. `sold_orders` is
`facts.sold_orders`; there they are based on order lines, and reviews have no effect.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    stddev_samp,
    when,
)

from cartload.functions.arithmetic import zero_if_null, percentage, safe_divide
from cartload.functions.money import rounded_ratio, total
from cartload.functions.periods import month_label, month_number, month_start
from cartload.functions.text import UNKNOWN, unknown_if_null
from cartload.operators.facts import PURCHASED_AT, with_customer_state
from cartload.operators.joins import known, union_by_name

SCORE_TYPE = "decimal(3,2)"

# Number of most recent dates shown on the dashboard.
DASHBOARD_DAYS = 10_000

# 2^14 HyperLogLog (HLL) buckets give distinct counts a standard error of 0.8%.
HLL_PRECISION = 14


def sales_by_state(sold_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return line count, revenue and unique customers per state, for known customers."""
    per_customer = _aggregate_lines(sold_orders, "customer_id")
    return (
        per_customer.join(customers, "customer_id")
        .groupBy("customer_state")
        .agg(
            F.sum("lines").alias("total_orders"),
            total("amount").alias("total_revenue"),
            safe_divide(F.sum("amount"), F.sum("lines")).alias("avg_order_value"),
            count("*").alias("unique_customers"),
        )
    )


def sales_by_month(sold_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return line count, revenue and unique customers per month, for known customers.

    Lines without a purchase date are grouped under a null month.
    """
    month = month_label(PURCHASED_AT).alias("order_month")
    return (
        known(
            _aggregate_lines(sold_orders, "customer_id", month),
            customers,
            "customer_id",
        )
        .groupBy("order_month")
        .agg(
            F.sum("lines").alias("total_orders"),
            total("amount").alias("total_revenue"),
            count("*").alias("unique_customers"),
        )
    )


def global_kpis(rollup: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Return one row with distinct order, customer and product counts, revenue and mean amount.

    As in the fact table, orders without lines and lines without a product together count as one
    additional, unknown product.
    """
    product = col("product_id")
    products = order_lines.select(
        unknown_if_null(product).alias("product_id")
    ).distinct()
    has_unknown = count_if((product == UNKNOWN) | (col("line_count") == 0)) > 0
    return union_by_name([rollup, products]).agg(
        count("order_id").alias("total_orders"),
        count_distinct("customer_id").alias("total_customers"),
        (count_if(product != UNKNOWN) + has_unknown.cast("int")).alias(
            "total_products"
        ),
        total("revenue").alias("total_revenue"),
        _mean_per_fact_row("revenue").alias("avg_order_value"),
    )


def approx_kpis(rollup: DataFrame) -> DataFrame:
    """Return one row of KPIs, estimating unique customers with an HLL sketch to avoid a shuffle."""
    row_count = F.sum("fact_rows")
    return rollup.agg(
        zero_if_null(row_count).alias("total_sales"),
        total("item_revenue").alias("total_revenue"),
        rounded_ratio(F.sum("item_revenue"), row_count).alias("avg_price"),
        hll_sketch_estimate(_customer_sketch()).alias("unique_customers"),
        rounded_ratio(F.sum("score_sum"), row_count, SCORE_TYPE).alias("avg_score"),
    )


def approx_active_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Build a state-by-month cube of orders and estimated customers, labeling totals 'all'.

    HLL sketches are built only per state and month, then merged for the subtotals and grand total.
    """
    monthly_orders = (
        orders.dropna(subset=["customer_id", PURCHASED_AT])
        .groupBy("customer_id", month_label(PURCHASED_AT).alias("order_month"))
        .count()
    )
    sketches = (
        with_customer_state(monthly_orders, customers)
        .groupBy("customer_state", "order_month")
        .agg(F.sum("count").alias("orders"), _customer_sketch().alias("sketch"))
    )
    return (
        sketches.cube("customer_state", "order_month")
        .agg(
            F.sum("orders").alias("order_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("active_customers"),
        )
        .fillna("all")
    )


def sales_by_date(rollup: DataFrame) -> DataFrame:
    """Return fact row count, revenue, mean amount and unique customers per purchase date."""
    return rollup.groupBy("order_date").agg(
        F.sum("fact_rows").alias("orders"),
        total("revenue").alias("revenue"),
        _mean_per_fact_row("revenue").alias("avg_order_value"),
        count_distinct("customer_id").alias("unique_customers"),
    )


def daily_sales(rollup: DataFrame, days: int = DASHBOARD_DAYS) -> DataFrame:
    """Return distinct orders, revenue and mean amount for the latest `days` dates with sales."""
    return (
        _drop_null_dates(rollup)
        .groupBy("order_date")
        .agg(
            count("*").alias("orders"),
            total("revenue").alias("revenue"),
            _mean_per_fact_row("revenue").alias("avg_order_value"),
        )
        .orderBy(desc("order_date"))
        .limit(days)
    )


def with_moving_average(daily: DataFrame, window_size: int = 7) -> DataFrame:
    """Add forward-looking and trailing moving averages of revenue over `window_size` dates.

    `daily` has one row per date. Both windows include the current row, and an average is null if
    its window is incomplete.
    """

    def average_over(start: int, end: int) -> Column:
        window = Window.orderBy("order_date").rowsBetween(start, end)
        mean = safe_divide(F.sum("revenue").over(window), lit(window_size))
        return when(count("*").over(window) == window_size, mean)

    return daily.withColumns(
        {
            f"revenue_ma{window_size}": average_over(0, window_size - 1),
            f"revenue_ma{window_size}_trailing": average_over(1 - window_size, 0),
        }
    )


def sales_summary(daily: DataFrame) -> DataFrame:
    """Summarize `daily_sales` as total orders, revenue and the unweighted mean of daily means."""
    return daily.agg(
        zero_if_null(F.sum("orders")).alias("total_orders"),
        zero_if_null(total("revenue")).alias("total_revenue"),
        avg("avg_order_value").alias("avg_basket"),
    )


def daily_anomalies(rollup: DataFrame, z_threshold: float = 2) -> DataFrame:
    """Return each date's mean amount, flagged if its absolute z-score exceeds `z_threshold`.

    The z-score uses the mean and sample standard deviation across all dates.
    """
    # Divide as decimals so that equal means cast to identical doubles and have zero variance.
    mean = (total("revenue") / F.sum("fact_rows")).cast("double")
    daily = (
        _drop_null_dates(rollup)
        .groupBy("order_date")
        .agg(F.sum("fact_rows").alias("orders"), mean.alias("avg_amount"))
    )
    # The unpartitioned window holds only one row per date, regardless of order volume.
    global_window = Window.partitionBy()
    deviation = F.abs(col("avg_amount") - avg("avg_amount").over(global_window))
    stddev = stddev_samp("avg_amount").over(global_window)
    is_anomaly = (stddev > 0) & (deviation > z_threshold * stddev)
    return daily.withColumn("status", when(is_anomaly, "ANOMALY").otherwise("NORMAL"))


def monthly_revenue(rollup: DataFrame) -> DataFrame:
    """Return monthly fact rows, revenue with and without freight, paying customers and ARPU."""
    return (
        _drop_null_dates(rollup)
        .groupBy(month_start("order_date").alias("month_start"))
        .agg(
            F.sum("fact_rows").alias("fact_rows"),
            total("item_revenue").alias("item_revenue"),
            total("revenue").alias("revenue"),
            count_distinct("customer_id").alias("paying_customers"),
        )
        .select(
            month_number("month_start").alias("year_month"),
            "*",
            safe_divide(col("revenue"), col("paying_customers")).alias("arpu"),
        )
    )


def top_states_by_volume(
    rollup: DataFrame, customers: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top `k` states by fact row count. Rows without a review score 0 in the mean."""
    return (
        _aggregate_by_customer(rollup, customers, "score_sum", "item_revenue")
        .filter(col("customer_state") != UNKNOWN)
        .groupBy("customer_state")
        .agg(
            F.sum("fact_rows").alias("sales_count"),
            rounded_ratio(F.sum("score_sum"), F.sum("fact_rows"), SCORE_TYPE).alias(
                "avg_score"
            ),
            total("item_revenue").alias("revenue"),
        )
        .orderBy(desc("sales_count"), "customer_state")
        .limit(k)
    )


def state_delivery_stats(rollup: DataFrame, customers: DataFrame) -> DataFrame:
    """Return customers, revenue and mean delivery days per state for sales with a delivery time."""
    days = col("delivery_time_days")
    delivered = rollup.filter(days.isNotNull()).withColumn(
        "days", days * col("fact_rows")
    )
    return (
        _aggregate_by_customer(delivered, customers, "revenue", "days")
        .groupBy("customer_state")
        .agg(
            count("customer_id").alias("customers"),
            F.sum("fact_rows").alias("orders"),
            total("revenue").alias("revenue"),
            _mean_per_fact_row("revenue").alias("avg_order"),
            _mean_per_fact_row("days").alias("avg_delivery_days"),
        )
    )


def on_time_rate(rollup: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the percentage of delivered sales that arrived by the estimated time, per state.

    Estimates are midnight timestamps, so a delivery during the estimated day counts as late, as
    does a delivery without an estimate.
    """
    delivered_at = col("order_delivered_timestamp")
    on_time_rows = when(
        delivered_at <= col("order_estimated_delivery_date"), col("fact_rows")
    )
    delivered = rollup.filter(delivered_at.isNotNull()).withColumn(
        "punctual", zero_if_null(on_time_rows)
    )
    return (
        _aggregate_by_customer(delivered, customers, "punctual")
        .groupBy("customer_state")
        .agg(
            F.sum("fact_rows").alias("total_orders"),
            F.sum("punctual").alias("on_time_deliveries"),
            percentage(F.sum("punctual"), F.sum("fact_rows")).alias("on_time_rate"),
        )
    )


def _aggregate_by_customer(
    rollup: DataFrame, customers: DataFrame, *measures: str
) -> DataFrame:
    """Sum `fact_rows` and `measures` per customer and add `customer_state` as in the fact table."""
    sums = [F.sum(name).alias(name) for name in ("fact_rows", *measures)]
    return (
        rollup.groupBy("customer_id")
        .agg(*sums)
        .join(customers, "customer_id", "left")
        .withColumn("customer_state", unknown_if_null("customer_state"))
    )


def _aggregate_lines(sold_orders: DataFrame, *keys: Column | str) -> DataFrame:
    return sold_orders.groupBy(*keys).agg(
        F.sum("line_count").alias("lines"), total("total_amount").alias("amount")
    )


def _drop_null_dates(rollup: DataFrame) -> DataFrame:
    return rollup.filter(col("order_date").isNotNull())


def _mean_per_fact_row(measure: str) -> Column:
    """Build an aggregate for the mean per fact row of a measure already summed per order."""
    return safe_divide(F.sum(measure), F.sum("fact_rows"))


def _customer_sketch() -> Column:
    return hll_sketch_agg("customer_id", HLL_PRECISION)
