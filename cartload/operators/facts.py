"""The sales fact table, its rollups and the other base tables for reports.

The fact's grain is one row per combination of an order's lines and reviews, with at least one row
per order. Two reviews therefore double an order's revenue in every report defined on the fact.
Those reports never build it: `order_rollup` and `product_rollup` pre-aggregate lines and reviews
separately and multiply by the fan-out, which gives the same results from much smaller joins.

A left join from orders would send all lines of a very large order to one task. To avoid this skew,
lines and reviews use inner joins, which can be split, and orders without lines or reviews are
identified from their aggregated counts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    max_by,
    min_by,
    struct,
    to_date,
)

from cartload.functions.arithmetic import zero_if_null
from cartload.functions.money import line_amount, total
from cartload.functions.periods import days_between
from cartload.functions.text import category_label, unknown_if_null
from cartload.operators.joins import balanced_join, pad_missing_children, union_by_name
from cartload.sources.inputs import ROW_NO
from cartload.sources.scratch import materialize

PURCHASED_AT = "order_purchase_timestamp"

# Order and order line columns used to build the sales fact.
ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "order_status",
    PURCHASED_AT,
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)
LINE_COLUMNS = ("order_id", "product_id", "price", "freight_value")
_COUNTS = ("line_count", "review_count")

FACT_COLUMNS = (
    "order_id",
    "customer_id",
    "product_id",
    PURCHASED_AT,
    "order_status",
    "price",
    "freight_value",
    "customer_state",
    "product_category",
    "review_score",
    "payment_type",
)


def delivery_fact(
    orders: DataFrame,
    lines: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    reviews: DataFrame,
    payments: DataFrame,
) -> DataFrame:
    """Build the sales fact (`FACT_COLUMNS`) plus order date, amount and delivery columns.

    `lines` and `reviews` are read twice and should be materialized.
    """
    order_counts = _with_order_totals(orders, lines, reviews).select(
        *ORDER_COLUMNS, *_COUNTS
    )
    orders_with_payment = order_counts.join(
        first_payments(payments), "order_id", "left"
    )
    enriched_orders = materialize(
        with_customer_state(orders_with_payment, customers), "placed-orders"
    )
    scores = balanced_join(
        reviews.select("order_id", "review_score"), enriched_orders, "order_id"
    )
    order_reviews = union_by_name(
        [scores, enriched_orders.filter("review_count = 0")]
    ).drop(*_COUNTS)
    fact_lines = with_category(lines.select(*LINE_COLUMNS), products)
    fact_lines = union_by_name(
        [fact_lines, enriched_orders.filter("line_count = 0").select("order_id")]
    )
    fact = balanced_join(fact_lines, order_reviews, "order_id").withColumns(
        {
            "product_id": unknown_if_null("product_id"),
            "product_category": unknown_if_null("product_category"),
            "price": zero_if_null("price"),
            "freight_value": zero_if_null("freight_value"),
            "review_score": zero_if_null("review_score"),
            "payment_type": unknown_if_null("payment_type"),
        }
    )
    return fact.select(
        *FACT_COLUMNS,
        to_date(PURCHASED_AT).alias("order_date"),
        line_amount().alias("total_amount"),
        *_delivery_columns(),
    )


def order_rollup(orders: DataFrame, lines: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute the sales fact measures per order.

    `fact_rows` counts the order's fact rows. `item_revenue`, `revenue` and `score_sum` sum their
    price, price plus freight and review score respectively.
    """
    line_fanout = left_join_row_count("line_count")
    review_fanout = left_join_row_count("review_count")
    return _with_order_totals(orders, lines, reviews).select(
        "order_id",
        "customer_id",
        to_date(PURCHASED_AT).alias("order_date"),
        *_delivery_columns(),
        "line_count",
        (line_fanout * review_fanout).alias("fact_rows"),
        (col("item_total") * review_fanout).alias("item_revenue"),
        (col("total_amount") * review_fanout).alias("revenue"),
        (col("score_sum") * line_fanout).alias("score_sum"),
    )


def product_rollup(
    orders: DataFrame, lines: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute the row count and revenue measures of `order_rollup` per product.

    Orders without lines and lines without a product are grouped under a null `product_id`.
    `lines` is read twice and should be materialized.
    """
    order_counts = _with_order_totals(orders, lines, reviews).select(
        "order_id", *_COUNTS
    )
    order_counts = materialize(order_counts, "counted-orders")
    review_fanout = left_join_row_count("review_count")
    fact_lines = union_by_name(
        [
            balanced_join(lines, order_counts, "order_id"),
            order_counts.filter("line_count = 0"),
        ]
    )
    return fact_lines.groupBy("product_id").agg(
        F.sum(review_fanout).alias("fact_rows"),
        zero_if_null(total(col("price") * review_fanout)).alias("item_revenue"),
        zero_if_null(total(line_amount() * review_fanout)).alias("revenue"),
    )


def rollup_fact_by_order(fact: DataFrame) -> DataFrame:
    """Compute `order_rollup`, plus `customer_state`, from a materialized `delivery_fact`.

    The fact gives orders without lines a placeholder line with product 'unknown', so `line_count`
    is always set to 1.
    """
    order_cols = ["order_id", "customer_id", "customer_state", "order_date"]
    delivery_cols = [
        "order_delivered_timestamp",
        "order_estimated_delivery_date",
        "delivery_time_days",
    ]
    return fact.groupBy(*order_cols, *delivery_cols).agg(
        lit(1).alias("line_count"),
        *_fact_measures(),
        F.sum("review_score").alias("score_sum"),
    )


def rollup_fact_by_product(fact: DataFrame) -> DataFrame:
    """Compute `product_rollup`, plus `product_category`, from a materialized `delivery_fact`."""
    return fact.groupBy("product_id", "product_category").agg(*_fact_measures())


def order_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Add `line_count`, `item_total` (price) and `total_amount` (with freight) to every order."""
    return _left_join_fill_zero(
        orders, lines.groupBy("order_id").agg(*_line_measures())
    )


def sold_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return `order_totals` for orders with at least one line."""
    return order_totals(orders, lines).filter(col("line_count") > 0)


def review_totals(reviews: DataFrame) -> DataFrame:
    """Return `review_count` and `score_sum` for each reviewed order."""
    return reviews.groupBy("order_id").agg(*_review_measures())


def first_payments(payments: DataFrame) -> DataFrame:
    """Return the type of each order's first payment."""
    return payments.groupBy("order_id").agg(
        min_by("payment_type", ROW_NO).alias("payment_type")
    )


def sales_lines(orders: DataFrame, lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Return one row per line with a matching order and customer, for line-level analysis."""
    customer_locations = customers.select(
        "customer_id", "customer_city", "customer_state"
    )
    order_headers = orders.select(
        "order_id", "customer_id", "order_status", PURCHASED_AT
    )
    return balanced_join(
        lines,
        balanced_join(order_headers, customer_locations, "customer_id"),
        "order_id",
    ).select(
        col(ROW_NO).alias("line_row_no"),
        *order_headers.columns,
        "customer_city",
        "customer_state",
        "product_id",
        "seller_id",
        "price",
        "freight_value",
    )


def join_lines_with_reviews(
    lines: DataFrame, products: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Join lines of known products to their category and their order's reviews.

    Each line appears once per review, or once if the order has no reviews.
    """
    product_lines = balanced_join(lines, products.drop(ROW_NO), "product_id")
    padded_reviews = pad_missing_children(
        reviews.drop(ROW_NO), lines.select("order_id").distinct(), "order_id"
    )
    return balanced_join(product_lines, padded_reviews, "order_id").select(
        col(ROW_NO).alias("line_row_no"),
        "review_id",
        "order_id",
        "product_id",
        "product_category_name",
        "price",
        "review_score",
    )


def with_customer_state(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Add `customer_state`, defaulting to 'unknown' if the customer or state is missing."""
    states = customers.select("customer_id", "customer_state")
    joined = balanced_join(df, states, "customer_id", "left")
    return joined.withColumn("customer_state", unknown_if_null("customer_state"))


def with_category(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add `product_category`, defaulting to 'unknown' if the product or category is missing."""
    categories = products.select("product_id", "product_category_name")
    return (
        balanced_join(df, categories, "product_id", "left")
        .withColumn("product_category", category_label("product_category_name"))
        .drop("product_category_name")
    )


def latest_reviews(reviews: DataFrame) -> DataFrame:
    """Keep the latest review per order, so that join fan-out does not inflate revenue."""
    sort_key = struct("review_creation_date", ROW_NO)
    value_cols = [name for name in reviews.columns if name != "order_id"]
    return (
        reviews.filter(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(*(max_by(name, sort_key).alias(name) for name in value_cols))
        .select(*reviews.columns)
    )


def left_join_row_count(match_count_col: str) -> Column:
    """Return a row's left join fan-out: its match count, or 1 if it has no matches."""
    return greatest(match_count_col, lit(1))


def _fact_measures() -> list[Column]:
    return [
        count("*").alias("fact_rows"),
        total("price").alias("item_revenue"),
        total("total_amount").alias("revenue"),
    ]


def _with_order_totals(
    orders: DataFrame, lines: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Add the measures of `order_totals` and `review_totals`, aggregated in a single shuffle."""
    child_rows = union_by_name(
        [lines.select(*LINE_COLUMNS), reviews.select("order_id", "review_score")]
    )
    totals = child_rows.groupBy("order_id").agg(*_line_measures(), *_review_measures())
    return _left_join_fill_zero(orders, totals)


def _left_join_fill_zero(orders: DataFrame, totals: DataFrame) -> DataFrame:
    zero_filled_cols = {
        name: zero_if_null(name) for name in totals.drop("order_id").columns
    }
    return orders.join(totals, "order_id", "left").withColumns(zero_filled_cols)


def _line_measures() -> list[Column]:
    return [
        count("price").alias("line_count"),
        total("price").alias("item_total"),
        total(line_amount()).alias("total_amount"),
    ]


def _review_measures() -> list[Column]:
    return [
        count("review_score").alias("review_count"),
        F.sum("review_score").alias("score_sum"),
    ]


def _delivery_columns() -> list[Column]:
    delivered_at = col("order_delivered_customer_date")
    return [
        delivered_at.alias("order_delivered_timestamp"),
        col("order_estimated_delivery_date"),
        days_between(PURCHASED_AT, delivered_at).alias("delivery_time_days"),
    ]
