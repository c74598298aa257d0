"""The full commerce graph: customers, orders, products, sellers, categories and cities.

Lines with no matching order are excluded. With no rows to aggregate, counts and sums are 0 and
averages are null.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, min_by

from cartload.functions.arithmetic import zero_if_null, safe_divide
from cartload.functions.money import total
from cartload.functions.text import (
    NO_CATEGORY,
    category_label,
    null_if_empty,
    unknown_if_null,
)
from cartload.operators.customers import customer_profiles
from cartload.operators.facts import (
    PURCHASED_AT,
    first_payments,
    order_totals,
    review_totals,
)
from cartload.operators.graph.model import (
    CATEGORY,
    CITY,
    CUSTOMER,
    ORDER,
    PRODUCT,
    SELLER,
    to_edges,
    to_nodes,
    node_id,
)
from cartload.operators.graph.purchases import build_offers
from cartload.operators.joins import balanced_join, known, mostly_known, union_by_name
from cartload.operators.ml.sentiment import review_sentiment


def build_commerce_nodes(
    orders: DataFrame,
    lines: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    sellers: DataFrame,
    reviews: DataFrame,
    payments: DataFrame,
    as_of: date,
) -> DataFrame:
    """Build all nodes with source and aggregated properties; other labels' properties are null."""
    totals = order_totals(orders, lines)
    valid_lines = known(lines, orders, "order_id")
    return union_by_name(
        [
            _build_customer_nodes(customer_profiles(customers, totals, as_of)),
            _build_order_nodes(totals, payments),
            _build_product_nodes(products, valid_lines),
            _build_seller_nodes(sellers, valid_lines, reviews),
            _build_category_nodes(products),
            _build_city_nodes(_get_node_locations(customers, sellers)),
        ]
    )


def build_commerce_edges(
    orders: DataFrame,
    lines: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    sellers: DataFrame,
    reviews: DataFrame,
    score_sentiment: bool = False,
) -> DataFrame:
    """Build all six edge types, keeping only edges whose endpoints both exist.

    A review's `sentiment` requires training a model, so it is null unless `score_sentiment` is set.
    `orders` and `lines` are read several times and should be materialized.
    """
    if score_sentiment:
        sentiments = review_sentiment(reviews).selectExpr(
            "review_id", "classification AS sentiment"
        )
        reviews = reviews.join(sentiments, "review_id", "left")
    else:
        reviews = reviews.withColumn("sentiment", lit(None).cast("string"))
    customer = node_id(CUSTOMER, "customer_id")
    order = node_id(ORDER, "order_id")
    seller = node_id(SELLER, "seller_id")
    product = node_id(PRODUCT, "product_id")
    category = node_id(CATEGORY, "product_category_name")
    city = node_id(CITY, _city_key())

    customer_orders = mostly_known(orders, customers, "customer_id")
    customer_orders = customer_orders.withColumnRenamed(PURCHASED_AT, "edge_time")
    lines = mostly_known(lines, products, "product_id")
    order_products = lines.groupBy("order_id", "product_id").agg(
        count("*").alias("quantity"),
        total("price").alias("price"),
        total("freight_value").alias("freight_value"),
    )
    order_products = known(order_products, orders, "order_id")
    offers = known(build_offers(lines, orders), sellers, "seller_id")
    offers = offers.withColumnRenamed("first_sale", "edge_time")
    customer_reviews = balanced_join(
        reviews, customer_orders.select("order_id", "customer_id"), "order_id"
    )
    product_reviews = balanced_join(customer_reviews, order_products, "order_id")
    product_reviews = product_reviews.withColumnRenamed(
        "review_creation_date", "edge_time"
    )
    review_cols = ["review_id", "review_score", "edge_time", "sentiment"]
    return union_by_name(
        [
            to_edges(
                customer_orders, "PLACED", customer, order, "edge_time", "order_status"
            ),
            to_edges(
                order_products,
                "CONTAINS",
                order,
                product,
                "quantity",
                "price",
                "freight_value",
            ),
            to_edges(offers, "SELLS", seller, product, "quantity", "edge_time"),
            to_edges(_filter_categorised(products), "BELONGS_TO", product, category),
            to_edges(product_reviews, "REVIEWED", customer, product, *review_cols),
            to_edges(
                _get_node_locations(customers, sellers),
                "LOCATED_IN",
                col("resident"),
                city,
            ),
        ]
    )


def _build_customer_nodes(profiles: DataFrame) -> DataFrame:
    return to_nodes(
        profiles,
        CUSTOMER,
        "customer_id",
        "total_orders",
        "lifetime_value",
        "segment",
        col("customer_unique_id").alias("unique_id"),
        *_address_columns("customer"),
    )


def _build_order_nodes(totals: DataFrame, payments: DataFrame) -> DataFrame:
    return to_nodes(
        totals.join(first_payments(payments), "order_id", "left"),
        ORDER,
        "order_id",
        "total_amount",
        unknown_if_null("payment_type").alias("payment_type"),
        col("order_status").alias("status"),
        col(PURCHASED_AT).alias("purchase_date"),
        col("order_delivered_customer_date").alias("delivery_date"),
    )


def _build_product_nodes(products: DataFrame, lines: DataFrame) -> DataFrame:
    avg_prices = lines.groupBy("product_id").agg(
        safe_divide(F.sum("price"), count("*")).alias("price_avg")
    )
    return to_nodes(
        products.join(avg_prices, "product_id", "left"),
        PRODUCT,
        "product_id",
        "price_avg",
        category_label("product_category_name").alias("category"),
        col("product_name_lenght").alias("name_length"),
        col("product_description_lenght").alias("description_length"),
        col("product_weight_g").alias("weight_g"),
    )


def _build_seller_nodes(
    sellers: DataFrame, lines: DataFrame, reviews: DataFrame
) -> DataFrame:
    seller_orders = lines.groupBy("seller_id", "order_id").agg(
        total("price").alias("sales")
    )
    seller_metrics = (
        balanced_join(seller_orders, review_totals(reviews), "order_id", "left")
        .groupBy("seller_id")
        .agg(
            total("sales").alias("total_sales"),
            safe_divide(F.sum("score_sum"), F.sum("review_count")).alias("rating_avg"),
        )
    )
    return to_nodes(
        sellers.join(seller_metrics, "seller_id", "left"),
        SELLER,
        "seller_id",
        zero_if_null("total_sales").alias("total_sales"),
        "rating_avg",
        *_address_columns("seller"),
    )


def _build_category_nodes(products: DataFrame) -> DataFrame:
    product_counts = (
        _filter_categorised(products).groupBy("product_category_name").count()
    )
    return to_nodes(
        product_counts,
        CATEGORY,
        "product_category_name",
        col("count").alias("product_count"),
    )


def _build_city_nodes(locations: DataFrame) -> DataFrame:
    cities = locations.groupBy(_city_key().alias("key")).agg(
        F.min("city").alias("city"), min_by("state", "city").alias("state")
    )
    return to_nodes(cities, CITY, "key", "city", "state")


def _get_node_locations(customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Return the node id and address of each customer and seller with both a city and a state."""
    addresses = [
        customers.select(
            node_id(CUSTOMER, "customer_id").alias("resident"),
            *_address_columns("customer"),
        ),
        sellers.select(
            node_id(SELLER, "seller_id").alias("resident"), *_address_columns("seller")
        ),
    ]
    return union_by_name(addresses).filter(_city_key().isNotNull())


def _filter_categorised(products: DataFrame) -> DataFrame:
    return products.filter(col("product_category_name") != NO_CATEGORY)


def _address_columns(prefix: str) -> list[Column]:
    return [
        col(f"{prefix}_zip_code_prefix").alias("zip_code"),
        col(f"{prefix}_city").alias("city"),
        col(f"{prefix}_state").alias("state"),
    ]


def _city_key() -> Column:
    """Return a composite key of city and state, or null if either is missing.

    The state is included because city names are not unique across states.
    """
    return concat(null_if_empty("city"), lit("|"), null_if_empty("state"))
