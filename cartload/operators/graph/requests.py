"""Query prebuilt graphs for a small set of customers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from cartload.functions.arithmetic import zero_if_null
from cartload.operators.graph.model import CUSTOMER, PRODUCT, Graph, node_id, node_key
from cartload.operators.graph.paths import shortest_paths
from cartload.operators.graph.purchases import (
    customer_seller_paths,
    purchase_counts,
    extract_purchases,
)
from cartload.operators.graph.recommendations import recommend_for_customer_subset
from cartload.operators.joins import known, union_by_name
from cartload.sources.scratch import materialize


def process_graph_requests(
    requests: DataFrame, purchase_graph: Graph, commerce_graph: Graph, k: int = 10
) -> DataFrame:
    """Return one row per `request_id`, `question` and `rank` for each request's `customer_id`.

    For 'purchases', `value` is the customer's edge count, or null for an unknown customer. Up to
    `k` 'recommendation' rows have their score as `value`. Up to `k` 'seller_path' rows lead through
    a purchase to a seller. A 'connection' is a shortest `path` to the request's `product_id`, with
    its length as `value`. Only the requested customers' neighbourhoods are expanded.
    """
    purchases = extract_purchases(purchase_graph)
    customer_purchases = materialize(
        known(purchases, requests, "customer_id"), "own-purchases"
    )
    customers = commerce_graph.nodes.filter(col("label") == CUSTOMER)
    customers = customers.select(node_key("node_id").alias("customer_id"))
    degrees = (
        known(customers, requests, "customer_id")
        .join(customer_purchases.groupBy("customer_id").count(), "customer_id", "left")
        .select("customer_id", zero_if_null("count").alias("value"))
    )
    counts = materialize(purchase_counts(purchases), "purchase-counts")
    recommendations = recommend_for_customer_subset(
        counts, requests, k
    ).withColumnRenamed("score", "value")
    offers = commerce_graph.edges.filter(col("edge_type") == "SELLS").select(
        node_key("src").alias("seller_id"), node_key("dst").alias("product_id")
    )
    seller_paths = customer_seller_paths(
        customer_purchases, known(offers, customer_purchases, "product_id"), k
    )
    endpoints = requests.select(
        "request_id",
        node_id(CUSTOMER, "customer_id").alias("src"),
        node_id(PRODUCT, "product_id").alias("dst"),
    )
    connections = shortest_paths(commerce_graph.edges, endpoints).withColumnRenamed(
        "hops", "value"
    )

    request_keys = requests.select("request_id", "customer_id")
    results = {
        "purchases": request_keys.join(degrees, "customer_id", "left"),
        "recommendation": request_keys.join(recommendations, "customer_id"),
        "seller_path": request_keys.join(
            seller_paths.withColumnRenamed("path_rank", "rank"), "customer_id"
        ),
        "connection": requests.join(connections, "request_id"),
    }
    return union_by_name(
        df.withColumn("question", lit(name)) for name, df in results.items()
    ).select(
        "request_id",
        "question",
        coalesce("rank", lit(1)).alias("rank"),
        "customer_id",
        "product_id",
        "seller_id",
        "order_id",
        "value",
        "path",
    )
