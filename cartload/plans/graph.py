"""Queries that build and analyse the purchase and commerce graphs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cartload.jobs import graphs
from cartload.marketplace import Marketplace
from cartload.operators.graph import (
    baskets,
    louvain,
    model,
    paths,
    purchases,
    recommendations,
)
from cartload.operators.graph.bipartite import LEFT, RIGHT, build_bipartite_graph
from cartload.operators.graph.model import CUSTOMER, PRODUCT, SELLER, node_id
from cartload.operators.graph.pagerank import top_nodes_by_pagerank
from cartload.operators.joins import balanced_join, known
from cartload.plans.defaults import AS_OF, resolve_output_root
from cartload.session import run_concurrently
from cartload.sources.folders import read_input


def load_purchase_graph(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the purchase graph and return its customer-purchase-product triplets."""
    marketplace = Marketplace(spark, data_dir)
    root = resolve_output_root(spark, output_dir)
    return purchases.purchase_triplets(graphs.load_purchase_graph(marketplace, root))


def graph_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the purchase graph and return node counts by label and edge counts by type."""
    marketplace = Marketplace(spark, data_dir)
    root = resolve_output_root(spark, output_dir)
    return model.graph_stats(graphs.load_purchase_graph(marketplace, root))


def commerce_graph_nodes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Write the commerce graph's nodes and return them with their aggregated properties."""
    marketplace = Marketplace(spark, data_dir, by_order=True)
    root = resolve_output_root(spark, output_dir)
    return graphs.load_commerce_nodes(marketplace, root, as_of).select(
        "node_id",
        "label",
        "total_orders",
        "lifetime_value",
        "total_amount",
        "payment_type",
        "price_avg",
        "total_sales",
        "rating_avg",
        "product_count",
    )


def commerce_graph_edges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the commerce graph's edges, covering all six edge types."""
    marketplace = Marketplace(spark, data_dir, by_order=True)
    root = resolve_output_root(spark, output_dir)
    return graphs.load_commerce_edges(marketplace, root, AS_OF).drop(
        "order_status", "sentiment"
    )


def load_commerce_graph(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Write the commerce graph; return order/review edges with segment, status and sentiment."""
    marketplace = Marketplace(spark, data_dir, by_order=True)
    root = resolve_output_root(spark, output_dir)
    graph = graphs.load_commerce_graph(marketplace, root, as_of)
    customer_nodes = graph.nodes.filter(col("label") == CUSTOMER).selectExpr(
        "node_id AS src", "segment"
    )
    activity_edges = graph.edges.filter(col("edge_type").isin("PLACED", "REVIEWED"))
    return balanced_join(activity_edges, customer_nodes, "src").select(
        "edge_type", "src", "dst", "review_id", "segment", "order_status", "sentiment"
    )


def answer_graph_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write both graphs and query them for each request's purchases, offers, sellers and path."""
    marketplace = Marketplace(spark, data_dir, by_order=True)
    root = resolve_output_root(spark, output_dir)
    marketplace.save(*graphs.OFTEN_READ)
    load_jobs = {
        "purchases": lambda: graphs.load_purchase_graph(marketplace, root),
        "commerce": lambda: graphs.load_commerce_graph(
            marketplace, root, AS_OF, score_sentiment=False
        ),
    }
    run_concurrently(spark, load_jobs)
    return graphs.ask_graphs(
        spark, root, read_input(spark, data_dir, "lookup_requests")
    )


def project_graph(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    labels: tuple[str, ...] = (SELLER, PRODUCT),
    edge_types: tuple[str, ...] = ("SELLS",),
) -> DataFrame:
    """Return a commerce subgraph as an undirected edge list for export to other graph tools."""
    marketplace = Marketplace(spark, data_dir, by_order=True)
    root = resolve_output_root(spark, output_dir)
    graph = graphs.load_commerce_graph(marketplace, root, AS_OF, score_sentiment=False)
    subgraph = model.project_subgraph(graph, labels, edge_types, undirected=True)
    return subgraph.edges.select("edge_type", "src", "dst")


def top_purchasers(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the top `k` customers by purchase count, with their spend."""
    marketplace = Marketplace(spark, data_dir)
    return purchases.top_purchasers(marketplace.purchases, marketplace.customers, k)


def graph_recommendations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Recommend to each customer the `k` products most bought by others with shared purchases."""
    marketplace = Marketplace(spark, data_dir, by_order=True)
    top_products = recommendations.recommend_for_all_customers(marketplace.purchases, k)
    return purchases.with_product_category(top_products, marketplace.products).select(
        "customer_id", "rank", "product_id", "category", "score"
    )


def customer_lookup(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return whether each requested customer exists, with their purchases and recommendations."""
    marketplace = Marketplace(spark, data_dir)
    requests = read_input(spark, data_dir, "lookup_requests")
    return recommendations.process_lookup_requests(
        requests, marketplace.purchases, marketplace.customers, marketplace.products, k
    )


def customer_seller_paths(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return each customer's first `k` paths through a purchased product to one of its sellers."""
    marketplace = Marketplace(spark, data_dir)
    return purchases.customer_seller_paths(marketplace.purchases, marketplace.offers, k)


def shared_product_pairs(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the first `k` occurrences of two customers buying the same product."""
    return purchases.shared_product_pairs(Marketplace(spark, data_dir).purchases, k)


def customer_basket_pairs(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the `k` product pairs most often bought by the same customer, across all orders."""
    marketplace = Marketplace(spark, data_dir)
    return baskets.customer_basket_pairs(marketplace.purchases, marketplace.products, k)


def order_basket_pairs(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the `k` product pairs most often bought in the same order."""
    return baskets.order_basket_pairs(Marketplace(spark, data_dir).baskets, k)


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the co-occurrence count and confidence of each product pair ordered together."""
    return baskets.bought_together(Marketplace(spark, data_dir).baskets)


def similar_products(
    spark: SparkSession, data_dir: str, more_than: int = 5, k: int = 20
) -> DataFrame:
    """Return the top `k` product pairs by number of shared customers."""
    marketplace = Marketplace(spark, data_dir)
    return baskets.similar_products(
        marketplace.purchases, marketplace.products, more_than, k
    )


def similar_customers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top `k` customer pairs by number of shared products."""
    return baskets.similar_customers(Marketplace(spark, data_dir).purchases, k)


def shortest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a shortest path in the commerce graph for each requested customer-product pair."""
    requests = read_input(spark, data_dir, "lookup_requests")
    endpoints = requests.select(
        "request_id",
        node_id(CUSTOMER, "customer_id").alias("src"),
        node_id(PRODUCT, "product_id").alias("dst"),
    )
    path_results = paths.shortest_paths(
        commerce_graph_edges(spark, data_dir), endpoints
    )
    return requests.join(path_results, "request_id")


def product_pagerank(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the top `k` products by PageRank in the customer-product graph."""
    marketplace = Marketplace(spark, data_dir)
    graph = build_bipartite_graph(marketplace.purchases, "customer_id", "product_id")
    top_products = top_nodes_by_pagerank(graph, RIGHT, "product_id", k)
    return purchases.with_product_category(top_products, marketplace.products).select(
        "product_id", "category", "score"
    )


def seller_pagerank(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top `k` sellers by PageRank in the seller-product graph."""
    marketplace = Marketplace(spark, data_dir)
    graph = build_bipartite_graph(
        known(marketplace.offers, marketplace.products, "product_id"),
        "seller_id",
        "product_id",
    )
    return top_nodes_by_pagerank(graph, LEFT, "seller_id", k)


def louvain_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect Louvain communities of customers and products in the purchase graph."""
    return louvain.detect_purchase_communities(
        Marketplace(spark, data_dir, by_order=True).purchases
    )


def community_summary(
    spark: SparkSession, data_dir: str, samples: int = 5
) -> DataFrame:
    """Return the customer count and sample customer IDs for each purchase community."""
    return louvain.community_summary(louvain_communities(spark, data_dir), samples)
