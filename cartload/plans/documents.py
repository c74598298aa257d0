"""Queries that load the document store, validate writes to it and run cross-store joins."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, inline, to_date

from cartload.jobs import documents, graphs, warehouse
from cartload.marketplace import Marketplace
from cartload.operators import cross_store
from cartload.plans.defaults import AS_OF, LOADED_AT, resolve_output_root
from cartload.session import run_concurrently
from cartload.sources.datasets import CUSTOMER_SPEND, register_stored_datasets
from cartload.sources.folders import read_input


def load_product_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loaded_at: datetime = LOADED_AT,
) -> DataFrame:
    """Overwrite the product collection with one timestamped document per product."""
    marketplace = Marketplace(spark, data_dir)
    return documents.load_products(
        marketplace, resolve_output_root(spark, output_dir), loaded_at
    )


def load_review_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the review collection and return its documents with order details flattened."""
    marketplace = Marketplace(spark, data_dir)
    review_docs = documents.load_reviews(
        marketplace, resolve_output_root(spark, output_dir)
    )
    return review_docs.select("*", "order_details.*").drop("order_details", "sentiment")


def load_review_sentiment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the review collection with sentiment scores and return them for each review."""
    marketplace = Marketplace(spark, data_dir)
    review_docs = documents.load_reviews(
        marketplace, resolve_output_root(spark, output_dir), score_sentiment=True
    )
    return review_docs.select("review_id", "review_score", "sentiment.*")


def load_customer_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Overwrite the customer collection and return each profile, location and order history."""
    marketplace = Marketplace(spark, data_dir)
    return documents.load_customers(
        marketplace, resolve_output_root(spark, output_dir), as_of
    ).select(
        "customer_id",
        "profile.total_orders",
        "profile.lifetime_value",
        "profile.avg_order_value",
        "profile.last_purchase_date",
        to_date("profile.signup_date").alias("signup_date"),
        "profile.segment",
        "location.coordinates",
        "order_history",
    )


def validate_product_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid incoming product documents and return the violations of rejected ones."""
    return _report_violations(spark, data_dir, output_dir, "products")


def validate_review_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid incoming review documents and return the violations of rejected ones."""
    return _report_violations(spark, data_dir, output_dir, "reviews")


def validate_customer_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid incoming customer documents and return the violations of rejected ones."""
    return _report_violations(spark, data_dir, output_dir, "customers")


def ingest_document_writes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest documents, enforcing schemas and unique IDs, and return each write's outcome."""
    writes = read_input(spark, data_dir, "document_writes")
    return documents.ingest_writes(
        writes, resolve_output_root(spark, output_dir)
    ).select(
        "write_no",
        "collection_name",
        "outcome",
        array_size("violations").alias("violations"),
        "document_id",
        "conflicts_with",
    )


def product_sales_with_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 20
) -> DataFrame:
    """Return the warehouse's top `k` products by revenue, with ratings from the document store."""
    marketplace = Marketplace(spark, data_dir)
    root = resolve_output_root(spark, output_dir)
    load_jobs = {
        "warehouse": lambda: warehouse.load_sales_fact(marketplace.delivery_fact, root),
        "documents": lambda: documents.load_reviews(marketplace, root),
    }
    run_concurrently(spark, load_jobs)
    register_stored_datasets(spark, root)
    return cross_store.product_sales_with_reviews(
        spark.table("warehouse_sales_fact"), spark.table("documents_reviews"), k
    )


def customer_360(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 100
) -> DataFrame:
    """Return the top `k` customers by spend, combining warehouse, graph and document data."""
    marketplace = Marketplace(spark, data_dir)
    root = resolve_output_root(spark, output_dir)
    load_jobs = {
        "warehouse": lambda: CUSTOMER_SPEND.replace(marketplace.customer_spend, root),
        "graph": lambda: graphs.load_purchase_graph(marketplace, root),
        "documents": lambda: documents.load_reviews(marketplace, root),
    }
    run_concurrently(spark, load_jobs)
    register_stored_datasets(spark, root)
    return cross_store.customer_360(
        spark.table("warehouse_customer_spend"),
        spark.table("graph_edges"),
        spark.table("documents_reviews"),
        k,
    )


def _report_violations(
    spark: SparkSession, data_dir: str, output_dir: str | None, collection: str
) -> DataFrame:
    writes = read_input(spark, data_dir, "document_writes")
    rejected = documents.validate_and_store_writes(
        writes, collection, resolve_output_root(spark, output_dir)
    )
    return rejected.select("write_no", inline("violations"))
