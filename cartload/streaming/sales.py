"""Streaming jobs over raw orders and order lines, which arrive in `row_no` order.

Records are cleaned as in the batch jobs and deduplicated across micro-batches. Each job's final
table matches its batch counterpart regardless of micro-batch boundaries. Static input tables are
pruned to the required columns and materialized once, at job startup.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, to_date

from cartload.functions.money import line_amount, total
from cartload.functions.segments import value_segment
from cartload.operators.cleaning import clean_order_items, clean_orders
from cartload.operators.facts import PURCHASED_AT
from cartload.operators.graph.model import Graph
from cartload.operators.graph.purchases import build_purchase_graph, build_purchases
from cartload.operators.joins import known, union_by_name
from cartload.sources.datasets import PURCHASE_EDGES, PURCHASE_NODES
from cartload.sources.inputs import ROW_NO
from cartload.streaming.arrivals import first_arrivals
from cartload.streaming.job import StreamingJob
from cartload.streaming.lookups import BucketedLookup
from cartload.streaming.tables import AppendTable, UpsertTable

LINE_TOTALS_DDL = "line_count bigint, revenue decimal(22,2)"
PLACED = "customer_id string, last_purchase_date timestamp_ntz"
DAILY_SCHEMA = (
    "order_date date, line_count bigint, orders bigint, revenue decimal(22,2)"
)
SEGMENT_SCHEMA = (
    f"{PLACED}, frequency bigint, monetary_value decimal(22,2), customer_segment string"
)


class GraphStore(NamedTuple):
    """The node and edge tables of a purchase graph maintained by a streaming job."""

    nodes: UpsertTable
    edges: UpsertTable

    def read(self) -> Graph:
        """Return the current graph for use with graph operators. Edges are read before nodes."""
        edges = self.edges.read()
        return Graph(self.nodes.read(), edges)


def keep_daily_sales(
    job: StreamingJob, raw_lines: DataFrame, orders: DataFrame
) -> UpsertTable:
    """Maintain line count, distinct orders and revenue per purchase date of cleaned `orders`."""
    daily_increments = AppendTable(
        job.spark,
        job.path("daily_increments"),
        f"order_id string, order_date date, {LINE_TOTALS_DDL}",
    )
    daily_sales = UpsertTable(
        job.spark, job.path("daily_sales"), DAILY_SCHEMA, ["order_date"]
    )
    order_dates = orders.select(
        "order_id", to_date(PURCHASED_AT).alias("order_date")
    ).dropna()
    order_dates = BucketedLookup(order_dates, "order_id")

    def append_daily_increments(lines: DataFrame, batch_id: int) -> None:
        daily_increments.append(
            order_dates.join(job.working_copy("sales", _aggregate_by_order(lines))),
            batch_id,
        )

    job.add("daily_increments", _clean_order_lines(raw_lines), append_daily_increments)

    increment_stream = daily_increments.read_stream()
    # An order's lines may span batches, so deduplicate on order_id to count each order once.
    new_orders = increment_stream.select("order_date", "order_id").dropDuplicates(
        ["order_id"]
    )
    daily_totals = (
        union_by_name([increment_stream.drop("order_id"), new_orders])
        .groupBy("order_date")
        .agg(
            F.sum("line_count").alias("line_count"),
            count("order_id").alias("orders"),
            total("revenue").alias("revenue"),
        )
    )
    job.add("daily_sales", daily_totals, daily_sales.upsert)
    return daily_sales


def keep_customer_segments(
    job: StreamingJob, raw_orders: DataFrame, raw_lines: DataFrame, customers: DataFrame
) -> UpsertTable:
    """Maintain frequency, spend and value segment for the cleaned `customers` with purchases.

    A stream-stream join buffers lines until their order arrives and retains orders for late lines.
    Lines are pre-aggregated per order and batch, so even very large orders need little state.
    """
    spark = job.spark
    placed_orders = AppendTable(
        spark, job.path("placed_orders"), f"order_id string, {PLACED}"
    )
    order_increments = AppendTable(
        spark, job.path("order_increments"), f"order_id string, {LINE_TOTALS_DDL}"
    )
    customer_increments = AppendTable(
        spark, job.path("customer_increments"), f"{PLACED}, {LINE_TOTALS_DDL}"
    )
    segments = UpsertTable(
        spark, job.path("customer_segments"), SEGMENT_SCHEMA, ["customer_id"]
    )
    customer_lookup = BucketedLookup(customers.select("customer_id"), "customer_id")

    def append_orders(orders: DataFrame, batch_id: int) -> None:
        orders = job.working_copy("orders", orders)
        placed_orders.append(
            known(orders, customer_lookup.rows_for(orders), "customer_id"), batch_id
        )

    def append_order_increments(lines: DataFrame, batch_id: int) -> None:
        order_increments.append(_aggregate_by_order(lines), batch_id)

    new_orders = clean_orders(raw_orders, first_arrivals).select(
        "order_id", "customer_id", col(PURCHASED_AT).alias("last_purchase_date")
    )
    job.add("placed_orders", new_orders, append_orders)
    job.add("order_increments", _clean_order_lines(raw_lines), append_order_increments)

    joined_stream = (
        order_increments.read_stream()
        .join(placed_orders.read_stream(), "order_id")
        .drop("order_id")
    )
    job.add(
        "customer_increments", joined_stream, customer_increments.append, mode="append"
    )

    customer_totals = (
        customer_increments.read_stream()
        .groupBy("customer_id")
        .agg(
            F.max("last_purchase_date").alias("last_purchase_date"),
            F.sum("line_count").alias("frequency"),
            total("revenue").alias("monetary_value"),
        )
        .withColumn(
            "customer_segment", value_segment(col("frequency"), col("monetary_value"))
        )
    )
    job.add("customer_segments", customer_totals, segments.upsert)
    return segments


def keep_purchase_graph(
    job: StreamingJob,
    raw_lines: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    start_from: Graph | None = None,
) -> GraphStore:
    """Upsert incoming lines into the purchase graph. A later line overwrites its edge's amounts.

    The graph starts empty unless seeded with `start_from`, such as the last batch load's output.
    """
    store = GraphStore(
        UpsertTable(
            job.spark, job.path("graph_nodes"), PURCHASE_NODES.ddl, ["node_id"]
        ),
        UpsertTable(
            job.spark,
            job.path("graph_edges"),
            f"{PURCHASE_EDGES.ddl}, last_row_no bigint",
            key=["src", "order_id", "dst"],
            version="last_row_no",
        ),
    )
    if start_from:
        store.nodes.start_from(start_from.nodes)
        store.edges.start_from(
            start_from.edges.withColumn("last_row_no", lit(-1).cast("bigint"))
        )
    order_lookup = BucketedLookup(orders.select("order_id", "customer_id"), "order_id")
    customer_locations = customers.select(
        "customer_id", "customer_city", "customer_state"
    )
    customer_lookup = BucketedLookup(customer_locations, "customer_id")
    product_lookup = BucketedLookup(
        products.select("product_id", "product_category_name"), "product_id"
    )

    def upsert_graph(lines: DataFrame, batch_id: int) -> None:
        lines = job.working_copy("lines", lines)
        batch_orders = job.working_copy("orders", order_lookup.rows_for(lines))
        dimensions = (
            job.working_copy("customers", customer_lookup.rows_for(batch_orders)),
            job.working_copy("products", product_lookup.rows_for(lines)),
        )
        purchases = job.working_copy(
            "purchases", build_purchases(lines, batch_orders, *dimensions)
        )
        graph = build_purchase_graph(purchases, *dimensions)
        # Upsert nodes first so that readers never see a dangling edge.
        store.nodes.upsert(graph.nodes, batch_id)
        store.edges.upsert(graph.edges, batch_id)

    job.add("purchase_graph", _clean_order_lines(raw_lines), upsert_graph)
    return store


def _clean_order_lines(raw_lines: DataFrame) -> DataFrame:
    """Clean order lines and prune unused columns to keep them out of the state store."""
    lines = clean_order_items(raw_lines, first_arrivals)
    return lines.select(ROW_NO, "order_id", "product_id", "price", "freight_value")


def _aggregate_by_order(lines: DataFrame) -> DataFrame:
    return lines.groupBy("order_id").agg(
        count("*").alias("line_count"), total(line_amount()).alias("revenue")
    )
