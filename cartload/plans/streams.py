"""Queries that backfill a streaming job by replaying tables through it, and return its result.

Pass the `output_dir` of a stopped run to resume it. If an input has changed since that run, the
query fails instead of returning stale results. `state_partitions` is fixed by the first run in an
output directory; 0 uses the session's shuffle partition count.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cartload.marketplace import Marketplace
from cartload.operators.graph.purchases import extract_purchases
from cartload.operators.joins import union_by_name
from cartload.plans.defaults import resolve_output_root
from cartload.sources import files
from cartload.sources.folders import locate, read_input, compute_fingerprint
from cartload.sources.inputs import EXPORTS, ROW_NO
from cartload.streaming import events, sales
from cartload.streaming.job import StreamingJob
from cartload.streaming.replay import Replay, backfill
from cartload.streaming.tables import BATCH

BYTES_PER_FILE = 128 * 1024 * 1024


def stream_customer_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = 3,
    state_partitions: int = 0,
) -> DataFrame:
    """Return deduplicated events as 'stored', or 'rejected' if missing a customer or timestamp."""
    with _create_job(spark, output_dir, state_partitions) as job:
        events_replay = _create_replay(job, data_dir, batches, "customer_events")
        event_store = events.ingest_events(job, events_replay.stream)
        backfill(job, events_replay)
    return union_by_name(
        table.read().drop(BATCH).withColumn("status", lit(status))
        for status, table in event_store._asdict().items()
    )


def stream_event_minute_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = 3,
    state_partitions: int = 0,
) -> DataFrame:
    """Count events and active customers per minute in the customer event stream."""
    with _create_job(spark, output_dir, state_partitions) as job:
        events_replay = _create_replay(job, data_dir, batches, "customer_events")
        minute_counts = events.keep_minute_counts(job, events_replay.stream)
        backfill(job, events_replay)
    return minute_counts.read()


def stream_daily_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = 3,
    state_partitions: int = 0,
) -> DataFrame:
    """Aggregate streamed order lines into line count, order count and revenue per purchase date."""
    marketplace = Marketplace(spark, data_dir)
    with _create_job(spark, output_dir, state_partitions) as job:
        lines_replay = _create_replay(job, data_dir, batches, "order_items", "orders")
        daily_sales = sales.keep_daily_sales(
            job, lines_replay.stream, marketplace.orders
        )
        backfill(job, lines_replay)
    return daily_sales.read()


def stream_customer_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = 3,
    state_partitions: int = 0,
) -> DataFrame:
    """Incrementally update customer value segments from the order and order line streams."""
    marketplace = Marketplace(spark, data_dir)
    with _create_job(spark, output_dir, state_partitions) as job:
        orders_replay = _create_replay(job, data_dir, batches, "orders", "customers")
        lines_replay = _create_replay(job, data_dir, batches, "order_items")
        segments = sales.keep_customer_segments(
            job, orders_replay.stream, lines_replay.stream, marketplace.customers
        )
        backfill(job, orders_replay, lines_replay)
    return segments.read()


def stream_purchase_edges(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = 3,
    state_partitions: int = 0,
) -> DataFrame:
    """Upsert purchase graph edges from the order line stream and return them."""
    marketplace = Marketplace(spark, data_dir)
    with _create_job(spark, output_dir, state_partitions) as job:
        lines_replay = _create_replay(
            job, data_dir, batches, "order_items", "orders", "customers", "products"
        )
        static_tables = marketplace.orders, marketplace.customers, marketplace.products
        graph = sales.keep_purchase_graph(job, lines_replay.stream, *static_tables)
        backfill(job, lines_replay)
    return extract_purchases(graph.read())


def _create_job(
    spark: SparkSession, output_dir: str | None, state_partitions: int
) -> StreamingJob:
    return StreamingJob(
        spark, resolve_output_root(spark, output_dir), state_partitions=state_partitions
    )


def _create_replay(
    job: StreamingJob, data_dir: str, batches: int, name: str, *dependencies: str
) -> Replay:
    """Create a replay in arrival order, valid while the input and `dependencies` are unchanged."""
    spark = job.spark
    size_bytes = files.size_in_bytes(spark, locate(spark, data_dir, name))
    return Replay(
        read_input(spark, data_dir, name),
        [ROW_NO] if name in EXPORTS else ["received_at", "event_id"],
        job.path(f"replayed_{name}"),
        compute_fingerprint(spark, data_dir, [name, *dependencies]),
        batches,
        files_per_batch=math.ceil(size_bytes / batches / BYTES_PER_FILE),
    )
