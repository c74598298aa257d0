"""Streaming jobs for the shop's tracking events, which may be delivered more than once."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from cartload.functions.periods import truncate_to_minute
from cartload.operators.events import is_attributable
from cartload.operators.joins import known, union_by_name
from cartload.sources.inputs import FEED_SCHEMAS
from cartload.streaming.arrivals import first_arrivals
from cartload.streaming.job import StreamingJob
from cartload.streaming.tables import AppendTable, UpsertTable

EVENT_SCHEMA = FEED_SCHEMAS["customer_events"]
MINUTE_SCHEMA = (
    "minute_start timestamp_ntz, event_count bigint, active_customers bigint"
)


class EventStore(NamedTuple):
    """Tables of accepted events and of events rejected for a missing customer or event time."""

    stored: AppendTable
    rejected: AppendTable


def ingest_events(job: StreamingJob, events: DataFrame) -> EventStore:
    """Store each event exactly once, regardless of how late it or a duplicate arrives.

    Only event IDs enter the state store, which keeps it small. Full events bypass it through a
    union and are filtered to the newly seen IDs in each micro-batch.
    """
    store = EventStore(
        AppendTable(job.spark, job.path("events"), EVENT_SCHEMA),
        AppendTable(job.spark, job.path("rejected_events"), EVENT_SCHEMA),
    )

    def route_events(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = job.working_copy("events", batch_df)
        received_df = batch_df.filter(~col("is_new_id")).drop("is_new_id").distinct()
        new_df = job.working_copy(
            "new_events", known(received_df, batch_df.filter("is_new_id"), "event_id")
        )
        store.stored.append(new_df.filter(is_attributable()), batch_id)
        store.rejected.append(new_df.filter(~is_attributable()), batch_id)

    new_ids_df = first_arrivals(events.select("event_id"), ["event_id"])
    streams = [new_ids_df.withColumn("is_new_id", lit(True)), events]
    job.add("events", union_by_name(streams).fillna({"is_new_id": False}), route_events)
    return store


def keep_minute_counts(job: StreamingJob, events: DataFrame) -> UpsertTable:
    """Maintain exact per-minute counts of events and active customers.

    Each event yields two deduplication keys: (minute, event ID) and (minute, customer ID). The
    first query counts each key when it is first seen; the second sums those increments, so a late
    event updates the counts for its event-time minute.
    """
    increments = AppendTable(job.spark, job.path("minute_increments"), MINUTE_SCHEMA)
    counts = UpsertTable(
        job.spark, job.path("minute_counts"), MINUTE_SCHEMA, ["minute_start"]
    )

    def append_increments(batch_df: DataFrame, batch_id: int) -> None:
        increments_df = batch_df.groupBy("minute_start").agg(
            count("event_id").alias("event_count"),
            count("customer_id").alias("active_customers"),
        )
        increments.append(increments_df, batch_id)

    minute = truncate_to_minute(col("event_time")).alias("minute_start")
    valid_df = events.filter(is_attributable())
    keys_df = union_by_name(
        [valid_df.select(minute, "event_id"), valid_df.select(minute, "customer_id")]
    )
    job.add(
        "minute_increments", first_arrivals(keys_df, keys_df.columns), append_increments
    )

    totals_df = (
        increments.read_stream()
        .groupBy("minute_start")
        .agg(*(F.sum(name).alias(name) for name in ("event_count", "active_customers")))
    )
    job.add("minute_counts", totals_df, counts.upsert)
    return counts
