"""Per-customer time series of tracking events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from cartload.functions.periods import truncate_to_minute
from cartload.operators.ranking import with_row_number


def is_attributable() -> Column:
    """Return a predicate for events with a non-null `customer_id` and `event_time`."""
    return col("customer_id").isNotNull() & col("event_time").isNotNull()


def customer_event_series(events: DataFrame) -> DataFrame:
    """Count events per customer and minute, latest minute first, deduplicating redeliveries."""
    minute_buckets = (
        events.filter(is_attributable())
        .select("event_id", "customer_id", "event_time")
        .distinct()
        .groupBy(
            "customer_id", truncate_to_minute(col("event_time")).alias("minute_start")
        )
        .agg(
            count("*").alias("event_count"),
            F.min("event_time").alias("first_event_time"),
            F.max("event_time").alias("last_event_time"),
        )
    )
    series = with_row_number(
        minute_buckets, [desc("minute_start")], "bucket_rank", group_by=["customer_id"]
    )
    return series.sortWithinPartitions("customer_id", "bucket_rank")
