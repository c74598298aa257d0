"""File stream sources and streaming deduplication."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, min_by

from cartload.sources.inputs import ROW_NO


def read_file_stream(
    spark: SparkSession, input_dir: str, schema: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read the Parquet files arriving in `input_dir` as a stream, oldest first."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(input_dir)


def first_arrivals(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate in update mode, keeping the lowest `row_no` from each key's first micro-batch.

    `dropDuplicates` would keep an arbitrary row from the batch and shuffle all duplicates of a key
    to one task. An aggregation avoids both, but emits a key every time it appears. Rows in a batch
    share a timestamp, even on retry, so a key is new if it has only one batch timestamp.
    """
    value_columns = [name for name in stream.columns if name not in keys]
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return (
        stream.withColumn("_batch_time", current_timestamp())
        .groupBy(*keys)
        .agg(
            is_new.alias("_is_new"),
            *(min_by(name, ROW_NO).alias(name) for name in value_columns)
        )
        .filter("_is_new")
        .select(*stream.columns)
    )
