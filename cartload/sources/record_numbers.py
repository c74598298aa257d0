"""Assign sequential row numbers to the records of a file scan, in file order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from cartload.sources.scratch import materialize

SPLIT_COLUMNS = ["_file", "_split_start"]


def number_records(df: DataFrame, name: str) -> DataFrame:
    """Prepend a 1-based row number column `name` that runs across files in file name order.

    Each record must have `SPLIT_COLUMNS` and a `_counter` that is consecutive within its split.
    Only the per-split counts are sorted, never the records themselves.
    """
    records_df = materialize(df, "numbered-records")
    running_count = F.sum("_records").over(Window.orderBy(*SPLIT_COLUMNS))
    offsets_df = (
        records_df.groupBy(*SPLIT_COLUMNS)
        .agg(count("*").alias("_records"), F.max("_counter").alias("_last"))
        .select(*SPLIT_COLUMNS, (running_count - col("_last")).alias("_shift"))
    )
    return (
        records_df.join(materialize(offsets_df, "split-shifts"), SPLIT_COLUMNS)
        .select((col("_counter") + col("_shift")).alias(name), "*")
        .drop(*SPLIT_COLUMNS, "_counter", "_shift")
    )
