"""Parquet streaming sinks with exactly-once writes and one directory per micro-batch."""

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by

from cartload.operators.joins import union_by_name
from cartload.sources import files

BATCH = "batch"


class AppendTable:
    """An append-only table with atomic, idempotent batch writes."""

    def __init__(self, spark: SparkSession, table_dir: str, schema: str) -> None:
        self.spark = spark
        self.folder = table_dir
        self.schema = schema
        files.make_folder(spark, table_dir)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write the batch to a hidden staging directory, then commit it with a rename."""
        batch_dir = files.join(self.folder, f"{BATCH}={batch_id}")
        if files.exists(self.spark, batch_dir):
            # A retried batch must still be evaluated so that its query commits its state.
            df.write.format("noop").mode("append").save()
            return
        staging_dir = files.join(self.folder, f"_draft-{uuid.uuid4().hex}")
        df.write.parquet(staging_dir)
        files.rename(self.spark, staging_dir, batch_dir)

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read committed rows with their `batch` column, optionally limited to `batch_ids`."""
        schema = f"{self.schema}, {BATCH} bigint"
        reader = self.spark.read.schema(schema).option("basePath", self.folder)
        if batch_ids is None:
            return reader.parquet(self.folder)
        batch_dirs = [
            files.join(self.folder, f"{BATCH}={batch_id}") for batch_id in batch_ids
        ]
        return (
            reader.parquet(*batch_dirs)
            if batch_dirs
            else self.spark.read.schema(schema).parquet()
        )

    def read_stream(self) -> DataFrame:
        """Read committed rows as a streaming source for a downstream query."""
        reader = self.spark.readStream.schema(self.schema)
        return reader.parquet(self.folder, recursiveFileLookup=True)

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        names = files.list_names(self.spark, self.folder)
        prefix = f"{BATCH}="
        return sorted(
            int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
        )

    def last_batch(self) -> int:
        """Return the latest committed batch ID, or -1 if there is none."""
        return max(self.batches(), default=-1)


class UpsertTable:
    """A merge-on-read table that exposes the row with the highest `version` for each key.

    Each batch writes only its changed rows, so write cost does not grow with table size. Readers
    merge the changes into the latest snapshot, and a new snapshot is written every
    `snapshot_every` batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_dir: str,
        schema: str,
        key: Sequence[str],
        version: str = BATCH,
        snapshot_every: int = 100,
    ) -> None:
        self.key = key
        self.version = version
        self.snapshot_every = snapshot_every
        self.changes = AppendTable(spark, files.join(table_dir, "changes"), schema)
        self.snapshots = AppendTable(spark, files.join(table_dir, "snapshots"), schema)

    def start_from(self, df: DataFrame) -> None:
        """Write `df` as the initial snapshot, unless a snapshot already exists."""
        if not self.snapshots.batches():
            self.snapshots.append(df, -1)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert or replace the rows in `df`, whose keys must be unique."""
        self.changes.append(df, batch_id)
        if (batch_id + 1) % self.snapshot_every == 0:
            self.snapshots.append(self.read(), batch_id)

    def read(self) -> DataFrame:
        """Return the current rows, listing files only for the latest snapshot and later changes."""
        latest_snapshot_ids = self.snapshots.batches()[-1:]
        change_batch_ids = [
            batch_id
            for batch_id in self.changes.batches()
            if batch_id > max(latest_snapshot_ids, default=-1)
        ]
        versions_df = union_by_name(
            [
                self.snapshots.read(latest_snapshot_ids),
                self.changes.read(change_batch_ids),
            ]
        )
        columns = versions_df.drop(BATCH).columns
        value_columns = [name for name in columns if name not in self.key]
        return (
            versions_df.groupBy(*self.key)
            .agg(*(max_by(name, self.version).alias(name) for name in value_columns))
            .select(*columns)
        )


class StreamSource(NamedTuple):
    """Adapter that exposes a streaming job's table as a source for `sources.registry`."""

    table: AppendTable | UpsertTable

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the rows committed so far."""
        return self.table.read()
