"""Replay tables as streams to backfill a job from historical data."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, spark_partition_id

from cartload.errors import InvalidSourceError
from cartload.sources import files
from cartload.streaming.job import StreamingJob

REPLAY_BATCH_COLUMN = "replay_turn"
FINGERPRINT_FILE = "_SIGNATURE"


class Replay:
    """A table range-partitioned into `batches` batches, which `backfill` releases one at a time.

    A batch is released by moving its directory into the source directory of `stream`, so ordering
    does not depend on file timestamps. An already prepared `replay_dir` is reused so that an
    interrupted backfill can resume, but only if its input fingerprint matches `fingerprint`.
    """

    def __init__(
        self,
        rows: DataFrame,
        order_by: Sequence[str],
        replay_dir: str,
        fingerprint: str,
        batches: int,
        files_per_batch: int = 1,
    ) -> None:
        self.spark = rows.sparkSession
        self.waiting = files.join(replay_dir, "waiting")
        self.released = files.join(replay_dir, "released")
        stored_fingerprint = files.read_text(
            self.spark, files.join(self.waiting, FINGERPRINT_FILE)
        )
        if stored_fingerprint is None:
            staging_dir = files.join(replay_dir, f"_draft-{uuid.uuid4().hex}")
            partitioned_df = rows.repartitionByRange(
                batches * files_per_batch, *order_by
            )
            batched_df = partitioned_df.withColumn(
                REPLAY_BATCH_COLUMN, floor(spark_partition_id() / files_per_batch)
            )
            batched_df.write.partitionBy(REPLAY_BATCH_COLUMN).parquet(staging_dir)
            files.write_text(
                self.spark, files.join(staging_dir, FINGERPRINT_FILE), fingerprint
            )
            files.make_folder(self.spark, self.released)
            files.rename(self.spark, staging_dir, self.waiting)
        elif stored_fingerprint != fingerprint:
            raise InvalidSourceError(
                f"the input changed after {replay_dir} was made: use a new folder"
            )
        reader = self.spark.readStream.schema(rows.schema)
        self.stream = reader.parquet(self.released, recursiveFileLookup=True)

    def release_next(self) -> bool:
        """Release the next pending batch to the stream. Return False if none remain."""
        batch_names = [
            name
            for name in files.list_names(self.spark, self.waiting)
            if name.startswith(REPLAY_BATCH_COLUMN)
        ]
        if next_batch := min(
            batch_names, key=lambda name: int(name.partition("=")[2]), default=None
        ):
            source_dir = files.join(self.waiting, next_batch)
            target_dir = files.join(self.released, next_batch)
            files.rename(self.spark, source_dir, target_dir)
        return bool(next_batch)


def backfill(job: StreamingJob, *replays: Replay) -> None:
    """Replay all batches and wait for completion. The job's first queries must read `replays`."""
    job.catch_up(len(replays))
    while sum(replay.release_next() for replay in replays):
        job.catch_up(len(replays))
    job.catch_up()
