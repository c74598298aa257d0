"""A streaming job: chained queries that share a root directory for tables and checkpoints."""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cartload.session import overridden
from cartload.sources import files
from cartload.sources.scratch import new_scratch_path

BatchHandler = Callable[[DataFrame, int], None]

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamingJob:
    """Context manager for streaming queries, which start when added and stop on exit.

    A new job with the same `root` resumes from its checkpoints. `trigger_interval` is the minimum
    time between micro-batches. `state_partitions` defaults to the session's shuffle partitions and
    cannot change after the first run, so size it for the expected growth of the state.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        trigger_interval: str = "0 seconds",
        state_partitions: int | None = None,
    ) -> None:
        self.spark = spark
        self.root = root
        self.interval = trigger_interval
        self.queries: list[StreamingQuery] = []
        self._working_copies: dict[str, str] = {}
        self._settings = dict(STATE_SETTINGS)
        if state_partitions:
            self._settings["spark.sql.shuffle.partitions"] = str(state_partitions)

    def path(self, name: str) -> str:
        """Return the directory of the named table under the job's root."""
        return files.join(self.root, name)

    def add(
        self,
        name: str,
        stream_df: DataFrame,
        batch_handler: BatchHandler,
        mode: Literal["update", "append"] = "update",
    ) -> None:
        """Start a query that calls `batch_handler` per micro-batch. Add upstream queries first.

        State is committed when a batch is evaluated, so the handler must consume the entire batch
        exactly once.
        """
        writer = (
            stream_df.writeStream.outputMode(mode)
            .foreachBatch(batch_handler)
            .trigger(processingTime=self.interval)
            .option("checkpointLocation", files.join(self.root, "progress", name))
        )
        with overridden(self.spark, self._settings):
            self.queries.append(writer.start())

    def working_copy(self, name: str, batch_df: DataFrame) -> DataFrame:
        """Materialize a micro-batch as Parquet, for handlers that join it or read it repeatedly.

        The result is bound to the job's own session, where adaptive query execution (AQE) can
        split skewed joins; stateful queries disable AQE. The next batch with the same `name`
        overwrites it.
        """
        if previous_path := self._working_copies.get(name):
            files.delete_folder(self.spark, previous_path)
        path = self._working_copies[name] = previous_path or new_scratch_path(
            self.spark, name
        )
        batch_df.write.parquet(path)
        files.delete_on_exit(self.spark, path)
        return self.spark.read.schema(batch_df.schema).parquet(path)

    def catch_up(self, num_queries: int | None = None) -> None:
        """Block until the first `num_queries` queries (default: all) process all available data."""
        for query in self.queries[:num_queries]:
            query.processAllAvailable()

    def __enter__(self) -> "StreamingJob":
        return self

    def __exit__(self, *_: object) -> None:
        for query in self.queries:
            query.stop()
