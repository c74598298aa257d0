"""Static lookup tables that are joined with every micro-batch of a stream."""

import uuid

from pyspark.sql import DataFrame

from cartload.sources import files
from cartload.sources.scratch import new_scratch_path


class BucketedLookup:
    """A lookup table that is materialized once and bucketed by its unique join `key`.

    Joins shuffle only the micro-batch. The lookup table is not shuffled or sorted again.
    """

    def __init__(self, rows: DataFrame, key: str) -> None:
        spark = rows.sparkSession
        table_name = f"lookup_{uuid.uuid4().hex}"
        path = new_scratch_path(spark, "lookup")
        num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        writer = rows.repartition(num_buckets, key).write.bucketBy(num_buckets, key)
        writer.saveAsTable(table_name, "parquet", path=path)
        files.delete_on_exit(spark, path)
        self.key, self.rows = key, spark.table(table_name)
        # Bucketing requires a catalog table. The DataFrame retains the bucket spec after the drop.
        spark.sql(f"DROP TABLE {table_name}")

    def join(self, batch_df: DataFrame) -> DataFrame:
        """Inner join the lookup table with a batch whose join keys are unique."""
        return self.rows.join(batch_df.hint("shuffle_hash"), self.key)

    def rows_for(self, batch_df: DataFrame) -> DataFrame:
        """Return the lookup rows whose key appears in the batch, which may have duplicate keys."""
        return self.join(batch_df.select(self.key).distinct())
