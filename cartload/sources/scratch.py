"""Working space in the shared folder named by `spark.checkpoint.dir`.

Intermediate results are written there as tables instead of being kept on executors, so losing an
executor never loses them.
"""

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from cartload.session import is_local_mode
from cartload.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Unlike Spark's default codec, zstd also compresses non-repetitive text such as IDs.
PARQUET_OPTIONS = {"compression": "zstd"}

_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new path in shared storage, unique across calls and applications."""
    app_id = spark.conf.get("spark.app.id")
    return files.join(
        _get_checkpoint_dir(spark), app_id, f"{prefix}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Compute `df` once, write it to scratch storage and return a scan of the result.

    This truncates lineage like a checkpoint. Downstream steps also get column pruning, and Spark
    plans their joins from the table's actual size. The files last until the application exits.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.options(**PARQUET_OPTIONS).parquet(path)
    files.delete_on_exit(spark, path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _MATERIALIZED_PATHS[materialized_df] = path
    return materialized_df


def materialize_bucketed(
    df: DataFrame, prefix: str, key: str, num_buckets: int
) -> DataFrame:
    """Like `materialize`, but bucket the table so that reads preserve partitioning by `key`."""
    spark = df.sparkSession
    table_name = f"scratch_{uuid.uuid4().hex}"
    path = new_scratch_path(spark, prefix)
    writer = df.write.format("parquet").options(**PARQUET_OPTIONS, path=path)
    writer.bucketBy(num_buckets, key).saveAsTable(table_name)
    files.delete_on_exit(spark, path)
    bucketed_df = spark.table(table_name)
    # The table is external, so dropping it only removes the catalog entry.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def drop_materialized(df: DataFrame) -> None:
    """Delete the files backing a `materialize` result. No-op for any other DataFrame."""
    if path := _MATERIALIZED_PATHS.pop(df, None):
        files.delete_folder(df.sparkSession, path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="cartload-")
    sc.setCheckpointDir(temp_dir)
    files.delete_on_exit(spark, temp_dir)
    return sc.getCheckpointDir()
