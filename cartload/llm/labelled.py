"""Holdout splitting and bounded sampling of labelled rows for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from cartload.operators.joins import union_by_name

MAX_PER_LABEL = 10_000


def is_held_out(id_col: str = "doc_id", num_folds: int = 5) -> Column:
    """Flag ids whose CRC32, as a string, is a multiple of `num_folds`. Nulls are not held out."""
    return (crc32(col(id_col).cast("string")) % num_folds).eqNullSafe(0)


def sample_by_hash(
    df: DataFrame, key: Column, approx_count: int, limit: int
) -> DataFrame:
    """Return the `limit` rows with the lowest hash of `key`, out of about `approx_count` rows.

    Rows are prefiltered by hash before sorting, so the final task sees about twice `limit` rows
    regardless of input size.
    """
    normalized_hash = shiftrightunsigned(xxhash64(key), 11) / 2**53
    return (
        df.filter(normalized_hash < (2 * limit + 50) / max(approx_count, 1))
        .orderBy(normalized_hash)
        .limit(limit)
    )


def sample_training_examples(
    df: DataFrame, labels: DataFrame, max_per_label: int = MAX_PER_LABEL
) -> DataFrame:
    """Sample up to `max_per_label` rows for each `label`, 0 and 1, joining `labels` on `doc_id`.

    `weight` is the number of labelled ids each row represents, which restores the class
    proportions. Other labels and null ids are ignored. Conflicting labels resolve to 1, and rows
    are deduplicated by id.
    """
    valid_labels = (
        labels.filter(col("label").isin(0, 1) & col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
    )
    label_counts = {0: 0, 1: 0} | dict(valid_labels.groupBy("label").count().collect())
    sampled_labels = union_by_name(
        sample_by_hash(
            valid_labels.filter(col("label") == label),
            col("doc_id"),
            count,
            max_per_label,
        ).withColumn("weight", lit(max(1.0, count / max_per_label)))
        for label, count in label_counts.items()
    )
    value_cols = [name for name in df.columns if name != "doc_id"]
    return (
        df.join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label", "weight")
        .agg(F.min(struct(*value_cols)).alias("row"))
        .select("doc_id", "label", "weight", "row.*")
    )
