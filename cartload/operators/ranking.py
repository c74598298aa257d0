"""Deduplication, top-k, running totals and row numbers that scale to groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    min_by,
    spark_partition_id,
)

from cartload.sources.inputs import ROW_NO
from cartload.sources.scratch import materialize

Ordering = Sequence[Column | str]

# The default of spark.sql.optimizer.windowGroupLimitThreshold.
MAX_PUSHDOWN_LIMIT = 1000


def first_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the lowest `row_no`. Null keys compare equal.

    Using an aggregate collapses duplicates before the shuffle. Each column is aggregated
    separately so that Spark can prune the ones a query does not use.
    """
    value_columns = [name for name in rows.columns if name not in (*keys, ROW_NO)]
    first_values = [min_by(name, ROW_NO).alias(name) for name in value_columns]
    return (
        rows.groupBy(*keys)
        .agg(F.min(ROW_NO).alias(ROW_NO), *first_values)
        .select(*rows.columns)
    )


def top_per_group(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Ordering,
    k: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the top `k` rows of each group, numbered from 1 in the `rank` column.

    Spark pushes the limit down so that each task keeps only `k` rows per group before the shuffle
    and no task sees a whole group. If `k` is too large for that pushdown, this falls back to
    range-partitioned row numbering.
    """
    if k > MAX_PUSHDOWN_LIMIT:
        ranked = with_row_number(rows, order_by, rank, group_by)
        return ranked.filter(col(rank) <= k).withColumn(rank, col(rank).cast("int"))
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return rows.withColumn(rank, row_number).filter(col(rank) <= k)


def running_total(
    rows: DataFrame,
    value: Column,
    order_by: Ordering,
    name: str,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add the cumulative sum of `value` within each group, including ties with the current row.

    A plain window would sort a whole group, or the whole table, in one task. Instead, the rows are
    range-partitioned evenly; each range is summed independently and offset by the total of the
    group's preceding ranges. Each range remains a partition of the result. The columns in
    `group_by` must not be null.
    """
    partitioned = materialize(
        rows.repartitionByRange(*group_by, *order_by).withColumn(
            "_range", spark_partition_id()
        ),
        "ranges",
    )
    range_count = len(partitioned.inputFiles())
    range_keys = [*group_by, "_range"]
    preceding_ranges = (
        Window.partitionBy(*group_by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*range_keys)
        .agg(F.sum(value).alias("_subtotal"))
        .select(
            *range_keys, F.sum("_subtotal").over(preceding_ranges).alias("_carried")
        )
        .filter(col("_carried").isNotNull())
    )
    sum_within_range = F.sum(value).over(
        Window.partitionBy(*range_keys).orderBy(*order_by)
    )
    # Safe to broadcast: only one group can span each range boundary, so `offsets` has fewer rows
    # than there are shuffle partitions, regardless of table size.
    return (
        partitioned.repartitionById(range_count, "_range")
        .join(broadcast(offsets), range_keys, "left")
        .withColumn(name, sum_within_range + coalesce("_carried", lit(0)))
        .select(*rows.columns, name)
    )


def with_row_number(
    rows: DataFrame, order_by: Ordering, name: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Number each group's rows from 1 without gaps. `order_by` must not produce ties."""
    return running_total(rows, lit(1), order_by, name, group_by)
