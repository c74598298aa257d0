"""Skew-aware joins and unions."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod

from cartload.sources.scratch import materialize

# Metadata that marks a column in which no hot keys were detected.
UNSKEWED_METADATA = {"evenly_spread": True}

# Maximum ratio of the largest bucket size to the mean for a key to count as evenly distributed.
MAX_SKEW_RATIO = 1.5

KEY_HASHES = 1 << 20


def balanced_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can split hot keys across tasks.

    Spark splits a skewed join partition only if both sides come directly from a shuffle and no
    downstream step relies on the join's partitioning. A side that was just grouped by the key, as
    every cleaned table is, gets no new shuffle, so the hot key silently ends up in one task.
    Adding the key's hash as a join key leaves the result unchanged but forces new shuffles, because
    by default Spark partitions both sides by all join keys.

    An inner join may be skewed on either side; for other join types, put the skewed side on the
    left. Spark still broadcasts a side that it has measured to be small. A key marked with
    `UNSKEWED_METADATA` on both sides needs no splitting, so both keep their existing partitioning.
    """
    keys = [on] if isinstance(on, str) else list(on)
    unskewed_keys = _get_unskewed_columns(left).intersection(keys)
    if unskewed_keys and unskewed_keys & _get_unskewed_columns(right):
        return left.join(right, keys, how)
    left = _clear_metadata(left, unskewed_keys)
    key_hash = F.hash(*keys)
    return (
        left.withColumn("_key_hash", key_hash)
        .join(right.withColumn("_key_hash", key_hash), ["_key_hash", *keys], how)
        .drop("_key_hash")
    )


def known(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Return the rows whose `key` exists in `table` (a left semi join)."""
    return balanced_join(rows, table.select(key), key, "left_semi")


def mostly_known(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Filter materialized `rows` like `known`, shuffling only keys when few are unmatched."""
    unmatched_keys = (
        rows.select(key).distinct().join(table.select(key), key, "left_anti")
    )
    keyed_rows = rows.filter(col(key).isNotNull())
    return balanced_join(
        keyed_rows, materialize(unmatched_keys, "unknown-keys"), key, "left_anti"
    )


def prefilter_by_key_hash(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose `key` hash matches one in `lookup`, without shuffling `rows`.

    Hash collisions cause false positives, so follow this with an exact join. At most `KEY_HASHES`
    integers are broadcast, regardless of the keys.
    """
    key_hash = pmod(F.hash(col(key).cast("string")), lit(KEY_HASHES))
    lookup_hashes = lookup.select(key_hash.alias("_wanted")).distinct()
    return rows.join(broadcast(lookup_hashes), key_hash == col("_wanted"), "left_semi")


def is_evenly_distributed(rows: DataFrame, key: str, num_buckets: int) -> bool:
    """Check that hash partitioning by `key` keeps bucket skew within `MAX_SKEW_RATIO`."""
    if num_buckets == 1:
        return True
    bucket_sizes = rows.groupBy(pmod(F.hash(key), lit(num_buckets))).count()
    max_size, total_rows = bucket_sizes.agg(F.max("count"), F.sum("count")).first()
    return not total_rows or max_size <= MAX_SKEW_RATIO * total_rows / num_buckets


def pad_missing_children(
    children: DataFrame, parents: DataFrame, key: str
) -> DataFrame:
    """Return `children` plus a null-padded row for each parent without children.

    A left join from the parents would send all children of one parent to a single task. An inner
    join with the padded children returns the same rows and can be split on the children's side.
    """
    childless = parents.select(key).join(
        children.select(key).distinct(), key, "left_anti"
    )
    return union_by_name([children, childless])


def left_join_children(parents: DataFrame, children: DataFrame, key: str) -> DataFrame:
    """Left join parents with a non-null key to children, padding only if the key may be skewed."""
    if key in _get_unskewed_columns(parents) & _get_unskewed_columns(children):
        return parents.filter(col(key).isNotNull()).join(children, key, "left")
    return balanced_join(pad_missing_children(children, parents, key), parents, key)


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """Union all tables by column name, filling missing columns with null."""

    def union_pair(left: DataFrame, right: DataFrame) -> DataFrame:
        if unskewed_columns := _get_unskewed_columns(left):
            left = _clear_metadata(
                left, unskewed_columns - _get_unskewed_columns(right)
            )
        return left.unionByName(right, allowMissingColumns=True)

    return reduce(union_pair, tables)


def _get_unskewed_columns(rows: DataFrame) -> set[str]:
    return {field.name for field in rows.schema if field.metadata == UNSKEWED_METADATA}


def _clear_metadata(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    return reduce(lambda table, name: table.withMetadata(name, {}), columns, rows)
