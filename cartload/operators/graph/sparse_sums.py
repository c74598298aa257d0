"""Sum each owner's sparse vectors and keep the items with the highest sums.

A vector is a row with an `owner` and the parallel arrays `items` and `terms`, all integers. A
negative term excludes its item for that owner. Both functions return one row per owner with the
arrays `items` and `sums`: at most `n` entries, sorted by descending sum and then by ascending item.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    desc_nulls_last,
    explode,
    flatten,
    sort_array,
    struct,
    when,
)

from cartload.operators.ranking import top_per_group

TERMS_PER_PASS = 1 << 16


def top_sums_in_memory(vectors: DataFrame, n: int) -> DataFrame:
    """Compute the top `n` sums for owners whose vectors fit in memory, shuffling only whole vectors."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_ids = batch["items"].offsets.to_numpy()[:-1] // TERMS_PER_PASS
            chunk_starts = np.unique(chunk_ids, return_index=True)[1]
            for start, end in pairwise([*chunk_starts, len(batch)]):
                yield _compute_top_sums(batch[start:end], n)

    grouped = vectors.groupBy("owner").agg(
        collect_list(struct("items", "terms")).alias("all")
    )
    flattened_columns = (
        flatten(f"all.{name}").cast("array<long>").alias(name)
        for name in ("items", "terms")
    )
    output_schema = "owner bigint, items array<bigint>, sums array<bigint>"
    return grouped.select(col("owner").cast("bigint"), *flattened_columns).mapInArrow(
        process_batches, output_schema
    )


def top_sums_by_shuffle(vectors: DataFrame, n: int) -> DataFrame:
    """Compute the top `n` sums for owners of any size. Shuffling a row per term costs several times more."""
    item = col("entry.items")
    term = col("entry.terms")
    sums = (
        vectors.select("owner", explode(arrays_zip("items", "terms")).alias("entry"))
        .groupBy("owner", item.alias("item"))
        .agg(when(F.min(term) >= 0, F.sum(term)).alias("sum"))
    )
    eligible_entry = when(col("sum").isNotNull(), struct("rank", "item", "sum"))
    return (
        top_per_group(sums, ["owner"], [desc_nulls_last("sum"), "item"], n)
        .groupBy("owner")
        .agg(sort_array(collect_list(eligible_entry)).alias("best"))
        .select("owner", col("best.item").alias("items"), col("best.sum").alias("sums"))
    )


def _compute_top_sums(batch: pa.RecordBatch, n: int) -> pa.RecordBatch:
    """Sum terms by item and keep the top `n` per owner, vectorized over a batch of owners."""
    row_indices = batch["items"].value_parent_indices().to_numpy()
    items, terms = (batch[name].flatten().to_numpy() for name in ("items", "terms"))
    sort_order = np.lexsort((items, row_indices))
    items, terms = items[sort_order], terms[sort_order]
    group_starts = np.flatnonzero(
        np.diff(row_indices, prepend=-1) | np.diff(items, prepend=0)
    )
    is_eligible = np.minimum.reduceat(terms, group_starts) >= 0
    row_indices, items = (
        row_indices[group_starts][is_eligible],
        items[group_starts][is_eligible],
    )
    sums = np.add.reduceat(terms, group_starts)[is_eligible]
    is_top = np.arange(len(row_indices)) - np.searchsorted(row_indices, row_indices) < n
    top_indices = np.lexsort((-sums, row_indices))[is_top]
    offsets = np.searchsorted(row_indices[is_top], np.arange(len(batch) + 1))
    list_arrays = (
        pa.ListArray.from_arrays(offsets, values[top_indices])
        for values in (items, sums)
    )
    return pa.record_batch([batch["owner"], *list_arrays], ["owner", "items", "sums"])
