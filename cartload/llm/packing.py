"""Pack documents into fixed-capacity training sequences with little padding."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
)

from cartload.llm import swap_search
from cartload.llm.batches import (
    to_arrow_array,
    select_id_and_text,
    lengths_to_offsets,
    offsets_to_row_indices,
    repartition_small_input,
)
from cartload.llm.tokenizing import Encoder
from cartload.sources.scratch import materialize

CAPACITY = 2048
POOL_SIZE = 50_000


def chunk_documents(
    docs: DataFrame, encoder: Encoder, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each `text`, splitting any over `capacity` into full chunks plus a remainder.

    Returns `doc_id`, `piece` (zero-based chunk index), `start` (token offset in the document),
    `length` and binary `ids`. Null or empty text yields one chunk containing the EOS token id.
    Duplicate rows yield duplicate chunks.
    """

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in encoder.encode(batches):
            doc_chunk_offsets = lengths_to_offsets(
                -(-np.diff(tokens.offsets) // capacity)
            )
            doc_indices = offsets_to_row_indices(doc_chunk_offsets)
            chunk_indices = np.arange(len(doc_indices)) - doc_chunk_offsets[doc_indices]
            token_offsets = np.append(
                tokens.offsets[doc_indices] + chunk_indices * capacity, len(tokens.ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": tokens.doc_ids.take(doc_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_indices * capacity,
                    "length": np.diff(token_offsets),
                    "ids": to_arrow_array(tokens.ids, token_offsets),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return repartition_small_input(select_id_and_text(docs)).mapInArrow(
        chunk_batches, schema
    )


def pack(
    chunks: DataFrame, capacity: int = CAPACITY, pool_size: int = POOL_SIZE
) -> DataFrame:
    """Assign each row, of `length` 1 to `capacity`, a `sequence_id` and a contiguous `offset`.

    Rows are hash-partitioned into pools of about `pool_size`, independently of length or key. Each
    pool is bin-packed by swap search in a single task that sees only lengths. Every pool is a
    representative sample, so partitioning costs about one partially filled sequence per pool.
    Existing `sequence_id` and `offset` columns are replaced, and all others pass through.
    """

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("length", "ascending"), ("row", "ascending")])
        bins = swap_search.pack(pool["length"].to_pylist(), capacity)
        sizes = np.concatenate(bins)
        bin_offsets = lengths_to_offsets(np.array([len(items) for items in bins]))
        sequence_indices = offsets_to_row_indices(bin_offsets)
        starts = lengths_to_offsets(sizes)
        size_order = np.argsort(sizes, kind="stable")
        return pa.table(
            {
                "row": pool["row"],
                "sequence_id": (pool["pool"][0].as_py() << 32)
                + sequence_indices[size_order],
                "offset": (starts[:-1] - starts[bin_offsets[sequence_indices]])[
                    size_order
                ],
            }
        )

    # Materialize the row ids before use so that task retries cannot change them.
    indexed_chunks = materialize(
        chunks.drop("sequence_id", "offset").select(
            monotonically_increasing_id().alias("row"), struct("*").alias("given")
        ),
        "pieces",
    )
    num_pools = max(1, -(-indexed_chunks.count() // pool_size))
    assignments = (
        indexed_chunks.select(
            "row", "given.length", pmod(F.hash("row"), num_pools).alias("pool")
        )
        .repartitionById(num_pools, "pool")
        .groupBy("pool")
        .applyInArrow(pack_pool, "row long, sequence_id long, offset long")
    )
    return indexed_chunks.join(assignments, "row").select(
        "given.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its binary `ids` and its chunks' `doc_ids` and `lengths`."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )
