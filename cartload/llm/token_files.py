"""Read and write a corpus as a single stream of token ids, using directly addressable codes.

`segments/` has one Parquet row per segment of whole documents (about a megabyte of text), with
their `doc_ids` and `lengths` and the encoded `levels`. Each task writes one shard of consecutive
segments, with offsets relative to that shard. `shards/` stores each shard's global offset. It is
written last, so a partially written corpus cannot be read.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    floor,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartload.errors import MissingDataError
from cartload.llm import addressable_codes as codes
from cartload.llm.batches import to_arrow_array, select_id_and_text, lengths_to_offsets
from cartload.llm.tokenizing import Encoder
from cartload.sources import files

SEGMENT_DDL = (
    "start_in_shard long, n_tokens long, doc_ids array<long>, lengths array<long>, "
    f"levels array<{codes.LEVEL_DDL}>"
)
SHARD_DDL = "shard int, shard_start long"

# Disable compression so that random access needs no decompression. Rows are large, so the writer
# must check page and row group sizes after every row.
PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}

# Bucket size, in tokens, for turning the range join of positions to segments into an equi-join.
STRETCH = 1 << 18


def write_tokens(
    docs: DataFrame,
    encoder: Encoder,
    path: str,
    chunk_bits: Sequence[int] = codes.CHUNK_BITS,
) -> None:
    """Tokenize each full `text` and write the ids to a new directory, in ascending `doc_id` order.

    Null or empty text produces only the end-of-document id. Rows with duplicate doc_ids are all
    written, ordered by text hash, and null doc_ids sort first. Empty input produces an empty
    stream. Texts are shuffled once; token ids are never shuffled.
    """
    codes.check_chunk_bits(chunk_bits)
    schema = to_arrow_schema(StructType.fromDDL(SEGMENT_DDL))

    def encode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for tokens in encoder.encode(batches):
            segment = {
                "start_in_shard": start,
                "n_tokens": len(tokens.ids),
                "doc_ids": tokens.doc_ids.to_pylist(),
                "lengths": np.diff(tokens.offsets),
                "levels": [
                    level._asdict() for level in codes.encode(tokens.ids, chunk_bits)
                ],
            }
            yield pa.RecordBatch.from_pylist([segment], schema)
            start += len(tokens.ids)

    sort_keys = ["doc_id", xxhash64("text")]
    (
        select_id_and_text(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(encode_segments, SEGMENT_DDL)
        .withColumn("shard", spark_partition_id())
        .write.options(**PARQUET_OPTIONS)
        .parquet(files.join(path, "segments"))
    )
    running_total = F.sum("size").over(Window.orderBy("shard"))
    (
        _read_segments(docs.sparkSession, path)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("size"))
        .select("shard", (running_total - col("size")).alias("shard_start"))
        .write.parquet(files.join(path, "shards"))
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's `doc_id`, `start` offset in the stream, `n_tokens` and binary `ids`."""

    def decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in _iter_rows(batches):
            lengths = segment["lengths"].values.to_numpy()
            offsets = lengths_to_offsets(lengths)
            yield pa.record_batch(
                {
                    "doc_id": segment["doc_ids"].values,
                    "start": segment["start"].as_py() + offsets[:-1],
                    "n_tokens": lengths,
                    "ids": to_arrow_array(
                        codes.decode(_parse_levels(segment)), offsets
                    ),
                }
            )

    output_schema = "doc_id long, start long, n_tokens long, ids binary"
    return _read_segments_with_offsets(spark, path).mapInArrow(
        decode_documents, output_schema
    )


def lookup_tokens(positions: DataFrame, path: str) -> DataFrame:
    """Return the `token_id` at each distinct stream `position`, decoding only those tokens.

    Null and out-of-range positions are dropped.
    """

    def decode_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in _iter_rows(batches):
            position = segment["positions"].values.to_numpy()
            ids = codes.decode_at(
                _parse_levels(segment), position - segment["start"].as_py()
            )
            yield pa.record_batch(
                {"position": position, "token_id": ids.astype(np.int64)}
            )

    segments = _read_segments_with_offsets(positions.sparkSession, path)
    position_col = col("position")
    last_position = col("start") + col("n_tokens") - 1
    buckets = sequence(floor(col("start") / STRETCH), floor(last_position / STRETCH))
    positions_by_segment = (
        positions.select(position_col.cast("long"))
        .distinct()
        .withColumn("stretch", floor(position_col / STRETCH))
        .join(segments.withColumn("stretch", explode(buckets)), "stretch")
        .where(position_col.between(col("start"), last_position))
        .groupBy("start")
        .agg(collect_list(position_col).alias("positions"))
    )
    return (
        segments.select("start", "levels")
        .join(positions_by_segment, "start")
        .mapInArrow(decode_positions, "position long, token_id long")
    )


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{SEGMENT_DDL}, shard int").parquet(
        files.join(path, "segments")
    )


def _read_segments_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    if not files.is_committed(spark, files.join(path, "shards")):
        raise MissingDataError(f"missing or incomplete token files: {path}")
    shards = spark.read.schema(SHARD_DDL).parquet(files.join(path, "shards"))
    start = (col("shard_start") + col("start_in_shard")).alias("start")
    # Safe to broadcast: one 12-byte row per shuffle partition of the job that wrote the corpus.
    return (
        _read_segments(spark, path)
        .join(broadcast(shards), "shard")
        .select(start, "n_tokens", "doc_ids", "lengths", "levels")
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    for batch in batches:
        yield from batch.to_struct_array()


def _parse_levels(segment: pa.StructScalar) -> list[codes.Level]:
    return [codes.Level(**level) for level in segment["levels"].as_py()]
