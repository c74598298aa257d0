"""Utilities for distributing texts across tasks and processing them in size-bounded slices."""

from collections.abc import Callable, Iterable, Iterator
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from cartload.sources import files

SLICE_BYTES = 1 << 20
SMALL_FILE_BYTES = 128 << 20


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and a non-null `text` to avoid column name collisions downstream."""
    return docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition the input only if it is a few small files, which would leave cores idle."""
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    paths = df.inputFiles()
    has_few_files = 0 < len(paths) <= cores // 2
    if has_few_files and all(
        files.size_in_bytes(spark, unquote(path)) < SMALL_FILE_BYTES for path in paths
    ):
        return df.repartition(cores)
    return df


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes and the offsets delimiting each text."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    is_large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(
        texts.type
    )
    offsets = np.frombuffer(
        offsets, np.int64 if is_large else np.int32, texts.offset + len(texts) + 1
    )
    offsets = offsets[texts.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_bounds(
    offsets: np.ndarray, limit: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Yield row ranges of at most `limit` elements. An oversized row gets its own range."""
    start, num_rows = 0, len(offsets) - 1
    while start < num_rows:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield start, end
        start = end


def iter_batch_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices with about `SLICE_BYTES` of text in `column`."""
    for batch in batches:
        for start, end in slice_bounds(get_text_buffers(batch[column])[1]):
            yield batch[start:end]


def map_texts(
    func: Callable[[pa.Array], pa.Array], text: Column | str, return_type: str
) -> Column:
    """Apply `func` to slices of a text column in an Arrow UDF, treating null as empty."""

    @arrow_udf(return_type)
    def map_slices(texts: pa.Array) -> pa.Array:
        bounds = list(slice_bounds(get_text_buffers(texts)[1])) or [(0, 0)]
        return pa.concat_arrays([func(texts[start:end]) for start, end in bounds])

    return map_slices(text_or_empty(text))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the row that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_arrow_array(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.binary()
) -> pa.Array:
    """Build an Arrow binary or string array from `data` and `offsets` without copying the data."""
    byte_offsets = (offsets * data.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)
