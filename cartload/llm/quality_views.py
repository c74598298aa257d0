"""Extract two disjoint feature views of a document: text content and page metadata.

Both are compact byte vectors, so the corpus is scanned once and the features are stored for reuse.
"""

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, pmod

from cartload.llm.batches import (
    to_arrow_array,
    offsets_to_row_indices,
    iter_batch_slices,
    repartition_small_input,
    get_text_buffers,
    text_or_empty,
)
from cartload.llm.words import NON_BLANK, Words

CATEGORIES = ("source", "lang")

FIRST_VISIBLE, END_OF_ASCII = 33, 127
WORD_BUCKETS = 128
CATEGORY_BUCKETS = 64
SIZE_BINS = 12

FEATURE_DIMS = {
    "content": END_OF_ASCII - FIRST_VISIBLE + WORD_BUCKETS + 2,
    "metadata": CATEGORY_BUCKETS + 4 * SIZE_BINS,
}


def extract_feature_views(
    docs: DataFrame, categorical_cols: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Return `doc_id` and the `content` and `metadata` feature vectors for every row.

    A null categorical value is its own category, and null text is treated as empty.
    """

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_batch_slices(batches):
            words = Words.of(batch["text"], NON_BLANK)
            buckets = (
                batch["buckets"]
                .flatten()
                .to_numpy()
                .reshape(len(batch), len(categorical_cols))
            )
            views = _extract_content_features(
                batch["text"], words
            ), _extract_metadata_features(batch["text"], words, buckets)
            yield pa.record_batch(
                [batch["doc_id"], *map(_quantize_features, views)],
                ["doc_id", *FEATURE_DIMS],
            )

    buckets = [
        pmod(F.hash(lit(name), name), CATEGORY_BUCKETS) for name in categorical_cols
    ]
    input_df = docs.select(
        col("doc_id").cast("long"),
        text_or_empty().alias("text"),
        array(*buckets).cast("array<int>").alias("buckets"),
    )
    return repartition_small_input(input_df).mapInArrow(
        featurize_batches, "doc_id long, content binary, metadata binary"
    )


def to_feature_matrices(batch: pa.RecordBatch | pa.Table) -> dict[str, np.ndarray]:
    """Decode each view into a feature matrix with values in [0, 1]."""
    columns = {view: pa.table(batch)[view].combine_chunks() for view in FEATURE_DIMS}
    return {
        view: get_text_buffers(column)[0].reshape(-1, FEATURE_DIMS[view]) / 255
        for view, column in columns.items()
    }


def _extract_content_features(texts: pa.Array, words: Words) -> np.ndarray:
    """Compute square-root frequencies of visible characters, hashed words and nearby word repeats."""
    data, offsets = get_text_buffers(texts)
    char_freqs = _relative_frequencies(data, offsets, 256)[
        :, FIRST_VISIBLE:END_OF_ASCII
    ]
    hashes = words.hashes()
    doc_indices = offsets_to_row_indices(words.offsets)
    word_freqs = _relative_frequencies(
        (hashes >> 32).view(np.int64) % WORD_BUCKETS, words.offsets, WORD_BUCKETS
    )
    repeat_lags = np.zeros(len(hashes), np.int64)
    for lag in (2, 1):
        repeat_lags[lag:][
            (hashes[lag:] == hashes[:-lag]) & (doc_indices[lag:] == doc_indices[:-lag])
        ] = lag
    return np.sqrt(
        np.hstack(
            [
                char_freqs,
                word_freqs,
                _relative_frequencies(repeat_lags, words.offsets, 3)[:, 1:],
            ]
        )
    )


def _extract_metadata_features(
    texts: pa.Array, words: Words, buckets: np.ndarray
) -> np.ndarray:
    """Encode categories and crawl index statistics: size, compressed size, line and word counts."""
    category_features = np.zeros((len(texts), CATEGORY_BUCKETS))
    np.put_along_axis(category_features, buckets, 1, axis=1)
    text_bytes = texts.cast(pa.binary()).to_pylist()
    sizes, compressed_sizes, line_counts = np.transpose(
        [
            (len(text) + 1, len(zlib.compress(text, 1)), text.count(b"\n") + 1)
            for text in text_bytes
        ]
    )
    return np.hstack(
        [
            category_features,
            _soft_bin(np.log2(sizes), 0, 18),
            _soft_bin(np.log2(sizes / line_counts), 0, 12),
            _soft_bin(sizes / (np.diff(words.offsets) + 1), 2, 13),
            _soft_bin(compressed_sizes / sizes, 0, 1),
        ]
    )


def _relative_frequencies(
    values: np.ndarray, offsets: np.ndarray, num_bins: int
) -> np.ndarray:
    sizes = np.diff(offsets)
    counts = np.bincount(
        offsets_to_row_indices(offsets) * num_bins + values,
        minlength=len(sizes) * num_bins,
    )
    return counts.reshape(-1, num_bins) / np.maximum(sizes, 1)[:, None]


def _soft_bin(values: np.ndarray, low: float, high: float) -> np.ndarray:
    """Interpolate each value between its two nearest bins so a linear model can fit nonlinearities."""
    positions = (np.clip(values, low, high) - low) / (high - low) * (SIZE_BINS - 1)
    return np.maximum(0, 1 - np.abs(positions[:, None] - np.arange(SIZE_BINS)))


def _quantize_features(features: np.ndarray) -> pa.Array:
    num_rows, num_features = features.shape
    return to_arrow_array(
        np.rint(features * 255).astype(np.uint8).ravel(),
        np.arange(num_rows + 1) * num_features,
    )
