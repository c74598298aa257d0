"""Detect benchmark contamination in a corpus with a prefix-filtered set similarity join.

Each window of a benchmark item is a set of shingles, ordered by ascending corpus frequency. A
document span missing at most m of them must contain one of the m + 1 rarest, the window's prefix.
Only prefix shingles are joined with the corpus, so common phrases generate no candidates. Length
and position filters prune further, and the remaining candidates are verified word by word.

Both corpus scans avoid shuffling the texts. A size-bounded Bloom filter passes only shingles that
may match, and hashes are used only for candidate generation, so the result is exact.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    asc_nulls_first,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_set,
    expr,
    greatest,
    lit,
    row_number,
    sequence,
    sha2,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    zip_with,
)

from cartload.llm.batches import (
    select_id_and_text,
    offsets_to_row_indices,
    iter_batch_slices,
    repartition_small_input,
    text_or_empty,
)
from cartload.llm.words import Words, mix_hashes
from cartload.operators.joins import balanced_join
from cartload.sources.scratch import materialize

WINDOW_WORDS = 13
SHINGLE_WORDS = 3
# A document is contaminated if at least 1 / MAX_WORDS_PER_HIT of its words are hits.
MAX_WORDS_PER_HIT = 20

FILTER_BITS_PER_SHINGLE = 512
MAX_FILTER_BYTES = 64 << 20
PROBES_PER_BATCH = 10_000

PROBE_DDL = (
    "doc_id long, text_key binary, n_words long, "
    "shingle long, position long, context string, context_start long"
)


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_containment: float = 1.0,
    max_words_per_hit: int = MAX_WORDS_PER_HIT,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, `item_ids` (sorted strings) and `contaminated` per row.

    Words are sequences of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A
    window is `window_words` consecutive words of an item, or the whole item if shorter. It matches
    a document span of equal length that has at least `min_containment` of its shingles at the same
    positions, so 1 requires an exact match. Every word in a matching span counts as a hit.

    A null text has no words: such documents are clean and such items have no windows. Duplicate
    documents are preserved and duplicate items count once. An item with a null id produces hits
    but is omitted from `item_ids`.
    """
    doc_stats, hits = _find_benchmark_matches(
        docs, benchmark, window_words, min_containment
    )
    return balanced_join(doc_stats, hits.drop("n_words"), "text_key", "left").select(
        "doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce(_is_contaminated(max_words_per_hit), lit(False)).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_containment: float = 1.0,
    max_words_per_hit: int = MAX_WORDS_PER_HIT,
) -> DataFrame:
    """Drop the rows that `detect_contamination` would flag, preserving all input columns."""
    _, hits = _find_benchmark_matches(docs, benchmark, window_words, min_containment)
    contaminated_keys = hits.filter(_is_contaminated(max_words_per_hit)).select(
        "text_key"
    )
    keyed_docs = docs.select(_text_hash(text_or_empty()), struct("*").alias("given"))
    clean_docs = balanced_join(
        keyed_docs,
        materialize(contaminated_keys, "contaminated"),
        "text_key",
        "left_anti",
    )
    return clean_docs.select("given.*")


def build_benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return each item's distinct windows as a string `item_id` and a single-spaced `window`."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_batch_slices(batches):
            words = Words.of(batch["text"])
            row_indices, starts, sizes = _sliding_windows(words, window_words)
            texts = words.joined(starts, sizes)
            yield pa.record_batch(
                {"item_id": batch["item_id"].take(row_indices), "window": texts}
            )

    items = benchmark.select(
        col("item_id").cast("string"), text_or_empty().alias("text")
    )
    return items.mapInArrow(extract_windows, "item_id string, window string").distinct()


def build_prefix_index(
    windows: DataFrame, texts: DataFrame, min_containment: float
) -> DataFrame:
    """Return each window's prefix: its rarest shingles in `texts`, one of which any match contains.

    Each row has the `window`, the `shingle` hash, its `size` and `offset` in words, the window's
    `length`, and `needs`, the minimum number of shared shingles for a match.
    """
    if not 0 < min_containment <= 1:
        raise ValueError(
            f"min_containment must be above 0 and at most 1: {min_containment}"
        )

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_batch_slices(batches, "window"):
            words = Words.of(batch["window"])
            row_indices, starts, sizes = _sliding_windows(words, SHINGLE_WORDS)
            yield pa.record_batch(
                {
                    "window": batch["window"].take(row_indices),
                    "length": np.diff(words.offsets)[row_indices],
                    "offset": starts - words.offsets[row_indices],
                    "size": sizes,
                    "shingle": np.stack(_hash_shingles(words))[sizes - 1, starts].view(
                        np.int64
                    ),
                }
            )

    schema = "window string, length long, offset long, size long, shingle long"
    shingles = materialize(
        windows.select("window").distinct().mapInArrow(extract_shingles, schema), "sets"
    )
    counts = _count_corpus_shingles(texts, _ShingleFilter.of(shingles))
    by_frequency = Window.partitionBy("window").orderBy(
        asc_nulls_first("count"), "shingle", "offset"
    )
    set_size = col("length") - col("size") + 1
    return (
        balanced_join(shingles, counts, "shingle", "left")
        .withColumn(
            "needs", ceil(set_size * lit(min_containment).cast("decimal(10,9)"))
        )
        .withColumn("rank", row_number().over(by_frequency))
        .filter(col("rank") <= set_size - col("needs") + 1)
        .select(*shingles.columns, col("needs").cast("long"))
    )


@dataclass(frozen=True)
class _ShingleFilter:
    """A blocked Bloom filter of at most `MAX_FILTER_BYTES`. A shingle sets three bits of one cell."""

    cells: Broadcast
    sizes: list[int]

    @classmethod
    def of(cls, shingles: DataFrame) -> "_ShingleFilter":
        count, sizes = shingles.agg(F.count("*"), collect_set("size")).first()
        target_bytes = max(
            16, min(count * FILTER_BITS_PER_SHINGLE // 8, MAX_FILTER_BYTES)
        )
        address_bits = int(math.log2(target_bytes // 8))
        mask_expr = " | ".join(
            f"shiftleft(1L, int((shingle >> {shift}) & 63))" for shift in (16, 22, 28)
        )
        nonzero_cells = (
            shingles.groupBy(
                shiftrightunsigned("shingle", 64 - address_bits).cast("int")
            )
            .agg(bit_or(expr(mask_expr)))
            .toArrow()
        )
        cells = np.zeros(1 << address_bits, np.int64)
        cells[nonzero_cells[0].to_numpy()] = nonzero_cells[1].to_numpy()
        return cls(
            shingles.sparkSession.sparkContext.broadcast(cells.view(np.uint64)), sizes
        )

    def matches(self, words: Words) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each size with the start indices and hashes of shingles that may be in the set."""
        cells = self.cells.value
        hashes_by_size = _hash_shingles(words)
        for size in self.sizes:
            cell = cells[
                (hashes_by_size[size - 1] >> 65 - len(cells).bit_length()).view(
                    np.int64
                )
            ]
            starts = np.flatnonzero(
                cell >> (hashes_by_size[size - 1] >> 16 & 63) & 1 != 0
            )
            hashes = hashes_by_size[size - 1][starts]
            cell = cell[starts]
            text_ends = words.offsets[np.searchsorted(words.offsets, starts, "right")]
            is_candidate = (
                cell >> (hashes >> 22 & 63) & cell >> (hashes >> 28 & 63) & 1 != 0
            )
            is_candidate &= starts + size <= text_ends
            yield size, starts[is_candidate], hashes[is_candidate].view(np.int64)


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window_words: int, min_containment: float
) -> tuple[DataFrame, DataFrame]:
    """Return each row's text key and word count, and hit counts and item ids per matched text key."""
    texts = repartition_small_input(select_id_and_text(docs))
    windows = materialize(build_benchmark_windows(benchmark, window_words), "windows")
    prefixes = materialize(
        build_prefix_index(windows, texts, min_containment), "prefixes"
    )
    probes = materialize(
        _build_probes(texts, _ShingleFilter.of(prefixes), window_words), "probes"
    )
    occurrences = materialize(_find_window_occurrences(probes, prefixes), "occurrences")

    by_position = Window.partitionBy("text_key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        by_position.rowsBetween(Window.unboundedPreceding, -1)
    )
    hit_counts = (
        occurrences.withColumn("new", col("end") - greatest("start", prev_max_end))
        .groupBy("text_key", "n_words")
        .agg(F.sum(greatest("new", lit(0))).alias("n_hit"))
    )
    matched_items = (
        balanced_join(
            occurrences.select("text_key", "window").distinct(), windows, "window"
        )
        .groupBy("text_key")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    doc_stats = probes.filter("shingle IS NULL").select("doc_id", "text_key", "n_words")
    return doc_stats, hit_counts.join(matched_items, "text_key", "left")


def _count_corpus_shingles(texts: DataFrame, bloom_filter: _ShingleFilter) -> DataFrame:
    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_batch_slices(batches):
            for _, _, hashes in bloom_filter.matches(Words.of(batch["text"])):
                yield pa.record_batch([*np.unique_counts(hashes)], ["shingle", "count"])

    partial_counts = texts.select("text").mapInArrow(
        count_shingles, "shingle long, count long"
    )
    return partial_counts.groupBy("shingle").agg(F.sum("count").alias("count"))


def _build_probes(
    texts: DataFrame, bloom_filter: _ShingleFilter, window_words: int
) -> DataFrame:
    """Return one row per document, plus one for each of its shingles that may be in a prefix.

    Shingle rows include `context`, the words that a window containing the shingle could cover. A
    shingle shorter than `SHINGLE_WORDS` is an entire window.
    """

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_batch_slices(batches):
            words = Words.of(batch["text"])
            doc_columns = [
                batch["doc_id"],
                batch["text_key"],
                pa.array(np.diff(words.offsets)),
            ]
            null_longs = pa.nulls(len(batch), pa.int64())
            null_strings = pa.nulls(len(batch), pa.string())
            yield pa.record_batch(
                [*doc_columns, null_longs, null_longs, null_strings, null_longs], names
            )
            for size, starts, hashes in bloom_filter.matches(words):
                context_radius = window_words - size if size == SHINGLE_WORDS else 0
                for offset in range(0, len(starts), PROBES_PER_BATCH):
                    chunk = slice(offset, offset + PROBES_PER_BATCH)
                    row_indices = (
                        np.searchsorted(words.offsets, starts[chunk], "right") - 1
                    )
                    doc_starts = words.offsets[row_indices]
                    context_starts = np.maximum(
                        starts[chunk] - context_radius, doc_starts
                    )
                    context_ends = np.minimum(
                        starts[chunk] + size + context_radius,
                        words.offsets[row_indices + 1],
                    )
                    context = words.joined(
                        context_starts, context_ends - context_starts
                    )
                    probe_columns = [
                        hashes[chunk],
                        starts[chunk] - doc_starts,
                        context,
                        context_starts - doc_starts,
                    ]
                    yield pa.record_batch(
                        [
                            *(column.take(row_indices) for column in doc_columns),
                            *probe_columns,
                        ],
                        names,
                    )

    names = [column.split()[0] for column in PROBE_DDL.split(",")]
    return texts.select("*", _text_hash(col("text"))).mapInArrow(
        generate_probes, PROBE_DDL
    )


def _find_window_occurrences(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Find the word spans [`start`, `end`) that match a `window` in each distinct text."""
    start = col("position") - col("offset")
    length = col("length")
    size = col("size")
    length_filter = length <= col("n_words")
    position_filter = (start >= 0) & (start + length <= col("n_words"))
    context_offset = greatest(start - col("context_start"), lit(0))
    candidate_words = F.slice(split("context", " "), context_offset + 1, length)

    def count_shared_shingles(word_matches: Column) -> Column:
        positions = sequence(lit(1), length - size + 1)
        return F.size(
            F.filter(positions, lambda pos: array_min(F.slice(word_matches, pos, size)))
        )

    word_matches = zip_with(
        split("window", " "), candidate_words, lambda x, y: x.eqNullSafe(y)
    )
    overlap = transform(array(word_matches), count_shared_shingles)[0]
    candidates = probes.filter("shingle IS NOT NULL").drop("doc_id").distinct()
    return (
        balanced_join(candidates, prefixes, "shingle")
        .filter(length_filter & position_filter & (overlap >= col("needs")))
        .withColumns({"start": start, "end": start + length})
        .select("text_key", "n_words", "window", "start", "end")
    )


def _sliding_windows(
    words: Words, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start index and size of each sliding window of `size` words.

    A shorter, non-empty text forms a single window.
    """
    row_indices = offsets_to_row_indices(words.offsets)
    sizes = np.minimum(np.diff(words.offsets), size)[row_indices]
    starts = np.flatnonzero(
        np.arange(len(row_indices)) + sizes <= words.offsets[row_indices + 1]
    )
    return row_indices[starts], starts, sizes[starts]


def _hash_shingles(words: Words) -> list[np.ndarray]:
    """Hash the shingle starting at each word, for every size from 1 to `SHINGLE_WORDS`."""
    word_hashes = words.hashes()
    hashes_by_size = [word_hashes]
    for offset in range(1, SHINGLE_WORDS):
        hashes_by_size.append(
            mix_hashes(hashes_by_size[-1] * 3, np.roll(word_hashes, -offset))
        )
    return hashes_by_size


def _text_hash(text: Column) -> Column:
    return unhex(substring(sha2(text, 256), 1, 32)).alias("text_key")


def _is_contaminated(max_words_per_hit: int) -> Column:
    return col("n_hit") * max_words_per_hit >= col("n_words")
