"""Near-duplicate detection using SimHash fingerprints and a Gray-order index.

Fingerprints are deduplicated before the search. The top level of the index is a table of groups,
each containing the fingerprints that share a bit pattern under a mask. Tasks build and search the
trees for those groups, and emit a spanning forest rather than all matching pairs. The search is
exact: no match is missed.
"""

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_or,
    coalesce,
    col,
    count,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from cartload.llm.batches import (
    SLICE_BYTES,
    select_id_and_text,
    map_texts,
    repartition_small_input,
    text_or_empty,
)
from cartload.llm.components import connected_components
from cartload.llm.gray_index import GrayIndex
from cartload.operators.joins import balanced_join, union_by_name
from cartload.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
MAX_GROUP_SIZE = 100_000
SEED = 42

GROUP_KEYS = ["mask", "pattern"]
_SPACE = re.compile(rb"\s")


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the full text's SimHash: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Every occurrence of a
    shingle counts. A text with fewer than `shingle_words` words forms a single shingle, and null
    or blank text hashes to 0.
    """

    def hash_batch(texts: pa.Array) -> pa.Array:
        digests = (
            _simhash(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        )
        return pa.array(np.frombuffer(b"".join(digests), "<i8"))

    return map_texts(hash_batch, text, "long")


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for every row, including duplicate rows.

    Fingerprints within Hamming distance `max_distance` are connected, with no special handling for
    blank texts. `component_id` is the smallest doc_id in the connected component, and is null only
    if all of the component's doc_ids are null.
    """
    return _assign_components(docs, shingle_words, max_distance).select(
        "doc_id", "fingerprint", _doc_id("first").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per component, the one with the smallest doc_id, with all columns."""
    canonical = (
        _assign_components(docs, shingle_words, max_distance)
        .select("first.*")
        .distinct()
    )
    keyed_docs = docs.select(_row_key().alias("key"), struct("*").alias("given"))
    row_number = F.row_number().over(
        Window.partitionBy(canonical.columns).orderBy("id")
    )
    return (
        keyed_docs.select("key.*", "given")
        .withColumn("occurrence", row_number)
        .filter("occurrence = 1")
        .join(canonical, canonical.columns, "left_semi")
        .select("given.*")
    )


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_group: int = MAX_GROUP_SIZE,
) -> DataFrame:
    """Return edges (`left`, `right`) that span each component of the distinct `fingerprint`s.

    If the bits are split into `max_distance` + 1 bands, matching fingerprints agree on at least one
    band and so share a group. Groups larger than `max_group` are split recursively on the bits
    that vary within them, so no task has to load a skewed group.
    """
    if not 1 <= 2**max_distance <= max_group:
        raise ValueError(
            f"groups of {max_group} cannot be reached at distance {max_distance}"
        )
    root_group = fingerprints.select(
        "fingerprint", lit(0).alias("mask"), lit(-1).alias("free")
    )
    members = materialize(_split_groups(root_group, max_distance + 1), "groups")
    leaf_groups = []
    while not (oversized := _find_oversized_groups(members, max_group)).isEmpty():
        leaf_groups.append(balanced_join(members, oversized, GROUP_KEYS, "left_anti"))
        subgroups = _split_groups(
            balanced_join(members, oversized, GROUP_KEYS), max_distance + 1
        )
        members = materialize(subgroups.distinct(), "groups")

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values, group_ids in _rebatch_by_group(batches):
            roots = values[
                GrayIndex(values.view(np.uint64), group_ids).components(max_distance)
            ]
            non_root = roots != values
            yield pa.record_batch({"left": values[non_root], "right": roots[non_root]})

    return (
        union_by_name([*leaf_groups, members])
        .repartition(*GROUP_KEYS)
        .sortWithinPartitions(*GROUP_KEYS)
        .mapInArrow(find_edges, "left long, right long")
    )


def _simhash(text: bytes, shingle_words: int) -> bytes:
    votes, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _iter_shingles(text.lower(), shingle_words):
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        votes += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    return np.packbits(2 * votes > n_shingles).tobytes()


def _iter_shingles(text: bytes, size: int) -> Iterator[Iterator[bytes]]:
    """Yield shingles one text slice at a time, to bound memory use on very large texts."""
    words, start, total = [], 0, 0
    while start < len(text):
        space = _SPACE.search(text, start + SLICE_BYTES)
        end = space.start() if space else len(text)
        chunk = text[start:end].split()
        words, start, total = (
            words[max(0, len(words) - size + 1) :] + chunk,
            end,
            total + len(chunk),
        )
        yield map(b" ".join, zip(*(words[offset:] for offset in range(size))))
    if 0 < total < size:
        yield iter([b" ".join(words)])


def _row_key() -> Column:
    """Build a sort key that is unique unless id and text are both duplicated. Null ids sort last."""
    return struct(
        isnull("doc_id").alias("unnamed"),
        coalesce(col("doc_id").cast("long"), lit(0)).alias("id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def _doc_id(key_col: str) -> Column:
    return when(~col(key_col)["unnamed"], col(key_col)["id"]).alias("doc_id")


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `first`, its component's smallest row key."""
    hashed_docs = repartition_small_input(select_id_and_text(docs)).select(
        _row_key().alias("key"), fingerprint("text", shingle_words).alias("fingerprint")
    )
    hashed_docs = materialize(hashed_docs, "fingerprints")
    edges = find_spanning_edges(
        hashed_docs.select("fingerprint").distinct(), max_distance
    )
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    with_roots = balanced_join(hashed_docs, roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    min_keys = with_roots.groupBy("root").agg(F.min("key").alias("first"))
    return balanced_join(with_roots, min_keys, "root").select(
        _doc_id("key"), "fingerprint", "first"
    )


def _split_groups(members: DataFrame, n_bands: int) -> DataFrame:
    """Assign each row's `free` bits round-robin to `n_bands` bands, and emit one row per band."""

    def explode_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, mask, free_mask = (
                batch[name].to_numpy().astype("<i8") for name in cols
            )
            bits = np.unpackbits(free_mask.view(np.uint8)).reshape(-1, 64)
            band_ids = bits.cumsum(axis=1, dtype=np.uint8) % n_bands
            for band in range(n_bands):
                new_mask = mask | np.packbits(bits & (band_ids == band)).view("<i8")
                yield pa.record_batch(
                    [values, new_mask, values & new_mask], ["fingerprint", *GROUP_KEYS]
                )

    cols = ["fingerprint", "mask", "free"]
    return members.select(*cols).mapInArrow(
        explode_bands, "fingerprint long, mask long, pattern long"
    )


def _find_oversized_groups(members: DataFrame, max_group: int) -> DataFrame:
    """Return the groups larger than `max_group`, with a mask of the bits that vary within each."""
    free_mask = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
    groups = members.groupBy(*GROUP_KEYS).agg(
        free_mask.alias("free"), count("*").alias("size")
    )
    return groups.filter(col("size") > max_group).drop("size")


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rebatch sorted rows as (fingerprints, group ids) so that no group spans two batches."""
    carryover = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [
                carryover,
                [batch[name].to_numpy() for name in ("fingerprint", *GROUP_KEYS)],
            ]
        )
        group_ids = np.append(0, (rows[1:, 1:] != rows[1:, :-1]).any(axis=0).cumsum())
        last_group_start = np.searchsorted(group_ids, group_ids[-1])
        yield rows[0, :last_group_start], group_ids[:last_group_start]
        carryover = rows[:, last_group_start:]
    yield carryover[0], np.zeros(carryover.shape[1], np.int64)
