"""Every token is packed into exactly one sequence, and swap search reduces the sequence count."""

import random
import zlib
from collections import defaultdict
from itertools import combinations, permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring

from cartload.llm import packing, queries, swap_search
from tests.comparison import collect_sorted_tuples
from tests.llm.corpora import (
    make_edge_case_documents,
    reference_token_ids,
    generate_text,
    write_tables,
)


def find_improving_exchanges(bins, capacity):
    for target_bin, source_bin in permutations(bins, 2):
        for num_removed, num_added in [(0, 1), (1, 1), (2, 1), (1, 2)]:
            for removed in combinations(target_bin, num_removed):
                for added in combinations(source_bin, num_added):
                    new_load = sum(target_bin) + sum(added) - sum(removed)
                    if max(sum(target_bin), sum(source_bin)) < new_load <= capacity:
                        yield removed, added


def assert_gapless(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@given(st.lists(st.integers(1, 60), max_size=40), st.booleans())
@settings(deadline=None, max_examples=300, derandomize=True)
def test_swap_search_preserves_items_and_reaches_local_optimum(
    sizes, from_single_items
):
    initial_bins = (
        [[size] for size in sizes]
        if from_single_items
        else swap_search.best_fit_decreasing(sizes, 60)
    )
    bins = swap_search.improve_packing(initial_bins, 60)
    assert sorted(size for items in bins for size in items) == sorted(sizes)
    assert all(0 < sum(items) <= 60 for items in bins)
    assert len(bins) == -(-sum(sizes) // 60) or not any(
        find_improving_exchanges(bins, 60)
    )


def test_swap_search_uses_fewer_bins_than_best_fit():
    assert len(swap_search.best_fit_decreasing([4, 4, 3, 3, 3, 3], 10)) == 3
    assert (
        sorted(map(sorted, swap_search.pack([4, 4, 3, 3, 3, 3], 10))) == [[3, 3, 4]] * 2
    )
    sizes = random.Random(0).choices(range(450, 950), k=1500)
    assert len(swap_search.pack(sizes, 2048)) < 0.97 * len(
        swap_search.best_fit_decreasing(sizes, 2048)
    )


def test_uses_two_for_one_swap_when_single_swaps_cannot_improve():
    bins = swap_search.improve_packing([[11, 4, 4], [9, 9], [3]], 20)
    assert sorted(map(sorted, bins)) == [[3, 4, 4, 9], [9, 11]]


def test_rejects_item_larger_than_capacity():
    with pytest.raises(ValueError, match="size 11"):
        swap_search.pack([3, 11], 10)


def test_chunks_match_tokenizer_ids_and_packing_is_near_optimal(spark, tmp_path):
    boundary_docs = [
        (2000 + num_words, "a " * num_words) for num_words in (2046, 2047, 2048, 4095)
    ]
    rows = [
        *make_edge_case_documents(),
        *boundary_docs,
        *((n, generate_text(n, 3 * n)) for n in range(200)),
    ]
    packed = queries.packed_sequences(
        spark, write_tables(tmp_path, documents=rows)
    ).collect()
    expected = []
    for doc_id, text in rows:
        ids = np.array(reference_token_ids("word_bpe_49k.json", text, 0), "<u4")
        for chunk_index, start in enumerate(range(0, len(ids), 2048)):
            chunk = ids[start : start + 2048]
            expected.append((doc_id, chunk_index, start, len(chunk), zlib.crc32(chunk)))
    assert sorted((row[:5] for row in packed), key=str) == sorted(expected, key=str)
    assert assert_gapless(packed, 2048) <= sum(row.length for row in packed) // 2048 + 2


def test_hot_key_is_spread_across_pools_and_other_columns_pass_through(spark):
    chunks_df = spark.range(3000).selectExpr(
        "7 AS doc_id",
        "if(id % 3 = 0, 30, id % 61 + 1) AS length",
        "id AS row",
        "'old' AS offset",
    )
    packed = packing.pack(chunks_df, capacity=100, pool_size=500).collect()
    assert sorted(row.row for row in packed) == list(range(3000))
    assert np.bincount([row.sequence_id >> 32 for row in packed]).max() < 600
    single_pool_bins = swap_search.pack([row.length for row in packed], 100)
    assert assert_gapless(packed, 100) <= len(single_pool_bins) + 6


def test_sequences_are_assembled_from_chunks_in_order(spark):
    docs_df = spark.createDataFrame(
        [(n, generate_text(n, n)) for n in range(30)], "doc_id long, text string"
    )
    packed_df = packing.pack(
        packing.chunk_documents(docs_df, queries.load_packing_encoder(spark), 32), 32
    )
    sequences_df = packing.assemble_sequences(packed_df).withColumnRenamed(
        "ids", "whole"
    )
    matches_at_offset = substring(
        "whole", col("offset") * 4 + 1, col("length") * 4
    ) == col("ids")
    assert collect_sorted_tuples(
        packed_df.join(sequences_df, "sequence_id").agg(F.min(matches_at_offset))
    ) == [(True,)]
