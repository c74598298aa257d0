"""Tests comparing pruned top-k pair and recommendation searches with brute-force results."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit, lpad

from cartload.marketplace import Marketplace
from cartload.operators.graph.pairs import score_all_pairs, top_pairs
from cartload.operators.graph.recommendations import recommend_for_all_customers
from cartload.operators.graph.weighted_lists import top_items_per_owner
from cartload.operators.joins import union_by_name
from tests.comparison import run_reference_query, collect_sorted_tuples

ENTRIES_SCHEMA = "member bigint, group bigint, weight bigint"


def generate_skewed_entries(seed, heaviest):
    """Generate entries where a few members are in most groups and a few groups hold most members."""
    rng = random.Random(seed)
    memberships = {
        (int(60 * rng.random() ** 2), int(50 * rng.random() ** 3)) for _ in range(500)
    }
    return [
        (member, group, rng.randint(1, heaviest))
        for member, group in sorted(memberships)
    ]


def brute_force_pairs(entries):
    scores = Counter()
    for (first, group, weight), (second, other_group, other_weight) in combinations(
        entries, 2
    ):
        if group == other_group:
            scores[first, second] += weight * other_weight
    return sorted(
        ((*pair, score) for pair, score in scores.items()), key=lambda p: (-p[2], p)
    )


@pytest.mark.parametrize(
    ("heaviest", "k", "at_least", "crowded_above"),
    [(1, 5, 1, 64), (1, 20, 1, 4), (4, 20, 1, 6), (1, 300, 1, 1), (3, 900, 12, 10)],
)
def test_top_pairs_match_brute_force(spark, heaviest, k, at_least, crowded_above):
    entries = generate_skewed_entries(k + heaviest, heaviest)
    result_df = top_pairs(
        spark.createDataFrame(entries, ENTRIES_SCHEMA), k, at_least, crowded_above
    )
    expected = [pair for pair in brute_force_pairs(entries) if pair[2] >= at_least][:k]
    assert [tuple(pair) for pair in result_df.collect()] == expected


def test_top_pairs_prunes_large_groups_of_tied_members(spark):
    """Brute force would generate 15 billion pairs for this input."""
    large_groups_df = spark.range(300_000).selectExpr("id div 3", "id % 3", "1L")
    small_group_df = spark.createDataFrame(
        [(70_000, 9, 1), (90_000, 9, 1)], ENTRIES_SCHEMA
    )
    result_df = top_pairs(small_group_df.union(large_groups_df), k=3)
    assert [tuple(pair) for pair in result_df.collect()] == [
        (70_000, 90_000, 4),
        (0, 1, 3),
        (0, 2, 3),
    ]


def test_tiling_does_not_drop_or_duplicate_pairs(spark):
    entries = generate_skewed_entries(1, heaviest=3)
    result_df = score_all_pairs(
        spark.createDataFrame(entries, ENTRIES_SCHEMA), tile_size=4
    )
    assert collect_sorted_tuples(result_df) == sorted(brute_force_pairs(entries))


@pytest.mark.parametrize(
    ("highest_value", "entries_per_task", "greatest_depth"),
    [(1, 10_000, 5000), (3, 90, 5000), (40, 30, 5000), (5, 10_000, 10)],
)
def test_top_items_per_owner_match_brute_force(
    spark, highest_value, entries_per_task, greatest_depth
):
    rng, k = random.Random(highest_value), 2
    lists = {
        list_id: {
            item: rng.randint(1, highest_value)
            for item in rng.sample(range(90), length)
        }
        for list_id, length in enumerate([80, 70, 60, 41, 40, 20, 11, 10, 9, 3, 1])
    }
    weights = [
        (owner, list_id, rng.randint(1, 3))
        for owner in range(120)
        for list_id in rng.sample(sorted(lists), rng.randint(1, 4))
    ]
    excluded = {
        (owner, item)
        for owner in range(120)
        for item in rng.sample(range(90), rng.choice([0, 5, 85, 90]))
    }
    scores_by_owner = defaultdict(Counter)
    for owner, list_id, weight in weights:
        for item, value in lists[list_id].items():
            if (owner, item) not in excluded:
                scores_by_owner[owner][item] += weight * value
    expected = [
        (owner, rank, item, scores[item])
        for owner, scores in sorted(scores_by_owner.items())
        for rank, item in enumerate(
            sorted(scores, key=lambda item: (-scores[item], item))[:k], 1
        )
    ]
    entries = [
        (list_id, *entry)
        for list_id, values in lists.items()
        for entry in values.items()
    ]
    result_df = top_items_per_owner(
        spark.createDataFrame(entries, "list bigint, item bigint, value bigint"),
        spark.createDataFrame(weights, "owner bigint, list bigint, weight bigint"),
        spark.createDataFrame(sorted(excluded), "owner bigint, item bigint"),
        k,
        short_list=1,
        entries_per_task=entries_per_task,
        greatest_depth=greatest_depth,
    )
    assert collect_sorted_tuples(result_df) == expected


@pytest.mark.parametrize("bulk_above", [0, 6])
def test_bulk_buyer_threshold_does_not_change_recommendations(
    spark, awkward_dir, bulk_above
):
    result_df = recommend_for_all_customers(
        Marketplace(spark, awkward_dir).purchases, bulk_above=bulk_above
    )
    expected = run_reference_query("graph_recommendations", awkward_dir)
    assert collect_sorted_tuples(result_df) == sorted(
        tuple(row[name] for name in result_df.columns) for row in expected
    )


def test_recommendations_scale_with_skewed_product_and_customer(spark):
    """Each of 20,000 customers has a path to each of 20,000 products."""
    padded_id = lpad(col("id").cast("string"), 5, "0")
    pairs = [
        (padded_id, padded_id),
        (padded_id, lit("best-seller")),
        (lit("wholesaler"), padded_id),
    ]
    purchases_df = union_by_name(
        spark.range(20_000).select(*pair).toDF("customer_id", "product_id")
        for pair in pairs
    )
    result_df = recommend_for_all_customers(purchases_df, k=2)
    assert result_df.count() == 2 * 20_000 + 1
    assert collect_sorted_tuples(
        result_df.filter(col("customer_id").isin("00001", "wholesaler"))
    ) == [
        ("00001", 1, "00000", 2),
        ("00001", 2, "00002", 2),
        ("wholesaler", 1, "best-seller", 20_000),
    ]
