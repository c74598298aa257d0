"""Tests that searches filter out unneeded rows before the shuffle."""

from pyspark.sql.functions import col

from cartload.operators import joins
from cartload.operators.graph import paths, weighted_lists
from tests.comparison import collect_sorted_tuples


def spy_on_join_sizes(monkeypatch, module, join_key):
    """Return a list recording the larger side's row count for each `module` join on `join_key`."""
    sizes = []

    def join_spy(left, right, on, how="inner"):
        if on == join_key:
            sizes.append(max(left.count(), right.count()))
        return joins.balanced_join(left, right, on, how)

    monkeypatch.setattr(module, "balanced_join", join_spy)
    return sizes


def test_prefilter_keeps_matching_rows_when_hashes_collide_or_types_differ(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "KEY_HASHES", 16)
    keys_df = spark.range(3).select(col("id").cast("int"))
    retained_keys = {
        key
        for (key,) in joins.prefilter_by_key_hash(
            spark.range(1000), keys_df, "id"
        ).collect()
    }
    assert retained_keys > {0, 1, 2} and len(retained_keys) < 300


def test_shortest_paths_joins_only_frontier_edges(spark, monkeypatch):
    sizes = spy_on_join_sizes(monkeypatch, paths, "node")
    edges_df = spark.range(5000).selectExpr(
        "string(id) AS src", "string(id + 1) AS dst"
    )
    requests_df = spark.createDataFrame([(1, "7", "9")], ["request_id", "src", "dst"])
    assert collect_sorted_tuples(paths.shortest_paths(edges_df, requests_df)) == [
        (1, 2, ["7", "8", "9"])
    ]
    assert max(sizes) < 20


def test_candidate_lookup_does_not_shuffle_short_lists(spark, monkeypatch):
    sizes = spy_on_join_sizes(monkeypatch, joins, "list")
    lists_df = spark.range(5000).selectExpr(
        "greatest(id, 19) AS list", "id AS item", "id + 1 value"
    )
    weights_df = spark.createDataFrame([(1, 19, 2)], ["owner", "list", "weight"])
    excluded_df = spark.createDataFrame([(1, 19)], ["owner", "item"])
    top_items_df = weighted_lists.top_items_per_owner(
        lists_df, weights_df, excluded_df, k=1, short_list=1
    )
    assert collect_sorted_tuples(top_items_df) == [(1, 1, 18, 38)]
    assert max(sizes, default=0) < 100
