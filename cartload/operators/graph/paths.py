"""Shortest paths for batches of node pairs, using bidirectional breadth-first search (BFS)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_remove,
    col,
    concat,
    count,
    least,
    lit,
    reverse,
    size,
    struct,
    when,
)

from cartload.operators.graph.model import add_reversed_pairs
from cartload.operators.joins import balanced_join, prefilter_by_key_hash, union_by_name
from cartload.sources.scratch import drop_materialized, materialize

ENDPOINTS = ("src", "dst")

# A frontier with at most this many outgoing edges is expanded even if the opposite one has fewer.
SMALL_FRONTIER_EDGES = 10_000


def shortest_paths(
    edges: DataFrame,
    requests: DataFrame,
    small_frontier_edges: int = SMALL_FRONTIER_EDGES,
) -> DataFrame:
    """Return one shortest undirected `path` and its `hops` for each request with connected endpoints.

    `requests` has a unique `request_id` and the node ids `src` and `dst`. Each search keeps a
    frontier per endpoint and expands the one with fewer outgoing edges, which avoids hubs such as
    a best-seller or a large city for as long as possible. It stops when the frontiers meet or one
    is exhausted; there is no depth limit. `edges` is read once per iteration and should be a
    stored table. Edges that cannot start from a frontier are filtered out before any shuffle.
    """
    adjacency = add_reversed_pairs(edges.select(*ENDPOINTS)).toDF("node", "neighbour")
    degrees = materialize(
        adjacency.groupBy("node").agg(count("*").alias("degree")), "degrees"
    )
    levels = union_by_name(
        requests.select(
            "request_id",
            lit(endpoint).alias("end"),
            col(endpoint).alias("node"),
            array(endpoint).alias("path"),
            lit(0).alias("age"),
        )
        for endpoint in ENDPOINTS
    )
    found_paths = []
    while True:
        searches = materialize(_get_search_status(levels, degrees), "path-searches")
        found_paths.append(searches.filter(col("path").isNotNull()))
        active_searches = searches.filter(col("path").isNull()).drop("path").dropna()
        if active_searches.isEmpty():
            return union_by_name(found_paths).select(
                "request_id", (size("path") - 1).alias("hops"), "path"
            )
        next_levels = materialize(
            _expand_frontiers(levels, active_searches, adjacency, small_frontier_edges),
            "path-rings",
        )
        drop_materialized(levels)
        levels = next_levels


def _get_search_status(levels: DataFrame, degrees: DataFrame) -> DataFrame:
    """Return each search's `path`, if its frontiers meet, and their outgoing edge counts (null if none)."""

    def max_for_endpoint(endpoint: str, value: Column) -> Column:
        return F.max(when(col("end") == endpoint, value))

    frontier_degree = when(col("age") == 0, col("degree"))
    path_via_node = concat("src", reverse(array_remove("dst", col("node"))))
    return (
        balanced_join(levels, prefilter_by_key_hash(degrees, levels, "node"), "node")
        .groupBy("request_id", "node")
        .agg(
            *(
                max_for_endpoint(endpoint, col("path")).alias(endpoint)
                for endpoint in ENDPOINTS
            ),
            *(
                max_for_endpoint(endpoint, frontier_degree).alias(f"{endpoint}_edges")
                for endpoint in ENDPOINTS
            ),
        )
        .withColumn("path", path_via_node)
        .groupBy("request_id")
        .agg(
            _shortest_path_agg(col("path")).alias("path"),
            *(
                F.sum(f"{endpoint}_edges").alias(f"{endpoint}_edges")
                for endpoint in ENDPOINTS
            ),
        )
    )


def _expand_frontiers(
    levels: DataFrame,
    searches: DataFrame,
    adjacency: DataFrame,
    small_frontier_edges: int,
) -> DataFrame:
    """Expand each search's cheaper frontier, and any small frontier, by one BFS level.

    `age` counts levels back from the frontier. In an undirected graph edges never skip a level, so
    keeping the last two levels is enough to avoid revisiting a node.
    """
    active_levels = balanced_join(levels, searches, "request_id")
    outgoing_edge_count = when(col("end") == "src", col("src_edges")).otherwise(
        col("dst_edges")
    )
    should_expand = (outgoing_edge_count <= small_frontier_edges) | (
        outgoing_edge_count == least("src_edges", "dst_edges")
    )
    frontier = active_levels.filter(should_expand & (col("age") == 0))
    neighbours = balanced_join(
        prefilter_by_key_hash(adjacency, frontier, "node"), frontier, "node"
    ).withColumns(
        {"node": col("neighbour"), "path": array_append("path", col("neighbour"))}
    )
    visited = active_levels.withColumn("age", col("age") + should_expand.cast("int"))
    return (
        union_by_name([neighbours, visited])
        .groupBy("request_id", "end", "node")
        .agg(F.min("path").alias("path"), F.max("age").alias("age"))
        .filter(col("age") <= 1)
    )


def _shortest_path_agg(path: Column) -> Column:
    """Aggregate to the shortest non-null path, breaking ties by node ids."""
    return F.min(when(path.isNotNull(), struct(size(path), path.alias("path"))))["path"]
