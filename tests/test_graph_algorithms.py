"""Test shortest paths, PageRank and community detection against single-machine references."""

import random
from collections import Counter, defaultdict, deque
from functools import partial
from itertools import pairwise, product

import pytest

from cartload.errors import IntegrityError
from cartload.operators.graph import model
from cartload.operators.graph.bipartite import LEFT, RIGHT, build_bipartite_graph
from cartload.operators.graph.louvain import (
    community_summary,
    detect_purchase_communities,
)
from cartload.operators.graph.pagerank import pagerank
from cartload.operators.graph.paths import shortest_paths
from cartload.plans import graph
from cartload.session import run_concurrently
from tests.comparison import (
    run_reference_query,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
)
from tests.shops import generate_edge_case_shop, write_shop

PURCHASES_SCHEMA = "customer_id string, product_id string"


def build_weighted_adjacency(edges):
    adjacency = defaultdict(Counter)
    for src, dst in edges:
        adjacency[src][dst] += 1
        adjacency[dst][src] += 1
    return dict(adjacency)


def compute_shortest_distances(source, adjacency):
    distances, queue = {source: 0}, deque([source])
    while queue:
        node = queue.popleft()
        for neighbour in adjacency.get(node, ()):
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances


def aggregate_communities(adjacency, community_by_node):
    communities = defaultdict(Counter)
    for node, weights in adjacency.items():
        for neighbour, weight in weights.items():
            communities[community_by_node[node]][community_by_node[neighbour]] += weight
    return dict(communities)


def compute_modularity(communities):
    total_degree = sum(weights.total() for weights in communities.values())
    return sum(
        w[community] / total_degree - (w.total() / total_degree) ** 2
        for community, w in communities.items()
    )


def sequential_louvain(adjacency):
    """Run sequential Louvain until modularity stops improving and return the aggregated graph."""
    volume = {node: weights.total() for node, weights in adjacency.items()}
    total_degree = sum(volume.values())
    community_by_node = {node: node for node in adjacency}
    visit_order = random.Random(0).sample(sorted(adjacency), len(adjacency))
    previous_assignments = None
    while previous_assignments != community_by_node:
        previous_assignments = dict(community_by_node)
        for node in visit_order:
            degree, community_weights = adjacency[node].total(), Counter(
                {community_by_node[node]: 0}
            )
            for neighbour, weight in sorted(adjacency[node].items()):
                community_weights[community_by_node[neighbour]] += weight * (
                    neighbour != node
                )
            volume[community_by_node[node]] -= degree
            community_by_node[node] = max(
                community_weights,
                key=lambda c: community_weights[c] * total_degree - degree * volume[c],
            )
            volume[community_by_node[node]] += degree
    aggregated = aggregate_communities(adjacency, community_by_node)
    return (
        aggregated
        if len(aggregated) == len(adjacency)
        else sequential_louvain(aggregated)
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "unopened_dir"])
def test_requested_paths_are_valid_and_shortest(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    edges = run_reference_query("commerce_graph_edges", data_dir)
    adjacency = build_weighted_adjacency((edge["src"], edge["dst"]) for edge in edges)
    results = {
        row["request_id"]: row
        for row in collect_dicts(graph.shortest_paths(spark, data_dir))
    }
    for lookup in run_sql("SELECT * FROM lookup_requests", data_dir):
        source = f"Customer:{lookup['customer_id']}"
        target = f"Product:{lookup['product_id']}"
        distance = compute_shortest_distances(source, adjacency).get(target)
        result = results.pop(lookup["request_id"], None)
        if distance is None:
            assert result is None
            continue
        path = result.pop("path")
        assert result == lookup | {"hops": distance}
        assert (path[0], path[-1], len(path)) == (source, target, distance + 1)
        assert all(dst in adjacency[src] for src, dst in pairwise(path))
    assert not results


@pytest.mark.parametrize("few_edges", [0, 100])
def test_shortest_paths_handles_long_zero_length_and_unreachable_paths(
    spark, few_edges
):
    cycle = [(f"n{i}", f"n{(i + 1) % 17}") for i in range(17)]
    disconnected_component = [("x", "y"), ("y", "z"), ("z", "x")]
    edges_df = spark.createDataFrame(
        [*cycle, ("n1", "dead end"), *disconnected_component], ["src", "dst"]
    )
    endpoints = [
        ("n0", "n9"),
        ("n3", "n3"),
        ("n0", "x"),
        ("n0", "nowhere"),
        (None, "x"),
    ]
    requests_df = spark.createDataFrame(
        [(request_id, *pair) for request_id, pair in enumerate(endpoints)],
        ["request_id", "src", "dst"],
    )
    reverse_path = ["n0", *(f"n{i}" for i in range(16, 8, -1))]
    paths_df = shortest_paths(edges_df, requests_df, few_edges)
    assert collect_sorted_tuples(paths_df) == [(0, 8, reverse_path), (1, 0, ["n3"])]


@pytest.mark.parametrize(("side", "iterations"), [(LEFT, 3), (RIGHT, 11)])
def test_pagerank_matches_full_power_iteration(spark, side, iterations):
    edges = [("a", "a"), ("b", "a"), ("b", "a"), ("b", "y"), ("c", "y"), ("d", "z")]
    adjacency = build_weighted_adjacency(
        ((LEFT, src), (RIGHT, dst)) for src, dst in edges
    )
    scores = dict.fromkeys(adjacency, 1.0)
    for _ in range(iterations):
        scores = {
            node: 0.15
            + 0.85 * sum(scores[n] / adjacency[n].total() for n in weights.elements())
            for node, weights in adjacency.items()
        }
    bipartite_graph = build_bipartite_graph(
        spark.createDataFrame(edges, PURCHASES_SCHEMA), "customer_id", "product_id"
    )
    actual_df = bipartite_graph.with_keys(
        pagerank(bipartite_graph, side, iterations), side, "node", "key"
    )
    expected = {
        key: score for (node_side, key), score in scores.items() if node_side == side
    }
    assert dict(collect_sorted_tuples(actual_df, "key", "score")) == pytest.approx(
        expected
    )


@pytest.fixture(scope="module")
def divisions(spark, tiny_dir, sample_dir, awkward_dir, tmp_path_factory):
    """Return each dataset's directory and community assignments, computed concurrently."""
    # In this dataset nearly every product would move to the hub customer's community at once.
    hub_dir = write_shop(
        tmp_path_factory.mktemp("hub"), **generate_edge_case_shop(seed=1)
    )
    multi_partition_session = spark.newSession()
    multi_partition_session.conf.set("spark.sql.shuffle.partitions", "3")
    multi_partition_session.conf.set("spark.sql.adaptive.enabled", "false")

    def detect_communities(session, data_dir):
        communities_df = graph.louvain_communities(session, data_dir)
        return data_dir, collect_sorted_tuples(
            communities_df, "node_id", "community_id"
        )

    data_dirs = {
        "tiny": tiny_dir,
        "sample": sample_dir,
        "awkward": awkward_dir,
        "hub": hub_dir,
    }
    runs = {
        name: partial(detect_communities, spark, data_dir)
        for name, data_dir in data_dirs.items()
    }
    return run_concurrently(
        spark,
        runs
        | {
            "tiny, scattered": partial(
                detect_communities, multi_partition_session, tiny_dir
            )
        },
    )


@pytest.mark.parametrize("shop", ["tiny", "sample", "awkward", "hub"])
def test_modularity_is_close_to_sequential_louvain(divisions, shop):
    data_dir, assignments = divisions[shop]
    adjacency = build_weighted_adjacency(
        (f"Customer:{edge['customer_id']}", f"Product:{edge['product_id']}")
        for edge in run_reference_query("load_purchase_graph", data_dir)
    )
    assert [node for node, _ in assignments] == sorted(adjacency)
    for community_id in {community for _, community in assignments}:
        members = {node for node, community in assignments if community == community_id}
        assert community_id == min(members)
        assert members <= compute_shortest_distances(community_id, adjacency).keys()
    modularity = compute_modularity(aggregate_communities(adjacency, dict(assignments)))
    assert modularity >= 0.9 * compute_modularity(sequential_louvain(adjacency))


def test_detects_and_summarizes_planted_communities(spark):
    edges = [*product("abc", "abc"), *product("xyz", "xyz"), ("c", "x"), ("m", "m")]
    communities = detect_purchase_communities(
        spark.createDataFrame(edges, PURCHASES_SCHEMA)
    )
    assert collect_sorted_tuples(community_summary(communities, samples=2)) == [
        ("Customer:a", 3, ["a", "b"]),
        ("Customer:m", 1, ["m"]),
        ("Customer:x", 3, ["x", "y"]),
    ]


def test_communities_do_not_depend_on_partitioning(divisions):
    assert divisions["tiny, scattered"] == divisions["tiny"]


def test_graph_without_edges_has_no_communities(spark, unopened_dir):
    assert graph.community_summary(spark, unopened_dir).collect() == []


def test_subgraph_projection_drops_dangling_edges(spark):
    nodes_df = spark.createDataFrame(
        [("A:1", "A"), ("A:2", "A"), ("B:1", "B")], ["node_id", "label"]
    )
    edges = [("X", "A:1", "A:2"), ("X", "A:1", "B:1"), ("Y", "A:1", "A:2")]
    full_graph = model.Graph(
        nodes_df, spark.createDataFrame(edges, ["edge_type", "src", "dst"])
    )
    assert (
        collect_sorted_tuples(model.project_subgraph(full_graph, ["A"], ["X"]).edges)
        == edges[:1]
    )


def test_rejects_duplicate_node_ids(spark):
    nodes_df = spark.createDataFrame([("A:1",), ("B:1",), ("A:1",)], ["node_id"])
    with pytest.raises(IntegrityError, match="2 nodes have the id A:1"):
        model.require_unique_ids(nodes_df)
