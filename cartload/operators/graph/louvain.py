"""Block-partitioned Louvain community detection (Blondel et al., 2008).

At each level, nodes move to the neighbouring community with the highest modularity gain until a
full sweep no longer improves modularity. The communities are then aggregated into the nodes of the
next level, until a level brings no improvement. A final refinement pass moves the original nodes
between the resulting communities.

Updating neighbours simultaneously would cause oscillation, so each sweep updates the nodes in two
batches: the two sides of the bipartite graph or, on aggregated levels, two pseudo-random halves.
All randomness comes from hashing node ids, so the result is deterministic for a given graph.

Each level's edges are partitioned into blocks once. Sweeps only send node updates between blocks.
"""

from collections.abc import Iterator
from itertools import count, repeat
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count_if, sort_array, when

from cartload.functions.sampling import hash_uniform_numpy
from cartload.operators.blocks import (
    ROWS_PER_BLOCK,
    TARGET_BLOCK_COLUMN,
    Blocks,
    Step,
    block_count,
    read_block_table,
)
from cartload.operators.graph.bipartite import (
    LEFT,
    RIGHT,
    BipartiteGraph,
    build_bipartite_graph,
)
from cartload.operators.graph.model import CUSTOMER, PRODUCT, node_id, node_key
from cartload.operators.graph.sweeps import (
    NodeSelector,
    list_members,
    build_modularity_steps,
    build_init_steps,
    build_move_steps,
)
from cartload.operators.joins import balanced_join, union_by_name
from cartload.operators.ranking import top_per_group
from cartload.sources.scratch import drop_materialized, materialize

# A node is a hub if its degree exceeds this fraction of the block size. This affects only how work
# is distributed, not the result.
HUB_DEGREE_FRACTION = 0.1

MEMBER_SCHEMA = "node bigint, degree bigint, community bigint, volume bigint"


class _LevelGraph(NamedTuple):
    """The graph at one level: `nodes` (node, degree) and `links` (node, degree, neighbour, weight).

    Edges are stored in both directions. Edges within an aggregated node only add to its degree.
    """

    nodes: DataFrame
    links: DataFrame


def detect_purchase_communities(purchases: DataFrame) -> DataFrame:
    """Assign each customer and product a `community_id`, the lowest node id in its community."""
    graph = build_bipartite_graph(purchases, "customer_id", "product_id")
    is_customer = col("side") == LEFT
    members = materialize(
        graph.nodes.join(louvain(graph), "node").select(
            when(is_customer, node_id(CUSTOMER, "key"))
            .otherwise(node_id(PRODUCT, "key"))
            .alias("node_id"),
            when(is_customer, CUSTOMER).otherwise(PRODUCT).alias("label"),
            "community",
        ),
        "communities",
    )
    community_ids = members.groupBy("community").agg(
        F.min("node_id").alias("community_id")
    )
    return balanced_join(members, community_ids, "community").drop("community")


def community_summary(communities: DataFrame, samples: int = 5) -> DataFrame:
    """Return each community's customer count and its `samples` lowest customer ids."""
    customers = communities.filter(col("label") == CUSTOMER)
    sizes = customers.groupBy("community_id").agg(F.count("*").alias("community_size"))
    sample_customers = (
        top_per_group(customers, ["community_id"], ["node_id"], samples)
        .groupBy("community_id")
        .agg(sort_array(collect_list(node_key("node_id"))).alias("sample_customers"))
    )
    return sizes.join(sample_customers, "community_id")


def louvain(
    graph: BipartiteGraph, max_levels: int = 10, links_per_block: int = ROWS_PER_BLOCK
) -> DataFrame:
    """Assign each `node` an integer `community` id.

    `links_per_block` affects only how work is distributed, not the result.
    """
    left_count, total_degree = graph.nodes.agg(
        count_if(col("side") == LEFT), F.sum("degree")
    ).first()
    level = first_level = _build_first_level(graph)
    if not total_degree:
        return _init_singleton_communities(level.nodes).select("node", "community")

    bipartite_sweeps = repeat(
        [lambda node: node > left_count, lambda node: node <= left_count]
    )
    level_assignments = []
    for depth in range(max_levels):
        singletons = _init_singleton_communities(level.nodes)
        sweeps = _generate_random_sweeps(depth) if depth else bipartite_sweeps
        members = _run_local_moving(
            level, singletons, sweeps, total_degree, links_per_block
        )
        level_assignments.append(members.select("node", "community"))
        if members is singletons:
            break
        level = _aggregate_communities(level.links, members)

    members = _run_local_moving(
        first_level,
        _flatten_levels(level_assignments),
        bipartite_sweeps,
        total_degree,
        links_per_block,
    )
    return members.select("node", "community")


def _build_first_level(graph: BipartiteGraph) -> _LevelGraph:
    def build_directed_links(src_side: str, dst_side: str) -> DataFrame:
        links = graph.links.select(src_side, f"{src_side}_degree", dst_side, "weight")
        return links.toDF("node", "degree", "neighbour", "weight")

    links = union_by_name(
        [build_directed_links(LEFT, RIGHT), build_directed_links(RIGHT, LEFT)]
    )
    return _LevelGraph(graph.nodes.select("node", "degree"), links)


def _init_singleton_communities(nodes: DataFrame) -> DataFrame:
    """Assign each node to its own community. `volume` is the community's total degree."""
    return nodes.withColumns({"community": col("node"), "volume": col("degree")})


def _generate_random_sweeps(depth: int) -> Iterator[list[NodeSelector]]:
    def build_selector(sweep: int, lower_half: bool) -> NodeSelector:
        return (
            lambda node: (hash_uniform_numpy(node, np.int32(depth), seed=sweep) < 0.5)
            == lower_half
        )

    return (
        [build_selector(sweep, True), build_selector(sweep, False)] for sweep in count()
    )


def _run_local_moving(
    level: _LevelGraph,
    members: DataFrame,
    sweeps: Iterator[list[NodeSelector]],
    total_degree: int,
    links_per_block: int,
) -> DataFrame:
    """Run sweeps until modularity stops improving and return the best community assignment.

    The result has the columns (node, degree, community, volume). If the first sweep brings no
    improvement, the same `members` object is returned.
    """
    # Safe to collect: at the default block size, there is at most one hub per 100,000 edge endpoints.
    hub_nodes = level.nodes.filter(
        col("degree") > HUB_DEGREE_FRACTION * links_per_block
    )
    hubs = [node for (node,) in hub_nodes.select("node").collect()]
    with _partition_level(level, hubs, links_per_block) as blocks:

        def run_and_score(state: DataFrame, steps: list[Step]) -> tuple[DataFrame, int]:
            state = blocks.run(
                state, [*steps, *build_modularity_steps(hubs, total_degree)]
            )
            state = materialize(state, "louvain-sweep")
            partial_scores = read_block_table(state, "quality", "part string").collect()
            return state, sum(int(score) for (score,) in partial_scores)

        initial_members = members.select(
            "node", "community", col("node").alias(TARGET_BLOCK_COLUMN)
        )
        initial_state, best_score = run_and_score(
            blocks.pack("members", initial_members), build_init_steps()
        )
        best_state, seeds = initial_state, count()
        while True:
            batch_steps = [
                build_move_steps(selector, next(seeds), hubs, total_degree)
                for selector in next(sweeps)
            ]
            new_state, new_score = run_and_score(
                best_state, [step for steps in batch_steps for step in steps]
            )
            if new_score <= best_score:
                break
            drop_materialized(best_state)
            best_state, best_score = new_state, new_score
        if best_state is not initial_state:
            best_members = read_block_table(
                blocks.run(best_state, [list_members]), "members", MEMBER_SCHEMA
            )
            members = materialize(best_members, "louvain-members")
        drop_materialized(new_state)
        drop_materialized(best_state)
        return members


def _partition_level(
    level: _LevelGraph, hubs: list[int], links_per_block: int
) -> Blocks:
    node = col("node")
    links = level.links.select("node", "neighbour", "degree", "weight")
    row_count = max(links.count(), level.nodes.count())
    return Blocks(
        block_count(links.sparkSession, row_count, links_per_block),
        nodes=level.nodes.withColumn(TARGET_BLOCK_COLUMN, node),
        links=links.filter(~node.isin(hubs)).withColumn(TARGET_BLOCK_COLUMN, node),
        hub_links=links.filter(node.isin(hubs)).withColumn(
            TARGET_BLOCK_COLUMN, col("neighbour")
        ),
    )


def _aggregate_communities(links: DataFrame, members: DataFrame) -> _LevelGraph:
    """Build the next level's graph by collapsing each community into a single node."""
    targets = members.select("node", "community").toDF("neighbour", "target")
    sources = members.select("node", "community", "volume")
    inter_community_links = (
        balanced_join(balanced_join(links, targets, "neighbour"), sources, "node")
        .filter(col("community") != col("target"))
        .groupBy("community", "volume", "target")
        .agg(F.sum("weight"))
        .toDF("node", "degree", "neighbour", "weight")
    )
    nodes = members.groupBy(col("community").alias("node")).agg(
        F.sum("degree").alias("degree")
    )
    return _LevelGraph(nodes, materialize(inter_community_links, "louvain-links"))


def _flatten_levels(level_assignments: list[DataFrame]) -> DataFrame:
    """Map each original node to its top-level community, joining the small upper levels first."""
    flattened = level_assignments[-1]
    for assignment in reversed(level_assignments[:-1]):
        joined = balanced_join(
            assignment.toDF("node", "parent"),
            flattened.toDF("parent", "community"),
            "parent",
            "left",
        )
        flattened = joined.select("node", "community")
    return flattened
