"""PageRank (Brin and Page, 1998) on an undirected bipartite graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from cartload.operators.graph.bipartite import LEFT, RIGHT, BipartiteGraph
from cartload.operators.joins import balanced_join
from cartload.sources.scratch import drop_materialized, materialize

OPPOSITE_SIDE = {LEFT: RIGHT, RIGHT: LEFT}

# Iterations between score checkpoints. Each interval runs as one plan that shuffles the edges once.
CHECKPOINT_INTERVAL = 10


def pagerank(
    graph: BipartiteGraph, side: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the unnormalised PageRank `score` of each `node` on `side`. All scores start at 1.

    Each iteration sets a node's score to `1 - damping` plus `damping` times the sum of its
    neighbours' contributions: their previous scores, split by edge weight. A side's scores depend
    only on the other side's previous scores, so each iteration computes only the side needed next.
    """
    src_side = side if iterations % 2 == 0 else OPPOSITE_SIDE[side]
    scores = graph.nodes.filter(col("side") == src_side).select(
        "node", lit(1.0).alias("score")
    )
    checkpoint = scores
    for iteration in range(iterations):
        if iteration and iteration % CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores, "pagerank")
            drop_materialized(checkpoint)
            checkpoint = scores
        transitions = graph.links.select(
            col(src_side).alias("node"),
            col(OPPOSITE_SIDE[src_side]).alias("receiver"),
            (col("weight") / col(f"{src_side}_degree")).alias("share"),
        )
        contribution_sum = F.sum(col("share") * col("score"))
        scores = (
            balanced_join(transitions, scores, "node")
            .groupBy(col("receiver").alias("node"))
            .agg((1 - damping + damping * contribution_sum).alias("score"))
        )
        src_side = OPPOSITE_SIDE[src_side]
    return scores


def top_nodes_by_pagerank(
    graph: BipartiteGraph, side: str, key_col: str, k: int
) -> DataFrame:
    """Return the top `k` nodes on `side` by PageRank, as the columns `key_col` and `score`."""
    top_nodes = pagerank(graph, side).orderBy(desc("score"), "node").limit(k)
    return graph.with_keys(top_nodes, side, "node", key_col).select(key_col, "score")
