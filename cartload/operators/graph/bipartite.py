"""A bipartite graph with integer node ids, for algorithms that shuffle its edges repeatedly."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from cartload.operators.joins import balanced_join
from cartload.operators.ranking import with_row_number
from cartload.sources.scratch import materialize

LEFT = "left"
RIGHT = "right"


class BipartiteGraph(NamedTuple):
    """An undirected, weighted graph in which every edge connects a left node to a right node.

    `nodes` has `side`, `key`, `degree` (weighted degree) and the integer id `node`. Ids start at 1
    and are assigned in key order, left side first, so they preserve key ordering and do not depend
    on how the input is partitioned.

    `links` has the node ids `left` and `right`, plus `weight`, `left_degree` and `right_degree`.
    """

    nodes: DataFrame
    links: DataFrame

    def with_keys(
        self, df: DataFrame, side: str, id_col: str, key_col: str
    ) -> DataFrame:
        """Replace `id_col`, which holds node ids of `side`, with the original keys in `key_col`."""
        key_lookup = (
            self.nodes.filter(col("side") == side)
            .select("node", "key")
            .toDF(id_col, key_col)
        )
        return balanced_join(df, key_lookup, id_col).drop(id_col)


def build_bipartite_graph(
    edges: DataFrame, left_key: str, right_key: str
) -> BipartiteGraph:
    """Assign integer node ids to an edge list, merging parallel edges into one weighted edge."""
    weighted_edges = materialize(
        edges.groupBy(left_key, right_key)
        .count()
        .toDF("left_key", "right_key", "weight"),
        "keyed-links",
    )

    def build_endpoint(side: str) -> Column:
        return struct(lit(side).alias("side"), col(f"{side}_key").alias("key"))

    degrees = (
        weighted_edges.select(
            inline(array(build_endpoint(LEFT), build_endpoint(RIGHT))), "weight"
        )
        .groupBy("side", "key")
        .agg(F.sum("weight").alias("degree"))
    )
    nodes = materialize(
        with_row_number(degrees, ["side", "key"], "node"), "numbered-nodes"
    )
    links = weighted_edges
    for side in (LEFT, RIGHT):
        endpoints = nodes.filter(col("side") == side).select("key", "node", "degree")
        endpoints = endpoints.toDF(f"{side}_key", side, f"{side}_degree")
        links = balanced_join(links, endpoints, f"{side}_key").drop(f"{side}_key")
    return BipartiteGraph(nodes, materialize(links, "numbered-links"))
