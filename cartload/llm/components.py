"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

Neither step increases the edge count, and the number of steps is logarithmic in component size,
regardless of diameter. Each step is a min aggregation and a join, so the edges of a high-degree
node are never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from cartload.operators.joins import balanced_join
from cartload.sources.scratch import drop_materialized, materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its connected component.

    The input is an undirected edge list with columns `left` and `right`. Roots get no output row.
    """
    edges = input_edges.filter("left <> right").select(
        greatest("left", "right").alias("high"), least("left", "right").alias("low")
    )
    edges = materialize(edges.distinct(), "links")
    while not _is_star_forest(edges):
        prev_edges = edges
        edges = materialize(_apply_small_star(_apply_large_star(edges)), "stars")
        drop_materialized(prev_edges)
    return edges.toDF("node", "root")


def _apply_large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    joined = balanced_join(edges, min_neighbours, "low", "left")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _apply_small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    src = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    stars = balanced_join(edges, min_neighbours, "high").select(src, "lowest")
    return stars.toDF("high", "low").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("n")
    )
    return degrees.filter("is_high = 1 AND n > 1").count() == 0
