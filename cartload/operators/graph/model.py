"""Property graphs as two tables: nodes (`node_id`, `label`) and edges (`edge_type`, `src`, `dst`).

Keys can collide across labels, so node ids have the form `<label>:<key>`.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    inline,
    instr,
    lit,
    struct,
    substr,
)

from cartload.errors import IntegrityError
from cartload.operators.joins import known, union_by_name

CUSTOMER = "Customer"
PRODUCT = "Product"
SELLER = "Seller"
ORDER = "Order"
CATEGORY = "Category"
CITY = "City"

PURCHASED = "PURCHASED"


class Graph(NamedTuple):
    """A directed property graph. Any additional node or edge columns are properties."""

    nodes: DataFrame
    edges: DataFrame


def node_id(label: str, key: Column | str) -> Column:
    """Return the node id for a label and key, or null if the key is null."""
    return concat(lit(f"{label}:"), key)


def node_key(node: Column | str) -> Column:
    """Extract the key from a node id."""
    return substr(node, instr(node, ":") + 1)


def to_nodes(
    df: DataFrame, label: str, key: Column | str, *properties: Column | str
) -> DataFrame:
    """Convert each row to a node."""
    return df.select(
        node_id(label, key).alias("node_id"), lit(label).alias("label"), *properties
    )


def to_edges(
    df: DataFrame, edge_type: str, src: Column, dst: Column, *properties: Column | str
) -> DataFrame:
    """Convert each row to an edge."""
    return df.select(
        lit(edge_type).alias("edge_type"),
        src.alias("src"),
        dst.alias("dst"),
        *properties,
    )


def require_unique_ids(nodes: DataFrame) -> None:
    """Raise `IntegrityError` if any node id is duplicated."""
    duplicate = nodes.groupBy("node_id").count().filter(col("count") > 1).first()
    if duplicate:
        raise IntegrityError(
            f"{duplicate['count']} nodes have the id {duplicate.node_id}"
        )


def drop_dangling_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Keep only edges with both endpoints in `nodes`."""
    columns = edges.columns
    for endpoint in ("src", "dst"):
        edges = known(edges, nodes.withColumnRenamed("node_id", endpoint), endpoint)
    return edges.select(*columns)


def add_reversed_pairs(
    df: DataFrame, src_col: str = "src", dst_col: str = "dst"
) -> DataFrame:
    """Return each row twice: once unchanged and once with `src_col` and `dst_col` swapped."""
    forward = struct(src_col, dst_col)
    backward = struct(col(dst_col).alias(src_col), col(src_col).alias(dst_col))
    other_cols = [name for name in df.columns if name not in (src_col, dst_col)]
    return df.select(inline(array(forward, backward)), *other_cols).select(*df.columns)


def project_subgraph(
    graph: Graph,
    labels: Sequence[str],
    edge_types: Sequence[str],
    undirected: bool = False,
) -> Graph:
    """Filter a graph to the given labels and edge types, adding reverse edges if `undirected`."""
    nodes = graph.nodes.filter(col("label").isin(*labels))
    edges = drop_dangling_edges(
        graph.edges.filter(col("edge_type").isin(*edge_types)), nodes
    )
    return Graph(nodes, add_reversed_pairs(edges) if undirected else edges)


def graph_stats(graph: Graph) -> DataFrame:
    """Count nodes by label and edges by type."""
    nodes = graph.nodes.select(lit("node").alias("kind"), col("label").alias("name"))
    edges = graph.edges.select(
        lit("edge").alias("kind"), col("edge_type").alias("name")
    )
    return (
        union_by_name([nodes, edges])
        .groupBy("kind", "name")
        .agg(count("*").alias("row_count"))
    )
