"""Partitioning a graph into blocks reduces shuffle volume without changing results."""

import random

import numpy as np
from pyspark.sql.functions import col, lit

from cartload.functions.sampling import hash_uniform, hash_uniform_numpy
from cartload.operators.blocks import TARGET_BLOCK_COLUMN, Blocks, read_block_table
from cartload.operators.graph.bipartite import build_bipartite_graph
from cartload.operators.graph.louvain import louvain
from tests.comparison import collect_sorted_tuples


def test_hash_uniform_numpy_matches_spark(spark):
    keys = np.array([-(2**63), -1, 0, 7, 2**40])
    df = spark.createDataFrame([(int(key),) for key in keys], "key bigint")
    spark_values = collect_sorted_tuples(
        df.select("key", hash_uniform("key", lit(-3), seed=5))
    )
    assert spark_values == list(
        zip(keys, hash_uniform_numpy(keys, np.int32(-3), seed=5))
    )


def test_step_emits_one_row_per_block_pair(spark):
    def route_numbers(block):
        numbers = block["numbers"]
        return {"sent": numbers.assign(to=numbers.id // 3)}

    with Blocks(
        3, numbers=spark.range(9000).withColumn(TARGET_BLOCK_COLUMN, col("id"))
    ) as blocks:
        initial_df = blocks.pack(
            "start", spark.range(1).withColumn(TARGET_BLOCK_COLUMN, col("id"))
        )
        messages_df = blocks.run(initial_df, [route_numbers])
        assert messages_df.count() == 9
        assert collect_sorted_tuples(
            read_block_table(messages_df, "sent", "id bigint")
        ) == [(n,) for n in range(9000)]


def test_communities_do_not_depend_on_blocks_or_hubs(spark, monkeypatch):
    monkeypatch.setattr("cartload.operators.blocks.LEAST_FILL", 0.3)
    rng = random.Random(1)
    edges = [(rng.randrange(20) * (n % 5 > 0), rng.randrange(12)) for n in range(50)]
    edges += [(customer, 0) for customer in range(0, 20, 2)]
    purchases_df = spark.createDataFrame(edges, "customer string, product string")
    graph = build_bipartite_graph(purchases_df, "customer", "product")
    assert collect_sorted_tuples(
        louvain(graph, 2, links_per_block=130)
    ) == collect_sorted_tuples(louvain(graph, 2))
