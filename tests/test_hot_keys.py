"""Joins and rankings must stay balanced under data skew, with a third of the rows on one key."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

from cartload.operators.joins import balanced_join, pad_missing_children
from cartload.operators.ranking import (
    first_by_key,
    with_row_number,
    running_total,
    top_per_group,
)
from cartload.plans import sales
from cartload.session import overridden
from tests.comparison import collect_sorted_tuples

# Lower Spark's size thresholds so that small tables get the same query plans as large ones.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}
ROW_COUNT = 48_000


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame in which every third row has the hot key '0'."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5000).cast("string")
    with overridden(spark, LARGE_SCALE_CONF):
        yield spark.range(0, ROW_COUNT, numPartitions=16).select(
            col("id").alias("row_no"), key.alias("key"), xxhash64("id").alias("value")
        )


def largest_task_share(df):
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_balanced_join_with_aggregated_table_splits_hot_key(skewed, how):
    aggregated_df = skewed.groupBy("key").agg(F.max("value").alias("highest"))
    baseline_df = skewed.join(aggregated_df, "key", how)
    balanced_df = balanced_join(skewed, aggregated_df, "key", how)
    assert collect_sorted_tuples(balanced_df) == collect_sorted_tuples(baseline_df)
    assert (
        largest_task_share(balanced_df) < 0.1 < 1 / 3 <= largest_task_share(baseline_df)
    )


def test_padded_join_matches_left_join_without_skew(spark, skewed):
    parents_df = (
        spark.range(5100).select(col("id").cast("string").alias("key")).distinct()
    )
    joined_df = balanced_join(
        pad_missing_children(skewed, parents_df, "key"), parents_df, "key"
    )
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        parents_df.join(skewed, "key", "left")
    )
    assert largest_task_share(joined_df) < 0.1


def test_row_numbers_match_window_function_without_skew(skewed):
    numbered_df = with_row_number(skewed, [desc("value")], "place", group_by=["key"])
    window = Window.partitionBy("key").orderBy(desc("value"))
    assert collect_sorted_tuples(numbered_df) == collect_sorted_tuples(
        skewed.withColumn("place", row_number().over(window))
    )
    assert largest_task_share(numbered_df) < 0.1


def test_ties_share_a_running_total(skewed):
    df = skewed.withColumn("value", col("value") % 100)
    actual_df = running_total(df, col("row_no"), ["value"], "so_far")
    cumulative_sum = F.sum("row_no").over(Window.orderBy("value"))
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(
        df.withColumn("so_far", cumulative_sum)
    )


def test_top_per_group_applies_limit_before_shuffle(skewed, capsys):
    plan = get_query_plan(top_per_group(skewed, ["key"], ["value"], 3), capsys)
    assert "row_number(), 3, Partial" in plan


def test_top_per_group_is_exact_for_large_k(skewed):
    rank = row_number().over(Window.partitionBy("key").orderBy("value"))
    expected_df = skewed.withColumn("rank", rank).filter("rank <= 1500")
    assert collect_sorted_tuples(
        top_per_group(skewed, ["key"], ["value"], 1500)
    ) == collect_sorted_tuples(expected_df)


def test_first_by_key_preserves_null_values_and_groups_null_keys(spark):
    rows = [(3, None, "late"), (2, None, None), (9, "a", "only")]
    df = spark.createDataFrame(rows, "row_no bigint, key string, value string")
    assert collect_sorted_tuples(first_by_key(df, ["key"])) == rows[1:]


def test_report_prunes_unused_columns(spark, tiny_dir, capsys):
    plan = get_query_plan(sales.sales_by_state(spark, tiny_dir), capsys)
    assert (
        "ReadSchema: struct<row_no:bigint,order_id:string,customer_id:string>" in plan
    )
    assert (
        "ReadSchema: struct<row_no:bigint,customer_id:string,customer_state:string>"
        in plan
    )
    assert "seller_id" not in plan
