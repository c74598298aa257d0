"""The model job shuffles only the data it needs, without changing its results."""

import re

import numpy as np
import pytest
from cartload.operators.joins import UNSKEWED_METADATA, left_join_children
from cartload.plans import models
from cartload.sources.scratch import materialize
from tests.comparison import collect_sorted_tuples
from tests.test_order_buckets import write_test_shop

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def get_shuffled_columns(plan):
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    return set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))


def test_bucketed_rating_interactions_scan_reviews_once(spark, tmp_path, capsys):
    plan = get_query_plan(
        models.rating_interactions(spark, write_test_shop(tmp_path)), capsys
    )
    assert len(re.findall(r"Location: .*raw_reviews", plan)) == 1


@pytest.mark.parametrize("mark", [{}, UNSKEWED_METADATA])
def test_left_join_children_returns_same_rows_with_and_without_padding(spark, mark):
    parents_df = spark.createDataFrame([("a",), ("b",), (None,)], ["key"])
    children_df = spark.createDataFrame(
        [("a", 1), ("a", 1), ("c", 2), (None, 3)], ["key", "child"]
    )
    annotated_dfs = (df.withMetadata("key", mark) for df in (parents_df, children_df))
    assert collect_sorted_tuples(left_join_children(*annotated_dfs, "key")) == [
        ("a", 1),
        ("a", 1),
        ("b", None),
    ]
