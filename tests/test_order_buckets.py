"""Tests that tables bucketed by order ID join without a shuffle unless the key is skewed."""

import pytest
from pyspark.sql import DataFrameWriter

from cartload import marketplace
from cartload.marketplace import Marketplace
from cartload.operators.joins import balanced_join
from cartload.plans.catalog import get_named_queries
from cartload.session import overridden
from tests.comparison import (
    assert_same_rows,
    run_reference_query,
    collect_dicts,
    collect_sorted_tuples,
)
from tests.shops import make_order_line, order, make_review, write_shop


@pytest.fixture(autouse=True)
def small_buckets(spark, monkeypatch):
    monkeypatch.setattr(marketplace, "ORDERS_PER_BUCKET", 500)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def write_test_shop(data_dir, extra_lines=()):
    ids = range(200)
    lines = [
        make_order_line(f"o{n % 210}", n % 2, f"p{n % 9}", str(n))
        for n in range(20, 400)
    ]
    return write_shop(
        data_dir,
        orders=[
            order(f"o{n}", f"c{n % 30}", f"2018-0{n % 3 + 1}-02 03:04:05") for n in ids
        ],
        order_items=[*lines, *lines[:9], *extra_lines],
        reviews=[make_review(f"r{n}", f"o{n % 150}", str(n % 5 + 1)) for n in ids],
        payments=[
            {"order_id": f"o{n % 170}", "payment_type": f"t{n % 4}"} for n in ids
        ],
        customers=[{"customer_id": f"c{n}"} for n in range(28)],
        products=[{"product_id": f"p{n}"} for n in range(8)],
    )


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("huge", [0, 1000])
def test_bucketed_join_avoids_shuffle_unless_order_id_is_skewed(
    spark, tmp_path, capsys, huge
):
    data_dir = write_test_shop(
        tmp_path, [make_order_line("o1", item, "p1", "1") for item in range(huge)]
    )
    shop = Marketplace(spark, data_dir, by_order=True)
    shop.save("orders", "order_items")
    plan = get_query_plan(balanced_join(shop.lines, shop.orders, "order_id"), capsys)
    assert ("Exchange" in plan, "_key_hash" in plan) == (bool(huge), bool(huge))
    assert collect_sorted_tuples(shop.purchases) == collect_sorted_tuples(
        Marketplace(spark, data_dir).purchases
    )


@pytest.fixture
def explained_saves(monkeypatch):
    original_save = DataFrameWriter.save

    def explain_and_save(writer, *args):
        writer._df.explain()
        original_save(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "save", explain_and_save)


@pytest.mark.parametrize("name", ["commerce_graph_nodes", "commerce_graph_edges"])
def test_commerce_graph_uses_bucketed_tables(
    spark, tmp_path, capsys, explained_saves, name
):
    data_dir = write_test_shop(tmp_path)
    assert_same_rows(
        collect_dicts(get_named_queries()[name](spark, data_dir)),
        run_reference_query(name, data_dir),
    )
    assert "Bucketed: true" in capsys.readouterr().out


def test_commerce_graph_avoids_redundant_semi_join_on_customer_id(
    spark, tmp_path, capsys, explained_saves
):
    get_named_queries()["load_commerce_graph"](spark, write_test_shop(tmp_path))
    plans = capsys.readouterr().out
    assert "Bucketed: true" in plans
    assert not [
        step
        for step in plans.splitlines()
        if "LeftSemi" in step and "customer_id" in step
    ]


def test_graph_projection_uses_bucketed_tables(
    spark, tmp_path, capsys, explained_saves
):
    get_named_queries()["project_graph"](spark, write_test_shop(tmp_path))
    assert "Bucketed: true" in capsys.readouterr().out
