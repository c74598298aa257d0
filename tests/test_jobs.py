"""Batch job output layout and behaviour on interruption, rerun and failure."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, size
from cartload.jobs import documents
from cartload.marketplace import Marketplace
from cartload.operators.facts import FACT_COLUMNS, PURCHASED_AT
from cartload.plans.defaults import AS_OF
from cartload.sources import datasets, files
from cartload.sources.folders import read_exports, write_csv_exports
from cartload.sources.scratch import materialize
from tests.comparison import run_reference_query, collect_dicts, collect_sorted_tuples
from tests.shops import order, write_shop


def raise_storage_error(*_):
    raise OSError("the storage is unreachable")


def list_data_files(directory):
    return sorted(Path(directory).rglob("*.parquet"))


def read_reports(root):
    return [
        json.loads(path.read_text())
        for path in sorted(Path(root, "reports").glob("*.json"))
    ]


@pytest.fixture(scope="module")
def csv_dir(spark, tiny_dir, tmp_path_factory):
    export_dir = str(tmp_path_factory.mktemp("exports"))
    write_csv_exports(spark, read_exports(spark, tiny_dir), export_dir)
    return export_dir


@pytest.fixture(scope="module")
def fact(spark, awkward_dir):
    return materialize(
        Marketplace(spark, awkward_dir).delivery_fact.select(*FACT_COLUMNS), "fact"
    )


@pytest.fixture
def is_late():
    """Return a predicate matching a subset of orders with a December 2018 or null purchase time."""
    month = coalesce(col(PURCHASED_AT).cast("string"), lit("2018-12"))
    return month.startswith("2018-12") & col("order_id").rlike("[0-4]$")


def test_customer_document_embeds_full_order_history_by_default(spark, tmp_path):
    orders = [order(f"o{i}", "c") for i in range(10_050)]
    data_dir = write_shop(
        tmp_path / "shop", orders=orders, customers=[{"customer_id": "c"}]
    )
    documents.load_customers(Marketplace(spark, data_dir), str(tmp_path), AS_OF)
    stored_df = datasets.CUSTOMER_DOCUMENTS.read(spark, str(tmp_path))
    assert collect_sorted_tuples(
        stored_df.select(size("order_history"), "history_pages")
    ) == [(10_050, 1)]


def test_long_order_histories_are_paginated_and_round_trip(
    spark, awkward_dir, tmp_path
):
    root = str(tmp_path)
    customers_df = documents.load_customers(
        Marketplace(spark, awkward_dir), root, AS_OF, page_size=4
    )
    for collection in (datasets.CUSTOMER_DOCUMENTS, datasets.CUSTOMER_HISTORY_PAGES):
        assert collect_sorted_tuples(
            collection.read(spark, root).agg(F.max(size("order_history")))
        ) == [(4,)]
    actual, expected = (
        {row["customer_id"]: row["order_history"] for row in rows}
        for rows in (
            collect_dicts(customers_df),
            run_reference_query("load_customer_documents", awkward_dir),
        )
    )
    assert actual == expected
    page_counts = {
        key: max(1, -(-len(history) // 4)) for key, history in expected.items()
    }
    assert (
        dict(collect_sorted_tuples(customers_df, "customer_id", "history_pages"))
        == page_counts
    )
