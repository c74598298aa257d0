"""Tests that stores are replaced atomically and serve reports and queries without raw exports."""

import json
from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from cartload.jobs import reports
from cartload.marketplace import Marketplace
from cartload.plans import documents, graph, models
from cartload.plans.catalog import get_named_queries
from cartload.plans.defaults import AS_OF
from cartload.sources import datasets, files
from tests.comparison import (
    assert_same_rows,
    run_reference_query,
    collect_dicts,
    collect_sorted_tuples,
)
from tests.shops import make_order_line, order, write_shop


def get_file_mtimes(root):
    return {path: path.stat().st_mtime_ns for path in Path(root).rglob("*")}


def test_loading_only_nodes_does_not_orphan_stored_edges(spark, tmp_path):
    def write_customer_shop(customer_id):
        tables = {
            "orders": [order("o", customer_id)],
            "customers": [{"customer_id": customer_id}],
        }
        return write_shop(
            tmp_path / customer_id,
            order_items=[make_order_line("o", 1, "p", "1")],
            **tables,
        )

    root = str(tmp_path / "stores")
    graph.commerce_graph_edges(spark, write_customer_shop("old"), root)
    graph.commerce_graph_nodes(spark, write_customer_shop("new"), root)
    assert collect_sorted_tuples(datasets.COMMERCE_EDGES.read(spark, root), "src") == [
        ("Customer:new",)
    ]


def test_date_filtered_reports_prune_partitions_and_do_not_modify_stores(
    spark, tiny_dir, tmp_path
):
    root = str(tmp_path / "stores")
    date_range = (date(2018, 5, 3), date(2018, 5, 20))
    reports.load_report_stores(Marketplace(spark, tiny_dir), root)
    mtimes_before = get_file_mtimes(root)
    published = reports.publish_reports(
        spark, root, str(tmp_path / "out"), AS_OF, *date_range, "2018-05"
    )
    assert get_file_mtimes(root) == mtimes_before

    # Corrupt all other month partitions so the reads fail unless they are pruned.
    for path in Path(root).rglob("*month=*/*.parquet"):
        if path.parent.name[-7:] not in ("2018-05", "2019-01"):
            path.write_bytes(b"unreadable")
    filtered_reports = {
        "recent_daily_sales": reports.recent_daily_sales(spark, root, AS_OF),
        "orders_in_range": reports.orders_in_range(spark, root, *date_range),
        "top_products_in_month": reports.top_products_in_month(spark, root, "2018-05"),
    }
    for name, df in filtered_reports.items():
        assert collect_sorted_tuples(df) == collect_sorted_tuples(published[name]) != []


def test_commerce_graph_includes_segments_statuses_and_sentiments(spark, sample_dir):
    edges = collect_dicts(graph.load_commerce_graph(spark, sample_dir))
    profiles = run_reference_query("load_customer_documents", sample_dir)
    segments = {row["customer_id"]: row["segment"] for row in profiles}
    statuses = {
        r["order_id"]: r["order_status"]
        for r in run_reference_query("clean_orders", sample_dir)
    }
    sentiment_df = models.review_sentiment(spark, sample_dir)
    sentiments = dict(
        collect_sorted_tuples(sentiment_df, "review_id", "classification")
    )
    expected = [
        {name: edge[name] for name in ("edge_type", "src", "dst", "review_id")}
        | {
            "segment": segments[edge["src"].removeprefix("Customer:")],
            "order_status": statuses.get(edge["dst"].removeprefix("Order:")),
            "sentiment": sentiments.get(edge["review_id"]),
        }
        for edge in run_reference_query("commerce_graph_edges", sample_dir)
        if edge["edge_type"] in ("PLACED", "REVIEWED")
    ]
    assert_same_rows(edges, expected)


def make_product_write(write_no, product_id, name_length="1", collection="products"):
    fields = f'"product_category": "c", "name_length": {name_length}, "description_length": 1'
    body = f'{{"product_id": "{product_id}", {fields}, "extra": [{write_no}]}}'
    return {"write_no": write_no, "collection_name": collection, "body": body}


def test_ingest_processes_writes_in_order_and_validates_integer_literals(
    spark, tmp_path
):
    long_id = "x " + "1" * 30
    cases = [
        (("a", "1000000000000000000.0"), ("invalid", 1, None, None)),
        (("a", "9" * 39), ("stored", 0, "a", None)),
        (("\\u0061", "-9223372036854775809"), ("duplicate", 0, "a", 1)),
        (("A", "0"), ("stored", 0, "A", None)),
        (("b", "1e2"), ("invalid", 1, None, None)),
        (("b", "1", "Products"), ("unrouted", None, None, None)),
        (("b", "1", None), ("unrouted", None, None, None)),
        ((long_id,), ("stored", 0, long_id, None)),
    ]
    writes = [
        make_product_write(write_no, *fields)
        for write_no, (fields, _) in enumerate(cases)
    ]
    data_dir = write_shop(tmp_path / "shop", document_writes=writes)
    root = str(tmp_path / "stores")
    for _ in range(2):
        outcomes_df = documents.ingest_document_writes(spark, data_dir, root)
        assert [row[2:] for row in collect_sorted_tuples(outcomes_df)] == [
            outcome for _, outcome in cases
        ]
    stored_rows = collect_sorted_tuples(
        datasets.INGESTED["products"].read(spark, root), "write_no", "body"
    )
    assert stored_rows == [
        (write_no, writes[write_no]["body"]) for write_no in (1, 3, 7)
    ]


def test_batch_ingest_matches_sequential_inserts(spark, sample_dir):
    violation_counts = Counter(
        write_no
        for doc_type in ("product", "review", "customer")
        for write_no, *_ in collect_sorted_tuples(
            get_named_queries()[f"validate_{doc_type}_documents"](spark, sample_dir)
        )
    )
    writes_df = spark.read.parquet(f"{sample_dir}/document_writes.parquet")
    first_writes = {}
    expected = []
    for write_no, collection, body in collect_sorted_tuples(
        writes_df, "write_no", "collection_name", "body"
    ):
        if collection not in ("products", "reviews", "customers"):
            expected.append((write_no, collection, "unrouted", None, None, None))
        elif violation_counts[write_no]:
            expected.append(
                (
                    write_no,
                    collection,
                    "invalid",
                    violation_counts[write_no],
                    None,
                    None,
                )
            )
        else:
            key = json.loads(body)[f"{collection[:-1]}_id"]
            first_write_no = (
                write_no
                if collection == "reviews"
                else first_writes.setdefault((collection, key), write_no)
            )
            outcome, conflict = (
                ("stored", None)
                if first_write_no == write_no
                else ("duplicate", first_write_no)
            )
            expected.append((write_no, collection, outcome, 0, key, conflict))
    assert len({row[2] for row in expected}) == 4
    assert (
        collect_sorted_tuples(documents.ingest_document_writes(spark, sample_dir))
        == expected
    )
