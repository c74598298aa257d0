"""Tests for named query physical plans and results against reference SQL."""

import json
import re

import pytest
from pyspark.sql import DataFrameWriter

from cartload.plans import sales
from cartload.plans.catalog import get_named_queries, sql_files
from tests.comparison import run_reference_query, collect_dicts

QUERIES_WITH_SQL = sorted(get_named_queries().keys() & sql_files().keys())

SLOW_PLAN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
ORDER_ITEMS_SCAN_PATTERN = re.compile("FileScan .*raw_order_items")

DATA_DIR_FIXTURES = ("sample_dir", "awkward_dir", "unopened_dir")


@pytest.fixture(params=DATA_DIR_FIXTURES)
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def explained_writes(monkeypatch):
    """Patch DataFrameWriter to print the physical plan of every table a query writes."""

    def with_explain(write):
        def explain_and_write(writer, *args, **kwargs):
            writer._df.explain()
            write(writer, *args, **kwargs)

        return explain_and_write

    for name in ("parquet", "csv", "save", "saveAsTable"):
        monkeypatch.setattr(
            DataFrameWriter, name, with_explain(getattr(DataFrameWriter, name))
        )


@pytest.fixture
def plans_at_scale(spark, tiny_dir, capsys, explained_writes):
    """Capture all plans of a query, with auto-broadcast disabled to simulate large tables."""

    def get_plans(name):
        session = spark.newSession()
        session.conf.set("spark.sql.maxMetadataStringLength", "1000")
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        get_named_queries()[name](session, tiny_dir).explain()
        return capsys.readouterr().out

    return get_plans


@pytest.mark.parametrize(
    "name",
    "delivery_fact global_kpis top_products top_categories_by_revenue abc_segments reviewed_lines "
    "orders_in_range".split(),
)
def test_order_items_are_scanned_once(plans_at_scale, name):
    assert len(ORDER_ITEMS_SCAN_PATTERN.findall(plans_at_scale(name))) == 1


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [("delivery_fact", 16), ("top_products", 9), ("global_kpis", 10)],
)
def test_fact_table_reports_stay_within_shuffle_limit(plans_at_scale, name, shuffles):
    assert plans_at_scale(name).count(" Exchange ") <= shuffles


def test_date_range_report_filters_lines_before_cleaning(plans_at_scale):
    plan = plans_at_scale("orders_in_range")
    assert (
        plan.index("min_by(price")
        < plan.index("LeftSemi")
        < ORDER_ITEMS_SCAN_PATTERN.search(plan).start()
    )


def test_approx_kpis_are_exact_except_for_customer_count(spark, data_dir):
    (actual,), (expected,) = collect_dicts(
        sales.approx_kpis(spark, data_dir)
    ), run_reference_query("exact_kpis", data_dir)
    assert actual.pop("unique_customers") == pytest.approx(
        expected.pop("unique_customers"), 0.05, 2
    )
    assert actual == expected


def test_approx_active_customers_are_within_tolerance_in_every_rollup(spark, data_dir):
    def index_by_group(rows):
        return {tuple(row.values())[:3]: row["active_customers"] for row in rows}

    actual = index_by_group(
        collect_dicts(sales.approx_active_customers(spark, data_dir))
    )
    assert actual == pytest.approx(
        index_by_group(run_reference_query("exact_active_customers", data_dir)), 0.05, 2
    )
