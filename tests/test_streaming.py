"""Tests for streaming jobs across micro-batches, restarts and crashes."""

import os
import time
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cartload.errors import InvalidSourceError
from cartload.marketplace import Marketplace
from cartload.plans import streams
from cartload.session import overridden
from cartload.sources.inputs import EXPORTS, FEED_SCHEMAS
from cartload.streaming import events, sales
from cartload.streaming.arrivals import read_file_stream
from cartload.streaming.job import StreamingJob
from cartload.streaming.lookups import BucketedLookup
from cartload.streaming.replay import Replay, backfill
from cartload.streaming.tables import AppendTable, UpsertTable
from tests.comparison import (
    assert_same_rows,
    run_reference_query,
    collect_dicts,
    collect_sorted_tuples,
)
from tests.shops import make_arrow_table, make_order_line, order, write_shop

BASE_TIMESTAMP = "2018-05-01 10:00:00"


class StreamInputDirectory:
    """Source directory for one input stream, with one Parquet file per micro-batch."""

    def __init__(self, spark, parent, name):
        self.spark = spark
        self.name = name
        self.folder = Path(parent, f"inbox-{name}")
        self.folder.mkdir()
        self.delivered = 0

    def deliver(self, *rows):
        table = make_arrow_table(self.name, list(rows), first_row_no=self.delivered + 1)
        pq.write_table(table[::-1], self.folder / f"{self.delivered}.parquet")
        self.delivered += len(rows)
        time.sleep(0.01)

    def stream(self):
        schema = FEED_SCHEMAS.get(self.name) or EXPORTS[self.name].schema
        return read_file_stream(self.spark, str(self.folder), schema, files_per_batch=1)


@pytest.fixture
def run(spark, tmp_path):
    """Start a job from its checkpoint, process all available input, and stop it."""

    def run_job(start, *inputs):
        with StreamingJob(spark, str(tmp_path / "job"), state_partitions=2) as job:
            result = start(
                job,
                *(
                    i.stream() if isinstance(i, StreamInputDirectory) else i
                    for i in inputs
                ),
            )
            job.catch_up()
        return result

    return run_job


@pytest.fixture
def crash(run, monkeypatch):
    """Run a job and fail it after it writes a batch but before it commits the checkpoint."""
    original_append = AppendTable.append

    def append_then_fail(table, df, batch_id):
        original_append(table, df, batch_id)
        raise OSError("the machine went down")

    def crash_job(start, *inputs):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(AppendTable, "append", append_then_fail)
            run(start, *inputs)

    return crash_job


@pytest.fixture
def shop(spark, tmp_path):
    data_dir = write_shop(
        tmp_path / "shop",
        orders=[
            order("o", "c", BASE_TIMESTAMP),
            order("u", "c", BASE_TIMESTAMP),
            order("undated", "stranger"),
        ],
        customers=[{"customer_id": "c"}],
        products=[{"product_id": "p"}],
    )
    return Marketplace(spark, data_dir)


@pytest.fixture
def lines(spark, tmp_path):
    return StreamInputDirectory(spark, tmp_path, "order_items")


@pytest.fixture
def tracked(spark, tmp_path):
    return StreamInputDirectory(spark, tmp_path, "customer_events")


def make_event(event_id, customer_id, timestamp):
    event_time = timestamp and datetime.fromisoformat(timestamp)
    return {"event_id": event_id, "customer_id": customer_id, "event_time": event_time}


def test_events_are_stored_exactly_once_after_redelivery_and_crash(tracked, run, crash):
    tracked.deliver(
        make_event(1, "c", BASE_TIMESTAMP),
        make_event(1, "c", BASE_TIMESTAMP),
        make_event(2, None, BASE_TIMESTAMP),
    )
    crash(events.ingest_events, tracked)
    tracked.deliver(
        make_event(3, "c", None),
        make_event(1, "c", BASE_TIMESTAMP),
        make_event(4, "c", "1999-01-01"),
    )
    store = run(events.ingest_events, tracked)
    assert collect_sorted_tuples(store.stored.read(), "event_id") == [(1,), (4,)]
    assert collect_sorted_tuples(store.rejected.read(), "event_id") == [(2,), (3,)]


def test_late_event_updates_its_minute_window(tracked, run, crash):
    first_minute = datetime(2018, 5, 1, 10)
    later_minute = datetime(2019, 1, 1)
    tracked.deliver(
        make_event(1, "c", "2018-05-01 10:00:01"), make_event(2, "c", "2019-01-01")
    )
    assert collect_sorted_tuples(run(events.keep_minute_counts, tracked).read()) == [
        (first_minute, 1, 1),
        (later_minute, 1, 1),
    ]
    tracked.deliver(
        make_event(3, "c", "2018-05-01 10:00:59"),
        make_event(1, "c", "2018-05-01 10:00:01"),
    )
    crash(events.keep_minute_counts, tracked)
    tracked.deliver(
        make_event(4, "d", BASE_TIMESTAMP), make_event(3, "c", "2018-05-01 10:00:59")
    )
    assert collect_sorted_tuples(run(events.keep_minute_counts, tracked).read()) == [
        (first_minute, 3, 2),
        (later_minute, 1, 1),
    ]


def test_daily_sales_deduplicate_lines_and_count_distinct_orders(
    shop, lines, run, crash
):
    lines.deliver(
        make_order_line("o", 1, "p", "10"),
        make_order_line("o", 1, "p", "99"),
        make_order_line("u", 1, "p", "-1"),
    )
    crash(sales.keep_daily_sales, lines, shop.orders)
    lines.deliver(
        make_order_line("u", 1, "p", "99"), make_order_line("o", 2, "p", "5", "1")
    )
    lines.deliver(make_order_line("undated", 1, "p", "9"))
    daily_sales = run(sales.keep_daily_sales, lines, shop.orders)
    assert collect_sorted_tuples(daily_sales.read()) == [(date(2018, 5, 1), 2, 1, 16)]


def test_lines_join_late_arriving_orders_across_restarts(
    spark, tmp_path, shop, lines, run, crash
):
    orders = StreamInputDirectory(spark, tmp_path, "orders")
    job_args = (sales.keep_customer_segments, orders, lines, shop.customers)
    lines.deliver(make_order_line("o", 1, "p", "100"))
    assert collect_sorted_tuples(run(*job_args).read()) == []
    orders.deliver(order("o", "c", BASE_TIMESTAMP), order("x", "stranger"))
    assert collect_sorted_tuples(
        run(*job_args).read(), "frequency", "customer_segment"
    ) == [(1, "One-time")]
    orders.deliver(order("o", "c", "2019-01-01 00:00:00"), order("x", "c"))
    lines.deliver(
        make_order_line("o", 2, "p", "50"), make_order_line("x", 1, "p", "999")
    )
    crash(*job_args)
    assert collect_sorted_tuples(run(*job_args).read()) == [
        ("c", datetime(2018, 5, 1, 10), 2, 150, "Regular")
    ]


def test_purchase_graph_upserts_edges_and_deduplicates_nodes(shop, lines, run, crash):
    job_args = (
        sales.keep_purchase_graph,
        lines,
        shop.orders,
        shop.customers,
        shop.products,
    )
    lines.deliver(
        make_order_line("o", 1, "p", "10"), make_order_line("o", 2, "unlisted", "10")
    )
    crash(*job_args)
    lines.deliver(
        make_order_line("o", 3, "p", "12"),
        make_order_line("o", 1, "p", "99"),
        make_order_line("u", 1, "p", "7"),
    )
    graph = run(*job_args)
    edges = collect_sorted_tuples(
        graph.edges.read(), "order_id", "price", "last_row_no"
    )
    assert edges == [("o", 12, 3), ("u", 7, 5)]
    assert collect_sorted_tuples(graph.nodes.read(), "node_id") == [
        ("Customer:c",),
        ("Product:p",),
    ]


def test_backfill_resumes_after_failure(spark, awkward_dir, tmp_path, monkeypatch):
    original_upsert = UpsertTable.upsert

    def fail_on_third_batch(table, df, batch_id):
        assert batch_id < 2
        original_upsert(table, df, batch_id)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(UpsertTable, "upsert", fail_on_third_batch)
        streams.stream_purchase_edges(spark, awkward_dir, str(tmp_path), batches=5)
    resumed_df = streams.stream_purchase_edges(
        spark, awkward_dir, str(tmp_path), batches=5
    )
    assert_same_rows(
        collect_dicts(resumed_df),
        run_reference_query("stream_purchase_edges", awkward_dir),
    )


def test_upsert_is_idempotent_across_snapshots(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "key int, value string", ["key"], snapshot_every=2
    )
    expected = {}
    for batch_id, changes in enumerate(
        [{1: "a", 2: "b"}, {2: None}, {3: "c"}, {}, {1: "d"}]
    ):
        for _ in range(2):
            table.upsert(
                spark.createDataFrame(changes.items(), "key int, value string"),
                batch_id,
            )
        expected |= changes
        assert collect_sorted_tuples(table.read()) == sorted(expected.items())
    assert table.snapshots.last_batch() == 3


def test_replay_emits_all_rows_in_order_regardless_of_file_mtimes(spark, tmp_path):
    batches = []

    def collect_batch(batch_df, _):
        batches.append(sorted(row_id for (row_id,) in batch_df.collect()))

    shuffled_df = spark.range(600).repartition(5)
    replay = Replay(
        shuffled_df,
        ["id"],
        str(tmp_path / "replay"),
        "v1",
        batches=4,
        files_per_batch=3,
    )
    for age, path in enumerate(sorted(tmp_path.rglob("*.parquet"))):
        os.utime(path, (time.time() - age,) * 2)
    with StreamingJob(spark, str(tmp_path / "job")) as job:
        job.add("noted", replay.stream, collect_batch)
        backfill(job, replay)
    assert len(batches) == 4
    assert sum(batches, []) == list(range(600))


def test_backfill_fails_on_changed_input_instead_of_returning_stale_results(
    spark, tmp_path
):
    orders = [order("o", "c", BASE_TIMESTAMP)]
    order_items = [make_order_line("o", 1, "p", "10")]
    data_dir = write_shop(tmp_path / "shop", orders=orders, order_items=order_items)
    root = str(tmp_path / "job")
    for _ in range(2):
        assert collect_sorted_tuples(
            streams.stream_daily_sales(spark, data_dir, root), "revenue"
        ) == [(10,)]
    write_shop(
        tmp_path / "shop",
        orders=orders,
        order_items=[*order_items, make_order_line("o", 2, "p", "90")],
    )
    with pytest.raises(InvalidSourceError, match="input changed"):
        streams.stream_daily_sales(spark, data_dir, root)


def test_bucketed_lookup_shuffles_only_the_batch(spark, capsys):
    lookup = BucketedLookup(
        spark.range(1000).selectExpr("string(id) AS key", "id"), "key"
    )
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = lookup.join(spark.range(995, 1005).selectExpr("string(id) AS key"))
        joined_df.explain()
        assert collect_sorted_tuples(joined_df, "id") == [
            (row_id,) for row_id in range(995, 1000)
        ]
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Sort" not in plan
