"""Tests for CSV and Parquet sources, stored datasets, scratch storage and concurrent jobs."""

import csv
from decimal import Decimal
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from cartload.errors import InvalidSourceError, MissingDataError
from cartload.plans.catalog import get_named_queries
from cartload.session import overridden, run_concurrently
from cartload.sources import scratch
from cartload.sources.csv_files import read_csv, write_csv
from cartload.sources.datasets import SALES_BY_MONTH, register_stored_datasets
from cartload.sources.folders import read_exports, read_input
from tests.comparison import collect_dicts, collect_sorted_tuples
from tests.shops import make_arrow_table, write_shop

SPECIAL_CHARACTERS = (
    ",\"'\\\r\n\t #aN\0\x85\xe9\N{LINE SEPARATOR}\N{BYTE ORDER MARK}\N{GRINNING FACE}"
)


def write_file(path, rows, line_end="\n"):
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=line_end).writerows(rows)
    return str(path)


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product(SPECIAL_CHARACTERS, repeat=length)
    ]
    text_pairs = [*zip(texts, texts), *product(texts, [None]), *product([None], texts)]
    rows = [
        (row_no, *pair)
        for row_no, pair in enumerate([*text_pairs, ("NaN", "x" * 40_000)])
    ]
    table = pa.table(list(zip(*rows)), names=["row_no", "title", "message"])
    path = str(tmp_path / "csv")
    write_csv(spark.createDataFrame(table), path)
    assert collect_sorted_tuples(read_csv(spark, path, "row_no bigint")) == rows


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_external_csv_is_read_by_header_with_row_numbers(spark, tmp_path, line_end):
    records = [("one\r\ntwo", "5", "x"), ('a "b",\nc', "007", None)]
    write_file(
        tmp_path / "reviews.csv", [("message", "score", "ex.tra"), *records], line_end
    )
    reviews_df = read_exports(spark, str(tmp_path), ["reviews"])["reviews"]
    assert reviews_df.columns == ["row_no", "message", "score", "ex.tra"]
    assert collect_sorted_tuples(reviews_df) == [(1, *records[0]), (2, *records[1])]


def test_record_order_is_preserved_across_splits_and_files(spark, tmp_path):
    for name, positions in (("b.csv", range(3001, 9001)), ("a.csv", range(1, 3001))):
        write_file(
            tmp_path / name, [["place"], *([position] for position in positions)]
        )
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        assert read_csv(spark, str(tmp_path), "place int").rdd.getNumPartitions() > 2
        numbered_df = read_csv(spark, str(tmp_path), "place int", number_as="row_no")
        assert collect_sorted_tuples(numbered_df) == [
            (position, position) for position in range(1, 9001)
        ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("split_size", ["4096", "128m"])
def test_multiline_records_are_parsed_regardless_of_split_size(
    spark, tmp_path, line_end, split_size
):
    messages = [
        "one\ntwo",
        "good\rvery, good",
        'a\r\n"b"\n\n',
        "message",
        '"',
        "end\r",
    ] * 400
    messages[777] = "longer than several splits\n" * 600
    records = [(message, "score") for message in messages]
    path = write_file(tmp_path / "r.csv", [("message", "score"), *records], line_end)
    settings = {
        "spark.sql.files.maxPartitionBytes": split_size,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden(spark, settings):
        partition_counts_df = (
            read_csv(spark, path, "message string")
            .groupBy(spark_partition_id())
            .count()
        )
        assert split_size == "128m" or max(
            collect_sorted_tuples(partition_counts_df, "count")
        ) < (len(records) / 2,)
        numbered_rows = collect_sorted_tuples(
            read_csv(spark, path, "message string", number_as="row_no")
        )
    assert numbered_rows == [
        (row_no, *record) for row_no, record in enumerate(records, 1)
    ]


@pytest.mark.parametrize(
    "record", ["1,2,3", "1", '"1"x,2', "x,2", '1,5" a\n2,7" b', '1,"open']
)
def test_read_csv_fails_on_malformed_record(spark, tmp_path, record):
    (tmp_path / "bad.csv").write_text(f"number,text\n{record}\n")
    with pytest.raises(
        Exception, match="malformed record in .*bad.csv|bad.csv has a quote"
    ):
        read_csv(spark, str(tmp_path / "bad.csv"), "number int").collect()


def test_read_csv_rejects_part_files_with_mismatched_headers(spark, tmp_path):
    write_file(tmp_path / "a.csv", [("price", "freight"), ("1", "2")])
    write_file(tmp_path / "b.csv", [("freight", "price"), ("2", "1")])
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path), "price int, freight int").collect()


def test_read_csv_rejects_file_without_header(spark, tmp_path):
    with pytest.raises(InvalidSourceError, match="empty.csv"):
        read_csv(spark, write_file(tmp_path / "empty.csv", []), "price int")


def test_missing_export_error_includes_file_name(spark, tmp_path):
    with pytest.raises(MissingDataError, match="orders.csv"):
        read_exports(spark, str(tmp_path))


def test_parquet_export_requires_non_null_row_no(spark, tmp_path):
    unnumbered_table = make_arrow_table("sellers", [{"seller_id": "s", "row_no": None}])
    pq.write_table(unnumbered_table, tmp_path / "raw_sellers.parquet")
    with pytest.raises(Exception, match="records without a row_no"):
        read_input(spark, str(tmp_path), "sellers").collect()
    pq.write_table(
        unnumbered_table.drop_columns("row_no"), tmp_path / "raw_sellers.parquet"
    )
    with pytest.raises(InvalidSourceError, match="lacks the columns row_no"):
        read_input(spark, str(tmp_path), "sellers")


def test_missing_measure_column_is_skipped_in_parquet_and_csv(spark, tmp_path):
    products = make_arrow_table("products", [{"product_id": "p"}]).drop_columns(
        "product_weight_g"
    )
    write_file(
        tmp_path / "products.csv",
        [products.column_names, products.to_pylist()[0].values()],
    )
    csv_rows = collect_dicts(
        get_named_queries()["clean_products"](spark, str(tmp_path))
    )
    pq.write_table(products, tmp_path / "raw_products.parquet")
    assert (
        collect_dicts(get_named_queries()["clean_products"](spark, str(tmp_path)))
        == csv_rows
    )
    assert "product_weight_g" not in csv_rows[0]


def make_monthly_sales_df(spark, *months):
    rows = [(month, 1, Decimal(1), 1) for month in months]
    return spark.createDataFrame(rows, SALES_BY_MONTH.ddl)


def test_dataset_replace_removes_stale_partitions(spark, tmp_path):
    with overridden(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        SALES_BY_MONTH.replace(
            make_monthly_sales_df(spark, "2018-01", "2018-02"), str(tmp_path)
        )
        stored_df = SALES_BY_MONTH.replace(
            make_monthly_sales_df(spark, "2018-02", None), str(tmp_path)
        )
    assert collect_sorted_tuples(stored_df, "order_month") == [(None,), ("2018-02",)]
    assert register_stored_datasets(spark, str(tmp_path)) == ["marts_sales_by_month"]


def test_dataset_read_fails_without_success_marker(spark, tmp_path):
    SALES_BY_MONTH.replace(make_monthly_sales_df(spark, "2018-01"), str(tmp_path))
    Path(SALES_BY_MONTH.path(str(tmp_path)), "_SUCCESS").unlink()
    with pytest.raises(MissingDataError, match="sales_by_month"):
        SALES_BY_MONTH.read(spark, str(tmp_path))


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = scratch.materialize(spark.range(3).coalesce(1), "numbers").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_drop_materialized_deletes_only_scratch_files(spark, tmp_path):
    source_df = spark.read.parquet(f"{write_shop(tmp_path)}/raw_sellers.parquet")
    materialized_df = scratch.materialize(source_df, "sellers")
    paths = [
        Path(df.inputFiles()[0].removeprefix("file:"))
        for df in (source_df, materialized_df)
    ]
    for df in (source_df, materialized_df):
        scratch.drop_materialized(df)
    assert [path.exists() for path in paths] == [True, False]


def test_other_concurrent_jobs_complete_when_one_fails(spark):
    results = []
    jobs = {
        "broken": lambda: 1 / 0,
        "sound": lambda: results.append(spark.range(5).count()),
    }
    with pytest.raises(ExceptionGroup, match="failed: broken"):
        run_concurrently(spark, jobs)
    assert results == [5]
