"""End-to-end CLI tests, from raw exports to query results."""

import pytest

from cartload.cli import main
from cartload.plans.catalog import get_named_queries


@pytest.fixture
def cartload(spark, capsys):
    def run(*arguments):
        main([str(argument) for argument in arguments])
        return capsys.readouterr().out

    return run


def test_lists_every_query_with_description(cartload):
    entries = [line.split(maxsplit=1) for line in cartload("list").splitlines()]
    assert [name for name, _ in entries] == sorted(get_named_queries())


def test_query_accepts_parameters_and_saves_result(spark, cartload, tiny_dir, tmp_path):
    path = str(tmp_path / "result")
    query_args = ("--set", "k=3", "--set", "month=2018-06")
    cartload("--save", path, "query", "top_products_in_month", tiny_dir, *query_args)
    assert [row.year_month for row in spark.read.parquet(path).collect()] == [
        "2018-06"
    ] * 3
    with pytest.raises(SystemExit, match="no parameter colour"):
        cartload("query", "top_products", tiny_dir, "--set", "colour=red")
    with pytest.raises(SystemExit, match="k needs a value like 20"):
        cartload("query", "top_products", tiny_dir, "--set", "k=many")


def test_missing_source_exits_with_error_message(cartload, tmp_path):
    with pytest.raises(SystemExit, match="missing source.*orders.csv"):
        cartload("marts", tmp_path, tmp_path)
