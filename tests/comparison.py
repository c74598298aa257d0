"""Helpers for running reference SQL in DuckDB and comparing results regardless of row order."""

import math
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from cartload.plans.catalog import load_sql

Record = Mapping[str, object]


def run_sql(sql: str, data_dir: str) -> list[dict]:
    """Run a DuckDB query over the Parquet tables in `data_dir` and return its rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        cursor = connection.execute(sql)
        column_names = [column[0] for column in cursor.description]
        return [dict(zip(column_names, row)) for row in cursor.fetchall()]


def run_reference_query(name: str, data_dir: str) -> list[dict]:
    """Run one of the library's SQL files in DuckDB and return its rows."""
    return run_sql(load_sql(name), data_dir)


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect a DataFrame's rows as dictionaries."""
    return [row.asDict(recursive=True) for row in df.collect()]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples, optionally selecting only `columns`."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        (tuple(row) for row in selected_df.collect()), key=_nulls_first_sort_key
    )


def assert_same_rows(actual: Iterable[Record], expected: Iterable[Record]) -> None:
    """Assert that rows and columns match, ignoring row order and floating-point rounding."""
    actual = sorted(actual, key=_non_float_sort_key)
    expected = sorted(expected, key=_non_float_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in expected_row
        ), f"{actual_row} instead of {expected_row}"


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected


def _non_float_sort_key(record: Record) -> list[str]:
    return [str(value) for value in record.values() if not isinstance(value, float)]


def _nulls_first_sort_key(row: tuple) -> list[tuple]:
    return [(value is not None, value) for value in row]
