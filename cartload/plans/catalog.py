"""Discover the named queries and load the reference SQL available for most of them.

The files in `sql/` are written for DuckDB and favour simplicity over scalability.
They are independent reference implementations that the tests compare with the Spark results.
"""

import inspect
import re
from collections.abc import Callable
from functools import cache
from graphlib import TopologicalSorter
from importlib import resources

from pyspark.sql import DataFrame

from cartload.plans import (
    customers,
    documents,
    graph,
    loads,
    models,
    products,
    quality,
    sales,
    streams,
)

QUERY_MODULES = (
    quality,
    loads,
    documents,
    sales,
    products,
    customers,
    graph,
    models,
    streams,
)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


@cache
def sql_files() -> dict[str, str]:
    """Return each SQL file's text, keyed by the name other files use to select from it."""
    sql_dir = resources.files(__package__) / "sql"
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in sql_dir.iterdir()
        if entry.name.endswith(".sql")
    }


def load_sql(name: str) -> str:
    """Build one statement over the input tables, with a SQL file and its dependencies as CTEs."""
    sql_by_name = sql_files()
    dependencies, pending = {}, [name]
    while pending:
        current = pending.pop()
        tables = re.findall(r"\b(?:FROM|JOIN) (\w+)", sql_by_name[current])
        dependencies[current] = sorted(sql_by_name.keys() & tables)
        pending += [
            table for table in dependencies[current] if table not in dependencies
        ]
    ctes = [
        f"{cte} AS (\n{sql_by_name[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
