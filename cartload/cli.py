"""Run the marketplace's batch jobs and named queries."""

import inspect
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from cartload.errors import DataError
from cartload.jobs import (
    cleaning,
    graphs,
    marts,
    recommendations,
    refresh,
    reports,
    stores,
)
from cartload.plans.catalog import get_named_queries
from cartload.session import build_session
from cartload.sources.database import Database
from cartload.sources.datasets import register_stored_datasets
from cartload.sources.folders import read_exports
from cartload.sources.registry import DatabaseTable, FileSource, Source, query_sources

CommandHandler = Callable[[SparkSession, Namespace], DataFrame | str]

# Credentials come from the environment, because a command line is visible to other users.
CREDENTIAL_VARIABLES = {"user": "CARTLOAD_DB_USER", "password": "CARTLOAD_DB_PASSWORD"}

# Parsers for --set values, keyed by the type of the parameter's default.
CONVERTERS = {
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    tuple: lambda text: tuple(text.split(",")),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show its result."""
    options = _build_parser().parse_args(argv)
    if options.command is None:
        for name, query in sorted(get_named_queries().items()):
            print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        result = options.command(build_session(), options)
    except DataError as error:
        raise SystemExit(f"cartload: {error}") from error
    if isinstance(result, str):
        print(result)
    elif options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.rows, truncate=60)


def _run_refresh(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run the full daily refresh, resuming it if it was interrupted."""
    return refresh.daily_refresh(
        spark, options.input_dir, options.output_dir, options.as_of, options.retry_after
    )


def _run_clean(spark: SparkSession, options: Namespace) -> DataFrame:
    """Profile the seven exports and write the cleaned datasets."""
    raw = read_exports(spark, options.input_dir)
    cleaning.profile_sources(raw, options.output_dir)
    return cleaning.clean_sources(spark, raw, options.output_dir)


def _load(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load the document, warehouse and graph stores."""
    loaded_at = datetime.combine(options.as_of, time())
    stores.load_all_stores(spark, options.input_dir, options.output_dir, loaded_at)
    return stores.store_contents(spark, options.output_dir)


def _run_marts(spark: SparkSession, options: Namespace) -> DataFrame:
    """Write the four marts."""
    marts.build_marts(spark, options.input_dir, options.output_dir, options.as_of)
    return marts.mart_totals(spark, options.output_dir)


def _run_recommend(spark: SparkSession, options: Namespace) -> str:
    """Train the recommender and store its recommendations."""
    evaluation = recommendations.build_recommendations(
        spark, options.input_dir, options.output_dir, file_count=options.files
    )
    return str(evaluation)


def _run_publish(spark: SparkSession, options: Namespace) -> str:
    """Overwrite a database table with a stored dataset, such as marts_customer_segments."""
    register_stored_datasets(spark, options.output_dir)
    database = _build_database_config(options.url)
    return f"saved {database.replace_table(spark.table(options.dataset), options.table)} rows"


def _run_reports(spark: SparkSession, options: Namespace) -> str:
    """Publish the sales reports from the stored fact and serving tables, without the exports."""
    as_of = options.as_of
    date_range = (
        options.first_day or as_of.replace(month=1, day=1),
        options.last_day or as_of,
    )
    month = options.month or f"{as_of:%Y-%m}"
    dirs = options.store_dir, options.output_dir
    return "\n".join(reports.publish_reports(spark, *dirs, as_of, *date_range, month))


def _run_graph_query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Query the stored graphs for one customer, optionally finding a path to a product."""
    return graphs.ask_graphs(
        spark, options.store_dir, options.customer_id, options.product
    )


def _run_sql(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run Spark SQL on the stored datasets, each named <store>_<name>, and external sources."""
    sources: dict[str, Source] = {
        name: FileSource(fmt, path) for name, fmt, path in options.files
    }
    sources |= {
        name: DatabaseTable(_build_database_config(url), table)
        for name, url, table in options.table
    }
    return query_sources(spark, sources, options.statement, options.output_dir)


def _build_database_config(url: str) -> Database:
    credentials = {
        key: os.environ[name]
        for key, name in CREDENTIAL_VARIABLES.items()
        if name in os.environ
    }
    return Database(url, credentials)


def _run_named_query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a named query."""
    query = get_named_queries()[options.name]
    _, _, *parameters = inspect.signature(query).parameters.values()
    defaults = {parameter.name: parameter.default for parameter in parameters}
    overrides = {}
    for name, _, text in (setting.partition("=") for setting in options.set):
        if name not in defaults:
            raise SystemExit(
                f"{options.name} has no parameter {name}, only {list(defaults)}"
            )
        try:
            overrides[name] = CONVERTERS.get(type(defaults[name]), str)(text)
        except ValueError as error:
            raise SystemExit(
                f"{name} needs a value like {defaults[name]}, not {text}"
            ) from error
    return query(spark, options.data_dir, **overrides)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="cartload", description=__doc__)
    parser.add_argument(
        "--rows", type=int, default=30, help="rows of the result to show"
    )
    parser.add_argument(
        "--save", metavar="PATH", help="write the result as Parquet instead"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    commands.add_parser("list", help="List the named queries.").set_defaults(
        command=None
    )

    def add_command(
        name: str, handler: CommandHandler, *positionals: str
    ) -> ArgumentParser:
        subparser = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    dir_args = ("input_dir", "output_dir")
    refresh_parser = add_command("refresh", _run_refresh, *dir_args)
    refresh_parser.add_argument(
        "--retry-after", type=float, default=0, metavar="SECONDS"
    )
    reports_parser = add_command("reports", _run_reports, "store_dir", "output_dir")
    for flag in ("--first-day", "--last-day"):
        reports_parser.add_argument(
            flag, type=date.fromisoformat, help="default: the year to date"
        )
    reports_parser.add_argument(
        "--month", metavar="YYYY-MM", help="default: that of --as-of"
    )
    for command_parser in (
        refresh_parser,
        reports_parser,
        add_command("load", _load, *dir_args),
        add_command("marts", _run_marts, *dir_args),
    ):
        command_parser.add_argument(
            "--as-of",
            type=date.fromisoformat,
            default=date.today(),
            help="default: today",
        )
    add_command("clean", _run_clean, *dir_args)
    add_command("recommend", _run_recommend, *dir_args).add_argument(
        "--files", type=int, default=4
    )
    add_command("publish", _run_publish, "output_dir", "dataset", "url", "table")
    add_command("ask", _run_graph_query, "store_dir", "customer_id").add_argument(
        "--product"
    )
    sql_parser = add_command("sql", _run_sql, "output_dir", "statement")
    for option, metavars in [
        ("--files", ("FORMAT", "PATH")),
        ("--table", ("URL", "TABLE")),
    ]:
        sql_parser.add_argument(
            option, nargs=3, action="append", default=[], metavar=("NAME", *metavars)
        )
    query_parser = add_command("query", _run_named_query)
    query_parser.add_argument("name", choices=get_named_queries(), metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--set", action="append", default=[], metavar="PARAMETER=VALUE"
    )
    return parser
