"""Register tables from any source as temp views so that a single SQL query can join them."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from cartload.errors import MissingDataError
from cartload.sources import files
from cartload.sources.datasets import register_stored_datasets


class Source(Protocol):
    """A data source that can be read as a table."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the table's current rows."""


@dataclass(frozen=True)
class FileSource:
    """Parquet or JSON Lines from any producer. Without a `schema`, JSON is scanned to infer one."""

    format: str
    path: str
    schema: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the files, failing on any malformed record."""
        if not files.exists(spark, self.path):
            raise MissingDataError(f"missing source: {self.path}")
        options = {"mode": "FAILFAST", "prefersDecimal": "true", **self.options}
        return spark.read.load(self.path, self.format, self.schema, **options)


def register_sources(spark: SparkSession, sources: Mapping[str, Source]) -> None:
    """Register each source as a temp view. The sources themselves are never modified."""
    for name, source in sources.items():
        source.read(spark).createOrReplaceTempView(name)


def query_sources(
    spark: SparkSession,
    sources: Mapping[str, Source],
    sql: str,
    store_dir: str | None = None,
) -> DataFrame:
    """Run `sql` against the named sources, and against the datasets in `store_dir` if given."""
    if store_dir:
        register_stored_datasets(spark, store_dir)
    register_sources(spark, sources)
    return spark.sql(sql)
