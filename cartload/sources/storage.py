"""Atomic storage for datasets with a declared schema: readers see old or new rows, never a mix.

New rows are first written to a staging directory. A single marker file commits them, and only then
are directories renamed; until that finishes, reads use the committed staging directory. Previous
versions are archived under `<store>/_replaced` for the owner to restore or expire.
"""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, struct
from pyspark.sql.types import StructType

from cartload.errors import MissingDataError
from cartload.session import run_concurrently
from cartload.sources import files
from cartload.sources.csv_files import DIALECT
from cartload.sources.scratch import PARQUET_OPTIONS

JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "lineSep": "\n",
    "mode": "FAILFAST",
    "compression": "gzip",
}


@dataclass(frozen=True)
class Dataset:
    """A table or document collection at `<root>/<store>/<name>`.

    Each file is sorted by `sort_by`, where a leading minus means descending. Datasets in the same
    store that share a `unit` can be replaced together atomically.
    """

    store: str
    name: str
    ddl: str
    format: str = "parquet"
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    unit: str | None = None

    @classmethod
    def shaped_like(
        cls, df: DataFrame, store: str, name: str, unit: str | None = None
    ) -> Self:
        """Define a Parquet dataset with the schema of `df`."""
        return cls(store, name, ", ".join(map(" ".join, df.dtypes)), unit=unit)

    @property
    def schema(self) -> StructType:
        """The declared columns and types."""
        return StructType.fromDDL(self.ddl)

    @property
    def view_name(self) -> str:
        """The dataset's SQL view name."""
        return f"{self.store}_{self.name}"

    def path(self, root: str) -> str:
        """Return the dataset's directory."""
        return files.join(root, self.store, self.name)

    def is_stored(self, spark: SparkSession, root: str) -> bool:
        """Return whether a committed version is available to read."""
        return self._served_from(spark, root) is not None

    def read(self, spark: SparkSession, root: str) -> DataFrame:
        """Read the committed rows. Partial output from an interrupted write is never returned."""
        data_dir = self._served_from(spark, root)
        if data_dir is None:
            raise MissingDataError(f"missing or incomplete dataset: {self.path(root)}")
        df = self._load(spark, data_dir)
        staging_dir = self._committed_draft(spark, root, self._partitions_marker)
        if not staging_dir or not _list_data_folders(
            spark, files.join(staging_dir, self.name)
        ):
            return df
        staged_df = self._load(spark, files.join(staging_dir, self.name))
        partition_key = struct(*self.partition_by).alias("_partition")
        staged_keys_df = staged_df.select(partition_key).distinct()
        unchanged_df = df.select("*", partition_key).join(
            staged_keys_df, "_partition", "left_anti"
        )
        return unchanged_df.drop("_partition").union(staged_df)

    def replace(self, df: DataFrame, root: str) -> DataFrame:
        """Overwrite the entire dataset with `df` and return the stored rows."""
        replace_atomically({self: df}, root)
        return self.read(df.sparkSession, root)

    def replace_partitions(self, df: DataFrame, root: str) -> None:
        """Atomically overwrite the partitions present in `df`, leaving all others untouched.

        `df` may be derived from the partitions being overwritten.
        """
        _publish({self: df}, root, self._partitions_marker)

    def resume(self, spark: SparkSession, root: str) -> None:
        """Promote any committed staging directories left pending by an interrupted run."""
        store_dir = files.join(root, self.store)
        for marker, subpath in (
            (self._marker, []),
            (self._partitions_marker, [self.name]),
        ):
            if staging_dir := self._committed_draft(spark, root, marker):
                archive_dir = files.join(
                    store_dir, "_replaced", staging_dir.rpartition("/")[2]
                )
                _promote_staged_folders(
                    spark,
                    *(
                        files.join(base, *subpath)
                        for base in (staging_dir, store_dir, archive_dir)
                    ),
                )

    @property
    def _options(self) -> dict[str, str]:
        options = {"json": JSON_OPTIONS, "csv": DIALECT, "parquet": PARQUET_OPTIONS}
        return options.get(self.format, {})

    @property
    def _marker(self) -> str:
        return f"{self.unit or self.name}.committed"

    @property
    def _partitions_marker(self) -> str:
        return f"{self.name}.partitions.committed"

    def _in_drafts(self, root: str, name: str) -> str:
        return files.join(root, self.store, "_drafts", name)

    def _committed_draft(
        self, spark: SparkSession, root: str, marker: str
    ) -> str | None:
        version = files.read_text(spark, self._in_drafts(root, marker))
        return self._in_drafts(root, version) if version else None

    def _served_from(self, spark: SparkSession, root: str) -> str | None:
        staging_dir = self._committed_draft(spark, root, self._marker)
        candidates = (
            [files.join(staging_dir, self.name), self.path(root)]
            if staging_dir
            else [self.path(root)]
        )
        return next(
            (path for path in candidates if files.is_committed(spark, path)), None
        )

    def _load(self, spark: SparkSession, path: str) -> DataFrame:
        schema = self.schema
        reader = spark.read.format(self.format).schema(schema).options(**self._options)
        return reader.load(path).select(*schema.names)

    def _write(self, df: DataFrame, path: str) -> None:
        df = df.to(self.schema)
        if self.sort_by:
            sort_columns = [
                desc(key[1:]) if key[0] == "-" else key for key in self.sort_by
            ]
            df = df.sortWithinPartitions(*self.partition_by, *sort_columns)
        writer = df.write.options(**self._options).partitionBy(*self.partition_by)
        writer.save(path, self.format)


def replace_atomically(outputs: Mapping[Dataset, DataFrame], root: str) -> None:
    """Atomically overwrite datasets sharing a `unit`. If any write fails, none of them change."""
    markers = {(dataset.store, dataset._marker) for dataset in outputs}
    if len(markers) != 1:
        raise ValueError("only datasets of one unit can be replaced together")
    _publish(outputs, root, markers.pop()[1])


def _publish(outputs: Mapping[Dataset, DataFrame], root: str, marker: str) -> None:
    (first_dataset, first_df), *other_outputs = outputs.items()
    spark = first_df.sparkSession
    version = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
    staging_dir = first_dataset._in_drafts(root, version)
    write_tasks = {
        dataset.name: partial(dataset._write, df, files.join(staging_dir, dataset.name))
        for dataset, df in outputs.items()
    }
    if other_outputs:
        run_concurrently(spark, write_tasks)
    else:
        write_tasks[first_dataset.name]()
    for dataset in outputs:
        dataset.resume(spark, root)
    files.write_text(spark, first_dataset._in_drafts(root, marker), version)
    first_dataset.resume(spark, root)


def _promote_staged_folders(
    spark: SparkSession, staging_dir: str, target_dir: str, archive_dir: str
) -> None:
    """Move staged directories into `target_dir`, and the ones they replace into `archive_dir`."""
    for name in _list_data_folders(spark, staging_dir):
        if files.exists(spark, files.join(target_dir, name)):
            files.make_folder(spark, archive_dir)
            files.rename(
                spark, files.join(target_dir, name), files.join(archive_dir, name)
            )
        files.rename(spark, files.join(staging_dir, name), files.join(target_dir, name))


def _list_data_folders(spark: SparkSession, path: str) -> list[str]:
    return [
        name
        for name in files.list_names(spark, path)
        if not name.startswith(("_", "."))
    ]
