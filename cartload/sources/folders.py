"""Locate and read the inputs in a data directory.

Exports are stored as `raw_<name>.parquet` or `<name>.csv`, and feeds as `<name>.parquet`.
Each may be a single file or a directory of part files.
"""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, coalesce, raise_error, xxhash64

from cartload.errors import InvalidSourceError, MissingDataError
from cartload.session import run_concurrently
from cartload.sources import files
from cartload.sources.csv_files import read_csv, write_csv
from cartload.sources.inputs import EXPORTS, FEED_SCHEMAS, ROW_NO


def csv_path(folder: str, name: str) -> str:
    """Return the path of an export in CSV format."""
    return files.join(folder, f"{name}.csv")


def locate(spark: SparkSession, folder: str, name: str) -> str:
    """Return the path of an export or feed, or raise `MissingDataError` with the paths tried."""
    if name in EXPORTS:
        candidates = [files.join(folder, f"raw_{name}.parquet"), csv_path(folder, name)]
    else:
        candidates = [files.join(folder, f"{name}.parquet")]
    for path in candidates:
        if files.exists(spark, path):
            return path
    raise MissingDataError(f"missing source: {' or '.join(candidates)}")


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a feed with its declared schema, or an export with the columns present in its files.

    A Parquet or CSV export missing a required column raises an error naming that column. Otherwise
    the column would be treated as empty and its amounts as zero.
    """
    path = locate(spark, folder, name)
    if name in FEED_SCHEMAS:
        return spark.read.schema(FEED_SCHEMAS[name]).parquet(path)
    export_df = _read_raw_export(spark, name, path)
    columns = export_df.columns
    if missing_columns := [
        field for field in EXPORTS[name].required if field not in columns
    ]:
        raise InvalidSourceError(
            f"{path} lacks the columns {', '.join(missing_columns)}"
        )
    row_no = coalesce(ROW_NO, raise_error(f"{path} has records without a {ROW_NO}"))
    return export_df.withColumn(ROW_NO, row_no)


def read_exports(
    spark: SparkSession, folder: str, names: Iterable[str] = EXPORTS
) -> dict[str, DataFrame]:
    """Read exports, keyed by name, with their columns unchanged so that they can be validated."""
    read_tasks = {
        name: partial(_read_raw_export, spark, name, locate(spark, folder, name))
        for name in names
    }
    return run_concurrently(spark, read_tasks)


def compute_fingerprint(spark: SparkSession, folder: str, names: Iterable[str]) -> str:
    """Hash the paths, sizes and modification times of the inputs' files for change detection."""
    files_df = files.list_data_files(
        spark, *(locate(spark, folder, name) for name in names)
    )
    return str(files_df.agg(bit_xor(xxhash64(*files_df.columns))).first()[0])


def write_csv_exports(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> None:
    """Write tables to a data directory as CSV exports. Existing exports are never overwritten."""
    write_tasks = {
        name: partial(write_csv, tables[name], csv_path(folder, name))
        for name in tables
    }
    run_concurrently(spark, write_tasks)


def _read_raw_export(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read an export with the columns in its files, adding `row_no` if a CSV export lacks it."""
    if not path.endswith(".csv"):
        return spark.read.parquet(path)
    return read_csv(spark, path, EXPORTS[name].schema, number_as=ROW_NO)
