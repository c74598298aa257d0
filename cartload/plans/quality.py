"""Queries that read, validate and clean the seven source exports."""

from pyspark.sql import DataFrame, SparkSession

from cartload.jobs import cleaning
from cartload.marketplace import Marketplace
from cartload.operators import quality, subset
from cartload.plans.defaults import resolve_output_root
from cartload.sources.folders import read_exports, write_csv_exports
from cartload.sources.inputs import EXPORTS
from cartload.sources.storage import Dataset, replace_atomically


def read_source_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Round-trip the exports through CSV and return column statistics to check for data loss."""
    csv_dir = resolve_output_root(spark, output_dir)
    write_csv_exports(spark, read_exports(spark, data_dir), csv_dir)
    return quality.field_statistics(read_exports(spark, csv_dir))


def validate_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, nulls and duplicate rows per export; raise if any is missing or unusable."""
    raw_tables = read_exports(spark, data_dir)
    quality.require_usable(raw_tables)
    return quality.table_profile(raw_tables)


def column_profile(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Return the null count, distinct count and most frequent values of each source column."""
    return quality.column_profile(read_exports(spark, data_dir), top)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count of each source column that contains nulls."""
    return quality.null_counts(read_exports(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate IDs in single-key exports, distinguishing exact duplicates from conflicts."""
    single_key_exports = [
        name for name, export in EXPORTS.items() if len(export.key) == 1
    ]
    return quality.duplicate_keys(read_exports(spark, data_dir, single_key_exports))


def clean_sources(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and write all exports, and return a report reconciling the dropped rows."""
    raw_tables = read_exports(spark, data_dir)
    return cleaning.clean_sources(
        spark, raw_tables, resolve_output_root(spark, output_dir)
    )


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first record per order, with parsed timestamps and a non-null status."""
    return Marketplace(spark, data_dir).orders


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first record per customer, with a normalised address."""
    return Marketplace(spark, data_dir).customers


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first record per product, with a non-null category and integer measurements."""
    return Marketplace(spark, data_dir).products


def clean_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first record per order line, with typed columns, excluding negative prices."""
    return Marketplace(spark, data_dir).lines


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first record per review, with typed columns, keeping only scores from 1 to 5."""
    return Marketplace(spark, data_dir).reviews


def clean_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated payments, excluding negative values and filling nulls with defaults."""
    return Marketplace(spark, data_dir).payments


def clean_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first record per seller, with a normalised address."""
    return Marketplace(spark, data_dir).sellers


def consistent_subset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a small sample of lines with their orders, customers and products; return the lines."""
    marketplace = Marketplace(spark, data_dir)
    root = resolve_output_root(spark, output_dir)
    sample = subset.consistent_subset(
        marketplace.orders,
        marketplace.lines,
        marketplace.customers,
        marketplace.products,
    )
    tables = {
        Dataset.shaped_like(df, "subset", name, unit="subset"): df
        for name, df in sample._asdict().items()
    }
    replace_atomically(tables, root)
    return sample.lines
