"""Parallel CSV reader and writer for files with a header, preserving every record intact.

Regardless of file size, a record ends at an unquoted line feed. A preceding carriage return is
stripped if the header also ends with one; any other is part of a value. Files are read as
splittable text. The quote count of the preceding splits determines if a split starts inside quotes.
"""

import csv

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    format_string,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    when,
)
from pyspark.sql.types import StringType, StructType

from cartload.errors import InvalidSourceError
from cartload.sources.record_numbers import SPLIT_COLUMNS, number_records

# Quotes inside quoted fields are escaped by doubling, there is no other escape character, and
# leading and trailing whitespace is preserved.
DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}
CSV_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|(?:[^",\n][^,\n]*+)?),'


def read_csv(
    spark: SparkSession, path: str, schema_ddl: str, number_as: str | None = None
) -> DataFrame:
    """Read the header's columns, in any order, with types from `schema_ddl` (string by default).

    Types are never inferred, and empty fields are null. A malformed record, or a part file whose
    header differs from the first, fails the read instead of shifting values into the wrong columns.
    If the files have no `number_as` column, it is added as a 1-based record number.
    """
    text_df = spark.read.text(path, lineSep="\n")
    first_line = text_df.filter(col("_metadata.file_block_start") == 0).first()
    if first_line is None:
        raise InvalidSourceError(f"{path} has no header")
    header = first_line.value
    lines_df = text_df.select(
        "value",
        col("_metadata.file_path").alias("_file"),
        col("_metadata.file_block_start").alias("_split_start"),
    )
    if _has_only_single_line_records(lines_df, header):
        records_df = lines_df.filter(
            ~col("value").isin(header, _detect_line_ending(header))
        )
        records_df = records_df.withColumn("_counter", monotonically_increasing_id())
    else:
        records_df = _merge_multiline_records(lines_df, header)
    parsed_df = _parse_records(records_df, header, StructType.fromDDL(schema_ddl))
    if number_as and number_as not in parsed_df.columns:
        return number_records(parsed_df, number_as)
    return parsed_df.drop(*SPLIT_COLUMNS, "_counter")


def write_csv(rows: DataFrame, path: str) -> None:
    """Write a new directory of CSV part files, one per partition."""
    rows.write.options(**DIALECT).csv(path)


def _has_only_single_line_records(lines_df: DataFrame, header: str) -> bool:
    """Validate headers and quoting, and return whether every non-header line is one record."""
    is_header = col("value") == header
    split_stats_df = (
        lines_df.withColumn("line", monotonically_increasing_id())
        .groupBy(*SPLIT_COLUMNS)
        .agg(
            (F.min(when(is_header, col("line"))) == F.min("line")).alias("headed"),
            count_if(is_header).alias("headers"),
            F.sum(_quote_parity()).alias("toggles"),
        )
    )
    file_checks_df = split_stats_df.groupBy("_file").agg(
        (count_if(col("headed") & (col("_split_start") == 0)) == 0).alias("misheaded"),
        (F.sum("toggles") % 2 == 1).alias("left_open"),
        ((F.sum("toggles") > 0) | (F.sum("headers") > 1)).alias("needs_order"),
    )
    bad_header_file, unclosed_quote_file, needs_ordering = file_checks_df.agg(
        *(
            F.min(when(col(check), col("_file")))
            for check in ("misheaded", "left_open")
        ),
        F.max("needs_order"),
    ).first()
    if bad_header_file:
        raise InvalidSourceError(
            f"in {bad_header_file} the header does not conform to {header!r}"
        )
    if unclosed_quote_file:
        raise InvalidSourceError(
            f"{unclosed_quote_file} has a quote that is never closed"
        )
    return not needs_ordering


def _merge_multiline_records(lines_df: DataFrame, header: str) -> DataFrame:
    """Merge lines into records, each with its starting split and position in it (`_counter`)."""
    file_window = Window.partitionBy("_file").orderBy("_split_start")
    carryover_df = (
        lines_df.groupBy(*SPLIT_COLUMNS)
        .agg(F.sum(_quote_parity()).alias("own"))
        .select(
            *SPLIT_COLUMNS,
            (F.sum("own").over(file_window) - col("own")).alias("carried"),
        )
    )
    split_window = (
        Window.partitionBy(*SPLIT_COLUMNS)
        .orderBy("line")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    toggles = col("toggles")
    prior_toggles = col("before")
    is_header = (col("_split_start") == 0) & (col("place") == 1)
    is_record_start = (
        (prior_toggles % 2 == 0)
        & ~is_header
        & (col("value") != _detect_line_ending(header))
    )
    indexed_df = (
        lines_df.withColumns(
            {"line": monotonically_increasing_id(), "toggles": _quote_parity()}
        )
        .join(carryover_df, SPLIT_COLUMNS)
        .withColumn(
            "before", col("carried") + F.sum(toggles).over(split_window) - toggles
        )
        .withColumn("place", row_number().over(split_window))
        .withColumn("_counter", count_if(is_record_start).over(split_window))
    )
    fragments = sort_array(
        collect_list(struct("_split_start", "place", "_counter", "value"))
    )
    multiline_df = (
        indexed_df.filter((toggles == 1) | (prior_toggles % 2 == 1))
        .groupBy("_file", shiftright(prior_toggles, 1))
        .agg(
            fragments[0].alias("first"),
            array_join(fragments["value"], "\n").alias("value"),
        )
        .select("value", "_file", "first._split_start", "first._counter")
    )
    return multiline_df.union(
        indexed_df.filter(is_record_start & (toggles == 0)).select(
            *multiline_df.columns
        )
    )


def _parse_records(records_df: DataFrame, header: str, schema: StructType) -> DataFrame:
    columns = next(csv.reader([header]))
    record = col("value")
    types = {field.name: field.dataType for field in schema}
    parse_error = raise_error(
        format_string("malformed record in %s: %s", "_file", left(record, lit(200)))
    )

    def parse_field(index: int, name: str) -> Column:
        field = col("fields")[index]
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        unquoted = when(field.startswith('"'), unescaped).otherwise(field)
        text = when(~field.isin("", '""'), unquoted)
        if types.get(name, StringType()) == StringType():
            return text.alias(name)
        typed = coalesce(
            text.try_cast(types[name]), when(text.isNotNull(), parse_error)
        )
        return typed.alias(name)

    if _detect_line_ending(header):
        records_df = records_df.withColumn("value", regexp_replace(record, r"\r\z", ""))
    regex_fields = regexp_extract_all(
        concat(record, lit(",")), lit(CSV_FIELD_PATTERN), 1
    )
    fields = when(record.contains('"'), regex_fields).otherwise(split(record, ","))
    is_well_formed = (size("fields") == len(columns)) & (
        array_join("fields", ",") == record
    )
    return (
        records_df.withColumn("fields", fields)
        .withColumn(
            "fields", when(is_well_formed, col("fields")).otherwise(parse_error)
        )
        .select(
            *(parse_field(index, name) for index, name in enumerate(columns)),
            *SPLIT_COLUMNS,
            "_counter",
        )
    )


def _quote_parity() -> Column:
    """Return 1 if a line's quote count is odd (it opens or closes a multiline field), else 0."""
    return (octet_length("value") - octet_length(replace("value", lit('"')))) % 2


def _detect_line_ending(header: str) -> str:
    return "\r" if header.endswith("\r") else ""
