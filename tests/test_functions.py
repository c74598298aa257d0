"""Test column functions against hand-computed cases and Python parsing and geometry references."""

import math
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, floor, struct

from cartload.functions import geo, parsing, periods, segments, text
from cartload.functions.money import rounded_ratio
from cartload.functions.sampling import assign_split

NUMBER_LIKE = st.from_regex(
    r"[ \t]?[+-]?[0-9]{0,10}([.,e][0-9]{0,45})?[ \n]?", fullmatch=True
)
TIMESTAMP_LIKE = st.from_regex(
    r"20[01][0-9]-[01][0-9]-[0-3][0-9][ T][012][0-9]:[056]0:[056]0Z?", fullmatch=True
)

hypothesis_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def evaluate(spark, function, *columns):
    """Apply a column function to columns given as lists and collect the results."""
    table = pa.table({f"c{index}": column for index, column in enumerate(columns)})
    df = spark.createDataFrame(table)
    return [value for (value,) in df.select(function(*map(col, df.columns))).collect()]


def parse_decimal(raw_value):
    match = re.fullmatch(r"[+-]?[0-9]{1,9}([.][0-9]+)?", raw_value.strip(" "))
    return Decimal(raw_value) if match else None


@hypothesis_settings
@given(st.lists(NUMBER_LIKE, min_size=60, max_size=60))
def test_number_parsing_matches_python_decimal(spark, raw_values):
    def apply_parsers(column):
        parsers = (
            parsing.to_money,
            parsing.to_whole,
            parsing.to_double,
            parsing.is_negative,
        )
        return struct(
            *(parse(column) for parse in parsers), parsing.is_between(column, 1, 5)
        )

    def compute_expected(number):
        if number is None:
            return None, None, None, False, False
        amount = number.quantize(Decimal("0.01"), ROUND_HALF_UP)
        return amount, int(number), float(number), number < 0, 1 <= number <= 5

    raw_values = [
        *raw_values,
        "5." + "0" * 40 + "1",
        "5.000",
        "0.999",
        "-0.001",
        "-0.0",
        "NaN",
        "",
    ]
    actual = [tuple(row) for row in evaluate(spark, apply_parsers, raw_values)]
    assert actual == [
        compute_expected(parse_decimal(raw_value)) for raw_value in raw_values
    ]


@hypothesis_settings
@given(st.lists(TIMESTAMP_LIKE, min_size=60, max_size=60))
def test_parses_only_valid_timestamps_in_expected_format(spark, raw_values):
    def compute_expected(raw_value):
        try:
            return datetime.strptime(raw_value, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None

    raw_values = [
        *raw_values,
        "2016-02-29 00:00:00",
        "0000-01-01 00:00:00",
        "2018-01-01",
        "now",
    ]
    assert evaluate(spark, parsing.to_time, raw_values) == [
        compute_expected(s) for s in raw_values
    ]


def test_strip_removes_leading_and_trailing_unicode_whitespace(spark):
    cities = ["\t Sao  Paulo\N{NO-BREAK SPACE}\r\n", "\N{IDEOGRAPHIC SPACE}", None]
    assert evaluate(spark, text.strip, cities) == ["Sao  Paulo", "", None]


def test_zip_prefixes_are_padded_but_not_truncated(spark):
    assert evaluate(spark, text.pad_zip, ["1234", "123456", None]) == [
        "01234",
        "123456",
        None,
    ]


def test_words_ignore_case_and_punctuation(spark):
    texts = ["Stra\xdfe, \xc9 bom!!\N{SNOWMAN}", "STRASSE\n\xe9 BOM \N{SNOWMAN}", " "]
    first, second, blank = evaluate(spark, text.words, texts)
    assert first == second == ["strasse", "\xe9", "bom", "\N{SNOWMAN}"]
    assert blank == []


def test_truncate_to_minute_ignores_dst_in_session_time_zone(spark):
    def truncate(column):
        return periods.truncate_to_minute(column.cast("timestamp_ntz"))

    assert evaluate(spark, truncate, ["2018-11-04 00:30:59.999999"]) == [
        datetime(2018, 11, 4, 0, 30)
    ]


def test_rounded_ratio_rounds_half_up_without_floating_point_error(spark):
    assert evaluate(spark, rounded_ratio, [Decimal("2.01")], [2]) == [Decimal("1.01")]


def test_value_segment_boundaries(spark):
    actual = evaluate(
        spark, segments.value_segment, [3, 3, 1, 2], [300, 299.99, 1000, 149.99]
    )
    assert actual == ["VIP", "Regular", "One-time", "Low-value"]


def test_loyalty_segment_boundaries(spark):
    actual = evaluate(
        spark, segments.loyalty_segment, [90, 91, 180, 181, None], [5, 5, 3, 9, 9]
    )
    assert actual == ["Champions", "Loyal", "Loyal", "At Risk", "At Risk"]


def test_churn_label_boundaries(spark):
    actual = evaluate(spark, segments.churn_label, [None, 30, 31, 90, 91, 180, 181])
    assert actual == ["Very Active"] * 2 + ["Active"] * 2 + ["At Risk"] * 2 + [
        "Churned"
    ]


def test_haversine_distance_for_quarter_great_circle(spark):
    def distance_from_origin(lon, lat):
        return geo.haversine_distance_m(lon, lat, geo.Point(0, 0))

    quarter_circumference = pytest.approx(geo.EARTH_RADIUS_M * math.pi / 2)
    distances = evaluate(
        spark, distance_from_origin, [90.0, 0.0, None], [0.0, 90.0, 0.0]
    )
    assert distances == [quarter_circumference, quarter_circumference, None]


@pytest.mark.parametrize("centre", [(-46.6, -23.5), (179.5, 10), (20, 88), (0, -70)])
def test_bounding_box_contains_all_points_within_radius(spark, centre):
    lon = col("id") % 721 / 2 - 180
    lat = floor(col("id") / 721) / 2 - 90
    in_radius_df = spark.range(721 * 361).filter(
        geo.haversine_distance_m(lon, lat, geo.Point(*centre)) <= 500_000
    )
    in_bbox_df = in_radius_df.filter(
        geo.in_bounding_box(lon, lat, geo.Point(*centre), 500_000)
    )
    assert in_bbox_df.count() == in_radius_df.count() > 100


def test_split_matches_fraction_and_is_independent_of_partitioning(spark):
    def collect_test_split(num_partitions, seed):
        df = spark.range(0, 20_000, numPartitions=num_partitions)
        return set(
            df.filter(assign_split("id", test_share=0.2, seed=seed) == "test").collect()
        )

    assert len(collect_test_split(1, seed=42)) == pytest.approx(4000, abs=200)
    assert (
        collect_test_split(1, seed=42)
        == collect_test_split(7, seed=42)
        != collect_test_split(7, seed=43)
    )
