"""Stored tables and collections compress to less than the raw size of their IDs."""

import pytest

from cartload.sources import files
from cartload.sources.storage import Dataset
from tests.comparison import collect_sorted_tuples


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_random_ids_are_compressed_and_round_trip(spark, tmp_path, file_format):
    ids_df = spark.range(0, 5000, numPartitions=1).selectExpr("md5(string(id)) AS id")
    dataset = Dataset("store", "ids", "id string", file_format)
    assert collect_sorted_tuples(
        dataset.replace(ids_df, str(tmp_path))
    ) == collect_sorted_tuples(ids_df)
    assert files.size_in_bytes(spark, dataset.path(str(tmp_path))) < 5000 * 24
