"""Default parameters of the named queries."""

from datetime import date, datetime

from pyspark.sql import SparkSession

from cartload.functions.geo import Point
from cartload.sources import files
from cartload.sources.scratch import new_scratch_path

# Use a fixed as-of date rather than the current date so that reports are reproducible.
AS_OF = date(2019, 2, 1)
LOADED_AT = datetime(2019, 2, 1)
LATEST_DELIVERY_FROM = date(2019, 1, 1)

REPORT_MONTH = "2018-01"
REPORT_FIRST_DAY = date(2018, 1, 1)
REPORT_LAST_DAY = date(2018, 12, 31)

SAO_PAULO = Point(lon=-46.6333, lat=-23.5505)


def resolve_output_root(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if set, or a new temporary directory deleted on application exit."""
    if output_dir:
        return output_dir
    temp_dir = new_scratch_path(spark, "output")
    files.make_folder(spark, temp_dir)
    files.delete_on_exit(spark, temp_dir)
    return temp_dir
