"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from cartload.session import build_session
from tests.shops import generate_edge_case_shop, write_shop


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(spark_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
        "spark.driver.memory": "4g",
        "spark.buffer.pageSize": "2m",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={spark_dir}",
        # A zone with midnight DST transitions exposes timestamps that depend on the time zone.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.log.level": "ERROR",
    }
    session = build_session("cartload-tests", "local[*]", spark_conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_shop(tmp_path_factory.mktemp("awkward"), **generate_edge_case_shop())


@pytest.fixture(scope="session")
def unopened_dir(tmp_path_factory):
    """Create a shop dataset with a single product and no other records."""
    return write_shop(
        tmp_path_factory.mktemp("unopened"), products=[{"product_id": "p"}]
    )
