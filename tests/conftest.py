"""Shared pytest fixtures for the Spark session and input directories."""

import os

import pytest

from playledger import Warehouse, build_session
from tests import odd_inputs
from tests.support import write_inputs


@pytest.fixture(scope="session")
def spark():
    """Create a Spark session that retries failed tasks once. The DST time zone exposes zone-dependent results."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def sample_dir(name):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def data_dir():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    """Return the path to a sample dataset with enough users to measure model accuracy reliably."""
    return sample_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("odd"), **odd_inputs.generate_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("empty"),
        app_jsonpaths=odd_inputs.generate_tables()["app_jsonpaths"],
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "ware house [1]"))
