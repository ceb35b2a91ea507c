"""Fixtures shared by all tests."""

import os

import pytest

from skyrisk.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.builders import write_tables

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark():
    """Create a session with a large, fractional-hour UTC offset to expose time zone dependence."""
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("skyrisk-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data():
    """Return the sample data directory, which holds one week of dirty air traffic data."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample data sf0.01", False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    """Create a data directory of edge-case tables, each split across three files."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), files=3, **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    """Create a data directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module", params=["sample_data", "awkward_data", "empty_data"])
def data_dir(request):
    """Parametrize tests over the sample, edge-case and empty data directories."""
    return request.getfixturevalue(request.param)
