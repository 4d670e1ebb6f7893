"""Shared fixtures for the Spark session and input directories."""

import pytest

from tests.rough_archive import generate_dirty_tables
from tests.support import get_data_dir, write_inputs
from wavepool.session import build_session
from wavepool.sources.store import Store

# Retry a failed task once, to mirror task retries on a cluster.
MASTER = "local[*,2]"
TEST_SETTINGS = {
    "spark.driver.memory": "6g",
    "spark.sql.shuffle.partitions": "4",
    # Results must not depend on the time zone, so tests run in one with an unusual UTC offset.
    "spark.sql.session.timeZone": "America/St_Johns",
    "spark.ui.showConsoleProgress": "false",
    # A ViewFS mount of the local disk that Spark can read but PyArrow cannot.
    "spark.hadoop.fs.viewfs.mounttable.elsewhere.link./disk": "file:///",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        MASTER,
        TEST_SETTINGS
        | {"spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("tables"))},
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "output"))


@pytest.fixture(scope="session")
def sample_dir():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("rough"), **generate_dirty_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("empty")
    (input_dir / "wide_waves").mkdir()
    return write_inputs(input_dir)
