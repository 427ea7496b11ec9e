"""Shared fixtures: one local Spark session for all tests, and the sample data directories."""

import os

import pytest

from tests import odd_tables
from tests.build import FakeTopic
from tillstream.session import GROUP_ROWS_SETTING, build_session, overridden
from tillstream.sinks.parquet_table import RETENTION_SETTING
from tillstream.streaming.runner import PLAIN_CHECKPOINTS_CONFIG_KEY

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            # Retry a failed task once, to mimic task retries on a cluster.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.sql.shuffle.partitions": "4",
            # Use a large UTC offset with daylight saving to expose timezone-dependent results.
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
            PLAIN_CHECKPOINTS_CONFIG_KEY: "true",
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_data_dir(tmp_path_factory):
    path = tmp_path_factory.mktemp("odd")
    odd_tables.write(path)
    return str(path)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)


@pytest.fixture
def inbox(spark, tmp_path):
    return FakeTopic(spark, tmp_path / "inbox")


@pytest.fixture
def thin_slices(spark):
    """Lower the per-task row limit so that groups of a few dozen rows count as oversized."""
    with overridden(spark, {GROUP_ROWS_SETTING: "14"}):
        yield


@pytest.fixture
def no_slow_readers(spark):
    """Set retention to zero so Parquet tables can delete superseded directories immediately."""
    with overridden(spark, {RETENTION_SETTING: "0"}):
        yield
