import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support import messy, ward
from tests.support.tables import write_tables
from wardlens.operators.hot_groups import HOT_GROUP_ROWS_SETTING
from wardlens.session import create_session
from wardlens.sources import tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = create_session(
        {
            # Retry a failed task once, to mimic task retries on a cluster.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained(spark: SparkSession) -> SparkSession:
    """Return a session with a low hot-group threshold and a time zone that observes DST."""
    session = spark.newSession()
    session.conf.set(HOT_GROUP_ROWS_SETTING, "80")
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    return session


@pytest.fixture
def new_process(monkeypatch: pytest.MonkeyPatch):
    """Return a callable that simulates a process restart by resetting the written-folder cache."""
    return lambda: monkeypatch.setattr(tables, "_written_in_this_run", {})


def sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_data() -> str:
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def ward_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("ward"), **ward.TABLES)


@pytest.fixture(scope="session")
def messy_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("messy"), **messy.tables(seed=1))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
