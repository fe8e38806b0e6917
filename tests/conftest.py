"""Shared pytest fixtures for the Spark session and source data directories."""

import os
from pathlib import Path

import pytest

from tallystar.session import build_session
from tallystar.sources import TableStore
from tests.support.awkward import generate_edge_case_tables
from tests.support.example import EXAMPLE_TABLES
from tests.support.settings import LARGE_SCALE_SETTINGS, changed_settings
from tests.support.tables import write_source


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.sql.shuffle.partitions": "8",
            # A time zone with DST exposes timestamps that are not stored as wall-clock time.
            "spark.sql.session.timeZone": "Europe/Paris",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    java_system = session.sparkContext._jvm.java.lang.System
    java_system.setProperty("derby.stream.error.file", str(base_dir / "derby.log"))
    yield session
    session.stop()


@pytest.fixture
def spread(spark):
    """Simulate large-scale execution on small inputs: many partitions and no auto-broadcast."""
    with changed_settings(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, tmp_path / "store")


@pytest.fixture(scope="session")
def small():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def example(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("example"), **EXAMPLE_TABLES)


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_source(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("empty"))
