"""Shared fixtures for the Spark session and snapshot directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cartlake.session import start_session
from tests import awkward, scrambled
from tests.support import write_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Tests run many tiny plans once each, so the JVM's optimising compiler never pays off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "4g",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = start_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    """A snapshot of about 350 orders."""
    return _sample_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """A snapshot of about 3,500 orders."""
    return _sample_path("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """A snapshot of about 35,000 orders, large enough for model evaluation."""
    return _sample_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A snapshot in which nearly every row is an edge case."""
    return write_snapshot(tmp_path_factory.mktemp("awkward"), **awkward.TABLES)


@pytest.fixture(scope="session")
def scrambled_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A random, skewed snapshot in which one value per key accounts for a third of the rows."""
    return write_snapshot(
        tmp_path_factory.mktemp("scrambled"), **scrambled.tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A snapshot whose tables have no rows."""
    return write_snapshot(tmp_path_factory.mktemp("empty"))


def _sample_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))
