"""Shared fixtures for the Spark session and source directories."""

import os
from pathlib import Path

import pytest

from merchflow.session import build_session
from merchflow.storage.workspace import Workspace
from tests.made_up import EdgeCaseGenerator, write_sources


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages -Xms2g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # A zone with daylight saving exposes jobs that convert shop-local timestamps through the session time zone.
        "spark.sql.session.timeZone": "Europe/Paris",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_sources(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def odd_sources(tmp_path_factory) -> str:
    return write_sources(
        tmp_path_factory.mktemp("odd"), **EdgeCaseGenerator(seed=1).tables()
    )


@pytest.fixture(scope="session")
def empty_sources(tmp_path_factory) -> str:
    return write_sources(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "output"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session options for the duration of one test."""
    original_values = {}

    def set_options(options: dict[str, str]) -> None:
        for name, value in options.items():
            original_values.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_options
    for name, value in original_values.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    """Disable partition coalescing and automatic broadcast joins so that small inputs are planned like large ones."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
