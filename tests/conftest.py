"""Shared fixtures: the Spark session, sample tables and synthetic source tables."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from laborfisc.session import start_session
from laborfisc.sources.lake import Lake
from tests import samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Start a local session that retries failed tasks, as a cluster would."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = start_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the folder containing the sample tables at each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write synthetic source tables with many nulls, duplicates, ties and invalid values."""
    return samples.write_sources(
        tmp_path_factory.mktemp("awkward"), **samples.edge_case_sources()
    )


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def sources(tmp_path):
    """Provide a function that appends a file to each given table and returns the source folder."""
    return lambda **tables: samples.write_sources(tmp_path / "sources", **tables)


@pytest.fixture
def configured(spark):
    """Provide a context manager that temporarily overrides session settings."""

    @contextmanager
    def override_settings(settings: dict[str, object]):
        original_settings = {name: spark.conf.get(name) for name in settings}
        for name, value in settings.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original_settings.items():
                spark.conf.set(name, value)

    return override_settings
