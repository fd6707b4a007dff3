"""Shared fixtures for the Spark session and test data."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from feedmart import Settings, Warehouse, build_session
from feedmart.settings import DEFAULTS
from tests.builders import write_tables
from tests.messy import generate_messy_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.ui.explainMode": "simple",
        "spark.driver.memory": "6g",
        # Disable the optimising JIT compiler: its overhead outweighs the benefit for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    # Retry failed tasks, as a cluster would.
    session = SparkSession.getActiveSession() or build_session("local[*, 2]", config)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the smallest sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    """Return the path to a sample dataset with enough customers and items for model evaluation."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small dataset with frequent data quality issues of every kind and return its path."""
    return write_tables(tmp_path_factory.mktemp("messy"), **generate_messy_tables())


@pytest.fixture
def make_tables(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Provide a factory that writes the given rows, plus default master data for other tables, and returns the path."""
    return lambda **rows: write_tables(tmp_path_factory.mktemp("tables"), **rows)


@pytest.fixture
def make_warehouse(
    spark: SparkSession,
    make_tables: Callable[..., str],
    tmp_path_factory: pytest.TempPathFactory,
) -> Callable[..., Warehouse]:
    """Provide a factory that creates a warehouse from a data directory or from rows passed to ``make_tables``."""

    def create_warehouse(
        data_dir: str | None = None, settings: Settings = DEFAULTS, **rows: list[dict]
    ) -> Warehouse:
        location = str(tmp_path_factory.mktemp("warehouse"))
        return Warehouse.create(
            spark, location, data_dir or make_tables(**rows), settings
        )

    return create_warehouse
