"""Shared fixtures for the Spark session and test datasets."""

import os
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from millrace.operators.skew import HOT_ROWS_SETTING
from millrace.plans.shop import table_path
from millrace.plans.workspace import Workspace
from millrace.session import build_session
from tests.support.awkward import generate_edge_case_tables
from tests.support.logs import write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny queries; these four settings reduce per-query overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing"
            ".FileSystemBasedCheckpointFileManager"
        ),
        # Use an unusual UTC offset to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("millrace-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_sample() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_sample() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def hot_keys(spark: SparkSession) -> Iterator[None]:
    """Lower the hot-key threshold so that a few rows trigger splitting or salting."""
    spark.conf.set(HOT_ROWS_SETTING, "8")
    yield
    spark.conf.unset(HOT_ROWS_SETTING)


@pytest.fixture
def tables(tmp_path: Path) -> Callable[..., str]:
    """Provide a function that writes rows to named per-test tables and returns their directory."""
    return partial(write_tables, tmp_path / "tables")


@pytest.fixture
def deliver(tables: Callable[..., str]) -> Callable[[str, list[dict]], str]:
    """Provide a function that writes rows to one per-test table and returns its path."""
    return lambda name, rows: table_path(tables(**{name: rows}), name)


@pytest.fixture
def work(spark: SparkSession) -> Workspace:
    return Workspace(spark)
