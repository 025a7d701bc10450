import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.odd_tables import (
    write_empty_tables,
    write_tables_with_defaults,
    write_edge_case_tables,
)
from tests.support import connect, settings


def pytest_sessionfinish() -> None:
    connect.cache_clear()


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Reduce codegen, plan formatting and process startup overhead, which dominates across thousands of tiny jobs.
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.ui.explainMode", "simple")
        .config(
            "spark.driver.defaultJavaOptions",
            "-Djdk.lang.Process.launchMechanism=vfork -XX:+UseParallelGC",
        )
        .config("spark.checkpoint.dir", str(tmp_dir / "checkpoints"))
        .config("spark.sql.warehouse.dir", str(tmp_dir / "warehouse"))
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            f"-Dderby.stream.error.file={tmp_dir / 'derby.log'}",
        )
        # Use a zone with daylight saving time to expose unintended dependencies on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(small_dir, tmp_path_factory) -> str:
    return write_edge_case_tables(small_dir, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(small_dir, tmp_path_factory) -> str:
    return write_empty_tables(small_dir, tmp_path_factory.mktemp("empty"))


@pytest.fixture
def report(spark, small_dir, tmp_path_factory) -> Callable[..., DataFrame]:
    """Return a helper that runs a predefined query on a directory containing only the given tables."""

    def run_query(query: Callable, **tables: list[dict]) -> DataFrame:
        return query(
            spark,
            write_tables_with_defaults(
                small_dir, tmp_path_factory.mktemp("given"), tables
            ),
        )

    return run_query


@pytest.fixture
def at_scale(spark, monkeypatch) -> Iterator[None]:
    """Force large-data code paths on small inputs: disable auto-broadcast joins and spread groups across tasks."""
    monkeypatch.setattr("lakegauge.operators.hot_keys.MIN_HOT_ROWS", 1)
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        yield


@pytest.fixture
def many_groups(monkeypatch) -> None:
    """Lower thresholds so that a few thousand keys trigger the high-cardinality, multi-task code paths."""
    monkeypatch.setattr("lakegauge.operators.relational._SMALL_INPUT_BYTES", -1)
    monkeypatch.setattr("lakegauge.operators.gathering.GROUPS_PER_TASK", 1000)
    monkeypatch.setattr("lakegauge.operators.gathering._ONE_KEY_IN", 16)
