"""Test helpers for comparing Spark results with DuckDB results and lists of expected rows."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import cache
from itertools import count
from pathlib import Path
from unittest.mock import patch
from urllib.parse import unquote, urlparse

import duckdb
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from lakegauge.equivalent_sql import load_equivalent_sql
from lakegauge.sources.filesystem import Location
from lakegauge.sources.versioned import VersionedTable
from lakegauge.telemetry.capture import Measurement
from lakegauge.telemetry.facts import task_facts, work_events

WRITE_FAILURE = (Py4JJavaError, PySparkException)

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


@cache
def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with the tables in ``data_dir`` loaded.

    The tables are copied rather than queried in place because Parquet statistics would hide NaN from filters.
    """
    connection = duckdb.connect()
    for file in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE TABLE {file.stem} AS FROM '{file}'")
    return connection


def assert_matches_sql(result: DataFrame, query: Callable, data_dir: str) -> None:
    """Assert that ``result`` has the same schema and rows as the SQL equivalent of ``query`` run on ``data_dir``."""
    expected = connect(data_dir).sql(load_equivalent_sql(query))
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert result.dtypes == list(zip(expected.columns, expected_types))
    assert_rows(result, expected.fetchall())


def assert_rows(result: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that ``result`` has exactly the expected rows, ignoring order and comparing floats with a tolerance."""
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_row_sort_key)
        for rows in (result.collect(), expected)
    )
    mismatches = [
        (left, right)
        for left, right in zip(actual_rows, expected_rows)
        if not _rows_match(left, right)
    ]
    assert not mismatches[:3]
    assert len(actual_rows) == len(expected_rows)


def inject_failure(df: DataFrame, condition: str) -> DataFrame:
    """Return a DataFrame that fails when a row matching ``condition`` is evaluated, simulating an interrupted job."""
    return df.filter(f"if({condition}, raise_error('stopped'), true)")


@contextmanager
def stop_at_commit(number: int) -> Iterator[None]:
    """Raise an error in place of the ``number``-th commit and assert that the block fails with it.

    A commit either creates a new table version or moves appended files into one directory.
    """
    commit_counter = count(1)

    def patch_commit(cls: type, method_name: str):
        original_commit = getattr(cls, method_name)

        def commit_or_raise(*args, **kwargs) -> None:
            if next(commit_counter) == number:
                raise RuntimeError("stopped before the commit")
            original_commit(*args, **kwargs)

        return patch.object(cls, method_name, commit_or_raise)

    with patch_commit(VersionedTable, "commit"), patch_commit(
        Location, "move_files_to"
    ):
        with pytest.raises(Exception, match="stopped before"):
            yield


@contextmanager
def unreadable(files: Iterable[str]) -> Iterator[None]:
    """Temporarily corrupt the given Parquet files so that any job reading them fails."""
    paths = (Path(unquote(urlparse(file).path)) for file in files)
    original_contents = {path: path.read_bytes() for path in paths}
    assert original_contents
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for path, content in original_contents.items():
            path.write_bytes(content)


def table(columns: str, *rows: tuple, **constants: object) -> list[dict]:
    """Build row dicts from whitespace-separated column names and value tuples, adding ``constants`` to each row."""
    return [dict(zip(columns.split(), row, strict=True), **constants) for row in rows]


def compute_task_totals(measurement: Measurement, *agg_exprs: str) -> tuple:
    """Evaluate SQL aggregate expressions over the task facts of a measured block."""
    return tuple(
        task_facts(work_events(measurement.log())).selectExpr(*agg_exprs).first()
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _row_sort_key(row: tuple) -> list[str]:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys + [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _rows_match(left: tuple, right: tuple) -> bool:
    return len(left) == len(right) and all(map(_values_match, left, right))


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
