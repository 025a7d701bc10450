"""Run the streaming jobs to completion over a data directory, with state and results in scratch storage."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lakegauge.quality.checks import SUCCESS
from lakegauge.sources.history import append_history
from lakegauge.sources.scratch import create_scratch_folder
from lakegauge.sources.tables import load_table, table_path
from lakegauge.sources.versioned import VersionedTable
from lakegauge.streaming.loading import stream_check_results
from lakegauge.streaming.quality import follow_daily_metrics, follow_key_uniqueness
from lakegauge.streaming.runner import FileStreamSource
from lakegauge.streaming.telemetry import (
    FIRST_SEEN,
    follow_failure_bursts,
    follow_open_tasks,
    follow_stage_progress,
)
from lakegauge.warehouse.tables import CHECK_RESULTS


def stream_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics per collection day from the price stream."""
    return _run_streaming_job(spark, data_dir, "prices", follow_daily_metrics)


def stream_key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price key uniqueness per store from a stream in which duplicates may arrive days apart."""
    return _run_streaming_job(spark, data_dir, "prices", follow_key_uniqueness)


def stream_stage_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stage attempt's state and task totals from streaming event logs."""
    return _run_streaming_job(spark, data_dir, "event_log", follow_stage_progress).drop(
        FIRST_SEEN
    )


def stream_open_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find running or lost tasks in streaming event logs."""
    return _run_streaming_job(spark, data_dir, "event_log", follow_open_tasks).drop(
        FIRST_SEEN
    )


def stream_host_failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of unsuccessful tasks per host from streaming task metrics."""
    return _run_streaming_job(spark, data_dir, "task_history", follow_failure_bursts)


def _run_streaming_job(
    spark: SparkSession,
    data_dir: str,
    name: str,
    job: Callable[[SparkSession, FileStreamSource, str], VersionedTable],
) -> DataFrame:
    return job(
        spark,
        FileStreamSource(table_path(data_dir, name)),
        create_scratch_folder(spark, "stream"),
    ).read()
