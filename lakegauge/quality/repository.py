"""Metrics repository that stores analysis results keyed by subject table, timestamp and tags.

A save is a record with ``save_id``, ``subject_table``, ``result_ms``, ``tag_pairs`` and ``metric_list``. When several
saves have the same key, the one with the highest ``save_id`` takes precedence.
"""

import time
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, array_max, expr, inline, lit, size

from lakegauge.functions.expressions import struct_array_literal, alias_columns
from lakegauge.functions.times import (
    DAY_MS,
    epoch_millis,
    period_number,
    millis_to_timestamp,
)
from lakegauge.operators.upsert import get_latest_per_key
from lakegauge.sources.appends import append_files, list_partition_folders
from lakegauge.sources.tables import list_data_files

METRIC_COLUMNS = ("entity", "metric_instance", "metric_name", "metric_value")

_KEY_COLUMNS = ("subject_table", "result_ms", "tag_pairs")
_TAG_FIELDS = "tag_key string, tag_value string"
_METRIC_FIELDS = (
    "entity string, metric_instance string, metric_name string, metric_value double"
)
_SAVE_FIELDS = f"""save_id bigint, subject_table string, result_ms bigint,
    tag_pairs array<struct<{_TAG_FIELDS}>>, metric_list array<struct<{_METRIC_FIELDS}>>"""

_PERIOD = "period"
_PERIOD_MS = 28 * DAY_MS


@dataclass(frozen=True)
class ResultKey:
    subject_table: str
    result_time: datetime
    tags: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class ResultFilter:
    """Matches results that have all the given tags, from ``start`` (inclusive) to ``end`` (exclusive)."""

    tags: Mapping[str, str] = field(default_factory=dict)
    start: datetime = datetime.min
    end: datetime = datetime.max


class MetricsRepository:
    """Stores results under ``path`` in four-week partitions.

    Writes are append-only, so no files are rewritten and any number of jobs can save concurrently. The latest save
    for each key is resolved at read time.
    """

    def __init__(self, spark: SparkSession, path: str, format: str = "json"):
        self._spark = spark
        self._path = path
        self._format = format

    def save(self, saves_df: DataFrame) -> None:
        """Upsert a batch of saves: insert new keys and replace all metrics of existing keys."""
        append_files(
            saves_df,
            self._path,
            _PERIOD,
            expr(period_number("result_ms", _PERIOD_MS)),
            self._format,
        )

    def load(self, result_filter: ResultFilter | None = None) -> DataFrame:
        """Load the stored metrics as a flat table, pruning partitions outside the filter's time range."""
        saves_df = self._saves(result_filter)
        return flatten(
            get_latest_saves(
                filter_results(saves_df, result_filter) if result_filter else saves_df
            )
        )

    def merge(self, since: datetime = datetime.min) -> DataFrame:
        """Compact partitions from ``since`` onward to their latest saves and return a deletion plan for the old files.

        Reads return the same results before, during and after the deletion.
        """
        saves_df = self._saves(ResultFilter(start=since))
        self.save(
            get_latest_saves(saves_df).repartitionByRange(
                "result_ms", "subject_table", "save_id"
            )
        )
        return list_data_files(self._spark, saves_df.inputFiles(), self._path)

    def _saves(self, result_filter: ResultFilter | None) -> DataFrame:
        """Read all saves from the partitions that overlap the filter's time range."""
        folders = list_partition_folders(self._spark, self._path, _PERIOD)
        if result_filter:
            first, last = (
                epoch_millis(ts) // _PERIOD_MS
                for ts in (result_filter.start, result_filter.end)
            )
            folders = {
                period: folder
                for period, folder in folders.items()
                if first <= int(period) <= last
            }
        paths = [f"{self._path}/{folder}" for folder in folders.values()]
        return self._spark.read.format(self._format).schema(_SAVE_FIELDS).load(paths)


def build_save_record(metrics_df: DataFrame, key: ResultKey) -> DataFrame:
    """Collect an analysis into one save. Its ID is the current time, so it supersedes earlier saves for the key."""
    return metrics_df.agg(
        *alias_columns(
            save_id=f"{time.time_ns()}L",
            subject_table=lit(key.subject_table),
            result_ms=f"{epoch_millis(key.result_time)}L",
            tag_pairs=struct_array_literal(_tags_to_rows(key.tags), _TAG_FIELDS),
            metric_list=f"collect_list(struct({', '.join(METRIC_COLUMNS)}))",
        )
    )


def get_latest_saves(saves_df: DataFrame) -> DataFrame:
    """Return the latest save for each result key."""
    return get_latest_per_key(_normalize_tags(saves_df), _KEY_COLUMNS, ["save_id"])


def filter_results(saves_df: DataFrame, result_filter: ResultFilter) -> DataFrame:
    """Filter saves by time range and tags. Only key columns are used, so this is safe to apply before deduplication."""
    in_range = f"result_ms >= {epoch_millis(result_filter.start)} AND result_ms < {epoch_millis(result_filter.end)}"
    missing_tags = array_except(
        struct_array_literal(_tags_to_rows(result_filter.tags), _TAG_FIELDS),
        "tag_pairs",
    )
    return saves_df.filter(in_range).filter(size(missing_tags) == 0)


def flatten(saves_df: DataFrame, label_tag: str = "tag") -> DataFrame:
    """Explode saves into one row per metric, with the result timestamp and the ``label_tag`` value as ``tag_value``."""
    labels = F.filter("tag_pairs", lambda pair: pair["tag_key"] == label_tag)[
        "tag_value"
    ]
    return saves_df.select(
        "save_id",
        "subject_table",
        "result_ms",
        *alias_columns(
            result_ts=millis_to_timestamp("result_ms"), tag_value=array_max(labels)
        ),
        inline("metric_list"),
    )


def _normalize_tags(saves_df: DataFrame) -> DataFrame:
    return saves_df.withColumn(
        "tag_pairs", expr("sort_array(array_distinct(tag_pairs))")
    )


def _tags_to_rows(tags: Mapping[str, str]) -> list[dict[str, str]]:
    return [{"tag_key": key, "tag_value": value} for key, value in tags.items()]
