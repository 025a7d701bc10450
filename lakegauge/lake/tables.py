"""Table maintenance: row retention and file compaction."""

from dataclasses import replace
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    nvl,
    octet_length,
    spark_partition_id,
    zeroifnull,
)

from lakegauge.functions.expressions import column
from lakegauge.functions.paths import extract_folder, is_under_prefixes
from lakegauge.functions.times import week_start
from lakegauge.lake.catalog import write_plan
from lakegauge.lake.files import FileTree, list_files
from lakegauge.lake.planning import RetentionPolicy
from lakegauge.lake.usage import TARGET_FILE_BYTES
from lakegauge.sources.filesystem import Location
from lakegauge.sources.history import read_history
from lakegauge.sources.tables import create_metadata_df, list_data_files
from lakegauge.sources.versioned import NO_VALUE, Batch, Version, VersionedTable
from lakegauge.sources.writers import files_kept_open

# A compacted partition has at most one more file than it could fill at this fraction of the target file size.
_MIN_FILE_SIZE_RATIO = 0.64

# The key under which a table records the version of its last compaction.
_COMPACTION = "compaction"

# Each open file has its own buffers, so a task writes at most half a year of weekly partitions at once.
_MAX_OPEN_WEEKS = 26


class ExpiringTable:
    """A table partitioned by week of ``time_column``, which keeps retention cheap regardless of table size."""

    def __init__(self, spark: SparkSession, root: str, time_column: str):
        week_expr = f"unix_date({week_start(time_column)})"
        self.table = VersionedTable(spark, root, partition_by=week_expr)
        self._time_column = time_column
        if self.table.current.partition_by != week_expr:
            raise ValueError(
                f"the table at {root} is not stored by week of {time_column}"
            )

    def append(self, df: DataFrame) -> None:
        """Append rows. They arrive in time order, so each task writes few partitions and needs no shuffle or sort."""
        with files_kept_open(df.sparkSession, _MAX_OPEN_WEEKS):
            self.table.append(df, gather=False)

    def expire(
        self, retention: RetentionPolicy, plans_dir: str | None = None
    ) -> DataFrame:
        """Atomically remove expired rows, then write and return the plan for deleting their files.

        Only the weekly partition containing the cutoff is rewritten; earlier ones are dropped and later ones retained
        without a scan. The plan is written under ``plans_dir`` (default: the table root), with table-relative paths.
        """
        cutoff = retention.cutoff.date()
        previous_version = self.table.current
        cutoff_week = (cutoff - date(1970, 1, 1)).days - cutoff.weekday()
        affected_weeks = {
            week
            for week in self.table.partitions()
            if week != NO_VALUE and int(week) <= cutoff_week
        }
        retained_df = self.table.read([str(cutoff_week)]).filter(
            ~retention.has_expired(self._time_column)
        )
        with files_kept_open(self.table.spark, _MAX_OPEN_WEEKS):
            self.table.replace(retained_df, affected_weeks, gather=False)
        superseded_paths = [
            self.table.path_of(folder)
            for folder, week in previous_version.folders.items()
            if week in affected_weeks
        ]
        plan_df = list_data_files(self.table.spark, superseded_paths, self.table.root)
        return write_plan(plan_df, f"{plans_dir or self.table.root}/expired_rows")


def compact_history(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    date_column: str = "execution_date",
    file_bytes: int = TARGET_FILE_BYTES,
) -> VersionedTable:
    """Compact a history table into one folder per date, with evenly sized files of about ``file_bytes``.

    The new layout is committed to ``target`` only after its per-date row counts are validated, so an interrupted run
    leaves the history unchanged. If the source is already a versioned table, omit ``target`` to compact it in place;
    subsequent in-place runs rewrite only the date partitions that have new appends.
    """
    table = VersionedTable(spark, target or source)
    if target is None and not table.exists():
        raise ValueError(
            f"{source} is a plain Parquet folder; give a target for its compacted form"
        )
    if target is None:
        retained_folders = _get_compacted_partitions(table.current, date_column)
        to_compact = table.current.only(
            table.current.folders.keys() - retained_folders.keys()
        )
        df, source_bytes = table.read(version=to_compact), table.size_bytes(to_compact)
    else:
        retained_folders, df, source_bytes = (
            {},
            read_history(spark, source),
            Location(spark, source).size_bytes(),
        )
    expected_counts, raw_sizes = _count_rows_and_bytes_per_date(df, date_column)
    # Estimate initial file counts by allocating the source bytes in proportion to each date's uncompressed size.
    file_counts = {
        day: max(1, source_bytes * size // sum(raw_sizes.values()) // file_bytes)
        for day, size in raw_sizes.items()
    }

    staged = _stage_sized_files(table, df, date_column, file_counts, file_bytes)
    if _count_rows_per_date(table.read(version=staged), date_column) != expected_counts:
        raise RuntimeError(
            f"the compacted rows do not match {source}, which is left as it is"
        )
    table.commit(staged, retained_folders, Batch(_COMPACTION, staged.number))
    return table


def plan_superseded_purge(
    table: VersionedTable, retention: RetentionPolicy, s3_endpoint: str | None = None
) -> DataFrame:
    """Return expired data files that no version in the retention period references, relative to the table root."""
    listing_df = list_files(table.spark, FileTree.at(table.root, s3_endpoint))
    referenced_folders = {
        folder
        for version in table.versions_since(retention.cutoff)
        for folder in version.folders
    }
    referenced_df = create_metadata_df(
        table.spark,
        [{"folder": f"{folder}/"} for folder in referenced_folders],
        "folder string",
    )
    expired_df = listing_df.filter(
        is_under_prefixes("object_path", ["data"])
        & retention.has_expired("modified_at")
    )
    return expired_df.join(
        referenced_df,
        extract_folder("object_path") == referenced_df.folder,
        "left_anti",
    )


def _get_compacted_partitions(
    version: Version, date_column: str
) -> dict[str, str | None]:
    """Return the folders of date partitions with no appends since the last compaction."""
    if version.partition_by != date_column:
        return {}
    appended_dates = set(
        version.added_after(version.last_batches.get(_COMPACTION, 0)).folders.values()
    )
    return {
        folder: day
        for folder, day in version.folders.items()
        if day not in appended_dates
    }


def _count_rows_per_date(df: DataFrame, date_column: str) -> dict[str, int]:
    """Return the row count per date. The result has only one entry per date, so it is safe to collect."""
    return dict(df.groupBy(_date_partition_value(date_column)).count().collect())


def _count_rows_and_bytes_per_date(
    df: DataFrame, date_column: str
) -> tuple[dict[str, int], dict[str, int]]:
    """Return row counts and estimated raw sizes per date: string and binary lengths plus eight bytes per value."""
    byte_lengths = (
        zeroifnull(octet_length(column(name)))
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    )
    row_bytes = sum(byte_lengths, lit(8 * len(df.columns)).cast("bigint"))
    date_stats = (
        df.groupBy(_date_partition_value(date_column))
        .agg(F.count("*"), F.sum(row_bytes))
        .collect()
    )
    return {day: count for day, count, _ in date_stats}, {
        day: total_bytes for day, _, total_bytes in date_stats
    }


def _date_partition_value(date_column: str) -> Column:
    return nvl(col(date_column).cast("string"), lit(NO_VALUE))


def _stage_sized_files(
    table: VersionedTable,
    df: DataFrame,
    date_column: str,
    file_counts: dict[str, int],
    file_bytes: int,
) -> Version:
    """Stage each date partition with its given file count, rewriting any whose files are too small or too large.

    File counts can increase only after the first pass and decrease from then on, so the loop terminates.
    """
    accepted_folders, is_first_pass = {}, True
    while True:
        staged = table.stage(
            _repartition_by_file_count(df, date_column, file_counts),
            gather=False,
            partition_by=date_column,
        )
        adjusted_counts = {}
        for folder, day in staged.folders.items():
            stored_bytes = table.size_bytes(staged.only([folder]))
            too_small = file_counts[day] > 1 + stored_bytes // (
                _MIN_FILE_SIZE_RATIO * file_bytes
            )
            if too_small or (
                is_first_pass and stored_bytes >= 2 * file_bytes * file_counts[day]
            ):
                adjusted_counts[day] = max(1, stored_bytes // file_bytes)
            else:
                accepted_folders[folder] = day
        if not adjusted_counts:
            return replace(staged, folders=accepted_folders)
        df = table.read(adjusted_counts, staged)
        file_counts = adjusted_counts
        is_first_pass = False


def _repartition_by_file_count(
    df: DataFrame, date_column: str, file_counts: dict[str, int]
) -> DataFrame:
    """Assign each date its own range of Spark partition ids and hash its rows evenly across that range."""
    offsets = accumulate(file_counts.values(), initial=0)
    layout = [
        {"_day": day, "_first": offset, "_files": count}
        for (day, count), offset in zip(file_counts.items(), offsets)
    ]
    layout_df = broadcast(
        create_metadata_df(
            df.sparkSession, layout, "_day string, _first int, _files int"
        )
    )
    row_hash = F.hash(spark_partition_id(), *df.columns)
    return (
        df.withColumn("_spread", row_hash)
        .join(layout_df, _date_partition_value(date_column) == col("_day"))
        .repartitionById(
            max(1, sum(file_counts.values())), expr("_first + pmod(_spread, _files)")
        )
        .drop("_spread", "_day", "_first", "_files")
    )
