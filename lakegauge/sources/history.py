"""History tables: date-partitioned Parquet data to which each run appends rows tagged with its run metadata.

A new history table is an unversioned folder that any engine can read and that supports concurrent appends. It becomes
a versioned table once it is compacted or adopted, or has runs replaced.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from lakegauge.operators.joins import filter_new_keys
from lakegauge.operators.lineage import Run
from lakegauge.operators.upsert import replace_groups
from lakegauge.sources.appends import append_files, list_partition_folders
from lakegauge.sources.filesystem import Location
from lakegauge.sources.versioned import Version, VersionedTable

RUN_ID = "execution_id"
RUN_DATE = "date(execution_ts)"

_DATE_FOLDER = "run_date"
_DATE_LAYOUTS = (RUN_DATE, "execution_date")


def history_exists(spark: SparkSession, path: str) -> bool:
    """Return whether anything has been appended, ignoring files left by incomplete writes."""
    visible_names = (
        name
        for name in Location(spark, path).names()
        if not name.startswith(("_", "."))
    )
    return any(Location(spark, f"{path}/{name}").names() for name in visible_names)


def read_history(
    spark: SparkSession, path: str, run_date: date | None = None
) -> DataFrame:
    """Read a versioned or unversioned history, or any Parquet table. ``run_date`` prunes other date partitions."""
    table = VersionedTable(spark, path)
    if table.exists():
        can_prune = run_date is not None and table.current.partition_by in _DATE_LAYOUTS
        return table.read([None, str(run_date)] if can_prune else None)
    partitions = _list_unversioned_partitions(spark, path)
    if not any(partitions.values()):
        return spark.read.parquet(path)
    selected_paths = [
        partition
        for partition, day in partitions.items()
        if run_date is None or day in (None, str(run_date))
    ]
    return spark.read.parquet(*selected_paths)


def append_history(df: DataFrame, path: str, files: int | None = None) -> None:
    """Append rows to a history table. Set ``files`` for small results to avoid writing one small file per task."""
    spark = df.sparkSession
    df = df.repartition(files) if files else df
    table = VersionedTable(spark, path)
    if table.exists():
        _append_version(table, df)
    else:
        run_date = (
            expr(RUN_DATE) if "execution_ts" in df.columns else lit(None).cast("date")
        )
        append_files(df, path, _DATE_FOLDER, run_date)
        if not history_exists(spark, path):
            # Write a zero-row file so that an empty history table still has a schema.
            df.limit(0).write.mode("append").parquet(path)


def append_run(df: DataFrame, path: str, run: Run, files: int | None = None) -> None:
    """Append a run's rows unless the run is already recorded, making job restarts idempotent."""
    if not has_run(df.sparkSession, path, run):
        append_history(df, path, files)


def append_new_runs(df: DataFrame, path: str, files: int | None = None) -> None:
    """Append rows from any number of runs, skipping runs that are already recorded."""
    spark = df.sparkSession
    new_rows = (
        filter_new_keys(df, read_history(spark, path), [RUN_ID])
        if history_exists(spark, path)
        else df
    )
    append_history(new_rows, path, files)


def replace_runs(df: DataFrame, path: str, run_ids: DataFrame) -> None:
    """Atomically delete the given runs and append ``df``. Only those runs' date partitions are rewritten.

    Unversioned files cannot be removed atomically, so an unversioned history is first converted to a versioned table
    whose initial version references the existing files.
    """
    table = VersionedTable(df.sparkSession, path, "execution_date")
    if not table.exists():
        folders = _list_unversioned_partitions(df.sparkSession, table.root)
        table.commit(
            Version(
                1, df.schema.jsonValue(), partition_by="execution_date", folders=folders
            )
        )
    replace_groups(table, run_ids, df, "execution_date")


def read_run(spark: SparkSession, path: str, run: Run) -> DataFrame:
    """Read the rows recorded by ``run``, pruning the partitions of other dates."""
    return read_history(spark, path, run.execution_date).filter(
        col(RUN_ID) == run.execution_id
    )


def has_run(spark: SparkSession, path: str, run: Run) -> bool:
    if not VersionedTable(spark, path).exists():
        partitions = (
            partition
            for partition, day in _list_unversioned_partitions(spark, path).items()
            if day in (None, str(run.execution_date))
        )
        if not any(Location(spark, partition).names() for partition in partitions):
            return False
    return not read_run(spark, path, run).isEmpty()


def _list_unversioned_partitions(
    spark: SparkSession, path: str
) -> dict[str, str | None]:
    """Map an unversioned history's partition paths to their dates, and any top-level data files to ``None``."""
    unpartitioned_files = {
        f"{path}/{name}": None
        for name in Location(spark, path).names()
        if name.endswith(".parquet")
    }
    return unpartitioned_files | {
        f"{path}/{folder}": day
        for day, folder in list_partition_folders(spark, path, _DATE_FOLDER).items()
    }


def _append_version(table: VersionedTable, df: DataFrame) -> None:
    """Append ``df``, retrying on commit conflicts. Each retry means another writer has committed successfully."""
    while True:
        base_version = table.current.number
        try:
            table.append(df)
            return
        except FileExistsError:
            if table.current.number == base_version:
                raise
