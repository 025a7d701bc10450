"""Maintenance jobs and usage reports for a folder of tables. Only catalogs and tables in scratch space are modified."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from lakegauge.functions.expressions import alias_columns
from lakegauge.lake.catalog import ObjectCatalog, build_purge_report
from lakegauge.lake.planning import (
    RetentionPolicy,
    plan_expiry,
    plan_prefix_purge,
    plan_sync,
    get_files_to_transfer,
)
from lakegauge.lake.tables import ExpiringTable, compact_history
from lakegauge.lake.usage import (
    find_incomplete_outputs,
    find_compaction_candidates,
    usage_per_folder,
)
from lakegauge.operators.combine import merge_summaries
from lakegauge.plans import upkeep
from lakegauge.sources.scratch import create_scratch_folder
from lakegauge.sources.tables import load_table, table_path
from lakegauge.sources.versioned import VersionedTable

OBJECT_RETENTION = RetentionPolicy(as_of=datetime(2025, 7, 1))
ROW_RETENTION = RetentionPolicy(as_of=datetime(2025, 6, 30, 20))


def sync_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged files that a sync would copy or overwrite."""
    staged_df = load_table(spark, data_dir, "staged_files")
    stored_df = load_table(spark, data_dir, "lake_objects")
    return get_files_to_transfer(plan_sync(staged_df, stored_df, upkeep.SYNCED_BUCKETS))


def retention_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event logs and raw files that the retention policy would remove."""
    return plan_expiry(
        load_table(spark, data_dir, "lake_objects"),
        upkeep.EXPIRING_PREFIXES,
        OBJECT_RETENTION,
    )


def purge_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the objects that a purge of the output prefix would remove."""
    return plan_prefix_purge(
        load_table(spark, data_dir, "lake_objects"), [upkeep.OUTPUT_PREFIX]
    )


def staging_sync_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the staged files into the object catalog and return every object with its sync action."""
    catalog, plans_dir = _create_temp_catalog(spark, data_dir)
    plan_df = upkeep.sync_catalog(
        load_table(spark, data_dir, "staged_files"),
        catalog,
        upkeep.SYNCED_BUCKETS,
        plans_dir,
    )
    synced_df = catalog.listing().join(
        plan_df.select("object_path", "sync_action"), "object_path", "left"
    )
    return synced_df.select(
        "object_path",
        *alias_columns(sync_action="nvl(sync_action, 'keep')"),
        "size_bytes",
    )


def lake_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire event logs and raw files older than seven days and return the plan."""
    catalog, plans_dir = _create_temp_catalog(spark, data_dir)
    return upkeep.expire_objects(
        catalog, upkeep.EXPIRING_PREFIXES, OBJECT_RETENTION, plans_dir
    )


def prefix_purge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge all objects under the output prefix and return the plan."""
    catalog, plans_dir = _create_temp_catalog(spark, data_dir)
    return upkeep.purge_prefixes(catalog, [upkeep.OUTPUT_PREFIX], plans_dir)


def bucket_purge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge the event log and main buckets and report the removed and remaining objects for every bucket."""
    catalog, plans_dir = _create_temp_catalog(spark, data_dir)
    removed_df = upkeep.purge_buckets(catalog, upkeep.RESET_BUCKETS, plans_dir)
    return build_purge_report(removed_df, catalog.listing(), upkeep.RESET_BUCKETS)


def expire_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the prices, expire those received over seven days ago, and count removed and retained rows per delivery."""
    raw_prices = ExpiringTable(
        spark, create_scratch_folder(spark, "raw-prices"), "received_at"
    )
    raw_prices.append(load_table(spark, data_dir, "prices"))
    before_df = (
        raw_prices.table.read()
        .groupBy("delivery_id")
        .agg(*alias_columns(stored_rows="count(*)"))
    )
    raw_prices.expire(ROW_RETENTION)
    after_df = (
        raw_prices.table.read()
        .groupBy("delivery_id")
        .agg(*alias_columns(kept_rows="count(*)", oldest_kept_at="min(received_at)"))
    )
    deliveries_df = merge_summaries([before_df, after_df], ["delivery_id"]).fillna(
        {"kept_rows": 0}
    )
    return deliveries_df.select(
        "delivery_id",
        *alias_columns(removed_rows="stored_rows - kept_rows"),
        "kept_rows",
        "oldest_kept_at",
    )


def compact_task_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the task history in several appends, compact it, and report row statistics and file counts per date."""
    tasks_df = load_table(spark, data_dir, "task_history")
    history_table = VersionedTable(spark, create_scratch_folder(spark, "task-history"))
    for third_of_month in ("0", "1", "2"):
        history_table.append(
            tasks_df.filter(
                expr("string(day(execution_date) div 11)") == third_of_month
            )
        )
    compacted_df = (
        compact_history(spark, history_table.root)
        .read()
        .withColumn("file", col("_metadata.file_path"))
    )
    return compacted_df.groupBy("execution_date").agg(
        *alias_columns(
            row_count="count(*)",
            run_count="count(DISTINCT execution_id)",
            total_duration="sum(duration)",
            last_execution_ts="max(execution_ts)",
            file_count="count(DISTINCT file)",
        )
    )


def lake_usage_by_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the object count, total bytes and bytes older than seven days under each folder in the store."""
    return usage_per_folder(
        load_table(spark, data_dir, "lake_objects"), OBJECT_RETENTION
    )


def small_file_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the folders that have accumulated small files from appends, with their target file counts."""
    return find_compaction_candidates(load_table(spark, data_dir, "lake_objects"))


def unfinished_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the output folders that interrupted jobs left without a success marker or with temporary files."""
    return find_incomplete_outputs(
        load_table(spark, data_dir, "lake_objects"), upkeep.OUTPUT_PREFIX
    )


def _create_temp_catalog(
    spark: SparkSession, data_dir: str
) -> tuple[ObjectCatalog, str]:
    """Return a temporary catalog initialized from ``lake_objects`` and the directory to write plans to."""
    root = create_scratch_folder(spark, "upkeep")
    return (
        ObjectCatalog(spark, f"{root}/catalog").start_from(
            table_path(data_dir, "lake_objects")
        ),
        f"{root}/plans",
    )
