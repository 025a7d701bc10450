"""Lake maintenance: sync, retention and purges. Each step persists its plan before applying it.

Plans are computed from the current state, so a restart only does the remaining work.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lakegauge.lake.catalog import ObjectCatalog, write_plan
from lakegauge.lake.files import FileTree, copy_files, list_files
from lakegauge.lake.planning import (
    RetentionPolicy,
    plan_bucket_purge,
    plan_expiry,
    plan_prefix_purge,
    plan_sync,
    get_files_to_transfer,
)
from lakegauge.session import run_concurrently

# Platform storage layout: buckets synced from staging, prefixes subject to retention, the job output prefix, and
# buckets emptied by a full reset.
SYNCED_BUCKETS = ("lake", "teste")
EXPIRING_PREFIXES = ("spark-events/", "lake/raw/")
OUTPUT_PREFIX = "lake/output"
RESET_BUCKETS = ("spark-events", "lake")

# Callback that deletes the objects in a persisted plan from the store, using the caller's permissions.
Remover = Callable[[DataFrame, FileTree], None]


@dataclass(frozen=True)
class MaintenancePolicy:
    retention: RetentionPolicy
    synced_buckets: Sequence[str] = SYNCED_BUCKETS
    expiring_prefixes: Sequence[str] = EXPIRING_PREFIXES
    purged_prefixes: Sequence[str] = (OUTPUT_PREFIX,)


def sync_catalog(
    staged_files: DataFrame,
    catalog: ObjectCatalog,
    buckets: Sequence[str],
    plans_dir: str,
) -> DataFrame:
    """Upsert new and changed staged files into the catalog and return the plan."""
    plan = write_plan(
        plan_sync(staged_files, catalog.listing(), buckets), f"{plans_dir}/sync"
    )
    catalog.apply_sync(plan)
    return plan


def expire_objects(
    catalog: ObjectCatalog,
    prefixes: Sequence[str],
    retention: RetentionPolicy,
    plans_dir: str,
) -> DataFrame:
    """Remove objects past their retention period from the catalog and return the plan."""
    return _apply_removal_plan(
        catalog,
        plan_expiry(catalog.listing(), prefixes, retention),
        f"{plans_dir}/retention",
    )


def purge_prefixes(
    catalog: ObjectCatalog, prefixes: Sequence[str], plans_dir: str
) -> DataFrame:
    """Remove all objects under the given prefixes from the catalog and return the plan."""
    return _apply_removal_plan(
        catalog,
        plan_prefix_purge(catalog.listing(), prefixes),
        f"{plans_dir}/prefix_purge",
    )


def purge_buckets(
    catalog: ObjectCatalog, buckets: Sequence[str], plans_dir: str
) -> DataFrame:
    """Remove all objects in the given buckets from the catalog and return the plan."""
    return _apply_removal_plan(
        catalog,
        plan_bucket_purge(catalog.listing(), buckets),
        f"{plans_dir}/bucket_purge",
    )


def sync_files(
    spark: SparkSession,
    staging: FileTree,
    store: FileTree,
    buckets: Sequence[str],
    plans_dir: str,
) -> DataFrame:
    """Copy new and changed files from staging to the store and return the plan. Staging is not modified."""
    staged_files, stored_files = run_concurrently(
        spark, lambda tree: list_files(spark, tree, buckets), [staging, store]
    )
    plan = write_plan(
        plan_sync(staged_files, stored_files, buckets), f"{plans_dir}/sync"
    )
    copy_files(get_files_to_transfer(plan), staging, store)
    return plan


def run_file_maintenance(
    spark: SparkSession,
    staging: FileTree,
    store: FileTree,
    policy: MaintenancePolicy,
    plans_dir: str,
    remover: Remover | None = None,
) -> None:
    """Sync physical files, then build the retention and purge plans from a fresh listing of the store.

    This library never deletes files it did not create. Each removal plan is written under ``plans_dir`` and passed to
    ``remover``. If no callback is given, the plans are left for the store's own batch deletion.
    """
    sync_files(spark, staging, store, policy.synced_buckets, plans_dir)
    listing = list_files(
        spark, store, [*policy.expiring_prefixes, *policy.purged_prefixes]
    )
    removal_plans = {
        "retention": plan_expiry(listing, policy.expiring_prefixes, policy.retention),
        "prefix_purge": plan_prefix_purge(listing, policy.purged_prefixes),
    }
    for name, plan in removal_plans.items():
        saved_plan = write_plan(plan, f"{plans_dir}/{name}")
        if remover is not None:
            remover(saved_plan, store)


def _apply_removal_plan(
    catalog: ObjectCatalog, plan: DataFrame, path: str
) -> DataFrame:
    saved_plan = write_plan(plan, path)
    catalog.apply_removals(saved_plan)
    return saved_plan
