"""Commands for data lake maintenance."""

from argparse import Namespace
from datetime import datetime

from pyspark.sql import SparkSession

from lakegauge.cli.commands import command, option
from lakegauge.functions.times import utc_now
from lakegauge.lake import files
from lakegauge.lake.catalog import ObjectCatalog, write_plan
from lakegauge.lake.files import FileTree
from lakegauge.lake.planning import RetentionPolicy
from lakegauge.lake.tables import ExpiringTable, compact_history, plan_superseded_purge
from lakegauge.plans import upkeep
from lakegauge.sources.versioned import VersionedTable

_PLANS_OPTION = option(
    "--plans", "the folder to which plans are written", required=True
)
_CATALOG_OPTIONS = (
    option("catalog", "the folder of the store's catalog"),
    option(
        "--listing", "a Parquet listing to start from if the catalog does not exist yet"
    ),
    _PLANS_OPTION,
)
_SYNC_BUCKETS_OPTION = option(
    "--buckets", "the buckets to mirror", nargs="+", default=upkeep.SYNCED_BUCKETS
)
_ROOT_OPTIONS = (
    option("staging", "the staging root"),
    option("store", "the store's root"),
)
_RETENTION_OPTIONS = (
    option("--days", "how many days to keep", type=int, default=RetentionPolicy.days),
    option(
        "--as-of",
        "the time to count back from, in ISO form (default: now)",
        type=datetime.fromisoformat,
    ),
)


@command(
    option("roots", "the folders to list", nargs="+"),
    option("--output", "a new Parquet folder", required=True),
)
def inventory(spark: SparkSession, args: Namespace) -> None:
    """List all files under the given root directories."""
    files.build_inventory(
        spark, [_open_file_tree(root, args) for root in args.roots]
    ).write.parquet(args.output)


@command(*_ROOT_OPTIONS, _SYNC_BUCKETS_OPTION, _PLANS_OPTION)
def sync(spark: SparkSession, args: Namespace) -> None:
    """Copy new and changed files from staging to the store."""
    upkeep.sync_files(
        spark,
        _open_file_tree(args.staging, args),
        _open_file_tree(args.store, args),
        args.buckets,
        args.plans,
    )


@command(
    *_ROOT_OPTIONS,
    _SYNC_BUCKETS_OPTION,
    option(
        "--expiring",
        "the prefixes that the retention covers",
        nargs="*",
        default=upkeep.EXPIRING_PREFIXES,
    ),
    option(
        "--purged", "the prefixes to purge", nargs="*", default=[upkeep.OUTPUT_PREFIX]
    ),
    *_RETENTION_OPTIONS,
    _PLANS_OPTION,
)
def keep_up(spark: SparkSession, args: Namespace) -> None:
    """Sync files, then write the retention and purge plans from a fresh listing of the store."""
    policy = upkeep.MaintenancePolicy(
        _retention_from_args(args), args.buckets, args.expiring, args.purged
    )
    upkeep.run_file_maintenance(
        spark,
        _open_file_tree(args.staging, args),
        _open_file_tree(args.store, args),
        policy,
        args.plans,
    )


@command(
    option("staged", "a Parquet listing of the staged files"),
    *_CATALOG_OPTIONS,
    _SYNC_BUCKETS_OPTION,
)
def sync_catalog(spark: SparkSession, args: Namespace) -> None:
    """Build a sync plan from the staging and catalog listings, and apply it to the catalog."""
    upkeep.sync_catalog(
        spark.read.parquet(args.staged),
        _catalog_from_args(spark, args),
        args.buckets,
        args.plans,
    )


@command(
    *_CATALOG_OPTIONS,
    option(
        "--prefixes", "what is covered", nargs="+", default=upkeep.EXPIRING_PREFIXES
    ),
    *_RETENTION_OPTIONS,
)
def expire(spark: SparkSession, args: Namespace) -> None:
    """Plan the deletion of objects past the retention period, and remove them from the catalog."""
    upkeep.expire_objects(
        _catalog_from_args(spark, args),
        args.prefixes,
        _retention_from_args(args),
        args.plans,
    )


@command(
    *_CATALOG_OPTIONS, option("--prefixes", "what to purge", nargs="+", required=True)
)
def purge_prefixes(spark: SparkSession, args: Namespace) -> None:
    """Plan the deletion of all objects under the given prefixes, and remove them from the catalog."""
    upkeep.purge_prefixes(_catalog_from_args(spark, args), args.prefixes, args.plans)


@command(
    *_CATALOG_OPTIONS,
    option("--buckets", "the buckets to empty", nargs="+", required=True),
)
def purge_buckets(spark: SparkSession, args: Namespace) -> None:
    """Plan the deletion of all objects in the given buckets, and remove them from the catalog."""
    upkeep.purge_buckets(_catalog_from_args(spark, args), args.buckets, args.plans)


@command(
    option("table", "the folder of an expiring table"),
    option("--time-column", "the column that gives a row's age", default="received_at"),
    option(
        "--plans",
        "the folder to which the removal plan is written (default: the table's)",
    ),
    *_RETENTION_OPTIONS,
)
def expire_rows(spark: SparkSession, args: Namespace) -> None:
    """Remove rows past the retention period from a table, and plan the deletion of their files."""
    ExpiringTable(spark, args.table, args.time_column).expire(
        _retention_from_args(args), args.plans
    )


@command(
    option("history", "the history to compact"),
    option("--target", "where a plain history's compacted form goes"),
)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a history table into fewer files, partitioned by date."""
    compact_history(spark, args.history, args.target)


@command(
    option("table", "the folder of a versioned table"),
    _PLANS_OPTION,
    *_RETENTION_OPTIONS,
)
def plan_superseded(spark: SparkSession, args: Namespace) -> None:
    """Plan the deletion of a versioned table's files that no recent version references."""
    plan_df = plan_superseded_purge(
        VersionedTable(spark, args.table), _retention_from_args(args), args.s3_endpoint
    )
    write_plan(plan_df, f"{args.plans}/superseded")


def _catalog_from_args(spark: SparkSession, args: Namespace) -> ObjectCatalog:
    catalog = ObjectCatalog(spark, args.catalog)
    return catalog.start_from(args.listing) if args.listing else catalog


def _retention_from_args(args: Namespace) -> RetentionPolicy:
    return RetentionPolicy(args.as_of or utc_now(), args.days)


def _open_file_tree(uri: str, args: Namespace) -> FileTree:
    return FileTree.at(uri, args.s3_endpoint)


COMMANDS = (
    inventory,
    sync,
    keep_up,
    sync_catalog,
    expire,
    purge_prefixes,
    purge_buckets,
    expire_rows,
    compact,
    plan_superseded,
)
