"""Commands for running the telemetry pipeline end to end or one task at a time."""

from argparse import ArgumentTypeError, Namespace

from pyspark.sql import DataFrame, SparkSession

from lakegauge.cli.commands import (
    RUN_OPTIONS,
    WAREHOUSE_OPTIONS,
    assignment,
    command,
    option,
    run_from_args,
    warehouse_from_args,
)
from lakegauge.operators.conform import TableSpec
from lakegauge.plans import logged, telemetry
from lakegauge.telemetry.events import filter_finished_applications, read_event_logs
from lakegauge.warehouse.loading import reload_tables, require_loaded
from lakegauge.warehouse.tables import TELEMETRY_TABLES

_LOG_OPTIONS = (
    option("logs", "a folder of event logs, or a Parquet table of their lines"),
    option(
        "--job-group", "the job group that marks the measured work", default="measured"
    ),
    option(
        "--all-jobs",
        "record all work, whatever its group",
        dest="job_group",
        action="store_const",
        const=None,
    ),
    option(
        "--only-finished",
        "leave applications that are still running for a later call",
        action="store_true",
    ),
)


def _parse_manifest_entry(text: str) -> tuple[TableSpec, str]:
    name, history_path = assignment(text)
    tables = {table.name: table for table in TELEMETRY_TABLES}
    if name not in tables:
        raise ArgumentTypeError(f"{name!r} is not one of {', '.join(tables)}")
    return tables[name], history_path


@command(
    option(
        "--sizes",
        "the sizes of the ranges",
        nargs="+",
        type=int,
        default=telemetry.WORKLOAD_SIZES,
    ),
    *RUN_OPTIONS,
)
def measure_workload(spark: SparkSession, args: Namespace) -> None:
    """Count the rows in a cross join of generated ranges, and record the job's telemetry."""
    print(telemetry.measure_workload(spark, args.sizes, run_from_args(args), args.zone))


@command(*_LOG_OPTIONS, *RUN_OPTIONS)
def record_telemetry(spark: SparkSession, args: Namespace) -> None:
    """Append telemetry for each logged application's selected jobs to the four history tables."""
    telemetry.record_applications(
        _read_event_log(spark, args), args.job_group, run_from_args(args), args.zone
    )


@command(
    option(
        "manifest",
        "table=history for each table to reload",
        nargs="+",
        type=_parse_manifest_entry,
    ),
    *WAREHOUSE_OPTIONS,
)
def reload(spark: SparkSession, args: Namespace) -> None:
    """Reload warehouse tables from their history tables. Attempts every table, then fails if any load failed."""
    results = reload_tables(args.manifest, warehouse_from_args(spark, args))
    for result in results:
        print(
            result.table_name,
            result.load_status,
            result.load_error or f"{result.rejected_rows} rows rejected",
        )
    require_loaded(results)


@command(*_LOG_OPTIONS, *RUN_OPTIONS, *WAREHOUSE_OPTIONS)
def publish_telemetry(spark: SparkSession, args: Namespace) -> None:
    """Record application telemetry from event logs, then reload the warehouse."""
    telemetry.publish_telemetry(
        _read_event_log(spark, args),
        args.job_group,
        run_from_args(args),
        args.zone,
        warehouse_from_args(spark, args),
    )


@command(
    option(
        "staging",
        f"the staging root, whose folder {logged.LOG_FOLDER} applications log to",
    ),
    option("store", "the store's root"),
    *RUN_OPTIONS,
    *WAREHOUSE_OPTIONS,
)
def publish_logs(spark: SparkSession, args: Namespace) -> None:
    """Sync staged event logs to the store, and publish telemetry for all jobs in them."""
    warehouse = warehouse_from_args(spark, args)
    logged.publish_staged_logs(
        args.staging,
        args.store,
        run_from_args(args),
        args.zone,
        warehouse,
        args.s3_endpoint,
    )


def _read_event_log(spark: SparkSession, args: Namespace) -> DataFrame:
    log_df = read_event_logs(spark, args.logs)
    return filter_finished_applications(log_df) if args.only_finished else log_df


COMMANDS = (measure_workload, record_telemetry, reload, publish_telemetry, publish_logs)
