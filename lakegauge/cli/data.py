"""Commands for extraction, ingestion, file streaming and queries."""

from argparse import Namespace

from pyspark.sql import SparkSession

from lakegauge.cli.commands import (
    RUN_OPTIONS,
    WAREHOUSE_OPTIONS,
    assignment,
    command,
    option,
    run_from_args,
    warehouse_from_args,
)
from lakegauge.operators.relational import preview_sql
from lakegauge.plans import audited
from lakegauge.plans.extract import extract_columns
from lakegauge.prices.curation import CuratedPrices, ingest_csv
from lakegauge.prices.rules import PRICE_COLUMNS, PRICE_SUITE
from lakegauge.reports import discover_queries
from lakegauge.sources.history import read_history
from lakegauge.streaming.loading import stream_check_results
from lakegauge.streaming.quality import follow_daily_metrics, follow_key_uniqueness
from lakegauge.streaming.runner import FileStreamSource
from lakegauge.streaming.telemetry import (
    follow_failure_bursts,
    follow_open_tasks,
    follow_stage_progress,
)

_EXTRACT_OPTIONS = (
    option("source", "headered CSV files, or a Parquet table of their lines"),
    option("target", "the output folder, which is replaced"),
    option("--columns", "the columns to keep", nargs="+", default=["collected_on"]),
)
_STREAM_OPTIONS = (
    option("source", "the folder in which Parquet files arrive"),
    option("root", "the folder for the job's state and result"),
    option("--interval", "keep running, with a batch this often, such as '1 minute'"),
)
_STREAMING_JOBS = {
    "daily-metrics": follow_daily_metrics,
    "key-uniqueness": follow_key_uniqueness,
    "stage-progress": follow_stage_progress,
    "open-tasks": follow_open_tasks,
    "failure-bursts": follow_failure_bursts,
}


@command(
    *_EXTRACT_OPTIONS,
    option(
        "--header",
        "the source's columns (default: those of its first header)",
        nargs="+",
    ),
)
def extract(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a directory with selected columns of raw CSV, and log the source's inferred schema."""
    extract_columns(spark, args.source, args.target, args.columns, args.header)


@command(*_EXTRACT_OPTIONS, *RUN_OPTIONS, *WAREHOUSE_OPTIONS)
def audited_extract(spark: SparkSession, args: Namespace) -> None:
    """Validate and extract raw prices, then publish the check results and job telemetry."""
    warehouse = warehouse_from_args(spark, args)
    audited.run_audited_extract(
        args.source,
        PRICE_COLUMNS,
        args.target,
        args.columns,
        PRICE_SUITE,
        run_from_args(args),
        args.zone,
        warehouse,
    )


@command(
    _EXTRACT_OPTIONS[0],
    option("target", "the folder for the typed table and its quarantine"),
)
def ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest valid raw prices into a typed table, and quarantine invalid lines."""
    ingest_csv(spark, args.source, args.target)


@command(
    option("deliveries", "a Parquet table of delivered prices"),
    option("root", "the curated table's folder"),
)
def merge_prices(spark: SparkSession, args: Namespace) -> None:
    """Merge deliveries into the curated price table."""
    CuratedPrices(spark, args.root).merge(read_history(spark, args.deliveries))


@command(
    option("stream", "the table to keep current", choices=list(_STREAMING_JOBS)),
    *_STREAM_OPTIONS,
)
def follow(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a table from a file stream."""
    _STREAMING_JOBS[args.stream](
        spark, FileStreamSource(args.source, interval=args.interval), args.root
    )


@command(*_STREAM_OPTIONS, *WAREHOUSE_OPTIONS)
def follow_checks(spark: SparkSession, args: Namespace) -> None:
    """Stream check results into the warehouse as they are appended to their history table."""
    stream_check_results(
        FileStreamSource(args.source, interval=args.interval),
        warehouse_from_args(spark, args),
        args.root,
    )


@command(
    option("statement", "SQL in which {name} is a table and :name a parameter"),
    option(
        "--table",
        "name=path of a Parquet table",
        action="append",
        default=[],
        type=assignment,
    ),
    option(
        "--param",
        "name=text of a parameter",
        action="append",
        default=[],
        type=assignment,
    ),
    option("--limit", "how many rows to show", type=int, default=20),
)
def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL statement and show the first rows."""
    tables = {name: read_history(spark, path) for name, path in args.table}
    preview_sql(spark, args.statement, dict(args.param), args.limit, **tables).show(
        args.limit, truncate=False
    )


@command(needs_spark=False)
def queries(spark: None, args: Namespace) -> None:
    """List the built-in queries."""
    for name, query in sorted(discover_queries().items()):
        print(f"{name}: {query.__doc__}")


@command(
    option(
        "name",
        "a name that the queries command lists",
        choices=sorted(discover_queries()),
        metavar="name",
    ),
    option("data_dir", "the folder that holds the tables as <name>.parquet"),
    option(
        "--output",
        "a new folder for the whole result as Parquet; without it the first rows are shown",
    ),
)
def report(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query on a directory of tables."""
    result_df = discover_queries()[args.name](spark, args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


COMMANDS = (
    extract,
    audited_extract,
    ingest,
    merge_prices,
    follow,
    follow_checks,
    sql,
    queries,
    report,
)
