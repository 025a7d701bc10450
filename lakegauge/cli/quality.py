"""Commands for running the data quality pipeline end to end or one task at a time."""

from argparse import Namespace
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, to_date

from lakegauge.cli.commands import (
    RUN_OPTIONS,
    WAREHOUSE_OPTIONS,
    assignment,
    command,
    option,
    run_from_args,
    warehouse_from_args,
)
from lakegauge.lake.catalog import write_plan
from lakegauge.plans import quality
from lakegauge.prices.rules import (
    PRICE_CHECK,
    PRICE_COLUMNS,
    PRICE_KEY,
    PRICE_PROFILE,
    PRICE_SUITE,
)
from lakegauge.quality.catalog import build_catalog_checks
from lakegauge.quality.checks import ERROR, Suite
from lakegauge.quality.incremental import IncrementalProfile
from lakegauge.quality.metrics import Size
from lakegauge.quality.references import Link
from lakegauge.quality.repository import MetricsRepository
from lakegauge.quality.screening import DeliveryValidator, quarantine_rows
from lakegauge.sources.csv import read_csv, read_records
from lakegauge.sources.history import read_history
from lakegauge.sources.scratch import materialize
from lakegauge.sources.split import SplitOutput
from lakegauge.warehouse.loading import load_new_runs
from lakegauge.warehouse.reconcile import repair_runs
from lakegauge.warehouse.tables import CHECK_RESULTS

_SOURCE_TABLE_OPTIONS = (
    option("source", "the table to check"),
    option(
        "--format",
        "price-csv has the declared price columns; csv has its types inferred",
        choices=["price-csv", "csv", "parquet"],
        default="price-csv",
    ),
    option(
        "--rules", "a Parquet catalog of rules to verify in place of the price check"
    ),
)
_LOAD_OPTIONS = (
    option("history", "the Parquet history of check results"),
    option("--table", "the warehouse table's name", default=CHECK_RESULTS.name),
    *WAREHOUSE_OPTIONS,
)
_DELIVERY_OPTIONS = (
    option("prices", "a Parquet table of delivered prices"),
    option("root", "the folder for the outputs"),
)


@command(*_SOURCE_TABLE_OPTIONS, *RUN_OPTIONS)
def profile(spark: SparkSession, args: Namespace) -> None:
    """Profile a table and save the results to the metrics repository."""
    quality.profile_table(
        _read_source(spark, args),
        _build_suite(spark, args),
        run_from_args(args),
        args.zone,
    )


@command(*_SOURCE_TABLE_OPTIONS, *RUN_OPTIONS)
def check(spark: SparkSession, args: Namespace) -> None:
    """Profile and validate a table, saving the metrics and check results. Only error-level failures fail the job."""
    quality.require_no_errors(
        quality.check_table(
            _read_source(spark, args),
            _build_suite(spark, args),
            run_from_args(args),
            args.zone,
        )
    )


@command(
    option(
        "links", "child.column=parent.column for each link", nargs="+", type=assignment
    ),
    option(
        "--table",
        "name=path of a Parquet table",
        action="append",
        required=True,
        type=assignment,
    ),
    option("--quarantine", "the folder for each child table's orphans", required=True),
    *RUN_OPTIONS,
)
def check_references(spark: SparkSession, args: Namespace) -> None:
    """Check referential integrity, quarantine orphan rows and record the results."""
    tables = {name: read_history(spark, path) for name, path in args.table}
    foreign_keys = [Link.between(*column_pair) for column_pair in args.links]
    quality.check_references(
        tables, foreign_keys, args.quarantine, run_from_args(args), args.zone
    )


@command(*_LOAD_OPTIONS)
def load_checks(spark: SparkSession, args: Namespace) -> None:
    """Append check runs that are not yet in the warehouse."""
    load_new_runs(
        args.history,
        warehouse_from_args(spark, args),
        replace(CHECK_RESULTS, name=args.table),
    )


@command(*_LOAD_OPTIONS)
def repair_checks(spark: SparkSession, args: Namespace) -> None:
    """Repair missing, partial and duplicate loads of check results."""
    repair_runs(
        args.history,
        warehouse_from_args(spark, args),
        replace(CHECK_RESULTS, name=args.table),
    )


@command(*_SOURCE_TABLE_OPTIONS, *RUN_OPTIONS, *WAREHOUSE_OPTIONS)
def publish_quality(spark: SparkSession, args: Namespace) -> None:
    """Validate a table, then load the results into the warehouse."""
    warehouse = warehouse_from_args(spark, args)
    quality.publish_quality(
        _read_source(spark, args),
        _build_suite(spark, args),
        run_from_args(args),
        args.zone,
        warehouse,
    )


@command(
    RUN_OPTIONS[0],
    option("--plans", "the folder to which the removal plan is written", required=True),
    option(
        "--since",
        "merge results from this time on",
        type=datetime.fromisoformat,
        default=datetime.min,
    ),
)
def merge_metrics(spark: SparkSession, args: Namespace) -> None:
    """Compact the metrics repository's small files, and plan the deletion of the originals."""
    write_plan(
        MetricsRepository(spark, args.zone.repository).merge(args.since),
        f"{args.plans}/merged_metrics",
    )


@command(*_DELIVERY_OPTIONS)
def gate(spark: SparkSession, args: Namespace) -> None:
    """Publish the deliveries that pass the price check, and quarantine the rest."""
    DeliveryValidator(spark, args.root, replace(PRICE_CHECK, level=ERROR)).admit(
        read_history(spark, args.prices)
    )


@command(*_DELIVERY_OPTIONS)
def quarantine(spark: SparkSession, args: Namespace) -> None:
    """Split prices into valid and quarantined rows."""
    quarantine_rows(
        read_history(spark, args.prices),
        PRICE_KEY,
        "price",
        SplitOutput(spark, args.root),
    )


@command(*_DELIVERY_OPTIONS)
def update_profile(spark: SparkSession, args: Namespace) -> None:
    """Update the incremental profile with new prices, and show the most recent days."""
    incremental_profile = IncrementalProfile(
        spark, args.root, PRICE_PROFILE, period="arrival_day"
    )
    incremental_profile.add(
        read_history(spark, args.prices).withColumn(
            "arrival_day", to_date("received_at")
        )
    )
    incremental_profile.read().orderBy(desc("arrival_day")).show()


def _read_source(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.format == "parquet":
        return read_history(spark, args.source)
    has_explicit_schema = args.format == "price-csv"
    return materialize(
        read_records(spark, args.source, PRICE_COLUMNS)
        if has_explicit_schema
        else read_csv(spark, args.source)
    )


def _build_suite(spark: SparkSession, args: Namespace) -> Suite:
    if args.rules is None:
        return PRICE_SUITE
    return Suite(
        args.subject_table,
        [Size()],
        build_catalog_checks(spark.read.parquet(args.rules)),
    )


COMMANDS = (
    profile,
    check,
    check_references,
    load_checks,
    repair_checks,
    publish_quality,
    merge_metrics,
    gate,
    quarantine,
    update_profile,
)
