"""Helpers for declaring CLI commands, and options shared between commands."""

import json
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Iterable
from datetime import datetime
from pathlib import Path
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from lakegauge.operators.lineage import Run
from lakegauge.plans.layout import MetricsZone
from lakegauge.prices.rules import SUBJECT_TABLE
from lakegauge.warehouse.base import ParquetWarehouse, Warehouse
from lakegauge.warehouse.jdbc import JdbcWarehouse
from lakegauge.warehouse.naming import camel_case_name

Job = Callable[[SparkSession, Namespace], None]


class Option(NamedTuple):
    name: str
    settings: dict[str, Any]


class Command(NamedTuple):
    """A job and its options. The job function's name and docstring become the command's name and help text."""

    job: Job
    options: tuple[Option, ...]
    needs_spark: bool


def option(name: str, help: str, **kwargs: Any) -> Option:
    return Option(name, {"help": help, **kwargs})


def command(*options: Option, needs_spark: bool = True) -> Callable[[Job], Command]:
    return lambda job: Command(job, options, needs_spark)


def assignment(text: str) -> tuple[str, str]:
    """Parse a ``name=value`` argument into a ``(name, value)`` tuple."""
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text!r} is not of the form name=value")
    return name, value


RUN_OPTIONS = (
    option(
        "--zone",
        "the lake folder for metrics and histories",
        required=True,
        type=MetricsZone,
    ),
    option("--subject-table", "the table that the run is about", default=SUBJECT_TABLE),
    option(
        "--run-id", "the run's id; give the same one when retrying (default: a new one)"
    ),
    option(
        "--run-time",
        "the time of a new run in ISO form (default: now)",
        type=datetime.fromisoformat,
    ),
)

WAREHOUSE_OPTIONS = (
    option("--warehouse", "a jdbc: URL, or a folder for Parquet tables", required=True),
    option(
        "--jdbc-properties",
        "a local JSON file of connection properties, such as user and password",
        type=Path,
    ),
    option(
        "--table-options",
        "text to append to CREATE TABLE, in which {sort_key} is replaced",
        default="",
    ),
    option(
        "--camel-case",
        "the database's telemetry columns have camel-case names",
        action="store_true",
    ),
)


def run_from_args(args: Namespace) -> Run:
    """Build a ``Run`` from the parsed ``RUN_OPTIONS``."""
    overrides = {"execution_id": args.run_id, "execution_ts": args.run_time}
    return Run(
        args.subject_table,
        **{name: value for name, value in overrides.items() if value is not None},
    )


def warehouse_from_args(spark: SparkSession, args: Namespace) -> Warehouse:
    """Build a ``Warehouse`` from the parsed ``WAREHOUSE_OPTIONS``."""
    if not args.warehouse.startswith("jdbc:"):
        return ParquetWarehouse(spark, args.warehouse)
    properties = (
        json.loads(args.jdbc_properties.read_text()) if args.jdbc_properties else {}
    )
    naming_kwargs = {"stored_name": camel_case_name} if args.camel_case else {}
    return JdbcWarehouse(
        spark,
        args.warehouse,
        properties,
        table_options=args.table_options,
        **naming_kwargs,
    )


def build_parser(commands: Iterable[Command]) -> ArgumentParser:
    parser = ArgumentParser(
        "lakegauge", description="Data quality, job telemetry and lake upkeep on Spark."
    )
    parser.add_argument(
        "--s3-endpoint", help="the URL of the S3-compatible store behind s3a:// paths"
    )
    parser.add_argument(
        "--standard-tuning",
        action="store_true",
        help="start the session with the standard settings",
    )
    parser.add_argument(
        "--event-log-dir",
        help="an existing folder to which the application writes its event log",
    )
    parser.add_argument(
        "--app-name",
        help="the Spark application's name (default: lakegauge and the command)",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for job, options, needs_spark in commands:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job, needs_spark=needs_spark)
        for name, kwargs in options:
            subparser.add_argument(name, **kwargs)
    return parser
