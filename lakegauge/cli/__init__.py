"""Command-line interface with one command per job, for use by a scheduler. Failed jobs exit with a non-zero status."""

import logging
from collections.abc import Sequence

from lakegauge.cli import data, lake, quality, telemetry
from lakegauge.cli.commands import build_parser
from lakegauge.session import (
    STANDARD_SETTINGS,
    build_session,
    event_log_settings,
    object_store_settings,
)

COMMANDS = (*data.COMMANDS, *quality.COMMANDS, *telemetry.COMMANDS, *lake.COMMANDS)


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser(COMMANDS).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("lakegauge").setLevel(logging.INFO)
    spark_conf = {
        **(STANDARD_SETTINGS if args.standard_tuning else {}),
        **(object_store_settings(args.s3_endpoint) if args.s3_endpoint else {}),
        **(event_log_settings(args.event_log_dir) if args.event_log_dir else {}),
    }
    app_name = args.app_name or f"lakegauge {args.command}"
    args.job(build_session(app_name, spark_conf) if args.needs_spark else None, args)
