"""Storage layout for job metrics and run history."""

import hashlib
from contextlib import suppress
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import SparkSession

from lakegauge.functions.times import to_naive_utc
from lakegauge.operators.conform import TableSpec
from lakegauge.operators.lineage import Run
from lakegauge.sources.filesystem import Location


@dataclass(frozen=True)
class MetricsZone:
    """The data lake folder that contains the metrics repository and the history of each warehouse table."""

    root: str

    @property
    def repository(self) -> str:
        return f"{self.root}/repository"

    @property
    def recorded_logs(self) -> str:
        """Path of the table that tracks how much of each application's event log is in the telemetry history."""
        return f"{self.root}/recorded_logs"

    def history(self, table: TableSpec) -> str:
        return f"{self.root}/{table.name}"

    def first_attempt(self, spark: SparkSession, run: Run) -> Run:
        """Return ``run`` with the timestamp first recorded for its id, so retries write the same run metadata."""
        marker_file = Location(
            spark,
            f"{self.root}/run_times/{hashlib.sha256(run.execution_id.encode()).hexdigest()}",
        )
        if not marker_file.exists():
            with suppress(FileExistsError):
                marker_file.publish_text(to_naive_utc(run.execution_ts).isoformat())
        return replace(
            run, execution_ts=datetime.fromisoformat(marker_file.read_text())
        )
