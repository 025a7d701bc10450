"""Lineage metadata that links each recorded row to the run that produced it."""

import uuid
from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from lakegauge.functions.times import to_naive_utc, timestamp_literal, utc_now

RUN_METADATA_COLUMNS = (
    "subject_table",
    "execution_date",
    "execution_id",
    "execution_ts",
)


@dataclass(frozen=True)
class Run:
    """One execution of a job on a table. The id and timestamp are set once and shared by all of its outputs."""

    subject_table: str
    execution_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    execution_ts: datetime = field(default_factory=utc_now)

    @property
    def execution_date(self) -> date:
        return to_naive_utc(self.execution_ts).date()


def with_run_metadata(df: DataFrame, run: Run, with_date: bool = True) -> DataFrame:
    """Add run metadata: all ``RUN_METADATA_COLUMNS`` for telemetry, or id, timestamp and table for check results."""
    metadata = {
        "subject_table": lit(run.subject_table),
        "execution_date": lit(run.execution_date.isoformat()).cast("date"),
        "execution_id": lit(run.execution_id),
        "execution_ts": timestamp_literal(run.execution_ts),
    }
    column_names = (
        RUN_METADATA_COLUMNS
        if with_date
        else ("execution_id", "execution_ts", "subject_table")
    )
    return df.withColumns({name: metadata[name] for name in column_names})
