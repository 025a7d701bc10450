"""Specs for the five warehouse tables read by dashboards. Each has a history of the same name in the lake."""

from collections.abc import Mapping

from lakegauge.functions.times import month_start
from lakegauge.operators.conform import TableSpec
from lakegauge.quality.checks import RESULT_COLUMNS
from lakegauge.telemetry.columns import STAGE_COLUMNS, TASK_COLUMNS
from lakegauge.telemetry.rollups import STAGE_TOTALS, TASK_TOTALS

_RUN_METADATA_COLUMNS = {
    "subject_table": "string",
    "execution_date": "date",
    "execution_id": "string",
    "execution_ts": "timestamp_ntz",
}
_INT32_ID_COLUMNS = {"job_id": "int", "stage_id": "int"}

# Check results are repaired per run, so they are partitioned by date. Telemetry is only ever reloaded in full.
_EXECUTION_MONTH = month_start("execution_date")


def _build_rollup_spec(name: str, aggregates: Mapping[str, str]) -> TableSpec:
    """Build a rollup table spec. A run with no metrics has a count of 0 and null for all other aggregates."""
    count_column, *nullable_columns = aggregates
    return TableSpec(
        name,
        {**dict.fromkeys(aggregates, "bigint"), **_RUN_METADATA_COLUMNS},
        frozenset(nullable_columns),
        (count_column,),
        _EXECUTION_MONTH,
    )


CHECK_RESULTS = TableSpec(
    "check_results",
    {
        **dict.fromkeys(RESULT_COLUMNS, "string"),
        "execution_id": "string",
        "execution_ts": "timestamp_ntz",
        "subject_table": "string",
    },
    sort_key=("check_name",),
)

TASK_METRICS = TableSpec(
    "task_metrics",
    {
        **TASK_COLUMNS,
        **_INT32_ID_COLUMNS,
        "speculative": "smallint",
        "successful": "smallint",
        **_RUN_METADATA_COLUMNS,
    },
    nullable=frozenset({"job_group", "executor_id", "host"}),
    sort_key=("job_id", "stage_id", "task_index"),
    partition_by=_EXECUTION_MONTH,
)

STAGE_METRICS = TableSpec(
    "stg_metrics",
    {**STAGE_COLUMNS, **_INT32_ID_COLUMNS, **_RUN_METADATA_COLUMNS},
    nullable=frozenset({"job_group", "stage_name"}),
    sort_key=("job_id", "stage_id"),
    partition_by=_EXECUTION_MONTH,
)

TASK_ROLLUPS = _build_rollup_spec("agg_task_metrics", TASK_TOTALS)
STAGE_ROLLUPS = _build_rollup_spec("agg_stg_metrics", STAGE_TOTALS)

TELEMETRY_TABLES = (TASK_METRICS, TASK_ROLLUPS, STAGE_METRICS, STAGE_ROLLUPS)
