"""Task and stage fact tables, with one row per finished task attempt and per completed stage attempt respectively."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from lakegauge.functions.expressions import alias_columns, sum_aggregates
from lakegauge.operators.joins import join_null_safe, join_per_key
from lakegauge.sources.scratch import materialize
from lakegauge.telemetry.columns import COUNTERS, STAGE_COLUMNS, TASK_COLUMNS
from lakegauge.telemetry.events import (
    TASK_METRIC_FIELDS,
    TASK_SUCCEEDED,
    parse_events,
    filter_by_kind,
)

NO_JOB_ID = -1

# Spark's locality levels, from most to least local. A task's locality is stored as its index in this tuple.
LOCALITIES = ("PROCESS_LOCAL", "NODE_LOCAL", "NO_PREF", "RACK_LOCAL", "ANY")

_STAGE_KEY = ("app_id", "stage_id")
_WORK_KINDS = ("JobStart", "StageCompleted", "TaskEnd")
_JOB_FIELDS = ("job_id", "job_group", "stage_ids")
_STAGE_FIELDS = (
    "stage_id",
    "stage_attempt",
    "stage_name",
    "num_tasks",
    "submission_time",
    "event_ms",
)
_TASK_FIELDS = (
    "task_index",
    "launch_time",
    "finish_time",
    "result_fetch_start",
    "executor_id",
    "host",
    "locality",
    "speculative",
    "end_reason",
)


def work_events(log: DataFrame) -> DataFrame:
    """Parse and materialize the events for both fact tables in one pass. The result is much smaller than the log."""
    return materialize(
        _parse_events_with_counters(
            log, _WORK_KINDS, [*_JOB_FIELDS, *_STAGE_FIELDS, *_TASK_FIELDS], COUNTERS
        )
    )


def parse_stage_events(log: DataFrame) -> DataFrame:
    """Parse like ``work_events`` but pre-aggregate task events, for callers that only need stage facts."""
    return aggregate_events(log, _WORK_KINDS, [*_JOB_FIELDS, *_STAGE_FIELDS], COUNTERS)


def aggregate_events(
    log: DataFrame, kinds: Sequence[str], fields: Sequence[str], counters: Sequence[str]
) -> DataFrame:
    """Materialize events, aggregating ``TaskEnd`` rows by ``fields`` into a ``tasks`` count and summed counters.

    Task events make up most of a log, so the result is small enough to scan once per event kind.
    """
    events = _parse_events_with_counters(log, kinds, fields, counters)
    group_exprs = {
        name: (
            f"if(event_kind = 'TaskEnd', NULL, {name})"
            if name in ("line_no", "event_ms")
            else name
        )
        for name in events.columns
        if name not in counters
    }
    return materialize(
        events.groupBy(*alias_columns(**group_exprs)).agg(
            *alias_columns(tasks="count(*)", **sum_aggregates(*counters))
        )
    )


def task_facts(work: DataFrame, job_group: str | None = None) -> DataFrame:
    """Build task facts from ``work_events`` output, optionally filtered to the stages run by ``job_group``."""
    tasks = filter_by_kind(work, "TaskEnd").select(
        *_STAGE_KEY,
        "line_no",
        "task_index",
        "launch_time",
        "finish_time",
        "executor_id",
        "host",
        "speculative",
        *COUNTERS,
        *alias_columns(
            duration="finish_time - launch_time",
            task_locality=f"int(nvl(array_position(array{LOCALITIES}, locality), 0) - 1)",
            getting_result_time="if(result_fetch_start > 0, finish_time - result_fetch_start, 0)",
            successful=TASK_SUCCEEDED,
        ),
    )
    active_time_expr = "executor_run_time + executor_deserialize_time + result_serialization_time + getting_result_time"
    tasks = tasks.withColumn(
        "scheduler_delay", expr(f"greatest(duration - ({active_time_expr}), 0)")
    )
    return _join_jobs(tasks, work, job_group).selectExpr(
        "app_id", "line_no", *TASK_COLUMNS
    )


def stage_facts(work: DataFrame, job_group: str | None = None) -> DataFrame:
    """Build stage facts from ``work_events`` or ``parse_stage_events`` output.

    Counters are summed over all tasks in a stage attempt, including those that finished after the stage completed.
    """
    attempt_keys = [*_STAGE_KEY, "stage_attempt"]
    task_totals = (
        filter_by_kind(work, "TaskEnd")
        .groupBy(*attempt_keys)
        .agg(*alias_columns(**sum_aggregates(*COUNTERS)))
    )
    completed_stages = filter_by_kind(work, "StageCompleted").select(
        *attempt_keys,
        "line_no",
        "stage_name",
        "num_tasks",
        *alias_columns(
            submission_time="coalesce(submission_time, event_ms)",
            completion_time="event_ms",
            stage_duration="event_ms - coalesce(submission_time, event_ms)",
        ),
    )
    stages = join_null_safe(completed_stages, task_totals, attempt_keys, "left").fillna(
        0, list(COUNTERS)
    )
    detail_cols = [
        name
        for name in STAGE_COLUMNS
        if name not in ("job_id", "job_group", "stage_id")
    ]
    return _join_jobs(stages, work, job_group, join=join_null_safe).selectExpr(
        "app_id",
        "line_no",
        "job_id",
        "job_group",
        "stage_id",
        "stage_attempt",
        *detail_cols,
    )


def get_stage_owners(events: DataFrame, *fields: str) -> DataFrame:
    """Return the job that owns each stage, with the given fields from its ``JobStart`` event.

    Later jobs also list stages whose output they reuse, so the owner is the job with the lowest ID that lists the stage.
    """
    job_stages = filter_by_kind(events, "JobStart").select(
        "app_id",
        "job_id",
        "line_no",
        *fields,
        *alias_columns(stage_id="explode(stage_ids)"),
    )
    owners = job_stages.groupBy(*_STAGE_KEY).agg(
        F.min(struct("job_id", "line_no", *fields)).alias("owner")
    )
    return owners.select(*_STAGE_KEY, "owner.*").drop("line_no")


def task_counter_sql(counter: str) -> str:
    """Return a SQL expression that computes one of ``COUNTERS`` from ``TaskEnd`` fields.

    Tasks that fail early report no metrics, so missing values default to 0.
    """
    sum_expr = " + ".join(f"nvl({field}, 0)" for field in _counter_fields(counter))
    return (
        f"{sum_expr} div 1000000" if f"{counter}_ns" in TASK_METRIC_FIELDS else sum_expr
    )


def counter_sum_exprs(counters: Sequence[str]) -> dict[str, str]:
    """Return SQL aggregates that sum the given counters over ``TaskEnd`` events."""
    return {counter: f"sum({task_counter_sql(counter)})" for counter in counters}


def _counter_fields(counter: str) -> list[str]:
    """Return the ``TaskEnd`` fields used to compute one of ``COUNTERS``."""
    if counter.startswith("shuffle_total_"):
        return [counter.replace("total", source) for source in ("local", "remote")]
    return [counter if counter in TASK_METRIC_FIELDS else f"{counter}_ns"]


def _parse_events_with_counters(
    log: DataFrame, kinds: Sequence[str], fields: Sequence[str], counters: Sequence[str]
) -> DataFrame:
    metric_fields = dict.fromkeys(
        field for counter in counters for field in _counter_fields(counter)
    )
    return parse_events(log, kinds, [*fields, *metric_fields]).select(
        "app_id",
        "line_no",
        "event_kind",
        *fields,
        *alias_columns(**{counter: task_counter_sql(counter) for counter in counters}),
    )


def _join_jobs(
    facts: DataFrame, work: DataFrame, job_group: str | None, join=join_per_key
) -> DataFrame:
    owners = get_stage_owners(work, "job_group")
    if job_group is not None:
        return join(facts, owners.filter(col("job_group") == job_group), _STAGE_KEY)
    return join(facts, owners, _STAGE_KEY, "left").fillna({"job_id": NO_JOB_ID})
