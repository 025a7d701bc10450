"""Event log reports for applications, jobs, SQL executions, executors, task failures and configuration.

Task events make up most of a log, so each report aggregates them before any join.
"""

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, translate, try_divide

from lakegauge.functions.expressions import (
    struct_array_literal,
    alias_columns,
    sum_aggregates,
)
from lakegauge.operators.joins import join_per_key
from lakegauge.sources.scratch import materialize
from lakegauge.telemetry.events import (
    MALFORMED,
    TASK_SUCCEEDED,
    parse_events,
    first_event_sql,
    get_logged_settings,
    filter_by_kind,
    parse_lines,
)
from lakegauge.telemetry.facts import (
    counter_sum_exprs,
    get_stage_owners,
    aggregate_events,
)

TASK_TIME = "greatest(finish_time - launch_time, 0)"

EXECUTOR_KINDS = ("ExecutorAdded", "ExecutorRemoved", "ApplicationEnd", "TaskEnd")
EXECUTOR_FIELDS = (
    "event_ms",
    "executor_id",
    "host",
    "cores",
    "launch_time",
    "finish_time",
)

_JOB_SUCCEEDED = "job_result <=> 'JobSucceeded'"
_SQL_COSTS = (
    "executor_run_time",
    "bytes_read",
    "shuffle_bytes_written",
    "disk_bytes_spilled",
)


def parse_scheduling_events(log: DataFrame) -> DataFrame:
    """Return job, stage and task start/end events with their IDs and timestamps, plus any malformed lines."""
    kinds = [
        "JobStart",
        "JobEnd",
        "StageSubmitted",
        "StageCompleted",
        "TaskStart",
        "TaskEnd",
    ]
    return parse_events(
        log,
        kinds,
        ["job_id", "stage_id", "stage_attempt", "task_id", "event_ms"],
        with_broken=True,
    )


def summarize_log_quality(log: DataFrame) -> DataFrame:
    """Return data quality metrics per application, indicating how reliable its log and derived telemetry are.

    Counts duplicate lines, malformed lines, and the jobs, stage attempts and tasks that are missing a start or
    end event.
    """
    line_counts = log.groupBy("app_id").agg(
        *alias_columns(
            lines="count(DISTINCT line_no)",
            repeated_lines="count(*) - count(DISTINCT line_no)",
        )
    )
    issue_counts = (
        parse_scheduling_events(log)
        .groupBy("app_id", "job_id", "stage_id", "stage_attempt", "task_id")
        .agg(
            *alias_columns(
                broken=f"count_if(event_kind = '{MALFORMED}')",
                started="bool_or(event_kind IN ('JobStart', 'StageSubmitted', 'TaskStart'))",
                ended="bool_or(event_kind IN ('JobEnd', 'StageCompleted', 'TaskEnd'))",
            )
        )
        .groupBy("app_id")
        .agg(
            *alias_columns(
                broken_lines="sum(broken)",
                missing_starts="count_if(ended AND NOT started)",
                missing_ends="count_if(started AND NOT ended)",
            )
        )
    )
    return line_counts.join(issue_counts, "app_id", "left").fillna(0)


def summarize_applications(log: DataFrame) -> DataFrame:
    """Return one row per application with its user, timing and workload totals, even if its log is unparseable."""
    events = parse_events(
        log,
        [
            "ApplicationStart",
            "ApplicationEnd",
            "JobStart",
            "JobEnd",
            "StageCompleted",
            "TaskEnd",
        ],
        [
            "event_ms",
            "app_name",
            "user_name",
            "job_result",
            "end_reason",
            "executor_run_time",
        ],
    )
    workload_aggs = {
        "jobs": "count_if(event_kind = 'JobStart')",
        "failed_jobs": f"count_if(event_kind = 'JobEnd' AND NOT {_JOB_SUCCEEDED})",
        "stage_attempts": "count_if(event_kind = 'StageCompleted')",
        "tasks": "count_if(event_kind = 'TaskEnd')",
        "unsuccessful_tasks": f"count_if(event_kind = 'TaskEnd' AND NOT {TASK_SUCCEEDED})",
        **counter_sum_exprs(["executor_run_time"]),
    }
    start_event_expr = first_event_sql(
        "ApplicationStart", "app_name", "user_name", "event_ms"
    )
    app_stats = events.groupBy("app_id").agg(
        *alias_columns(
            started=start_event_expr,
            ended=first_event_sql("ApplicationEnd", "event_ms"),
            **workload_aggs,
        )
    )
    return (
        log.select("app_id")
        .distinct()
        .join(app_stats, "app_id", "left")
        .select(
            "app_id",
            "started.app_name",
            "started.user_name",
            *alias_columns(
                start_ms="started.event_ms",
                end_ms="ended.event_ms",
                duration_ms="ended.event_ms - started.event_ms",
                completed="ended IS NOT NULL",
                **{name: f"nvl({name}, 0)" for name in workload_aggs},
            ),
        )
    )


def summarize_jobs(log: DataFrame) -> DataFrame:
    """Return the job group, status, duration and stage counts for each job with a start or end event."""
    job_keys = ["app_id", "job_id"]
    fields = [
        "event_ms",
        "job_id",
        "job_group",
        "stage_ids",
        "job_result",
        "stage_id",
        "failure_reason",
    ]
    events = materialize(
        parse_lines(log, ["JobStart", "JobEnd", "StageCompleted"], fields)
    )
    jobs = (
        filter_by_kind(events, "JobStart", "JobEnd")
        .groupBy(*job_keys)
        .agg(
            *alias_columns(
                started=first_event_sql(
                    "JobStart", "event_ms", "job_group", "stage_ids"
                ),
                ended=first_event_sql("JobEnd", "event_ms", "job_result"),
            )
        )
    )
    stage_outcomes = (
        filter_by_kind(events, "StageCompleted")
        .groupBy("app_id", "stage_id")
        .agg(*alias_columns(failed="count(failure_reason) > 0"))
    )
    job_stages = jobs.select(
        *job_keys,
        "started.job_group",
        *alias_columns(
            submission_ms="started.event_ms",
            completion_ms="ended.event_ms",
            duration_ms="ended.event_ms - started.event_ms",
            job_status=f"if(ended IS NULL, 'unfinished', if(ended.{_JOB_SUCCEEDED}, 'succeeded', 'failed'))",
            stage_id="explode_outer(array_distinct(started.stage_ids))",
        ),
    )
    return (
        join_per_key(job_stages, stage_outcomes, ["app_id", "stage_id"], "left")
        .groupBy(*job_stages.drop("stage_id").columns)
        .agg(
            *alias_columns(
                listed_stages="count(stage_id)",
                ended_stages="count(failed)",
                failed_stages="count_if(failed)",
            )
        )
    )


def summarize_sql_costs(log: DataFrame) -> DataFrame:
    """Return task resource usage per SQL execution. A stage shared by several executions is counted only once."""
    execution_keys = ["app_id", "sql_id"]
    fields = [
        "event_ms",
        "sql_id",
        "description",
        "job_id",
        "stage_ids",
        "sql_id_text",
        "stage_id",
    ]
    events = aggregate_events(
        log,
        ["SQLExecutionStart", "SQLExecutionEnd", "JobStart", "TaskEnd"],
        fields,
        _SQL_COSTS,
    )
    executions = (
        filter_by_kind(events, "SQLExecutionStart", "SQLExecutionEnd")
        .groupBy(*execution_keys)
        .agg(
            *alias_columns(
                started=first_event_sql("SQLExecutionStart", "event_ms", "description"),
                ended=first_event_sql("SQLExecutionEnd", "event_ms"),
            )
        )
    )
    cost_cols = ("tasks", *_SQL_COSTS)
    execution_costs = (
        filter_by_kind(events, "TaskEnd")
        .select("app_id", "stage_id", *cost_cols)
        .join(get_stage_owners(events, "sql_id_text"), ["app_id", "stage_id"])
        .groupBy("app_id", *alias_columns(sql_id="try_cast(sql_id_text AS bigint)"))
        .agg(*alias_columns(**sum_aggregates(*cost_cols)))
    )
    return (
        executions.filter("started IS NOT NULL")
        .join(execution_costs, execution_keys, "left")
        .select(
            *execution_keys,
            "started.description",
            *alias_columns(
                duration_ms="ended.event_ms - started.event_ms",
                **{name: f"nvl({name}, 0)" for name in cost_cols},
            ),
        )
    )


def summarize_task_failures(log: DataFrame) -> DataFrame:
    """Return counts, wasted time and recoveries of unsuccessful task attempts per end reason and error class."""
    task_keys = ["app_id", "stage_id", "task_index"]
    failure_keys = ["end_reason", "error_class"]
    # Successful attempts are only used for recovery counts and total task time, so their host is not needed.
    task_outcomes = materialize(
        parse_events(
            log,
            ["TaskEnd"],
            [
                "stage_id",
                "task_index",
                *failure_keys,
                "host",
                "launch_time",
                "finish_time",
            ],
        )
        .groupBy(
            *task_keys,
            *failure_keys,
            *alias_columns(host=f"if({TASK_SUCCEEDED}, NULL, host)"),
        )
        .agg(*alias_columns(attempts="count(*)", task_ms=f"sum({TASK_TIME})"))
    )
    successful_tasks = (
        task_outcomes.filter(TASK_SUCCEEDED)
        .select(*task_keys, *alias_columns(recovered="true"))
        .distinct()
    )
    failure_stats = (
        task_outcomes.filter(f"NOT {TASK_SUCCEEDED}")
        .join(successful_tasks, task_keys, "left")
        .groupBy(*failure_keys)
        .agg(
            *alias_columns(
                attempts="sum(attempts)",
                applications="count(DISTINCT app_id)",
                hosts="count(DISTINCT host)",
                wasted_ms="sum(task_ms)",
                recovered_attempts="sum(if(recovered, attempts, 0))",
            )
        )
    )
    return failure_stats.withColumn(
        "wasted_share",
        try_divide("wasted_ms", task_outcomes.agg(F.sum("task_ms")).scalar()),
    )


def summarize_executor_usage(log: DataFrame) -> DataFrame:
    """Return allocated core time and utilization per executor."""
    return summarize_executor_events(parse_events(log, EXECUTOR_KINDS, EXECUTOR_FIELDS))


def summarize_executor_events(events: DataFrame) -> DataFrame:
    """Compute ``summarize_executor_usage`` from parsed events that include ``EXECUTOR_KINDS`` and ``EXECUTOR_FIELDS``.

    If an executor has no removal event, its end time falls back to the application's end time, then to the
    application's last task finish time.
    """
    executor_stats = materialize(
        events.groupBy("app_id", "executor_id").agg(
            *alias_columns(
                added=first_event_sql("ExecutorAdded", "event_ms", "host", "cores"),
                removed=first_event_sql("ExecutorRemoved", "event_ms"),
                app_end_ms="max(event_ms) FILTER (WHERE event_kind = 'ApplicationEnd')",
                last_finish_ms="max(finish_time)",
                tasks="count_if(event_kind = 'TaskEnd')",
                busy_ms=f"sum({TASK_TIME})",
            )
        )
    )
    app_end_times = executor_stats.groupBy("app_id").agg(
        *alias_columns(last_ms="coalesce(max(app_end_ms), max(last_finish_ms))")
    )
    return join_per_key(
        executor_stats.filter("added IS NOT NULL"), app_end_times, ["app_id"]
    ).select(
        "app_id",
        "executor_id",
        "added.host",
        "added.cores",
        *alias_columns(
            added_ms="added.event_ms",
            ended_ms="coalesce(removed.event_ms, last_ms, added_ms)",
            core_ms="greatest(added.cores * (ended_ms - added_ms), 0)",
        ),
        "tasks",
        "busy_ms",
        *alias_columns(utilization="try_divide(busy_ms, core_ms)"),
    )


def find_config_drift(log: DataFrame, expected_config: Mapping[str, str]) -> DataFrame:
    """Return one row per application and expected setting that is missing or differs, ignoring ASCII case in values."""
    expected_settings = struct_array_literal(
        [
            {"setting_name": name, "expected_value": value}
            for name, value in expected_config.items()
        ],
        "setting_name string, expected_value string",
    )
    return (
        get_logged_settings(log, list(expected_config))
        .select("app_id", "settings", inline(expected_settings))
        .select(
            "app_id",
            "setting_name",
            "expected_value",
            *alias_columns(actual_value="settings[setting_name]"),
        )
        .filter(
            ~_ascii_lower("actual_value").eqNullSafe(_ascii_lower("expected_value"))
        )
    )


def _ascii_lower(col_name: str) -> Column:
    return translate(col_name, string.ascii_uppercase, string.ascii_lowercase)
