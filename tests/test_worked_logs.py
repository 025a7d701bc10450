"""Tests for event log reports, using synthetic log lines and hand-computed expected results."""

import json

from lakegauge.session import STANDARD_SETTINGS
from lakegauge.telemetry import queries
from tests.support import assert_rows


def make_event(kind: str, fields: dict) -> str:
    package = "org.apache.spark.sql.execution.ui." if kind.startswith("SQL") else ""
    return json.dumps({"Event": f"{package}SparkListener{kind}", **fields})


def log(**lines_by_app: list[str]) -> list[dict]:
    """Build event log rows for each application, duplicating every row to simulate repeated ingestion."""
    numbered_lines = [
        (app_id, line_no, text)
        for app_id, lines in lines_by_app.items()
        for line_no, text in enumerate(lines)
    ]
    return [
        {"app_id": app_id, "line_no": line_no, "line_text": text}
        for app_id, line_no, text in numbered_lines
    ] * 2


def make_job_start(
    job_id: int, stage_ids: list[int], at: int = 0, **properties: str
) -> str:
    property_keys = {"group": "spark.jobGroup.id", "sql": "spark.sql.execution.id"}
    spark_properties = {
        property_keys[name]: value for name, value in properties.items()
    }
    return make_event(
        "JobStart",
        {
            "Job ID": job_id,
            "Submission Time": at,
            "Stage IDs": stage_ids,
            "Properties": spark_properties,
        },
    )


def make_job_end(job_id: int, at: int, result: str = "JobSucceeded") -> str:
    return make_event(
        "JobEnd",
        {"Job ID": job_id, "Completion Time": at, "Job Result": {"Result": result}},
    )


def stage(
    stage_id: int,
    parents=(),
    start: int | None = 0,
    end: int = 0,
    failure=None,
    kind="StageCompleted",
) -> str:
    attempt_info = {
        "Submission Time": start,
        "Completion Time": end,
        "Failure Reason": failure,
    }
    return make_event(
        kind,
        {
            "Stage Info": {
                "Stage ID": stage_id,
                "Stage Attempt ID": 0,
                "Parent IDs": parents,
                **attempt_info,
            }
        },
    )


def make_task_end(
    stage_id=0,
    start=0,
    end=0,
    reason="Success",
    error=None,
    run_ms=None,
    index=0,
    place="1",
) -> str:
    timestamps = {"Launch Time": start, "Finish Time": end}
    return make_event(
        "TaskEnd",
        {
            "Stage ID": stage_id,
            "Stage Attempt ID": 0,
            "Task Info": {
                "Task ID": index,
                "Index": index,
                "Executor ID": place,
                "Host": f"h{place}",
                **timestamps,
            },
            "Task End Reason": {"Reason": reason, "Class Name": error},
            "Task Metrics": run_ms
            and {
                "Executor Run Time": run_ms,
                "Input Metrics": {"Bytes Read": 2 * run_ms},
            },
        },
    )


def make_executor_event(executor_id: str, at: int, cores: int) -> str:
    executor_info = {"Host": f"h{executor_id}", "Total Cores": cores}
    return make_event(
        "ExecutorAdded",
        {"Timestamp": at, "Executor ID": executor_id, "Executor Info": executor_info},
    )


def test_application_summary_uses_first_start_event_and_ignores_truncated_lines(report):
    lines = [
        make_event(
            "ApplicationStart", {"App Name": "first", "User": "u", "Timestamp": 10}
        ),
        make_event(
            "ApplicationStart", {"App Name": "second", "User": "v", "Timestamp": 5}
        ),
        *[make_job_start(0, [0]), make_job_end(0, 1, "JobFailed"), stage(0)],
        *[
            make_task_end(run_ms=7),
            make_task_end(reason="TaskKilled"),
            make_task_end(run_ms=9)[:-1],
        ],
        make_event("ApplicationEnd", {"Timestamp": 50}),
    ]
    assert_rows(
        report(queries.application_summary, event_log=log(a=lines, b=["{"])),
        [
            ("a", "first", "u", 10, 50, 40, True, 1, 1, 1, 2, 1, 7),
            ("b", *[None] * 5, False, 0, 0, 0, 0, 0, 0),
        ],
    )


def test_job_summary_handles_shared_stages_and_missing_events(report):
    lines = [
        make_job_start(0, [1, 1, 2], at=5, group="g"),
        make_job_end(0, 9),
        make_job_end(0, 99, "JobFailed"),
        make_job_start(1, [1, 3]),
    ]
    lines += [
        make_job_end(2, 7, "JobFailed"),
        stage(1, failure="lost"),
        stage(1),
        stage(3),
    ]
    assert_rows(
        report(queries.job_summary, event_log=log(a=lines)),
        [
            ("a", 0, "g", 5, 9, 4, "succeeded", 2, 1, 1),
            ("a", 1, None, 0, None, None, "unfinished", 2, 2, 1),
            ("a", 2, None, None, 7, None, "failed", 0, 0, 0),
        ],
    )


def test_shared_stage_is_attributed_to_sql_execution_of_lowest_job_id(report):
    lines = [
        make_event(
            "SQLExecutionStart",
            {"executionId": sql_id, "time": 10, "description": f"q{sql_id}"},
        )
        for sql_id in (1, 2)
    ]
    lines += [
        make_event("SQLExecutionEnd", {"executionId": 1, "time": 25}),
        make_job_start(5, [0], sql="2"),
    ]
    lines += [
        make_job_start(4, [0], sql="1"),
        make_task_end(run_ms=3),
        make_task_end(reason="TaskKilled"),
        make_task_end(stage_id=9, run_ms=100),
    ]
    assert_rows(
        report(queries.sql_execution_costs, event_log=log(a=lines)),
        [("a", 1, "q1", 15, 2, 3, 6, 0, 0), ("a", 2, "q2", None, 0, 0, 0, 0, 0)],
    )


def test_wasted_work_counts_recovery_only_within_same_application(report):
    failure_kwargs = {"reason": "ExceptionFailure", "error": "Oops"}
    event_log = log(
        a=[
            make_task_end(end=10, **failure_kwargs),
            make_task_end(end=60),
            make_task_end(start=9, end=1, reason="TaskKilled", index=1),
        ],
        b=[make_task_end(end=30, place="2", **failure_kwargs)],
    )
    assert_rows(
        report(queries.wasted_work, event_log=event_log),
        [
            ("ExceptionFailure", "Oops", 2, 2, 2, 40, 1, 0.4),
            ("TaskKilled", None, 1, 1, 1, 0, 0, 0.0),
        ],
    )


def test_executor_end_time_uses_removal_then_application_end_then_last_task(report):
    executor_removed = make_event(
        "ExecutorRemoved", {"Timestamp": 20, "Executor ID": "1"}
    )
    application_end = make_event("ApplicationEnd", {"Timestamp": 100})
    event_log = log(
        a=[
            make_executor_event("1", 10, 2),
            executor_removed,
            make_executor_event("01", 0, 1),
            make_task_end(end=30),
            make_task_end(start=5, end=0),
            application_end,
        ],
        b=[make_executor_event("1", 0, 4), make_task_end(start=40, end=50)],
        c=[make_executor_event("1", 7, 4)],
    )
    assert_rows(
        report(queries.executor_utilization, event_log=event_log),
        [
            ("a", "1", "h1", 2, 10, 20, 20, 2, 30, 1.5),
            ("a", "01", "h01", 1, 0, 100, 100, 0, 0, 0.0),
            ("b", "1", "h1", 4, 0, 50, 200, 1, 10, 0.05),
            ("c", "1", "h1", 4, 7, 7, 0, 0, 0, None),
        ],
    )


def test_settings_audit_ignores_case_but_does_not_convert_units(report):
    overridden_settings = {
        **STANDARD_SETTINGS,
        "spark.driver.memory": "5120M",
        "spark.sql.shuffle.partitions": None,
    }
    overridden_settings["spark.sql.adaptive.advisoryPartitionSizeInBytes"] = "200mb"
    updates = [
        make_event("EnvironmentUpdate", {"Spark Properties": settings})
        for settings in (STANDARD_SETTINGS, overridden_settings)
    ]
    assert_rows(
        report(
            queries.session_settings_audit,
            event_log=log(a=updates, b=updates[::-1], c=[make_task_end()]),
        ),
        [
            ("a", "spark.driver.memory", "5G", "5120M"),
            ("a", "spark.sql.shuffle.partitions", "200", None),
        ],
    )


def test_log_health_counts_duplicates_malformed_lines_and_unmatched_events(report):
    lines = [
        make_job_start(0, []),
        make_job_end(0, 1),
        make_job_start(1, []),
        stage(0),
        make_task_end(),
        make_task_end()[:-1],
        "",
    ]
    assert_rows(
        report(queries.event_log_health, event_log=log(a=lines)), [("a", 7, 7, 1, 2, 1)]
    )


def test_critical_path_sums_attempts_and_ignores_skipped_and_higher_id_parents(report):
    lines = [
        stage(0, end=4),
        stage(0, end=6),
        stage(1, [2], start=None, end=9),
        stage(2, [1], end=10),
    ]
    lines += [stage(10**12, [2, 0, 5], start=3, end=4), stage(7, start=9, end=1)]
    assert_rows(
        report(queries.stage_critical_path, event_log=log(a=lines)),
        [
            ("a", 0, 10, 10, None, 1),
            ("a", 1, 0, 0, None, 1),
            ("a", 2, 10, 10, 1, 2),
            ("a", 7, 0, 0, None, 1),
            ("a", 10**12, 1, 11, 0, 3),
        ],
    )


def test_failed_stage_impact_uses_shortest_downstream_path_and_handles_cycles(report):
    lines = [
        stage(1, [3], failure="lost"),
        stage(1),
        stage(2, [1]),
        stage(3, [1, 2], kind="StageSubmitted"),
    ]
    lines += [stage(4, [2]), stage(0)]
    assert_rows(
        report(queries.failed_stage_impact, event_log=log(a=lines, b=[stage(2, [1])])),
        [("a", 1, 1, 0), ("a", 1, 2, 1), ("a", 1, 3, 1), ("a", 1, 4, 2)],
    )
