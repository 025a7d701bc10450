"""Tests for event log parsing, telemetry capture and tuning recommendations."""

import json

import pyarrow as pa
import pytest

from lakegauge.sources.tables import load_table
from lakegauge.telemetry.advice import MB, recommend_settings
from lakegauge.telemetry.capture import measured
from lakegauge.telemetry.events import LOG_SCHEMA, parse_events, read_event_logs
from lakegauge.telemetry.facts import stage_facts, task_facts, work_events
from lakegauge.telemetry.queries import tuning_advice
from tests.support import assert_rows, get_executed_plan


def test_job_group_is_restored_after_error(spark):
    with pytest.raises(ZeroDivisionError), measured(spark, "inner"):
        assert spark.sparkContext.getLocalProperty("spark.jobGroup.id") == "inner"
        raise ZeroDivisionError
    assert spark.sparkContext.getLocalProperty("spark.jobGroup.id") is None


def test_single_file_rolling_and_compressed_logs_are_read_in_order(spark, tmp_path):
    job_ids_by_file = {
        "app-1.inprogress": [0, 1],
        "eventlog_v2_app_2/events_2_app_2.zstd": [0, 1],
        "eventlog_v2_app_2/events_10_app_2.zstd": [2],
        "eventlog_v2_app_2/appstatus_app_2": [],
    }
    (tmp_path / "eventlog_v2_app_2").mkdir()
    for name, job_ids in job_ids_by_file.items():
        with pa.output_stream(
            tmp_path / name, compression="zstd" if name.endswith(".zstd") else None
        ) as file:
            file.write(
                "".join(
                    json.dumps({"Event": "SparkListenerJobEnd", "Job ID": job}) + "\n"
                    for job in job_ids
                ).encode()
            )
    events_df = parse_events(
        read_event_logs(spark, str(tmp_path)), ["JobEnd"], ["job_id"]
    ).orderBy("app_id", "line_no")
    assert events_df.select("app_id", "job_id").collect() == [
        ("app-1", 0),
        ("app-1", 1),
        ("app_2", 0),
        ("app_2", 1),
        ("app_2", 2),
    ]


def test_parse_events_parses_json_once_and_prunes_unused_fields(spark, small_dir):
    plan = get_executed_plan(
        parse_events(
            load_table(spark, small_dir, "event_log"), ["TaskEnd"], ["host"]
        ).filter("host > 'a'")
    )
    assert plan.count("from_json") == 1
    assert "Task Metrics" not in plan


def make_application_log(
    tasks: list[dict], executors: int = 1, settings: dict | None = None
) -> list[tuple]:
    """Build a synthetic event log for a single-stage application whose tasks run sequentially on one core."""
    events = [
        {"Event": "SparkListenerEnvironmentUpdate", "Spark Properties": settings or {}}
    ]
    launch_time_ms = 0
    for i in range(executors):
        info = {"Host": "h", "Total Cores": 1}
        events.append(
            {
                "Event": "SparkListenerExecutorAdded",
                "Timestamp": 0,
                "Executor ID": str(i),
                "Executor Info": info,
            }
        )
    for task in tasks:
        duration_ms = task.get("ms", 10_000)
        metrics = {
            "Executor Run Time": duration_ms - 50,
            "JVM GC Time": task.get("gc_ms", 0),
            "Disk Bytes Spilled": task.get("spill_mb", 0) * MB,
            "Memory Bytes Spilled": task.get("spill_mb", 0) * MB * 20,
            "Shuffle Read Metrics": {
                "Remote Bytes Read": task.get("shuffle_mb", 100) * MB
            },
        }
        info = {
            "Launch Time": launch_time_ms,
            "Finish Time": launch_time_ms + duration_ms,
            "Executor ID": "0",
        }
        task_end_fields = {
            "Task End Reason": {"Reason": "Success"},
            "Task Info": info,
            "Task Metrics": metrics,
        }
        events.append(
            {"Event": "SparkListenerTaskEnd", "Stage ID": 0, **task_end_fields}
        )
        launch_time_ms += duration_ms
    return [(line_no, json.dumps(event)) for line_no, event in enumerate(events)]


def test_recommends_settings_for_each_bottleneck_and_none_for_healthy_app(spark):
    app_logs = {
        "healthy": make_application_log([{}] * 8),
        "idle": make_application_log([{}] * 8, executors=10),
        "collecting": make_application_log(
            [{"gc_ms": 2995}] * 8, settings={"spark.executor.memory": "4G"}
        ),
        "spilling": make_application_log(
            [{"shuffle_mb": 1000, "spill_mb": 100}] * 2,
            settings={"spark.sql.shuffle.partitions": "2"},
        ),
        "coarse": make_application_log(
            [{"spill_mb": 1}] * 8,
            settings={"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200MB"},
        ),
        "fragmented": make_application_log([{"shuffle_mb": 1}] * 11),
        "skewed": make_application_log([{}] * 7 + [{"ms": 90_000, "shuffle_mb": 900}]),
        "straggling": make_application_log([{}] * 7 + [{"ms": 90_000}]),
        "speculating": make_application_log(
            [{}] * 7 + [{"ms": 90_000}], settings={"spark.speculation": "TRUE"}
        ),
    }
    log_df = spark.createDataFrame(
        [(app, *line) for app, lines in app_logs.items() for line in lines], LOG_SCHEMA
    )
    advice_df = recommend_settings(log_df)
    assert_rows(
        advice_df.select(
            "app_id",
            "setting_name",
            "current_value",
            "recommended_value",
            "expected_saving_ms",
        ),
        [
            ("idle", "spark.executor.instances", None, "2", 640_000),
            ("collecting", "spark.executor.memory", "4G", "6g", 16_000),
            ("spilling", "spark.sql.shuffle.partitions", "2", "10", 4000),
            ("spilling", "spark.executor.memory", None, "4g", 4000),
            (
                "coarse",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes",
                "200MB",
                "50MB",
                160,
            ),
            ("coarse", "spark.executor.memory", None, "2g", 160),
            (
                "fragmented",
                "spark.sql.adaptive.coalescePartitions.parallelismFirst",
                None,
                "false",
                500,
            ),
            (
                "skewed",
                "spark.sql.adaptive.forceOptimizeSkewedJoin",
                None,
                "true",
                70_000,
            ),
            ("straggling", "spark.speculation", None, "true", 70_000),
        ],
    )


def test_falls_back_to_launcher_settings_when_missing_from_log(spark):
    memory_key = "spark.executor.memory"
    gc_tasks = [{"gc_ms": 2995}] * 8
    app_logs = {
        "launched": make_application_log(gc_tasks),
        "logged": make_application_log(gc_tasks, settings={memory_key: "4G"}),
    }
    log_df = spark.createDataFrame(
        [(app, *line) for app, lines in app_logs.items() for line in lines], LOG_SCHEMA
    )
    launcher_conf = [
        (app, memory_key, "8192mb")
        for app in ("launched", "launched", "logged", "without a log")
    ]
    advice_df = recommend_settings(
        log_df,
        spark.createDataFrame(
            launcher_conf, "app_id string, setting_name string, setting_value string"
        ),
    )
    expected = [("launched", "8192mb", "12g"), ("logged", "4G", "6g")]
    assert_rows(
        advice_df.select("app_id", "current_value", "recommended_value"), expected
    )


@pytest.mark.parametrize(
    ("dynamic", "expected"),
    [("false", [("spark.dynamicAllocation.enabled", "true", 3_500_000)]), ("true", [])],
)
def test_recommends_dynamic_allocation_over_fewer_executors_for_bursty_app(
    spark, dynamic, expected
):
    setup_log = make_application_log(
        [], executors=4, settings={"spark.dynamicAllocation.enabled": dynamic}
    )
    burst_log = make_application_log([{"ms": 125_000}])[-1:] * 4
    end_event = json.dumps(
        {"Event": "SparkListenerApplicationEnd", "Timestamp": 1_000_000}
    )
    lines = [*(text for _, text in setup_log + burst_log), end_event]
    log_df = spark.createDataFrame(
        [("bursty", *line) for line in enumerate(lines)], LOG_SCHEMA
    )
    assert_rows(
        recommend_settings(log_df).select(
            "setting_name", "recommended_value", "expected_saving_ms"
        ),
        expected,
    )


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_recommendations_are_complete_and_differ_from_current_values(
    spark, request, folder
):
    advice_rows = tuning_advice(spark, request.getfixturevalue(folder)).collect()
    assert (
        0
        < len(advice_rows)
        == len({(row.app_id, row.setting_name) for row in advice_rows})
    )
    for row in advice_rows:
        assert row.recommended_value not in (None, row.current_value)
        assert row.expected_saving_ms >= 0 and "null" not in row.evidence
