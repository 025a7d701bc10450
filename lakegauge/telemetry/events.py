"""Parse the JSON event logs of any number of applications into typed events.

A log is a DataFrame with ``app_id``, ``line_no`` and ``line_text`` columns. Callers specify the event kinds and fields
they need. Lines are pre-filtered by kind and parsed once, using a schema pruned to the requested fields.
"""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    expr,
    from_json,
    inline,
    lit,
    map_from_arrays,
)

from lakegauge.functions.csv_fields import is_blank
from lakegauge.functions.expressions import alias_columns, quoted
from lakegauge.operators.joins import join_per_key
from lakegauge.operators.relational import repartition_if_small
from lakegauge.sources.lines import is_line_table, read_lines

LOG_SCHEMA = "app_id string, line_no bigint, line_text string"
MALFORMED = "Broken"

# SQL predicate for a successful task attempt. A null end reason counts as unsuccessful.
TASK_SUCCEEDED = "end_reason <=> 'Success'"


class EventField(NamedTuple):
    """The JSON path and SQL type of an event field."""

    path: tuple[str, ...]
    data_type: str


def _field(*path: str, data_type: str = "bigint") -> EventField:
    return EventField(path, data_type)


def _string_field(*path: str) -> EventField:
    return EventField(path, "string")


def _metric_field(*path: str) -> EventField:
    return _field("Task Metrics", *path)


# The JSON paths below follow Spark's event log format. The three fields ending in _ns are in nanoseconds.
TASK_METRIC_FIELDS = {
    "executor_run_time": _metric_field("Executor Run Time"),
    "executor_cpu_time_ns": _metric_field("Executor CPU Time"),
    "executor_deserialize_time": _metric_field("Executor Deserialize Time"),
    "executor_deserialize_cpu_time_ns": _metric_field("Executor Deserialize CPU Time"),
    "result_serialization_time": _metric_field("Result Serialization Time"),
    "jvm_gc_time": _metric_field("JVM GC Time"),
    "result_size": _metric_field("Result Size"),
    "disk_bytes_spilled": _metric_field("Disk Bytes Spilled"),
    "memory_bytes_spilled": _metric_field("Memory Bytes Spilled"),
    "peak_execution_memory": _metric_field("Peak Execution Memory"),
    "records_read": _metric_field("Input Metrics", "Records Read"),
    "bytes_read": _metric_field("Input Metrics", "Bytes Read"),
    "records_written": _metric_field("Output Metrics", "Records Written"),
    "bytes_written": _metric_field("Output Metrics", "Bytes Written"),
    "shuffle_fetch_wait_time": _metric_field("Shuffle Read Metrics", "Fetch Wait Time"),
    "shuffle_local_blocks_fetched": _metric_field(
        "Shuffle Read Metrics", "Local Blocks Fetched"
    ),
    "shuffle_remote_blocks_fetched": _metric_field(
        "Shuffle Read Metrics", "Remote Blocks Fetched"
    ),
    "shuffle_local_bytes_read": _metric_field(
        "Shuffle Read Metrics", "Local Bytes Read"
    ),
    "shuffle_remote_bytes_read": _metric_field(
        "Shuffle Read Metrics", "Remote Bytes Read"
    ),
    "shuffle_remote_bytes_read_to_disk": _metric_field(
        "Shuffle Read Metrics", "Remote Bytes Read To Disk"
    ),
    "shuffle_records_read": _metric_field("Shuffle Read Metrics", "Total Records Read"),
    "shuffle_write_time_ns": _metric_field(
        "Shuffle Write Metrics", "Shuffle Write Time"
    ),
    "shuffle_bytes_written": _metric_field(
        "Shuffle Write Metrics", "Shuffle Bytes Written"
    ),
    "shuffle_records_written": _metric_field(
        "Shuffle Write Metrics", "Shuffle Records Written"
    ),
}

_EXECUTOR_FIELDS = {
    "event_ms": _field("Timestamp"),
    "executor_id": _string_field("Executor ID"),
}
_SQL_EXECUTION_FIELDS = {"event_ms": _field("time"), "sql_id": _field("executionId")}
_STAGE_FIELDS = {
    "stage_id": _field("Stage Info", "Stage ID"),
    "stage_attempt": _field("Stage Info", "Stage Attempt ID"),
    "stage_name": _string_field("Stage Info", "Stage Name"),
    "num_tasks": _field("Stage Info", "Number of Tasks", data_type="int"),
    "parent_ids": _field("Stage Info", "Parent IDs", data_type="array<bigint>"),
    "submission_time": _field("Stage Info", "Submission Time"),
}
_TASK_FIELDS = {
    "stage_id": _field("Stage ID"),
    "stage_attempt": _field("Stage Attempt ID"),
    "task_id": _field("Task Info", "Task ID"),
    "task_index": _field("Task Info", "Index"),
    "launch_time": _field("Task Info", "Launch Time"),
    "finish_time": _field("Task Info", "Finish Time"),
    "result_fetch_start": _field("Task Info", "Getting Result Time"),
    "executor_id": _string_field("Task Info", "Executor ID"),
    "host": _string_field("Task Info", "Host"),
    "locality": _string_field("Task Info", "Locality"),
    "speculative": _field("Task Info", "Speculative", data_type="boolean"),
}

EVENT_FIELDS: Mapping[str, Mapping[str, EventField]] = {
    "ApplicationStart": {
        "event_ms": _field("Timestamp"),
        "app_name": _string_field("App Name"),
        "user_name": _string_field("User"),
    },
    "ApplicationEnd": {"event_ms": _field("Timestamp")},
    "ExecutorAdded": {
        **_EXECUTOR_FIELDS,
        "host": _string_field("Executor Info", "Host"),
        "cores": _field("Executor Info", "Total Cores", data_type="int"),
    },
    "ExecutorRemoved": _EXECUTOR_FIELDS,
    "SQLExecutionStart": {
        **_SQL_EXECUTION_FIELDS,
        "description": _string_field("description"),
    },
    "SQLExecutionEnd": _SQL_EXECUTION_FIELDS,
    "JobStart": {
        "event_ms": _field("Submission Time"),
        "job_id": _field("Job ID"),
        "stage_ids": _field("Stage IDs", data_type="array<bigint>"),
        "job_group": _string_field("Properties", "spark.jobGroup.id"),
        "sql_id_text": _string_field("Properties", "spark.sql.execution.id"),
    },
    "JobEnd": {
        "event_ms": _field("Completion Time"),
        "job_id": _field("Job ID"),
        "job_result": _string_field("Job Result", "Result"),
    },
    "StageSubmitted": {**_STAGE_FIELDS, "event_ms": _STAGE_FIELDS["submission_time"]},
    "StageCompleted": {
        **_STAGE_FIELDS,
        "event_ms": _field("Stage Info", "Completion Time"),
        "failure_reason": _string_field("Stage Info", "Failure Reason"),
    },
    "TaskStart": {**_TASK_FIELDS, "event_ms": _TASK_FIELDS["launch_time"]},
    "TaskEnd": {
        **_TASK_FIELDS,
        "event_ms": _TASK_FIELDS["finish_time"],
        "end_reason": _string_field("Task End Reason", "Reason"),
        "error_class": _string_field("Task End Reason", "Class Name"),
        **TASK_METRIC_FIELDS,
    },
}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}


def read_event_logs(spark: SparkSession, source: str) -> DataFrame:
    """Read log lines from a folder of single-file or rolling event logs, or from lines already ingested into Parquet."""
    lines = read_lines(spark, source)
    if is_line_table(source):
        return lines
    file_name_pattern = r"r'/(?:events_([0-9]+)_)?([^/.]+)[^/]*\z'"
    file_index_expr = (
        f"nvl(try_cast(regexp_extract(file_path, {file_name_pattern}, 1) AS bigint), 0)"
    )
    return lines.select(
        *alias_columns(
            app_id=f"regexp_extract(file_path, {file_name_pattern}, 2)",
            line_no=f"shiftleft({file_index_expr}, 40) + line_no",
        ),
        "line_text",
    )


def parse_events(
    log: DataFrame,
    kinds: Sequence[str],
    fields: Sequence[str],
    with_broken: bool = False,
) -> DataFrame:
    """Return one row per event of the given kinds, with ``app_id``, ``line_no``, ``event_kind`` and ``fields``.

    A field is null for event kinds that do not define it. Lines ingested more than once are deduplicated after
    parsing, when the rows are narrow. Lines that are not valid JSON objects are skipped, or returned with
    the kind ``Broken`` if ``with_broken`` is set.
    """
    return parse_lines(log, kinds, fields, with_broken).distinct()


def parse_lines(
    log: DataFrame,
    kinds: Sequence[str],
    fields: Sequence[str],
    with_broken: bool = False,
) -> DataFrame:
    """Parse like ``parse_events`` but skip deduplication, for callers that are unaffected by duplicates."""
    fields_by_kind = {
        kind: {
            name: EVENT_FIELDS[kind][name]
            for name in fields
            if name in EVENT_FIELDS[kind]
        }
        for kind in kinds
    }
    return _parse(log, fields_by_kind, with_broken).select(
        "app_id", "line_no", "event_kind", *fields
    )


def filter_finished_applications(log: DataFrame) -> DataFrame:
    """Keep only lines from finished applications, whose logs are no longer being appended to."""
    finished_apps = parse_lines(log, ["ApplicationEnd"], []).select("app_id").distinct()
    return join_per_key(log, finished_apps, ["app_id"], "left_semi")


def get_logged_settings(log: DataFrame, config_keys: Sequence[str]) -> DataFrame:
    """Return a ``settings`` map per application with the latest logged value of each config key, or null if absent."""
    fields = {
        f"setting_{index}": _string_field("Spark Properties", key)
        for index, key in enumerate(config_keys)
    }
    env_updates = _parse(log, {"EnvironmentUpdate": fields}, with_broken=False)
    latest_values = expr(f"max_by(array({', '.join(fields)}), line_no)")
    return env_updates.groupBy("app_id").agg(
        map_from_arrays(lit(list(config_keys)), latest_values).alias("settings")
    )


def filter_by_kind(events: DataFrame, *kinds: str) -> DataFrame:
    return events.filter(col("event_kind").isin(*kinds))


def first_event_sql(kind: str, *fields: str) -> str:
    """Build a SQL aggregate returning a struct of ``fields`` from a group's first ``kind`` event, or null if none."""
    return f"min(struct(line_no, {', '.join(fields)})) FILTER (WHERE event_kind = '{kind}')"


def _parse(
    log: DataFrame,
    fields_by_kind: Mapping[str, Mapping[str, EventField]],
    with_broken: bool,
) -> DataFrame:
    if with_broken:
        candidates = log.filter(f"NOT {is_blank('line_text')}")
    else:
        # Pre-filter by substring: a matching line must contain the event kind, literally or with Unicode escapes.
        candidates = log.filter(
            " OR ".join(
                f"contains(line_text, r'{substring}')"
                for substring in (*fields_by_kind, r"\u00")
            )
        )

    # Wrap each line so the parser detects trailing text after the object, which it would otherwise ignore. Unpack
    # with a generator to block predicate pushdown, since each pushed-down filter would parse the line again.
    event_schema = _build_struct_type(
        [
            _string_field("Event"),
            *(field for fields in fields_by_kind.values() for field in fields.values()),
        ]
    )
    wrapped_json = expr("""'{"values":[' || line_text || '],"closed":true}'""")
    parsed_json = from_json(
        wrapped_json,
        f"values array<{event_schema}>, closed boolean, unparsed string",
        _STRICT_JSON_OPTIONS,
    )
    # A type mismatch also populates the corrupt record column, so revalidate the JSON only when that column is set.
    is_well_formed = "closed AND size(values) = 1 AND (unparsed IS NULL OR try_parse_json(unparsed) IS NOT NULL)"
    kind_cases = " ".join(
        f"WHEN event.Event = '{_event_name(kind)}' THEN '{kind}'"
        for kind in fields_by_kind
    )
    if with_broken:
        kind_cases += f" WHEN event IS NULL THEN '{MALFORMED}'"

    field_cases = {}
    for kind, fields in fields_by_kind.items():
        for name, field in fields.items():
            field_cases.setdefault(name, []).append(
                f"WHEN '{kind}' THEN event.{'.'.join(map(quoted, field.path))}"
            )
    return (
        repartition_if_small(candidates)
        .select("app_id", "line_no", inline(array(parsed_json)))
        .select(
            "app_id",
            "line_no",
            *alias_columns(
                event=f"explode(array(if({is_well_formed}, get(values, 0), NULL)))"
            ),
        )
        .withColumn("event_kind", expr(f"CASE {kind_cases} END"))
        .filter("event_kind IS NOT NULL")
        .select(
            "app_id",
            "line_no",
            "event_kind",
            *alias_columns(
                **{
                    name: f"CASE event_kind {' '.join(when_clauses)} END"
                    for name, when_clauses in field_cases.items()
                }
            ),
        )
    )


def _event_name(kind: str) -> str:
    package = "org.apache.spark.sql.execution.ui." if kind.startswith("SQL") else ""
    return f"{package}SparkListener{kind}"


def _build_struct_type(fields: Iterable[EventField]) -> str:
    """Build the DDL string for a nested struct containing exactly the given fields."""
    fields_by_root: dict[str, list[EventField]] = {}
    for (name, *subpath), data_type in fields:
        fields_by_root.setdefault(name, []).append(
            EventField(tuple(subpath), data_type)
        )
    field_ddls = [
        f"{quoted(name)} {_build_struct_type(subfields) if subfields[0].path else subfields[0].data_type}"
        for name, subfields in fields_by_root.items()
    ]
    return f"struct<{', '.join(field_ddls)}>"
