"""Streaming views of running applications: stage progress, open tasks and failure bursts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lag, lit

from lakegauge.functions.expressions import alias_columns
from lakegauge.functions.times import DAY_MS, MINUTE_MS, period_number
from lakegauge.operators.upsert import apply_changes
from lakegauge.sources.scratch import materialize, stored_briefly
from lakegauge.sources.versioned import Batch, VersionedTable
from lakegauge.streaming.runner import FileStreamSource, run_stream, run_update_stream
from lakegauge.telemetry.events import (
    LOG_SCHEMA,
    TASK_SUCCEEDED,
    first_event_sql,
    parse_lines,
)
from lakegauge.telemetry.facts import counter_sum_exprs

# Stages and tasks are partitioned by the hour in which the stream first saw them. Only recent records are updated,
# so a batch rewrites the last one or two hourly partitions regardless of table size.
FIRST_SEEN = "first_seen_hour"
_THIS_HOUR = "unix_seconds(current_timestamp()) div 3600"

_STAGE_COUNTERS = ("executor_run_time", "disk_bytes_spilled")
_TASK_OUTCOME_SCHEMA = (
    "execution_id string, host string, finish_time bigint, successful boolean"
)
_SPAN_AGGREGATES = {
    "first_ms": "min(first_ms)",
    "last_ms": "max(last_ms)",
    "failures": "sum(failures)",
}


def follow_stage_progress(
    spark: SparkSession, feed: FileStreamSource, root: str
) -> VersionedTable:
    """Maintain each stage attempt's state and task totals from the event stream, deduplicating log lines."""
    table = VersionedTable(spark, f"{root}/table", partition_by=FIRST_SEEN)
    key_cols = ["app_id", "stage_id", "stage_attempt"]
    events_df = _read_event_stream(
        spark,
        feed,
        ["StageSubmitted", "StageCompleted", "TaskEnd"],
        [
            "stage_id",
            "stage_attempt",
            "num_tasks",
            "failure_reason",
            "end_reason",
            *_STAGE_COUNTERS,
        ],
    )
    progress_df = (
        events_df.dropDuplicates(["app_id", "line_no"])
        .groupBy(*key_cols)
        .agg(
            *alias_columns(
                planned_tasks="max(num_tasks)",
                ended_tasks="count_if(event_kind = 'TaskEnd')",
                successful_tasks=f"count_if({TASK_SUCCEEDED})",
                **counter_sum_exprs(_STAGE_COUNTERS),
                stage_state="""CASE
                    WHEN count(failure_reason) > 0 THEN 'failed'
                    WHEN bool_or(event_kind = 'StageCompleted') THEN 'complete'
                    ELSE 'running' END""",
            ),
            F.min("seen_hour").alias(FIRST_SEEN),
        )
    )
    run_update_stream(
        progress_df,
        feed,
        root,
        lambda changes_df, batch: apply_changes(table, changes_df, key_cols, batch),
    )
    return table


def follow_open_tasks(
    spark: SparkSession, feed: FileStreamSource, root: str
) -> VersionedTable:
    """Track tasks that have started but not ended. Ended tasks stay in state, so a late start cannot reopen them."""
    table = VersionedTable(spark, f"{root}/table", partition_by=FIRST_SEEN)
    key_cols = ["app_id", "task_id"]
    detail_cols = ["stage_id", "executor_id", "host", "launch_time"]
    tasks_df = (
        _read_event_stream(
            spark, feed, ["TaskStart", "TaskEnd"], ["task_id", *detail_cols]
        )
        .groupBy(*key_cols)
        .agg(
            *alias_columns(
                started=first_event_sql("TaskStart", *detail_cols),
                ended="bool_or(event_kind = 'TaskEnd')",
            ),
            F.min("seen_hour").alias(FIRST_SEEN),
        )
        .select(
            *key_cols, *[f"started.{name}" for name in detail_cols], "ended", FIRST_SEEN
        )
    )
    run_update_stream(
        tasks_df,
        feed,
        root,
        lambda changes_df, batch: apply_changes(
            table, changes_df, key_cols, batch, deleted="ended"
        ),
    )
    return table


def follow_failure_bursts(
    spark: SparkSession, feed: FileStreamSource, root: str, gap_ms: int = 5 * MINUTE_MS
) -> VersionedTable:
    """Track failure bursts per host: two or more unsuccessful tasks with gaps under ``gap_ms`` between finish times.

    Failures are bucketed into time slots of ``gap_ms``. All failures in a slot belong to the same burst, so state is
    one row per host, slot and run regardless of the failure count. Slots and bursts are partitioned by day. A batch
    recomputes only the bursts that contain its failures, and reads and rewrites only the partitions they span, even
    for late data.
    """
    slots_per_day = max(DAY_MS // gap_ms, 1)
    first_slot_expr = period_number("first_ms", gap_ms)
    slots_table = VersionedTable(
        spark, f"{root}/slots", period_number("slot", slots_per_day)
    )
    table = VersionedTable(
        spark, f"{root}/table", period_number(first_slot_expr, slots_per_day)
    )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        with stored_briefly(_aggregate_by_slot(batch_df), spark) as incoming_df:
            slot_partitions = slots_table.partitions_of(incoming_df)
            merged_df = (
                _aggregate_by_slot(
                    slots_table.read(slot_partitions).unionByName(incoming_df)
                )
                if slots_table.exists()
                else incoming_df
            )
            slots_table.replace(merged_df, slot_partitions, batch)
            burst_slots_df = _read_changed_burst_slots(slots_table, incoming_df, gap_ms)
        burst_partitions = slots_table.partitions_of(burst_slots_df)
        bursts_df = _aggregate_bursts(burst_slots_df)
        if table.exists():
            existing_df = table.read(burst_partitions).withColumn(
                "slot", expr(first_slot_expr)
            )
            bursts_df = bursts_df.unionByName(
                existing_df.join(burst_slots_df, ["host", "slot"], "left_anti").drop(
                    "slot"
                )
            )
        table.replace(bursts_df, burst_partitions, batch)

    failures_df = (
        feed.read(spark, _TASK_OUTCOME_SCHEMA)
        .filter("host IS NOT NULL AND NOT successful")
        .select(
            "host",
            "execution_id",
            *alias_columns(
                slot=period_number("finish_time", gap_ms),
                first_ms="finish_time",
                last_ms="finish_time",
                failures="1L",
            ),
        )
    )
    run_stream(failures_df, feed, root, write_batch)
    return table


def _read_event_stream(
    spark: SparkSession, feed: FileStreamSource, kinds: list[str], fields: list[str]
) -> DataFrame:
    return parse_lines(feed.read(spark, LOG_SCHEMA), kinds, fields).withColumn(
        "seen_hour", expr(_THIS_HOUR)
    )


def _aggregate_by_slot(failures_df: DataFrame) -> DataFrame:
    return failures_df.groupBy("host", "slot", "execution_id").agg(
        *alias_columns(**_SPAN_AGGREGATES)
    )


def _read_changed_burst_slots(
    slots_table: VersionedTable, incoming_df: DataFrame, gap_ms: int
) -> DataFrame:
    """Return the stored slot rows, with a ``burst_no``, for the bursts affected by ``incoming_df``.

    An adjacent day is read only if one of those bursts reaches the partition boundary.
    """
    burst_slots_df = incoming_df
    loaded_partitions = None
    while True:
        candidate_partitions = slots_table.partitions_of(
            burst_slots_df.select(
                expr("explode(array(slot - 1, slot, slot + 1)) AS slot")
            )
        )
        if candidate_partitions & slots_table.partitions() == loaded_partitions:
            return burst_slots_df
        loaded_partitions = candidate_partitions & slots_table.partitions()
        numbered_df = _assign_burst_numbers(slots_table.read(loaded_partitions), gap_ms)
        changed_bursts_df = (
            numbered_df.join(incoming_df, ["host", "slot"], "left_semi")
            .select("host", "burst_no")
            .distinct()
        )
        burst_slots_df = materialize(
            slots_table.read(loaded_partitions).join(
                numbered_df.join(changed_bursts_df, ["host", "burst_no"]),
                ["host", "slot"],
            )
        )


def _assign_burst_numbers(slots_df: DataFrame, gap_ms: int) -> DataFrame:
    # There is one row per host and slot here, so the window size is bounded by the time range.
    host_window = Window.partitionBy("host").orderBy("slot")
    is_new_burst = (col("first_ms") - lag("last_ms").over(host_window) >= gap_ms).cast(
        "int"
    )
    spans_df = slots_df.groupBy("host", "slot").agg(*alias_columns(**_SPAN_AGGREGATES))
    return spans_df.select(
        "host",
        "slot",
        coalesce(F.sum(is_new_burst).over(host_window), lit(0)).alias("burst_no"),
    )


def _aggregate_bursts(burst_slots_df: DataFrame) -> DataFrame:
    totals_df = burst_slots_df.groupBy("host", "burst_no").agg(
        *alias_columns(**_SPAN_AGGREGATES, runs="count(DISTINCT execution_id)")
    )
    return totals_df.filter("failures >= 2").drop("burst_no")
