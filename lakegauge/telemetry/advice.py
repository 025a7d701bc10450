"""Spark tuning recommendations from event logs.

Each application is aggregated into one row of evidence, and every rule is a set of SQL expressions over that row.
Savings are rough estimates in core milliseconds, intended for ranking recommendations, and can overlap within an
application.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    expr,
    inline,
    lit,
    struct,
    when,
)

from lakegauge.functions.expressions import alias_columns
from lakegauge.operators.combine import merge_summaries
from lakegauge.sources.scratch import materialize
from lakegauge.telemetry.applications import (
    EXECUTOR_FIELDS,
    EXECUTOR_KINDS,
    TASK_TIME,
    summarize_executor_events,
)
from lakegauge.telemetry.events import (
    TASK_SUCCEEDED,
    parse_events,
    get_logged_settings,
    filter_by_kind,
)
from lakegauge.telemetry.facts import task_counter_sql

MB = 2**20
TARGET_PARTITION_MB = 200
TARGET_UTILIZATION = 0.75
TOLERATED_GC_SHARE = 0.1
SKEW_FACTOR = 4
# Idle executors are released after a minute and are slow to reacquire, so less idle time than this saves little.
LONG_IDLE_MS = 300_000
# Spilled data is written and read back at about 100 MB/s each way.
SPILL_MS_PER_MB = 20
# The default fraction of the heap that Spark uses for execution and storage.
MEMORY_FRACTION = 0.6


class TuningRule(NamedTuple):
    """SQL expressions over application metrics for a rule's condition, recommended value, evidence and savings."""

    topic: str
    setting_name: str
    applies: str
    recommended_value: str
    evidence: str
    expected_saving_ms: str


RULES = (
    TuningRule(
        topic="partitions",
        setting_name="spark.sql.shuffle.partitions",
        applies="largest_shuffle_mb > 2 * fitting_partition_mb * shuffle_partitions",
        recommended_value="ceil(largest_shuffle_mb / fitting_partition_mb)",
        evidence="format_string('a stage read %.0f MB of shuffle with only %d partitions configured', "
        "largest_shuffle_mb, shuffle_partitions)",
        expected_saving_ms="shuffle_spill_ms",
    ),
    TuningRule(
        topic="partitions",
        setting_name="spark.sql.adaptive.advisoryPartitionSizeInBytes",
        applies="spill_free_mb < advisory_mb",
        recommended_value="spill_free_mb || 'MB'",
        evidence="format_string('most tasks of a stage spilled with partitions of %.0f MB', spilling_partition_mb)",
        expected_saving_ms="shuffle_spill_ms",
    ),
    TuningRule(
        topic="partitions",
        setting_name="spark.sql.adaptive.coalescePartitions.parallelismFirst",
        applies="needless_tasks > 0 AND parallelism_first AND shuffle_spill_ms = 0",
        recommended_value="'false'",
        evidence="format_string('%d tasks too many ran on shuffle partitions of under 16 MB', needless_tasks)",
        expected_saving_ms="needless_overhead_ms",
    ),
    TuningRule(
        topic="partitions",
        setting_name="spark.sql.adaptive.forceOptimizeSkewedJoin",
        applies="skewed_stages > 0 AND NOT splits_skew",
        recommended_value="'true'",
        evidence=f"format_string('in %d stage(s) one task read over {SKEW_FACTOR} times the shuffle of the others', "
        "skewed_stages)",
        expected_saving_ms="skew_wait_ms",
    ),
    TuningRule(
        topic="memory",
        setting_name="spark.executor.memory",
        applies="spilled_mb > 0 OR excess_gc_ms > 0",
        recommended_value="ceil(greatest(needed_heap_mb, 1.5 * executor_mb) / 1024) || 'g'",
        evidence="format_string('%.0f MB spilled to disk, %.0f%% of task time in garbage collection, "
        "and a task needed %.0f MB', spilled_mb, 100 * gc_share, task_memory_mb)",
        expected_saving_ms="spill_ms + excess_gc_ms",
    ),
    TuningRule(
        topic="executors",
        setting_name="spark.executor.instances",
        applies="needed_executors < floor(executors) AND NOT allocates_dynamically",
        recommended_value="needed_executors",
        evidence="format_string('the busiest stage kept %.1f of %.0f cores busy', busy_cores, executors * cores)",
        expected_saving_ms="core_ms * (1 - needed_executors / executors)",
    ),
    TuningRule(
        topic="executors",
        setting_name="spark.dynamicAllocation.enabled",
        applies=f"idle_ms > greatest(span_ms / 2, {LONG_IDLE_MS}) AND NOT allocates_dynamically",
        recommended_value="'true'",
        evidence="format_string('no stage ran in at least %.0f%% of the %.0f minutes that executors were held', "
        "100 * idle_ms / span_ms, span_ms / 60000)",
        expected_saving_ms="core_ms * (idle_ms / span_ms)",
    ),
    TuningRule(
        topic="executors",
        setting_name="spark.speculation",
        applies="straggling_stages > 0 AND NOT speculates",
        recommended_value="'true'",
        evidence=f"format_string('in %d stage(s) one task took over {SKEW_FACTOR} times as long without more input', "
        "straggling_stages)",
        expected_saving_ms="straggler_wait_ms",
    ),
)

_TASK_FIELDS = (
    "stage_id",
    "end_reason",
    "executor_run_time",
    "jvm_gc_time",
    "disk_bytes_spilled",
    "memory_bytes_spilled",
    "peak_execution_memory",
    "bytes_read",
    "shuffle_local_bytes_read",
    "shuffle_remote_bytes_read",
)


def recommend_settings(
    log_df: DataFrame, launch_settings_df: DataFrame | None = None
) -> DataFrame:
    """Return one row per application and recommended setting, with its evidence and expected savings, however small.

    ``launch_settings_df`` holds the ``setting_name`` and ``setting_value`` that the launcher passed to each ``app_id``.
    These are used as a fallback when the log has no value.
    """
    recommendations = array_compact(array(*map(_build_recommendation, RULES)))
    return _build_evidence(
        log_df, _get_current_settings(log_df, launch_settings_df)
    ).select("app_id", inline(recommendations))


def _get_current_settings(
    log_df: DataFrame, launch_settings_df: DataFrame | None
) -> DataFrame:
    setting_names = [rule.setting_name for rule in RULES]
    logged_df = get_logged_settings(log_df, setting_names)
    if launch_settings_df is None:
        return logged_df
    settings_dfs = [
        logged_df.select(
            "app_id", explode("settings").alias("setting_name", "logged_value")
        ),
        launch_settings_df.filter(col("setting_name").isin(setting_names)).select(
            "app_id", "setting_name", "setting_value"
        ),
    ]
    settings_expr = "map_from_entries(collect_list(struct(setting_name, nvl(logged_value, setting_value))))"
    return (
        merge_summaries(settings_dfs, ["app_id", "setting_name"])
        .groupBy("app_id")
        .agg(*alias_columns(settings=settings_expr))
    )


def _build_recommendation(rule: TuningRule) -> Column:
    fields = alias_columns(
        topic=lit(rule.topic),
        setting_name=lit(rule.setting_name),
        current_value=f"settings['{rule.setting_name}']",
        recommended_value=f"string({rule.recommended_value})",
        evidence=rule.evidence,
        expected_saving_ms=f"bigint({rule.expected_saving_ms})",
    )
    return when(expr(rule.applies), struct(*fields))


def _build_evidence(log_df: DataFrame, settings_df: DataFrame) -> DataFrame:
    events_df = materialize(
        parse_events(log_df, EXECUTOR_KINDS, [*EXECUTOR_FIELDS, *_TASK_FIELDS])
    )
    capacity_aggs = alias_columns(
        span_ms="max(ended_ms) - min(added_ms)",
        executors="try_divide(sum(greatest(ended_ms - added_ms, 0)), max(ended_ms) - min(added_ms))",
        cores="max(cores)",
        core_ms="sum(core_ms)",
        busy_ms="sum(busy_ms)",
    )
    executors_df = (
        summarize_executor_events(events_df).groupBy("app_id").agg(*capacity_aggs)
    )
    # Missing settings fall back to Spark's defaults.
    derived_exprs = {
        "needed_heap_mb": f"task_memory_mb * nvl(cores, 1) / {MEMORY_FRACTION}",
        "busy_cores": "greatest(stage_cores, try_divide(busy_ms, span_ms))",
        "needed_executors": f"greatest(ceil(try_divide(busy_cores, cores) / {TARGET_UTILIZATION}), 1)",
        "idle_ms": "span_ms - active_ms",
        "spill_free_mb": "if(spilling_partition_mb >= 32, floor(spilling_partition_mb / 2), NULL)",
        "fitting_partition_mb": f"least(spill_free_mb, {TARGET_PARTITION_MB})",
        "shuffle_partitions": "nvl(try_cast(settings['spark.sql.shuffle.partitions'] AS bigint), 200)",
        "advisory_mb": f"nvl({_size_mb_expr('spark.sql.adaptive.advisoryPartitionSizeInBytes', 'b')}, 64)",
        "executor_mb": f"nvl({_size_mb_expr('spark.executor.memory', 'm')}, 1024)",
        "parallelism_first": _boolean_setting_expr(
            "spark.sql.adaptive.coalescePartitions.parallelismFirst", default=True
        ),
        "splits_skew": _boolean_setting_expr(
            "spark.sql.adaptive.forceOptimizeSkewedJoin", default=False
        ),
        "speculates": _boolean_setting_expr("spark.speculation", default=False),
        "allocates_dynamically": _boolean_setting_expr(
            "spark.dynamicAllocation.enabled", default=False
        ),
    }
    joined_df = (
        _aggregate_app_metrics(_aggregate_stage_metrics(events_df))
        .join(executors_df, "app_id", "left")
        .join(settings_df, "app_id", "left")
    )
    return joined_df.select("*", *alias_columns(**derived_exprs))


def _aggregate_stage_metrics(events_df: DataFrame) -> DataFrame:
    """Aggregate the metrics of successful tasks by stage."""
    shuffle_mb = f"({task_counter_sql('shuffle_total_bytes_read')}) / {MB}"
    input_mb = f"{shuffle_mb} + nvl(bytes_read, 0) / {MB}"
    return (
        filter_by_kind(events_df, "TaskEnd")
        .filter(TASK_SUCCEEDED)
        .groupBy("app_id", "stage_id")
        .agg(
            *alias_columns(
                tasks="count(*)",
                task_ms=f"sum({TASK_TIME})",
                elapsed_ms="greatest(max(finish_time) - min(launch_time), 0)",
                run_ms="sum(nvl(executor_run_time, 0))",
                overhead_ms=f"sum(greatest({TASK_TIME} - nvl(executor_run_time, 0), 0))",
                wait_ms=f"max({TASK_TIME}) - avg({TASK_TIME})",
                gc_ms="sum(nvl(jvm_gc_time, 0))",
                shuffle_mb=f"sum({shuffle_mb})",
                spilled_mb=f"sum(nvl(disk_bytes_spilled, 0)) / {MB}",
                spilling_tasks="count_if(disk_bytes_spilled > 0)",
                task_memory_mb=f"max(nvl(peak_execution_memory, 0) / {MB} + nvl(memory_bytes_spilled, 0) / {MB})",
                has_slow_task=_has_outlier(TASK_TIME),
                has_large_shuffle=_has_outlier(shuffle_mb),
                has_large_input=_has_outlier(input_mb),
            )
        )
    )


def _aggregate_app_metrics(stages_df: DataFrame) -> DataFrame:
    spill_ms = f"greatest(least(spilled_mb * {SPILL_MS_PER_MB}, run_ms / 2), 0)"
    excess_tasks = f"if(shuffle_mb > 0 AND shuffle_mb < 16 * tasks, tasks - ceil(shuffle_mb / {TARGET_PARTITION_MB}), 0)"
    is_skewed = "has_slow_task AND has_large_shuffle"
    has_straggler = "has_slow_task AND NOT has_large_input"
    return stages_df.groupBy("app_id").agg(
        *alias_columns(
            active_ms="sum(elapsed_ms)",
            stage_cores="max(try_divide(task_ms, elapsed_ms))",
            largest_shuffle_mb="max(shuffle_mb)",
            spilling_partition_mb="min(nullif(shuffle_mb, 0) / tasks) FILTER (WHERE 2 * spilling_tasks > tasks)",
            spill_ms=f"sum({spill_ms})",
            shuffle_spill_ms=f"sum(if(shuffle_mb > 0, {spill_ms}, 0))",
            spilled_mb="sum(spilled_mb)",
            task_memory_mb="max(task_memory_mb)",
            gc_share="nvl(try_divide(sum(gc_ms), sum(run_ms)), 0)",
            excess_gc_ms=f"greatest(sum(gc_ms) - {TOLERATED_GC_SHARE}D * sum(run_ms), 0)",
            needless_tasks=f"sum({excess_tasks})",
            needless_overhead_ms=f"sum({excess_tasks} / tasks * overhead_ms)",
            skewed_stages=f"count_if({is_skewed})",
            skew_wait_ms=f"sum(if({is_skewed}, wait_ms, 0))",
            straggling_stages=f"count_if({has_straggler})",
            straggler_wait_ms=f"sum(if({has_straggler}, wait_ms, 0))",
        )
    )


def _has_outlier(metric_expr: str) -> str:
    """Build a SQL check for at least four tasks, with a maximum over ``SKEW_FACTOR`` times the mean of the rest."""
    max_expr = f"double(max({metric_expr}))"
    return f"count(*) >= 4 AND {max_expr} * (count(*) - 1) > {SKEW_FACTOR} * (sum({metric_expr}) - {max_expr})"


def _boolean_setting_expr(setting: str, default: bool) -> str:
    return f"nvl(try_cast(settings['{setting}'] AS boolean), {default})"


def _size_mb_expr(setting: str, default_unit: str) -> str:
    """Build SQL that converts a size setting such as ``4g`` or ``200MB`` to megabytes; null if missing or invalid."""
    size_expr = f"lower(trim(settings['{setting}']))"
    pattern = "'^([0-9]+)([bkmgt]?)b?$'"
    unit_expr = (
        f"nvl(nullif(regexp_extract({size_expr}, {pattern}, 2), ''), '{default_unit}')"
    )
    return f"try_cast(regexp_extract({size_expr}, {pattern}, 1) AS double) * pow(1024, instr('bkmgt', {unit_expr}) - 3)"
