"""Skew analysis of the task history: skewed stages, straggler tasks and host health."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, inline, lit, percentile_approx, struct

from lakegauge.functions.expressions import alias_columns
from lakegauge.operators.joins import join_null_safe, join_per_key
from lakegauge.operators.quantiles import Quantile, exact_quantiles, median
from lakegauge.telemetry.columns import INPUT_BYTES
from lakegauge.telemetry.facts import LOCALITIES

_STAGE_KEY = ("execution_id", "stage_id")
_OFF_NODE_LOCALITIES = (LOCALITIES.index("RACK_LOCAL"), LOCALITIES.index("ANY"))


def compute_stage_skew(tasks: DataFrame) -> DataFrame:
    """Compute duration quartiles and max-to-median duration and input ratios over each stage's successful tasks."""
    quantiles = exact_quantiles(
        _filter_successful_tasks(tasks),
        _STAGE_KEY,
        p25_duration=Quantile("duration", 0.25),
        median_duration=median("duration"),
        p75_duration=Quantile("duration", 0.75),
        max_duration=Quantile("duration", 1),
        median_input=median("input_bytes"),
        max_input=Quantile("input_bytes", 1),
    )
    return quantiles.withColumnRenamed("value_count", "tasks").select(
        "*",
        *alias_columns(
            time_skew="if(median_duration > 0, max_duration / median_duration, NULL)",
            input_skew="if(median_input > 0, max_input / median_input, NULL)",
        ),
    )


def find_stragglers(tasks: DataFrame, factor: int = 3, min_tasks: int = 4) -> DataFrame:
    """Find successful tasks that took more than ``factor`` times their stage's median duration.

    ``data_skew`` is true if the task's input also exceeds ``factor`` times the stage's median input.
    """
    successful_tasks = _filter_successful_tasks(tasks).select(
        *_STAGE_KEY, "task_index", "host", "duration", "input_bytes"
    )
    medians = exact_quantiles(
        successful_tasks,
        _STAGE_KEY,
        mostly_distinct=True,
        median_duration=median("duration"),
        median_input=median("input_bytes"),
    )
    eligible_stages = medians.filter(
        f"value_count >= {min_tasks:d} AND median_duration > 0"
    ).drop("value_count")
    return (
        join_per_key(successful_tasks, eligible_stages, _STAGE_KEY)
        .filter(f"duration > {factor:d}BD * median_duration")
        .withColumn("data_skew", expr(f"input_bytes > {factor:d}BD * median_input"))
        .select(
            *_STAGE_KEY,
            "task_index",
            "host",
            "duration",
            "median_duration",
            "input_bytes",
            "data_skew",
        )
    )


def summarize_speculation(tasks: DataFrame) -> DataFrame:
    """Report per table how often speculative attempts finished first, and the time wasted when they did not."""
    attempt_stats = tasks.groupBy("subject_table", *_STAGE_KEY, "task_index").agg(
        *alias_columns(
            copy_ms="sum(greatest(duration, 0)) FILTER (WHERE speculative)",
            copy_done="min(finish_time) FILTER (WHERE successful AND speculative)",
            original_done="min(finish_time) FILTER (WHERE successful AND NOT speculative)",
        )
    )
    return (
        attempt_stats.filter("copy_ms IS NOT NULL")
        .withColumn(
            "copy_won", expr("nvl(copy_done < original_done, copy_done IS NOT NULL)")
        )
        .groupBy("subject_table")
        .agg(
            *alias_columns(
                speculated_tasks="count(*)",
                won_by_copy="count_if(copy_won)",
                win_rate="count_if(copy_won) / count(*)",
                copy_ms="sum(copy_ms)",
                futile_ms="sum(if(copy_won, 0, copy_ms))",
            )
        )
    )


def compute_host_health(tasks: DataFrame) -> DataFrame:
    """Compute each host's task failure rate and the slowdown of its successful tasks relative to stage medians."""
    medians = exact_quantiles(
        tasks.filter("successful"), _STAGE_KEY, median_duration=median("duration")
    )
    stage_host_stats = tasks.groupBy(*_STAGE_KEY, "host").agg(
        *alias_columns(
            attempts="count(*)",
            successes="count_if(successful)",
            off_node=f"count_if(task_locality IN {_OFF_NODE_LOCALITIES})",
            taken_ms="sum(duration) FILTER (WHERE successful)",
        )
    )
    expected_ms_sql = "sum(successes * CAST(median_duration AS decimal(19, 0)))"
    return (
        join_null_safe(stage_host_stats, medians, _STAGE_KEY, "left")
        .groupBy("host")
        .agg(
            *alias_columns(
                tasks="sum(attempts)",
                unsuccessful_tasks="sum(attempts - successes)",
                failure_rate="sum(attempts - successes) / sum(attempts)",
                non_local_share="sum(off_node) / sum(attempts)",
                slowdown=f"if({expected_ms_sql} > 0, sum(taken_ms) / double({expected_ms_sql}), NULL)",
            )
        )
    )


def estimate_task_quantiles(
    tasks: DataFrame, metric_columns: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Estimate p50, p95 and p99 of successful tasks per table and metric, using bounded-size quantile sketches."""
    accuracy = math.ceil(1 / rank_error)
    summaries = [
        struct(
            lit(name).alias("measure_name"),
            F.max(name).alias("max_value"),
            percentile_approx(name, [0.5, 0.95, 0.99], accuracy).alias("estimates"),
        )
        for name in metric_columns
    ]
    return (
        tasks.filter("successful")
        .groupBy("subject_table")
        .agg(*alias_columns(tasks="count(*)", summaries=array(*summaries)))
        .select("subject_table", "tasks", inline("summaries"))
        .select(
            "subject_table",
            "measure_name",
            "tasks",
            "max_value",
            *alias_columns(p50="estimates[0]", p95="estimates[1]", p99="estimates[2]"),
        )
    )


def _filter_successful_tasks(tasks: DataFrame) -> DataFrame:
    return tasks.filter("successful").withColumn("input_bytes", expr(INPUT_BYTES))
