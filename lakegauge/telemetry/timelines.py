"""Task timeline analysis: run concurrency, cluster load and host contention.

Intervals are half-open: [start, end). Overlaps are counted with a sweep line over the endpoints in time order,
which avoids a pairwise interval join.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lakegauge.functions.expressions import alias_columns
from lakegauge.functions.times import (
    DAY_MS,
    MINUTE_MS,
    period_number,
    millis_to_timestamp,
)
from lakegauge.operators.ordered import OrderedGroups, max_preceding, sum_preceding
from lakegauge.sources.scratch import materialize

# Time since the previous endpoint, counted only if two or more runs were active on the host.
_CONTENDED_MS_SQL = "if(begun - ended >= 2, at_ms - since_ms, 0)"


def compute_run_concurrency(tasks: DataFrame) -> DataFrame:
    """Compute each run's peak and mean number of concurrent tasks, and its idle time."""
    endpoints = _explode_interval_endpoints(
        tasks.filter("finish_time > launch_time"), "launch_time", "finish_time"
    )
    deltas = endpoints.groupBy("execution_id", "at_ms").agg(
        *alias_columns(step="sum(step)")
    )
    # Each row covers the segment since the previous timestamp, during which `running` is constant.
    segments = OrderedGroups.of(
        deltas, ["execution_id"], ["at_ms"], source=endpoints
    ).with_running(running=sum_preceding("step"), since_ms=max_preceding("at_ms"))
    return (
        segments.rows.withColumn("length", expr("at_ms - since_ms"))
        .groupBy("execution_id")
        .agg(
            *alias_columns(
                elapsed_ms="sum(length)",
                busy_ms="sum(if(running > 0, length, 0))",
                idle_ms="sum(if(running > 0, 0, length))",
                longest_idle_ms="max(if(running > 0, 0, length))",
                peak_tasks="max(running)",
                mean_tasks="sum(double(running) * length) / sum(if(running > 0, length, 0))",
            )
        )
    )


def compute_load_per_minute(tasks: DataFrame, max_task_ms: int = DAY_MS) -> DataFrame:
    """Aggregate task time and task, run and host counts for each minute with activity.

    Tasks longer than ``max_task_ms`` are treated as clock errors and excluded.
    """
    first_minute = period_number("launch_time", MINUTE_MS)
    last_minute = period_number("finish_time - 1", MINUTE_MS)
    start = f"minute * {MINUTE_MS}"
    end = f"(minute + 1) * {MINUTE_MS}"
    return (
        tasks.filter(
            f"try_subtract(finish_time, launch_time) BETWEEN 1 AND {max_task_ms:d}"
        )
        .withColumn("minute", expr(f"explode(sequence({first_minute}, {last_minute}))"))
        .groupBy("minute", "execution_id", "host")
        .agg(
            *alias_columns(
                task_ms=f"sum(least(finish_time, {end}) - greatest(launch_time, {start}))",
                tasks="count(*)",
            )
        )
        .groupBy(*alias_columns(minute_start=millis_to_timestamp(start)))
        .agg(
            *alias_columns(
                task_ms="sum(task_ms)",
                tasks="sum(tasks)",
                runs="count(DISTINCT execution_id)",
                hosts="count(DISTINCT host)",
            )
        )
    )


def compute_host_contention(tasks: DataFrame) -> DataFrame:
    """Compute the active interval, number of overlapping runs and overlap duration per run and host.

    An interval's overlap count is the number of intervals that start before it ends, minus those that end by its
    start, minus one for itself. Its shared time is the increase in the host's cumulative contended time over it.
    """
    run_intervals = materialize(
        tasks.filter("host IS NOT NULL AND finish_time > launch_time")
        .groupBy("host", "execution_id")
        .agg(*alias_columns(start_ms="min(launch_time)", end_ms="max(finish_time)"))
    )
    # Ordering by step puts an end before a start with the same timestamp.
    sweep = (
        OrderedGroups.of(
            _explode_interval_endpoints(run_intervals, "start_ms", "end_ms"),
            ["host"],
            ["at_ms", "step", "execution_id"],
        )
        .with_running(
            begun=sum_preceding("int(step > 0)"),
            ended=sum_preceding("int(step < 0)"),
            since_ms=max_preceding("at_ms"),
        )
        .with_running(crowded_earlier=sum_preceding(_CONTENDED_MS_SQL))
    )
    return sweep.rows.groupBy("execution_id", "host").agg(
        *alias_columns(
            start_ms="min(at_ms)",
            end_ms="max(at_ms)",
            other_runs="sum(if(step < 0, begun, -ended)) - 1",
            shared_ms=f"sum(-step * (crowded_earlier + {_CONTENDED_MS_SQL}))",
        )
    )


def _explode_interval_endpoints(
    intervals: DataFrame, start_column: str, end_column: str
) -> DataFrame:
    """Explode each interval into two rows, with a ``step`` of 1 at its start and -1 at its end."""
    endpoints = expr(
        f"inline(array(struct({start_column} AS at_ms, 1 AS step), struct({end_column} AS at_ms, -1 AS step)))"
    )
    return intervals.select("*", endpoints).drop(start_column, end_column)
