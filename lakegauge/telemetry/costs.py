"""Cost trends, cost breakdowns and performance regressions for each table's runs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    row_number,
    try_divide,
)

from lakegauge.functions.expressions import alias_columns, sum_aggregates
from lakegauge.functions.times import week_start
from lakegauge.operators.combine import merge_summaries
from lakegauge.operators.ordered import OrderedGroups
from lakegauge.sources.scratch import materialize

# Time metrics that are reported as a fraction of task duration.
_TIME_SHARES = {
    "cpu_share": "executor_cpu_time",
    "gc_share": "jvm_gc_time",
    "fetch_wait_share": "shuffle_fetch_wait_time",
    "scheduler_share": "scheduler_delay",
}


def get_top_stage_names(stages: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each table's ``top_n`` stage names (call sites) by executor run time, with their share of its total."""
    cost_cols = (
        "executor_run_time",
        "jvm_gc_time",
        "disk_bytes_spilled",
        "shuffle_bytes_written",
    )
    call_site_costs = stages.groupBy("subject_table", "stage_name").agg(
        *alias_columns(attempts="count(*)", **sum_aggregates(*cost_cols))
    )
    table_totals = stages.groupBy("subject_table").agg(
        *alias_columns(table_time="sum(executor_run_time)")
    )
    # Spark applies the rank filter per partition before the window shuffle, so many stage names do not cause skew.
    rank_window = Window.partitionBy("subject_table").orderBy(
        desc("executor_run_time"), asc_nulls_last("stage_name")
    )
    return (
        call_site_costs.withColumn("cost_rank", row_number().over(rank_window))
        .filter(col("cost_rank") <= top_n)
        .join(table_totals, "subject_table")
        .withColumn("time_share", try_divide("executor_run_time", "table_time"))
        .select(
            "subject_table",
            "cost_rank",
            "stage_name",
            "attempts",
            *cost_cols,
            "time_share",
        )
    )


def compute_weekly_usage(tasks: DataFrame) -> DataFrame:
    """Aggregate task usage by table and week, with subtotals for each and a grand total, labeled by ``grain``."""
    group_cols = ("subject_table", "week_start")
    usage_aggs = {
        **sum_aggregates(
            "duration", "bytes_read", "shuffle_bytes_written", "disk_bytes_spilled"
        ),
        "peak_execution_memory": "max(peak_execution_memory)",
    }
    # Pre-aggregate to weekly totals because the cube expands each input row into four.
    weekly_totals = tasks.groupBy(
        "subject_table", *alias_columns(week_start=week_start("execution_date"))
    ).agg(
        *alias_columns(
            tasks="count(*)", **usage_aggs, **sum_aggregates(*_TIME_SHARES.values())
        )
    )
    share_aggs = {
        share_col: f"try_divide(sum({time_col}), sum(duration))"
        for share_col, time_col in _TIME_SHARES.items()
    }
    grain_expr = "elt(int(grouping_id()) + 1, 'table_week', 'table', 'week', 'all')"
    usage_cube = weekly_totals.cube(*group_cols).agg(
        *alias_columns(grain=grain_expr, tasks="sum(tasks)", **usage_aggs, **share_aggs)
    )
    return usage_cube.select("grain", *group_cols, "tasks", *usage_aggs, *share_aggs)


def compute_daily_cost(tasks: DataFrame) -> DataFrame:
    """Aggregate measured run counts and task metrics by table and day."""
    return tasks.groupBy(
        "subject_table", *alias_columns(report_day="execution_date")
    ).agg(
        *alias_columns(
            measured_runs="count(DISTINCT execution_id)",
            tasks="count(*)",
            unsuccessful_tasks="count_if(NOT successful)",
            **sum_aggregates("executor_run_time", "records_written"),
        )
    )


def detect_regressions(
    stages: DataFrame,
    lookback_runs: int = 10,
    min_baseline_runs: int = 3,
    slowdown_factor: float = 1.5,
) -> DataFrame:
    """Compare each run with the median of the same table's previous ``lookback_runs`` runs.

    A run is flagged as ``regressed`` if its executor run time exceeds ``slowdown_factor`` times the median and the
    baseline has at least ``min_baseline_runs`` runs.
    """
    runs = materialize(
        stages.distinct()
        .groupBy("subject_table", "execution_id")
        .agg(
            *alias_columns(
                start_ms="min(submission_time)",
                **sum_aggregates("executor_run_time", "bytes_read"),
            )
        )
    )
    ordered_runs = OrderedGroups.of(
        runs, ["subject_table"], ["start_ms", "execution_id"]
    )
    return ordered_runs.with_preceding(
        "before", "struct(executor_run_time, bytes_read)", lookback_runs
    ).rows.select(
        *runs.columns,
        *alias_columns(
            baseline_runs="size(before)",
            baseline_time=_array_median_sql("before.executor_run_time"),
            baseline_bytes=_array_median_sql("before.bytes_read"),
            regressed=f"baseline_runs >= {min_baseline_runs:d} AND executor_run_time > {slowdown_factor:f}BD * baseline_time",
        ),
    )


def find_stage_total_mismatches(tasks: DataFrame, stages: DataFrame) -> DataFrame:
    """Reconcile the task and stage histories, returning stages whose totals differ or that are missing from one side."""
    stage_keys = ["execution_id", "stage_id"]
    summaries = [
        facts.groupBy(*stage_keys).agg(
            count("*").alias(f"{source}_rows"),
            F.sum("executor_run_time").alias(f"{source}_run_time"),
            F.sum("bytes_read").alias(f"{source}_bytes_read"),
        )
        for source, facts in (("task", tasks), ("stage", stages))
    ]
    finding_expr = """CASE
        WHEN task_rows = 0 THEN 'no_tasks'
        WHEN stage_rows = 0 THEN 'no_stage'
        WHEN task_run_time != stage_run_time OR task_bytes_read != stage_bytes_read THEN 'totals_differ' END"""
    total_cols = [
        f"{source}_{metric}"
        for metric in ("rows", "run_time", "bytes_read")
        for source in ("task", "stage")
    ]
    comparison = (
        merge_summaries(summaries, stage_keys)
        .fillna(0, total_cols)
        .select(*stage_keys, *total_cols, *alias_columns(finding=finding_expr))
    )
    return comparison.filter("finding IS NOT NULL")


def find_runs_with_duplicates(facts: DataFrame) -> DataFrame:
    """Return the runs in a task or stage history that contain duplicate rows, which inflate their rollups.

    ``whole_copies`` is the number of times the entire run was stored, and ``surplus_run_time`` is the executor run
    time added by the duplicates.
    """
    duplicate_aggs = alias_columns(
        stored_rows="sum(copies)",
        distinct_rows="count(*)",
        whole_copies="min(copies)",
        surplus_run_time="sum((copies - 1) * executor_run_time)",
    )
    row_counts = facts.groupBy(*facts.columns).agg(*alias_columns(copies="count(*)"))
    return (
        row_counts.groupBy("subject_table", "execution_id")
        .agg(*duplicate_aggs)
        .filter("stored_rows > distinct_rows")
    )


def _array_median_sql(array_expr: str) -> str:
    """Return a SQL expression for the lower median of a small array. Evaluates to null if the array is empty."""
    return f"get(sort_array({array_expr}), int((size({array_expr}) - 1) div 2))"
