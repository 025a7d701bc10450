"""Telemetry reports over a data directory containing ``event_log``, ``task_history`` and ``stage_history``."""

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from lakegauge.functions.expressions import alias_columns
from lakegauge.operators.combine import merge_summaries
from lakegauge.operators.lineage import RUN_METADATA_COLUMNS
from lakegauge.quality.trends import count_daily_runs
from lakegauge.session import STANDARD_SETTINGS
from lakegauge.sources.scratch import create_scratch_folder
from lakegauge.sources.tables import load_table
from lakegauge.sources.versioned import VersionedTable
from lakegauge.telemetry import (
    advice,
    applications,
    costs,
    facts,
    models,
    profiles,
    skew,
    stage_graph,
    timelines,
)
from lakegauge.telemetry.columns import INPUT_BYTES

# Models are trained on runs before this date and evaluated on the rest.
IS_TRAINING_RUN = "execution_date < DATE '2025-06-01'"

_TASK_KEY = ("execution_id", "stage_id", "task_index", "launch_time")


def event_log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse job, stage and task events from all logs into typed rows, including rows for malformed lines."""
    return applications.parse_scheduling_events(_load_event_log(spark, data_dir))


def event_log_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate lines, malformed lines and missing start or end events in each application's log."""
    return applications.summarize_log_quality(_load_event_log(spark, data_dir))


def task_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return timing, CPU, GC, spill, input, output and shuffle metrics for every finished task in the logs."""
    return facts.task_facts(facts.work_events(_load_event_log(spark, data_dir)))


def measured_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return task facts for the stages run by the ``measured`` job group."""
    return facts.task_facts(
        facts.work_events(_load_event_log(spark, data_dir)), job_group="measured"
    )


def stage_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every completed stage attempt in the logs with its summed task metrics."""
    return facts.stage_facts(facts.parse_stage_events(_load_event_log(spark, data_dir)))


def application_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each logged application's name, user, timing, state and workload."""
    return applications.summarize_applications(_load_event_log(spark, data_dir))


def job_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each logged job's group, outcome, duration and number of executed stages."""
    return applications.summarize_jobs(_load_event_log(spark, data_dir))


def sql_execution_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate task time, input, shuffle and spill per SQL execution."""
    return applications.summarize_sql_costs(_load_event_log(spark, data_dir))


def wasted_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failed and killed task attempts and their wasted task time by cause."""
    return applications.summarize_task_failures(_load_event_log(spark, data_dir))


def executor_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each executor's allocated core time with the time its tasks used."""
    return applications.summarize_executor_usage(_load_event_log(spark, data_dir))


def session_settings_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find application settings that differ from the standard session configuration."""
    return applications.find_config_drift(
        _load_event_log(spark, data_dir), STANDARD_SETTINGS
    )


def stage_critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the critical path (longest dependency chain) ending at each stage."""
    return stage_graph.compute_critical_paths(_load_event_log(spark, data_dir))


def failed_stage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stages that depend directly or transitively on a stage with a failed attempt."""
    return stage_graph.compute_failure_impact(_load_event_log(spark, data_dir))


def tuning_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend partition, memory and executor settings per application, with evidence and estimated savings."""
    return advice.recommend_settings(
        _load_event_log(spark, data_dir), load_table(spark, data_dir, "launch_settings")
    )


def stage_task_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stages whose totals differ between the task history and the stage history."""
    return costs.find_stage_total_mismatches(
        _load_task_history(spark, data_dir), _load_stage_history(spark, data_dir)
    )


def repeated_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs duplicated in the task history and report how much the duplicates inflate their cost."""
    return costs.find_runs_with_duplicates(_load_task_history(spark, data_dir))


def table_daily_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine data quality results and run costs per table and day."""
    summaries = [
        count_daily_runs(load_table(spark, data_dir, "check_history")),
        costs.compute_daily_cost(_load_task_history(spark, data_dir)),
    ]
    return merge_summaries(summaries, ["subject_table", "report_day"]).fillna(0)


def stage_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure task duration skew and input skew per stage."""
    return skew.compute_stage_skew(_load_task_history(spark, data_dir))


def straggler_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each stage's straggler tasks and flag those explained by data skew."""
    return skew.find_stragglers(_load_task_history(spark, data_dir))


def speculation_payoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the effectiveness of speculative execution per table."""
    return skew.summarize_speculation(_load_task_history(spark, data_dir))


def host_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each host's task failure rate and slowdown relative to the stage medians."""
    return skew.compute_host_health(_load_task_history(spark, data_dir))


def approx_task_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 of task duration, memory and shuffle read per table, for executor sizing."""
    metric_columns = ["duration", "peak_execution_memory", "shuffle_total_bytes_read"]
    return skew.estimate_task_quantiles(
        _load_task_history(spark, data_dir), metric_columns
    )


def costliest_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three call sites by executor time for each table."""
    return costs.get_top_stage_names(_load_stage_history(spark, data_dir))


def weekly_resource_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down task time into CPU, GC, shuffle wait and scheduling by table and week, with subtotals."""
    return costs.compute_weekly_usage(_load_task_history(spark, data_dir))


def run_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's cost with preceding runs of the same table and flag regressions."""
    return costs.detect_regressions(_load_stage_history(spark, data_dir))


def run_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrency, mean concurrency and idle time per run."""
    return timelines.compute_run_concurrency(_load_task_history(spark, data_dir))


def cluster_load_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute cluster load for capacity planning."""
    return timelines.compute_load_per_minute(_load_task_history(spark, data_dir))


def host_contention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many other runs shared a host with each run, and for how long."""
    return timelines.compute_host_contention(_load_task_history(spark, data_dir))


def task_runtime_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a task runtime model on earlier runs and score the successful tasks of later runs."""
    model, held_out = _split_and_train(spark, data_dir, models.train_runtime_model)
    scored = models.predict_runtime(model, held_out.filter("successful"))
    return scored.select(
        *_TASK_KEY,
        "executor_run_time",
        *alias_columns(input_bytes=INPUT_BYTES),
        "predicted_ms",
    )


def task_failure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a task failure model on earlier runs and score the task attempts of later runs."""
    scored = models.predict_failure(
        *_split_and_train(spark, data_dir, models.train_failure_model)
    )
    return scored.select(
        *_TASK_KEY,
        "host",
        *alias_columns(unsuccessful="NOT successful"),
        "failure_risk",
    )


def stage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all recorded stages into five resource profiles so that similar stages can be tuned together."""
    return profiles.cluster_stages(
        _load_stage_history(spark, data_dir),
        VersionedTable(spark, create_scratch_folder(spark, "profiles")),
    )


def _split_and_train(
    spark: SparkSession,
    data_dir: str,
    train: Callable[[DataFrame, str], PipelineModel | None],
) -> tuple[PipelineModel | None, DataFrame]:
    """Fit a model on the training runs and return it with the held-out tasks."""
    tasks = _load_task_history(spark, data_dir)
    model = train(
        tasks.filter(IS_TRAINING_RUN),
        f"{create_scratch_folder(spark, 'model')}/pipeline",
    )
    return model, tasks.filter(f"NOT {IS_TRAINING_RUN}")


def _load_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "event_log")


def _load_task_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "task_history")


def _load_stage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "stage_history")
