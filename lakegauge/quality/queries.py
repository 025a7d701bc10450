"""Reports on past data quality runs, based on the ``check_history`` and ``metric_saves`` tables in a data directory."""

from datetime import date, datetime, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakegauge.quality import series, trends
from lakegauge.quality.checks import with_check_status
from lakegauge.quality.repository import (
    MetricsRepository,
    ResultFilter,
    flatten,
    filter_results,
    get_latest_saves,
)
from lakegauge.sources.history import append_history, append_new_runs, read_history
from lakegauge.sources.scratch import create_scratch_folder
from lakegauge.sources.tables import load_table, table_path
from lakegauge.warehouse.reconcile import deduplicate_loads

SAVE_BATCHES = 3
SPRING_IN_PRODUCTION = ResultFilter(
    {"env": "prod"}, start=datetime(2025, 4, 1), end=datetime(2025, 6, 1)
)
FIRST_FORECAST_DAY = date(2025, 7, 1)

_OUTCOME_COLUMNS = ("check_name", "check_level", "constraint_status")


def save_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all saves into an empty repository, batched by ascending ``save_id``, and return its contents."""
    saves_df = load_table(spark, data_dir, "metric_saves")
    repository = MetricsRepository(
        spark, create_scratch_folder(spark, "repository"), format="parquet"
    )
    min_id, max_id = saves_df.selectExpr(
        "nvl(min(save_id), 0)", "nvl(max(save_id), 0)"
    ).first()
    bounds = [
        min_id + (max_id + 1 - min_id) * batch // SAVE_BATCHES
        for batch in range(SAVE_BATCHES + 1)
    ]
    for start, end in pairwise(bounds):
        repository.save(saves_df.filter(col("save_id").between(start, end - 1)))
    return repository.load().drop("result_ts")


def load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the production metrics for April and May 2025 as a flat table."""
    filtered_df = filter_results(
        load_table(spark, data_dir, "metric_saves"), SPRING_IN_PRODUCTION
    )
    return flatten(get_latest_saves(filtered_df)).drop("save_id", "result_ms")


def recorded_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all runs from the data lake's check history."""
    return read_history(spark, table_path(data_dir, "check_history"))


def restored_check_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the check history, backfilling purged runs from deduplicated warehouse loads."""
    history_path = create_scratch_folder(spark, "history")
    append_history(recorded_checks(spark, data_dir), history_path)
    append_new_runs(
        deduplicate_loads(load_table(spark, data_dir, "warehouse_checks")), history_path
    )
    return read_history(spark, history_path)


def check_status_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the status of each check in each run from its constraint results."""
    run_key = ["subject_table", "execution_id"]
    results_df = with_check_status(
        load_table(spark, data_dir, "check_history")
        .select(*run_key, *_OUTCOME_COLUMNS)
        .distinct(),
        by=run_key,
    )
    return results_df.drop("constraint_status").distinct()


def latest_check_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current status of each check on each table, and when it last passed."""
    return trends.get_current_status(load_table(spark, data_dir, "check_history"))


def constraint_pass_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each constraint's weekly pass rate along with the previous week's rate."""
    return trends.compute_weekly_pass_rates(
        load_table(spark, data_dir, "check_history")
    )


def constraint_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive failures of a constraint into incidents with a start, a length and a recovery time."""
    return trends.find_incidents(load_table(spark, data_dir, "check_history"))


def check_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each table was last checked and how many days had no quality run."""
    return trends.find_unchecked_days(load_table(spark, data_dir, "check_history"))


def metric_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find saved metric values that deviate sharply from their rolling baseline."""
    return series.find_anomalies(load_table(spark, data_dir, "metric_saves"))


def size_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each table's row count for the first week of July 2025, as a baseline for volume checks."""
    return series.forecast_sizes(
        load_table(spark, data_dir, "metric_saves"), FIRST_FORECAST_DAY
    )


def volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each table's row counts in the last week of June 2025 with the forecast and flag anomalies."""
    return series.compare_sizes_to_forecast(
        load_table(spark, data_dir, "metric_saves"),
        FIRST_FORECAST_DAY - timedelta(weeks=1),
    )
