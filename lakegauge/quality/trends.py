"""Reports on the check result history: current status, weekly pass rates, incidents and days without a run.

Each report first deduplicates the history by run, so a run that was stored twice is counted once.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_date

from lakegauge.functions.expressions import alias_columns
from lakegauge.functions.times import week_start
from lakegauge.operators.gaps import find_date_gaps
from lakegauge.operators.ordered import OrderedGroups, sum_preceding
from lakegauge.quality.checks import SUCCESS

_CHECK_KEY = ("subject_table", "check_name")
_CONSTRAINT_KEY = (*_CHECK_KEY, "constraint_name")
_IS_FAILURE = f"constraint_status != '{SUCCESS}'"


def get_current_status(history: DataFrame) -> DataFrame:
    """Return the latest run, its failed constraint count and the last pass time for each table and check."""
    runs = history.groupBy(*_CHECK_KEY, "execution_id").agg(
        *alias_columns(
            execution_ts="max(execution_ts)",
            failed_constraints=f"count(DISTINCT if({_IS_FAILURE}, constraint_name, NULL))",
        )
    )
    checks = runs.groupBy(*_CHECK_KEY).agg(
        *alias_columns(
            runs="count(*)",
            latest="max(struct(execution_ts, execution_id, failed_constraints))",
            last_pass_ts="max(execution_ts) FILTER (WHERE failed_constraints = 0)",
        )
    )
    latest_run_columns = [
        "latest.execution_id",
        "latest.execution_ts",
        "latest.failed_constraints",
    ]
    return checks.select(*_CHECK_KEY, "runs", *latest_run_columns, "last_pass_ts")


def compute_weekly_pass_rates(history: DataFrame) -> DataFrame:
    """Compute the pass rate per constraint and week, along with the previous calendar week's rate."""
    weekly_rates = (
        history.groupBy(
            *_CONSTRAINT_KEY,
            *alias_columns(week_start=week_start("execution_ts")),
            "execution_id",
        )
        .agg(*alias_columns(failed=f"bool_or({_IS_FAILURE})"))
        .groupBy(*_CONSTRAINT_KEY, "week_start")
        .agg(
            *alias_columns(
                runs="count(*)",
                failed_runs="count_if(failed)",
                pass_rate="count_if(NOT failed) / count(*)",
            )
        )
    )
    # Window partitions stay small because each constraint has only one row per week.
    previous_week_window = (
        Window.partitionBy(*_CONSTRAINT_KEY)
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return weekly_rates.withColumn(
        "previous_pass_rate", F.max("pass_rate").over(previous_week_window)
    )


def find_incidents(history: DataFrame) -> DataFrame:
    """Group each constraint's consecutive failed runs into incidents, with the recovery time if there is one.

    Uses gaps and islands: consecutive failures and the pass that follows them share the same count of prior passes.
    """
    runs = history.groupBy(*_CONSTRAINT_KEY, "execution_id").agg(
        *alias_columns(run_ts="max(execution_ts)", failed=f"bool_or({_IS_FAILURE})")
    )
    results = history.withColumnRenamed("execution_ts", "run_ts")
    ordered_runs = OrderedGroups.of(
        runs, _CONSTRAINT_KEY, ["run_ts", "execution_id"], source=results
    )
    return (
        ordered_runs.with_running(passes_before=sum_preceding("int(NOT failed)"))
        .rows.groupBy(*_CONSTRAINT_KEY, "passes_before")
        .agg(
            *alias_columns(
                first_execution_id="min_by(execution_id, struct(run_ts, execution_id))",
                started_ts="min(run_ts)",
                last_failed_ts="max(run_ts) FILTER (WHERE failed)",
                failed_runs="count_if(failed)",
                recovered_ts="max(run_ts) FILTER (WHERE NOT failed)",
            )
        )
        .filter("failed_runs > 0")
        .drop("passes_before")
    )


def find_unchecked_days(history: DataFrame) -> DataFrame:
    """Find the days without a quality run for each table. A check that stops running keeps showing a stale status."""
    run_days = history.select(
        "subject_table", *alias_columns(run_day="date(execution_ts)")
    ).distinct()
    return find_date_gaps(run_days, "subject_table", "run_day", checked_days="count(*)")


def count_daily_runs(history: DataFrame) -> DataFrame:
    """Count all quality runs, and those with a failed constraint, per table and day."""
    return (
        history.groupBy(
            "subject_table",
            *alias_columns(report_day="date(execution_ts)"),
            "execution_id",
        )
        .agg(*alias_columns(failed=f"bool_or({_IS_FAILURE})"))
        .groupBy("subject_table", "report_day")
        .agg(
            *alias_columns(
                quality_runs="count(*)", failed_quality_runs="count_if(failed)"
            )
        )
    )
