"""Tests for task and stage history reports, using small inputs and hand-computed expected results."""

from datetime import date, datetime

from lakegauge.telemetry import queries
from tests.support import assert_rows, table

SUNDAY = date(2025, 3, 9)
MONDAY = date(2025, 3, 10)


def test_stage_task_reconcile_reports_mismatches(report):
    columns = "stage_id executor_run_time bytes_read"
    tasks = table(columns, (1, 2, 3), (1, 2, 3), (2, 5, 5), (3, 1, 1))
    stages = table(columns, (1, 4, 6), (2, 5, 6), (4, 0, 0))
    assert_rows(
        report(queries.stage_task_reconcile, task_history=tasks, stage_history=stages),
        [
            ("", 2, 1, 1, 5, 5, 5, 6, "totals_differ"),
            ("", 3, 1, 0, 1, 0, 1, 0, "no_stage"),
            ("", 4, 0, 1, 0, 0, 0, 0, "no_tasks"),
        ],
    )


def test_repeated_runs_detects_full_and_partial_duplicates(report):
    rows = [("twice", 0, 5), ("twice", 1, 7)] * 2 + [
        ("part", 0, 3),
        ("part", 0, 3),
        ("part", 1, 9),
        ("once", 0, 1),
    ]
    result = report(
        queries.repeated_runs,
        task_history=table("execution_id task_index executor_run_time", *rows),
    )
    assert_rows(result, [("", "twice", 4, 2, 2, 12), ("", "part", 3, 2, 1, 3)])


def test_daily_health_includes_dates_from_either_history(report):
    end_of_day = datetime(2025, 3, 9, 23, 59, 59, 999_999)
    midnight = datetime(2025, 3, 10)
    checks = [
        ("a", end_of_day, "Success"),
        ("a", end_of_day, "Failure"),
        ("b", end_of_day, "Success"),
        ("a", midnight, "Success"),
    ]
    tasks = [
        (MONDAY, True, 4, 1),
        (MONDAY, False, 6, 0),
        (date(2025, 3, 11), True, 1, 2),
    ]
    result = report(
        queries.table_daily_health,
        check_history=table("execution_id execution_ts constraint_status", *checks),
        task_history=table(
            "execution_date successful executor_run_time records_written", *tasks
        ),
    )
    assert_rows(
        result.drop("subject_table"),
        [
            (SUNDAY, 2, 1, 0, 0, 0, 0, 0),
            (MONDAY, 1, 0, 1, 2, 1, 10, 1),
            (date(2025, 3, 11), 0, 0, 1, 1, 0, 1, 2),
        ],
    )


def test_costliest_stages_returns_top_three_with_nulls_last_on_ties(report):
    rows = [
        ("t", "big", 20),
        ("t", "big", 20),
        ("t", None, 20),
        ("t", "a", 20),
        ("t", "Z", 20),
        ("idle", None, 0),
    ]
    assert_rows(
        report(
            queries.costliest_stages,
            stage_history=table("subject_table stage_name executor_run_time", *rows),
        ),
        [
            ("t", 1, "big", 2, 40, 0, 0, 0, 0.4),
            ("t", 2, "Z", 1, 20, 0, 0, 0, 0.2),
            ("t", 3, "a", 1, 20, 0, 0, 0, 0.2),
            ("idle", 1, None, 1, 0, 0, 0, 0, None),
        ],
    )


def test_weekly_resource_use_starts_weeks_on_monday_and_includes_all_four_grains(
    report,
):
    columns = (
        "subject_table execution_date duration executor_cpu_time peak_execution_memory"
    )
    tasks = table(
        columns,
        ("t", SUNDAY, 0, 1, 9),
        ("t", MONDAY, 10, 4, 2),
        ("u", MONDAY, 10, 0, 3),
    )
    result = report(queries.weekly_resource_use, task_history=tasks)
    assert_rows(
        result.select(
            "grain",
            "subject_table",
            "week_start",
            "tasks",
            "peak_execution_memory",
            "cpu_share",
        ),
        [
            ("table_week", "t", date(2025, 3, 3), 1, 9, None),
            ("table_week", "t", MONDAY, 1, 2, 0.4),
            ("table_week", "u", MONDAY, 1, 3, 0.0),
            ("table", "t", None, 2, 9, 0.5),
            ("table", "u", None, 1, 3, 0.0),
            ("week", None, date(2025, 3, 3), 1, 9, None),
            ("week", None, MONDAY, 2, 3, 0.2),
            ("all", None, None, 3, 9, 0.25),
        ],
    )


def test_regression_requires_three_prior_runs_and_over_150_percent_of_median(report):
    runs = [
        ("b", 1, 10),
        ("a", 1, 10),
        ("c", 2, 99),
        ("d", 3, 15),
        ("d", 3, 15),
        ("e", 4, 16),
    ]
    stages = table("execution_id submission_time executor_run_time", *runs)
    assert_rows(
        report(queries.run_regressions, stage_history=stages).drop(
            "subject_table", "bytes_read", "baseline_bytes"
        ),
        [
            ("a", 1, 10, 0, None, False),
            ("b", 1, 10, 1, 10, False),
            ("c", 2, 99, 2, 10, False),
            ("d", 3, 15, 3, 10, False),
            ("e", 4, 16, 4, 10, True),
        ],
    )


def test_skew_uses_lower_quantiles_of_successful_tasks(report):
    rows = [
        (1, True, 10, 1),
        (1, True, 20, 2),
        (1, True, 30, 2),
        (1, True, 80, 7),
        (1, False, 999, 99),
    ]
    tasks = table(
        "stage_id successful duration bytes_read",
        *rows,
        (2, True, -5, 0),
        (3, False, 1, 1),
    )
    assert_rows(
        report(queries.stage_skew, task_history=tasks),
        [
            ("", 1, 4, 10, 20, 30, 80, 2, 7, 4.0, 3.5),
            ("", 2, 1, -5, -5, -5, -5, 0, 0, None, None),
        ],
    )


def test_approx_task_quantiles_are_exact_for_small_input(report):
    rows = [*[(True, -1)] * 6, *[(True, 5)] * 24, (True, 9), (False, 99)]
    result = report(
        queries.approx_task_quantiles, task_history=table("successful duration", *rows)
    )
    zero_metric_rows = [
        ("", metric, 31, 0, 0, 0, 0)
        for metric in ("peak_execution_memory", "shuffle_total_bytes_read")
    ]
    assert_rows(result, [("", "duration", 31, 9, 5, 5, 9), *zero_metric_rows])


def test_straggler_requires_over_three_times_median_and_at_least_four_tasks_in_stage(
    report,
):
    rows = [
        *[(1, 10, 2)] * 4,
        (1, 30, 99),
        (1, 31, 6),
        (1, 32, 7),
        (2, 1, 0),
        (2, 1, 0),
        (2, 50, 0),
    ]
    tasks = table(
        "stage_id duration shuffle_total_bytes_read", *rows, successful=True, host=None
    )
    assert_rows(
        report(queries.straggler_tasks, task_history=tasks),
        [("", 1, 0, None, 31, 10, 6, False), ("", 1, 0, None, 32, 10, 7, True)],
    )


def test_speculative_attempt_wins_only_if_it_succeeds_strictly_before_original(report):
    original_attempts = [(index, False, True, 10, 99) for index in range(4)]
    speculative_attempts = [
        (0, True, True, 9, 4),
        (1, True, True, 10, 2),
        (2, True, False, 1, -3),
    ]
    tasks = table(
        "task_index speculative successful finish_time duration",
        *original_attempts,
        *speculative_attempts,
    )
    assert_rows(
        report(queries.speculation_payoff, task_history=tasks),
        [("", 3, 1, 1 / 3, 6, 2)],
    )


def test_host_health_compares_task_duration_to_stage_median(report):
    rows = [
        ("fast", True, 10, 2),
        ("slow", True, 30, 3),
        ("slow", False, 500, 4),
        (None, False, 1, 0),
    ]
    assert_rows(
        report(
            queries.host_health,
            task_history=table("host successful duration task_locality", *rows),
        ),
        [
            ("fast", 1, 0, 0.0, 0.0, 1.0),
            ("slow", 2, 1, 0.5, 1.0, 3.0),
            (None, 1, 1, 1.0, 0.0, None),
        ],
    )


def test_adjacent_task_intervals_are_not_concurrent(report):
    tasks = table(
        "launch_time finish_time",
        (0, 10),
        (0, 10),
        (10, 20),
        (25, 30),
        (40, 50),
        (90, 90),
        (99, 1),
    )
    assert_rows(
        report(queries.run_concurrency, task_history=tasks),
        [("", 50, 35, 15, 10, 2, 45 / 35)],
    )


def test_cluster_load_is_split_into_minute_buckets(report):
    rows = [
        ("a", "h", 59_999, 120_000),
        ("b", None, 60_000, 60_010),
        ("c", "h", 0, 86_400_001),
        ("d", "h", 5, 5),
    ]
    assert_rows(
        report(
            queries.cluster_load_timeline,
            task_history=table("execution_id host launch_time finish_time", *rows),
        ),
        [
            (datetime(1970, 1, 1), 1, 1, 1, 1),
            (datetime(1970, 1, 1, 0, 1), 60_010, 2, 2, 1),
        ],
    )


def test_host_contention_counts_overlapping_time_once(report):
    rows = [
        ("a", "h", 0, 1),
        ("a", "h", 90, 100),
        ("b", "h", 10, 30),
        ("c", "h", 20, 40),
        ("d", "h", 100, 110),
    ]
    tasks = table("execution_id host launch_time finish_time", *rows, ("e", None, 0, 9))
    assert_rows(
        report(queries.host_contention, task_history=tasks).drop("host"),
        [
            ("a", 0, 100, 2, 30),
            ("b", 10, 30, 2, 20),
            ("c", 20, 40, 2, 20),
            ("d", 100, 110, 0, 0),
        ],
    )
