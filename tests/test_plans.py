"""Test the recorded output of end-to-end jobs and their idempotency on restart."""

from dataclasses import replace
from datetime import date, datetime
from unittest.mock import patch

import pytest

from lakegauge.operators.lineage import RUN_METADATA_COLUMNS, Run
from lakegauge.plans import queries
from lakegauge.plans.audited import run_audited_extract
from lakegauge.plans.layout import MetricsZone
from lakegauge.plans.quality import check_references, check_table, publish_quality
from lakegauge.plans.telemetry import (
    measure_workload,
    publish_telemetry,
    record_applications,
)
from lakegauge.prices.basics import raw_price_records
from lakegauge.prices.rules import PRICE_CHECK, PRICE_SUITE
from lakegauge.quality.checks import ERROR
from lakegauge.quality.references import Link
from lakegauge.quality.repository import MetricsRepository
from lakegauge.session import run_concurrently
from lakegauge.sources.history import read_history
from lakegauge.sources.tables import load_table
from lakegauge.warehouse.tables import CHECK_RESULTS, TASK_METRICS, TELEMETRY_TABLES
from tests.support import assert_rows, stop_at_commit

RUN = Run("prices", "run-a", datetime(2025, 7, 1, 8))
STRICT_SUITE = replace(PRICE_SUITE, checks=[replace(PRICE_CHECK, level=ERROR)])


@pytest.fixture
def zone(tmp_path) -> MetricsZone:
    return MetricsZone(str(tmp_path / "metrics"))


@pytest.fixture
def prices(spark, odd_dir):
    return load_table(spark, odd_dir, "prices")


def test_table_checks_run_concurrently_and_are_idempotent(spark, prices, zone):
    for _ in range(2):
        run_concurrently(
            spark,
            lambda name: check_table(
                prices, PRICE_SUITE, Run(name, f"run-{name}"), zone
            ),
            "abc",
        )
    saved_metrics = MetricsRepository(spark, zone.repository).load()
    assert_rows(
        saved_metrics.groupBy("subject_table").count(), [(name, 13) for name in "abc"]
    )
    history = read_history(spark, zone.history(CHECK_RESULTS))
    assert_rows(history.groupBy("subject_table").count(), [(name, 6) for name in "abc"])


def test_orphans_are_counted_quarantined_and_recorded(spark, zone, tmp_path):
    tables = {
        "line": spark.createDataFrame(
            [(1,), (1,), (7,), (7,), (8,), (None,)], "sale int"
        ),
        "sale": spark.createDataFrame(
            [(1, None), (1, None), (None, None)], "id int, shop int"
        ),
    }
    foreign_keys = [
        Link("line", "sale", "sale", "id"),
        Link("sale", "id", "line", "sale"),
        Link("sale", "shop", "sale", "id"),
    ]
    for _ in range(2):
        results = check_references(
            tables, foreign_keys, str(tmp_path / "orphans"), RUN, zone
        )
    assert_rows(
        results.select(
            "child_rows",
            "null_rows",
            "orphan_rows",
            "orphan_keys",
            "match_share",
            "constraint_status",
        ),
        [
            (6, 1, 3, 2, 0.4, "Failure"),
            (3, 1, 0, 0, 1.0, "Success"),
            (3, 3, 0, 0, None, "Failure"),
        ],
    )
    orphans = read_history(spark, str(tmp_path / "orphans" / "line"))
    assert_rows(orphans, [(key, "line.sale", "sale.id") for key in (7, 7, 8)])
    history = read_history(spark, zone.history(CHECK_RESULTS)).select(
        "subject_table", "check_status", "execution_id"
    )
    assert_rows(
        history, [(name, "Warning", "run-a") for name in ("line", "sale", "sale")]
    )


def test_incremental_log_ingestion_matches_single_full_load(
    spark, small_dir, zone, tmp_path
):
    log = load_table(spark, small_dir, "event_log")
    reference_zone = MetricsZone(str(tmp_path / "once"))
    record_applications(log, None, RUN, reference_zone)
    first_half = log.selectExpr(
        "*", "ntile(2) OVER (PARTITION BY app_id ORDER BY line_no) AS half"
    ).filter("half = 1")
    record_applications(first_half, None, RUN, zone)
    partial_task_count = read_history(spark, zone.history(TASK_METRICS)).count()
    with stop_at_commit(3):
        record_applications(log, None, RUN, zone)
    record_applications(log, None, RUN, zone)
    with patch(
        "lakegauge.plans.telemetry.work_events",
        side_effect=AssertionError("a log that has not grown"),
    ):
        for ingested_log in (log, first_half):
            record_applications(ingested_log, None, RUN, zone)
    for table in TELEMETRY_TABLES:
        assert_rows(
            read_history(spark, zone.history(table)),
            read_history(spark, reference_zone.history(table)).collect(),
        )
    assert (
        0 < partial_task_count < read_history(spark, zone.history(TASK_METRICS)).count()
    )


def test_interrupted_runs_are_completed_with_original_run_metadata(
    spark, odd_dir, zone, tmp_path
):
    log = load_table(spark, odd_dir, "event_log")
    reference_zone = MetricsZone(str(tmp_path / "whole"))
    record_applications(log, "measured", RUN, reference_zone)
    tasks = read_history(spark, reference_zone.history(TASK_METRICS))
    tasks.filter("task_index = 0").write.parquet(zone.history(TASK_METRICS))
    record_applications(log, "measured", Run(RUN.subject_table), zone)
    assert_rows(read_history(spark, zone.history(TASK_METRICS)), tasks.collect())
    assert_rows(tasks.select("execution_date").distinct(), [(date(2025, 3, 9),)])


def test_measured_workload_has_consistent_run_metadata_and_totals(spark, zone):
    assert measure_workload(spark, [30, 20, 10], RUN, zone) == 6000
    tasks, task_totals, stages, stage_totals = (
        read_history(spark, zone.history(table)).collect() for table in TELEMETRY_TABLES
    )
    assert (
        len(
            {
                tuple(row[name] for name in RUN_METADATA_COLUMNS)
                for row in tasks + task_totals + stages + stage_totals
            }
        )
        == 1
    )
    assert task_totals[0].num_tasks == stage_totals[0].num_tasks == len(tasks) > 0
    assert stage_totals[0].num_stages == len(stages) == 2
    assert task_totals[0].executor_run_time == stage_totals[0].executor_run_time
    assert task_totals[0].records_read == 30


@pytest.mark.parametrize("folder", ["odd_dir", "empty_dir"])
def test_workload_job_preserves_existing_history_rows(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    (summary,) = queries.measured_workload_job(spark, data_dir).collect()
    existing_counts = [
        load_table(spark, data_dir, name).count()
        for name in ("task_history", "stage_history")
    ]
    assert summary[:5] == (750_000_000, *existing_counts, 2, 1)
    assert summary.new_task_rows >= summary.new_stage_rows >= 1
