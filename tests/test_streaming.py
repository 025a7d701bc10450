"""Tests that streaming jobs match batch results across micro-batches, even if interrupted between a batch's commits."""

from collections.abc import Callable
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lakegauge.functions.times import DAY_MS
from lakegauge.sources.tables import table_path
from lakegauge.sources.versioned import VersionedTable
from lakegauge.streaming import queries
from lakegauge.streaming.quality import follow_daily_metrics, follow_key_uniqueness
from lakegauge.streaming.runner import FileStreamSource
from lakegauge.streaming.telemetry import (
    FIRST_SEEN,
    follow_failure_bursts,
    follow_open_tasks,
    follow_stage_progress,
)
from tests.support import (
    assert_matches_sql,
    assert_rows,
    stop_at_commit,
    table,
    unreadable,
)

NUM_PARTS = 3


@pytest.fixture(autouse=True)
def short_hours(monkeypatch):
    """Give each micro-batch its own partition, as if an hour had passed since the previous batch."""
    monkeypatch.setattr(
        "lakegauge.streaming.telemetry._THIS_HOUR", "unix_millis(current_timestamp())"
    )


def run_with_restart(
    run_job: Callable[[FileStreamSource], object],
    source: str,
    input_dir: Path,
    stopped_commit: int,
):
    """Stream a table in parts, interrupt the job at the given commit, and restart it after writing the last part."""
    arrow_table = pq.read_table(source)
    stream_source = FileStreamSource(str(input_dir), files_per_batch=1)
    input_dir.mkdir()
    for i in range(NUM_PARTS):
        if i == NUM_PARTS - 1:
            with stop_at_commit(stopped_commit):
                run_job(stream_source)
        pq.write_table(
            arrow_table.take(list(range(i, len(arrow_table), NUM_PARTS))),
            input_dir / f"part-{i}.parquet",
        )
    return run_job(stream_source)


@pytest.mark.parametrize(
    ("follow", "source", "query", "stopped_commit"),
    [
        (follow_daily_metrics, "prices", queries.stream_quality_metrics, 2),
        (follow_key_uniqueness, "prices", queries.stream_key_uniqueness, 4),
        (follow_key_uniqueness, "prices", queries.stream_key_uniqueness, 5),
        (follow_key_uniqueness, "prices", queries.stream_key_uniqueness, 6),
        (follow_stage_progress, "event_log", queries.stream_stage_progress, 2),
        (follow_open_tasks, "event_log", queries.stream_open_tasks, 2),
        (follow_failure_bursts, "task_history", queries.stream_host_failure_bursts, 4),
    ],
)
def test_stream_matches_batch_result_after_restart_and_replay(
    spark, odd_dir, tmp_path, follow, source, query, stopped_commit
):
    def run_job(stream_source: FileStreamSource):
        return (
            follow(spark, stream_source, str(tmp_path / "job")).read().drop(FIRST_SEEN)
        )

    result_df = run_with_restart(
        run_job, table_path(odd_dir, source), tmp_path / "feed", stopped_commit
    )
    assert_matches_sql(result_df, query, odd_dir)

    # Delete the last commit log entry to simulate a crash just before it was written, so Spark replays that batch.
    for commit_file in (tmp_path / "job" / "checkpoint" / "commits").glob(
        f"*{NUM_PARTS - 1}*"
    ):
        commit_file.unlink()
    assert_matches_sql(
        run_job(FileStreamSource(str(tmp_path / "feed"))), query, odd_dir
    )


def test_late_failure_event_merges_two_bursts(spark, tmp_path):
    (tmp_path / "feed").mkdir()

    def ingest_failures(*finish_times: int):
        rows = [
            {
                "execution_id": f"run-{finish_time % 2}",
                "host": "h",
                "finish_time": finish_time,
                "successful": False,
            }
            for finish_time in finish_times
        ]
        pq.write_table(
            pa.Table.from_pylist(rows), tmp_path / "feed" / f"{finish_times[0]}.parquet"
        )
        return follow_failure_bursts(
            spark, FileStreamSource(str(tmp_path / "feed")), str(tmp_path / "job")
        ).read()

    assert_rows(
        ingest_failures(0, 0, 300_000, 599_998, 900_000),
        [("h", 0, 0, 2, 1), ("h", 300_000, 599_998, 2, 1)],
    )
    assert_rows(ingest_failures(1), [("h", 0, 599_998, 5, 2)])


def test_late_failure_event_reprocesses_only_partitions_spanned_by_its_burst(
    spark, tmp_path
):
    (tmp_path / "feed").mkdir()

    def ingest_failures(*finish_times: int) -> VersionedTable:
        rows = table(
            "finish_time",
            *zip(finish_times),
            execution_id="run",
            host="h",
            successful=False,
        )
        pq.write_table(
            pa.Table.from_pylist(rows), tmp_path / "feed" / f"{finish_times[0]}.parquet"
        )
        return follow_failure_bursts(
            spark, FileStreamSource(str(tmp_path / "feed")), str(tmp_path / "job")
        )

    noon = DAY_MS // 2
    # One burst on day 0, one from day 1 to day 3, and one on day 4.
    burst_times = range(2 * DAY_MS - 200_000, 3 * DAY_MS + 1, 200_000)
    bursts_table = ingest_failures(
        noon, noon, *burst_times, 4 * DAY_MS + noon, 4 * DAY_MS + noon
    )
    slots_table = VersionedTable(spark, str(tmp_path / "job" / "slots"))
    unrelated_files = {
        file
        for tbl in (bursts_table, slots_table)
        for file in tbl.read(["0", "4"]).inputFiles()
    }
    with unreadable(unrelated_files):
        ingest_failures(3 * DAY_MS + 7, 9 * DAY_MS + noon)
    assert unrelated_files < {
        *bursts_table.read().inputFiles(),
        *slots_table.read().inputFiles(),
    }
    expected = [
        (noon, noon, 2),
        (burst_times[0], 3 * DAY_MS + 7, len(burst_times) + 1),
        (4 * DAY_MS + noon, 4 * DAY_MS + noon, 2),
    ]
    assert_rows(bursts_table.read().select("first_ms", "last_ms", "failures"), expected)


def test_late_price_record_reprocesses_only_its_date_partition(spark, tmp_path):
    (tmp_path / "feed").mkdir()

    def ingest_prices(*days: int):
        rows = table(
            "collected_on",
            *((date(2025, 3, day),) for day in days),
            product_id=1,
            store="a",
        )
        pq.write_table(
            pa.Table.from_pylist(rows), tmp_path / "feed" / f"{len(days)}.parquet"
        )
        return follow_key_uniqueness(
            spark, FileStreamSource(str(tmp_path / "feed")), str(tmp_path / "job")
        ).read()

    ingest_prices(1, 2, 3)
    key_state_table = VersionedTable(
        spark, str(tmp_path / "job" / "keys" / "sightings")
    )
    unrelated_files = set(
        key_state_table.read(["2025-03-02", "2025-03-03"]).inputFiles()
    )
    with unreadable(unrelated_files):
        assert_rows(ingest_prices(1, 20), [("a", 5, 4, 3, 0.6)])
    assert unrelated_files < set(key_state_table.read().inputFiles())
