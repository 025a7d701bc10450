"""Test file listing, sync, deletion plans, row retention and compaction."""

import os
import time
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pytest
from pyarrow import fs

from lakegauge.functions.times import timestamp_literal, utc_now
from lakegauge.lake.catalog import ObjectCatalog
from lakegauge.lake.files import FileTree, _list_partition, build_inventory, list_files
from lakegauge.lake.planning import (
    RetentionPolicy,
    plan_prefix_purge,
    get_files_to_transfer,
)
from lakegauge.lake.queries import OBJECT_RETENTION, ROW_RETENTION
from lakegauge.lake.tables import ExpiringTable, compact_history, plan_superseded_purge
from lakegauge.plans import upkeep
from lakegauge.sources.history import append_history, read_history
from lakegauge.sources.tables import load_table, table_path
from lakegauge.sources.versioned import VersionedTable
from lakegauge.telemetry.capture import measured
from tests.support import assert_rows, stop_at_commit, compute_task_totals


def make_files(root: Path, contents: dict[str, str], age_days: int = 0) -> FileTree:
    for name, text in contents.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(text)
        os.utime(root / name, (time.time() - 60 - age_days * 86_400,) * 2)
    return FileTree.at(str(root))


def read_file_contents(root: Path) -> dict[str, str]:
    return {
        str(file.relative_to(root)): file.read_text()
        for file in root.rglob("*")
        if file.is_file()
    }


@pytest.fixture
def catalog(spark, odd_dir, tmp_path) -> ObjectCatalog:
    return ObjectCatalog(spark, str(tmp_path / "catalog")).start_from(
        table_path(odd_dir, "lake_objects")
    )


@pytest.mark.parametrize("entries_per_task", [3, 1000])
def test_lists_all_files_regardless_of_entries_per_task(
    spark, tmp_path, entries_per_task
):
    names = [
        "_SUCCESS",
        ".hidden",
        "100% [x]*?.csv",
        "a/b/c/d/e/relatório",
        *(f"wide/{i}/file" for i in range(12)),
    ]
    contents = {name: "x" * size for size, name in enumerate(names)}
    listing = list_files(
        spark,
        make_files(tmp_path, contents, age_days=2),
        entries_per_task=entries_per_task,
    )
    assert_rows(
        listing.drop("modified_at"),
        [(name, len(text)) for name, text in contents.items()],
    )
    assert all(
        timedelta(days=2) < utc_now() - row.modified_at < timedelta(days=2, minutes=10)
        for row in listing.collect()
    )


def test_large_directory_is_listed_lazily_in_bounded_batches(tmp_path):
    class RecordingFileSystem(fs.LocalFileSystem):
        def get_file_info(self, path):
            requested_paths.append(path)
            return super().get_file_info(path)

    requested_paths = []
    contents = {f"{i}{'/file' * (i % 2)}": "" for i in range(500)}
    tree = FileTree(RecordingFileSystem(), make_files(tmp_path, contents).root)
    batches = _list_partition(tree, 20, iter([pa.record_batch({"object_path": [""]})]))
    first_batch = next(batches)
    assert (
        all(isinstance(path, str) for path in requested_paths)
        and len(requested_paths) <= 40
    )
    assert [len(batch) for batch in (first_batch, *batches)] == [20] * 25


def test_overlapping_prefixes_list_each_file_once(spark, tmp_path):
    tree = make_files(tmp_path, {"a/x": "", "a/b/x": "", "ab/x": ""})
    assert_rows(
        list_files(spark, tree, ["a", "a/", "a/b", "absent"]).select("object_path"),
        [("a/x",), ("a/b/x",)],
    )


def test_inventory_covers_multiple_roots_and_treats_missing_root_as_empty(
    spark, tmp_path
):
    trees = [
        make_files(tmp_path / "a", {"x": ""}),
        make_files(tmp_path / "b", {"x": ""}),
        FileTree.at(str(tmp_path / "c")),
    ]
    assert_rows(
        build_inventory(spark, trees).select("root", "object_path"),
        [(tree.root, "x") for tree in trees[:2]],
    )


@pytest.mark.parametrize("path", ["../outside", "a/../../outside", "/etc/outside"])
def test_rejects_path_outside_root(tmp_path, path):
    with pytest.raises(ValueError, match="not inside"):
        FileTree.at(str(tmp_path)).path_of(path)


def test_maintenance_copies_files_and_passes_persisted_deletion_plans_to_callback(
    spark, tmp_path
):
    staged = {
        "lake/raw/new.gz": "new",
        "lake/raw/newer": "new",
        "lake/raw/cut": "whole",
        "lake/empty": "",
        "other/x": "x",
    }
    staging = make_files(tmp_path / "staging", staged)
    make_files(
        tmp_path / "store",
        {"lake/raw/newer": "old", "lake/raw/expired": "old", "lake/kept": "old"},
        age_days=30,
    )
    store = make_files(
        tmp_path / "store",
        {"lake/raw/cut": "wh", "lake/output/a": "a", "lake/output_old/a": "a"},
    )
    initial_contents = read_file_contents(tmp_path / "store")
    plans_dir = str(tmp_path / "plans")
    paths_to_delete = []

    def record_deletions(plan, tree: FileTree) -> None:
        assert all(plans_dir in file for file in plan.inputFiles()) and tree == store
        paths_to_delete.extend(row.object_path for row in plan.collect())

    upkeep.run_file_maintenance(
        spark,
        staging,
        store,
        upkeep.MaintenancePolicy(RetentionPolicy(utc_now())),
        plans_dir,
        record_deletions,
    )
    assert paths_to_delete == ["lake/raw/expired", "lake/output/a"]
    assert read_file_contents(tmp_path / "store") == initial_contents | {
        name: text for name, text in staged.items() if name != "other/x"
    }
    assert read_file_contents(tmp_path / "staging") == staged
    assert get_files_to_transfer(
        upkeep.sync_files(spark, staging, store, ["lake"], plans_dir)
    ).isEmpty()


@pytest.mark.parametrize("prefix", ["", "/", " "])
def test_purge_rejects_empty_prefix(catalog, prefix):
    with pytest.raises(ValueError, match="empty prefix"):
        plan_prefix_purge(catalog.listing(), ["lake/output", prefix])


def test_catalog_sync_is_idempotent(spark, odd_dir, catalog, tmp_path):
    staged = load_table(spark, odd_dir, "staged_files")
    plans = [
        upkeep.sync_catalog(
            staged, catalog, upkeep.SYNCED_BUCKETS, str(tmp_path / "plans")
        )
        for _ in range(2)
    ]
    assert [get_files_to_transfer(plan).isEmpty() for plan in plans] == [False, True]


def test_plan_is_persisted_before_deletion_and_applies_idempotently(
    spark, catalog, tmp_path
):
    object_count = catalog.listing().count()
    with stop_at_commit(2):
        upkeep.expire_objects(
            catalog, upkeep.EXPIRING_PREFIXES, OBJECT_RETENTION, str(tmp_path / "plans")
        )
    assert catalog.listing().count() == object_count
    plan = VersionedTable(spark, str(tmp_path / "plans" / "retention")).read()
    for _ in range(2):
        catalog.apply_removals(plan)
    assert 0 < plan.count() == object_count - catalog.listing().count()


def test_stale_plan_does_not_delete_rewritten_objects(catalog, tmp_path):
    object_count = catalog.listing().count()
    plans_dir = str(tmp_path / "plans")
    plan = upkeep.purge_prefixes(catalog, ["lake/output"], plans_dir)
    upkeep.sync_catalog(
        plan.withColumn("modified_at", timestamp_literal(utc_now())),
        catalog,
        ["lake"],
        plans_dir,
    )
    catalog.apply_removals(plan)
    assert catalog.listing().count() == object_count


@pytest.mark.parametrize(
    "retention", [ROW_RETENTION, RetentionPolicy(datetime(2025, 3, 17))]
)
def test_row_retention_recovers_from_failed_commit_and_skips_newer_partitions(
    spark, odd_dir, tmp_path, retention
):
    prices = load_table(spark, odd_dir, "prices")
    raw = ExpiringTable(spark, str(tmp_path), "received_at")
    raw.table.append(prices)
    initial_files = set(raw.table.read().inputFiles())
    with stop_at_commit(1):
        raw.expire(retention)
    assert raw.table.read().count() == prices.count()
    for _ in range(2):
        raw.expire(retention)
    assert_rows(
        raw.table.read(),
        [row for row in prices.collect() if row.received_at >= retention.cutoff],
    )
    assert initial_files & set(raw.table.read().inputFiles())


def test_row_retention_plans_deletion_of_exactly_the_superseded_files(
    spark, odd_dir, tmp_path
):
    root = tmp_path / "raw +prices"
    raw = ExpiringTable(spark, str(root), "received_at")
    raw.append(load_table(spark, odd_dir, "prices"))
    plan = raw.expire(ROW_RETENTION, str(tmp_path / "plans")).collect()
    retained_rows = raw.table.read().collect()
    assert_rows(read_history(spark, str(tmp_path / "plans" / "expired_rows")), plan)
    for entry in plan:
        (root / entry.object_path).unlink()
    assert_rows(
        spark.read.parquet(str(root / "data"), recursiveFileLookup=True), retained_rows
    )
    assert_rows(raw.table.read(), retained_rows)


def test_expiring_table_appends_and_expires_without_buffering_rows(spark, tmp_path):
    df = spark.range(2000).selectExpr(
        "TIMESTAMP_NTZ '2025-06-30 19:00:00' - id * INTERVAL 1 HOUR AS received_at"
    )
    raw = ExpiringTable(spark, str(tmp_path), "received_at")
    with measured(spark) as measurement:
        raw.append(df)
        raw.expire(ROW_RETENTION)
    assert compute_task_totals(measurement, "max(peak_execution_memory)") == (0,)
    assert raw.table.read().count() == 7 * 24
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


@pytest.mark.parametrize("count", [0, 600])
def test_stores_unsorted_duplicate_and_null_timestamp_rows_across_weeks(
    spark, tmp_path, count
):
    offset_sql = "nullif(id * 37 % 300, 150) * INTERVAL 1 DAY"
    df = spark.range(0, count, 1, 1).selectExpr(
        f"TIMESTAMP_NTZ '2025-06-30 20:00:00' - {offset_sql} AS received_at"
    )
    raw = ExpiringTable(spark, str(tmp_path), "received_at")
    input_rows = df.collect()
    raw.append(df)
    assert_rows(raw.table.read(), input_rows)
    assert len(raw.table.read().inputFiles()) == len(raw.table.partitions())
    raw.expire(ROW_RETENTION)
    retained_rows = [
        row
        for row in input_rows
        if row.received_at is None or row.received_at >= ROW_RETENTION.cutoff
    ]
    assert_rows(raw.table.read(), retained_rows)


def test_expiring_table_rejects_incompatible_partitioning(spark, tmp_path):
    VersionedTable(spark, str(tmp_path), partition_by="id").append(spark.range(2))
    with pytest.raises(ValueError, match="by week"):
        ExpiringTable(spark, str(tmp_path), "received_at")


def test_compaction_preserves_rows_and_keeps_history_usable(spark, odd_dir, tmp_path):
    tasks = load_table(spark, odd_dir, "task_history")
    source_path = str(tmp_path / "plain")
    compacted_path = str(tmp_path / "compact")
    append_history(tasks, source_path, files=9)
    with pytest.raises(ValueError, match="give a target"):
        compact_history(spark, source_path)
    compact_history(spark, source_path, compacted_path)
    append_history(tasks, compacted_path)
    with stop_at_commit(1):
        compact_history(spark, compacted_path)
    assert_rows(read_history(spark, compacted_path), tasks.collect() * 2)
    compacted_df = compact_history(spark, compacted_path).read()
    assert_rows(compacted_df, tasks.collect() * 2)
    assert (
        len(compacted_df.inputFiles())
        == tasks.select("execution_date").distinct().count()
    )


def test_incremental_compaction_rewrites_only_partitions_with_new_rows(spark, tmp_path):
    df = spark.range(90).selectExpr(
        "date_from_unix_date(nullif(id % 3, 2)) AS execution_date", "id"
    )
    VersionedTable(spark, str(tmp_path)).append(df)
    table = compact_history(spark, str(tmp_path))
    files_before = set(table.read().inputFiles())
    table.append(df.filter("id % 3 = 1"))
    files_after = set(compact_history(spark, str(tmp_path)).read().inputFiles())
    assert (len(files_after), len(files_before & files_after)) == (3, 2)
    assert set(compact_history(spark, str(tmp_path)).read().inputFiles()) == files_after
    assert_rows(table.read(), df.union(df.filter("id % 3 = 1")).collect())


def test_compaction_splits_large_partition_evenly_into_target_size_files(
    spark, tmp_path
):
    df = spark.range(300_000).selectExpr(
        "date_from_unix_date(if(id < 1000, id % 2, 2)) AS execution_date",
        "xxhash64(id) AS noise",
    )
    append_history(df, str(tmp_path / "plain"))
    table = compact_history(
        spark, str(tmp_path / "plain"), str(tmp_path / "compact"), file_bytes=500_000
    )
    file_sizes = {
        day: [
            Path(file.removeprefix("file:")).stat().st_size
            for file in table.read([day]).inputFiles()
        ]
        for day in table.partitions()
    }
    assert [len(file_sizes[day]) for day in sorted(file_sizes)] == [1, 1, 4]
    assert all(450_000 < size < 750_000 for size in file_sizes["1970-01-03"])


def test_compaction_derives_file_count_from_each_partitions_bytes(spark, tmp_path):
    # The last partition's rows are as wide as the first's, but are highly compressible.
    payloads = [
        (20_000, "sha2(string(id), 512)"),
        (200_000, "''"),
        (60_000, "repeat('x', 128)"),
    ]
    history = VersionedTable(spark, str(tmp_path))
    for day, (count, payload) in enumerate(payloads):
        df = spark.range(count).selectExpr(
            f"date_from_unix_date({day}) AS execution_date", f"{payload} AS payload"
        )
        history.append(df)
    table = compact_history(spark, str(tmp_path), file_bytes=300_000)
    wide_files, narrow_files, compressible_files = (
        table.read([day]).inputFiles() for day in sorted(table.partitions())
    )
    assert len(narrow_files) == len(compressible_files) == 1
    assert all(
        250_000 < Path(file.removeprefix("file:")).stat().st_size < 600_000
        for file in wide_files
    )
    assert table.read().count() == 280_000


def test_purge_plan_includes_only_files_unreferenced_by_recent_versions(
    spark, tmp_path
):
    table = VersionedTable(spark, str(tmp_path), partition_by="id % 2")
    table.append(spark.range(4))
    superseded_files = table.read(["0"]).inputFiles()
    for file in tmp_path.rglob("*"):
        os.utime(file, (0, 0))
    table.replace(spark.range(1), ["0"])

    def get_files_to_purge(days: int) -> list[str]:
        plan = plan_superseded_purge(table, RetentionPolicy(utc_now(), days)).filter(
            "endswith(object_path, '.parquet')"
        )
        return [f"file://{tmp_path}/{row.object_path}" for row in plan.collect()]

    assert get_files_to_purge(days=7) == []
    assert get_files_to_purge(days=0) == superseded_files
