"""Tests for CSV and text sources, history tables, versioned tables and scratch storage."""

from datetime import date, datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import concat, lit, repeat, substring_index

from lakegauge.functions.csv_fields import unquote_field, split_raw_fields
from lakegauge.operators.lineage import Run, with_run_metadata
from lakegauge.plans.extract import extract_columns
from lakegauge.prices.curation import ingest_csv
from lakegauge.prices.rules import PRICE_COLUMNS
from lakegauge.session import run_concurrently
from lakegauge.sources.csv import read_csv, read_records, read_written_csv, write_csv
from lakegauge.sources.history import (
    append_history,
    append_new_runs,
    append_run,
    has_run,
    read_history,
    replace_runs,
)
from lakegauge.sources.lines import read_lines
from lakegauge.sources.scratch import materialize, scratch_scope, stored_briefly
from lakegauge.sources.versioned import Batch, VersionedTable
from tests.support import (
    WRITE_FAILURE,
    assert_rows,
    inject_failure,
    settings,
    unreadable,
)

# Synthetic test data, including deliberately malformed rows.
RAW_CSV = '''collected_on,product_id,product_name,store,price
2025-03-01,7,"Rice, ""extra""",north,1.5

,8,Beans,south,
2025-02-30,x,Tea, south,2,surplus
2025-03-02,9,"Cut of
'''
RAW_RECORDS = [
    (date(2025, 3, 1), 7, 'Rice, "extra"', "north", 1.5),
    (None, 8, "Beans", "south", None),
    (None, None, "Tea", " south", 2.0),
    (date(2025, 3, 2), 9, "Cut of", None, None),
]


@pytest.fixture
def raw_dir(tmp_path) -> str:
    (tmp_path / "raw" / "march").mkdir(parents=True)
    (tmp_path / "raw" / "march" / "a +b%.csv").write_text(RAW_CSV)
    return str(tmp_path / "raw")


@hypothesis_settings(
    max_examples=10,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.lists(st.text('a," \\\r\0é', max_size=5), min_size=1, max_size=6),
        min_size=50,
        max_size=80,
    )
)
def test_split_and_unquote_round_trips_csv_fields(spark, records):
    def quote_field(field: str) -> str:
        return (
            '"' + field.replace('"', '""') + '"'
            if "," in field or field.startswith('"')
            else field
        )

    lines_df = spark.createDataFrame(
        [(",".join(map(quote_field, fields)),) for fields in records], "line string"
    )
    actual = lines_df.selectExpr(
        f"transform({split_raw_fields('line')}, raw -> {unquote_field('raw')})"
    ).collect()
    assert [fields for (fields,) in actual] == [
        [field or None for field in fields] for fields in records
    ]


def test_long_quoted_field_is_not_truncated(spark):
    line_df = spark.range(1).select(
        concat(lit('"'), repeat(lit('a"",'), 200_000), lit('",b')).alias("line")
    )
    first_field_expr = unquote_field(f"get({split_raw_fields('line')}, 0)")
    assert line_df.selectExpr(f"length({first_field_expr})").first() == (600_000,)


def test_csv_files_and_line_table_yield_same_records(spark, raw_dir, tmp_path):
    read_lines(spark, raw_dir).write.parquet(str(tmp_path / "lines.parquet"))
    assert_rows(read_records(spark, raw_dir, PRICE_COLUMNS), RAW_RECORDS)
    assert_rows(
        read_records(spark, str(tmp_path / "lines.parquet"), PRICE_COLUMNS), RAW_RECORDS
    )
    assert dict(read_csv(spark, raw_dir).dtypes)["price"] == "double"


def test_line_numbers_are_exact_across_splits(spark, tmp_path):
    for name in ("a", "b"):
        (tmp_path / name).write_text(
            "".join(f"{line_no}\n" for line_no in range(1, 3001))
        )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1500",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        df = read_lines(spark, str(tmp_path)).select(
            substring_index("file_path", "/", -1), "line_no", "line_text"
        )
        assert_rows(
            df,
            [
                (name, line_no, str(line_no))
                for name in "ab"
                for line_no in range(1, 3001)
            ],
        )


def test_read_lines_is_unaffected_by_later_split_size_change(spark, tmp_path):
    (tmp_path / "a").write_text("".join(f"{line_no}\n" for line_no in range(1, 3001)))
    parallelism_key = "spark.sql.leafNodeDefaultParallelism"
    with settings(
        spark, {"spark.sql.files.openCostInBytes": "1", parallelism_key: "4"}
    ):
        df = read_lines(spark, str(tmp_path))
        spark.conf.set(parallelism_key, "6")
        assert_rows(
            df.drop("file_path"),
            [(line_no, str(line_no)) for line_no in range(1, 3001)],
        )


def test_rejects_file_with_mismatched_column_order(spark, raw_dir, tmp_path):
    Path(raw_dir, "swapped.csv").write_text(
        "store,product_id,product_name,collected_on,price\nx,1,Tea,2025-03-01,2\n"
    )
    with pytest.raises(WRITE_FAILURE, match="swapped.csv"):
        read_records(spark, raw_dir, PRICE_COLUMNS).collect()
    with pytest.raises(WRITE_FAILURE, match="FAILED_READ_FILE"):
        extract_columns(spark, raw_dir, str(tmp_path / "output"), ["collected_on"])
    with pytest.raises(ValueError, match="swapped.csv has the header"):
        ingest_csv(spark, raw_dir, str(tmp_path / "typed"))
    assert not (tmp_path / "typed").exists()


def test_reads_header_with_blank_and_duplicate_column_names(spark, tmp_path):
    (tmp_path / "a.csv").write_text(",a,A\n1,2,3\n")
    assert_rows(read_csv(spark, str(tmp_path)), [(1, 2, 3)])


def test_ingest_quarantines_with_file_line_text_and_reason(spark, raw_dir, tmp_path):
    output = ingest_csv(spark, raw_dir, str(tmp_path / "typed"))
    assert_rows(output.accepted().drop("file_path", "line_no"), RAW_RECORDS[:2])
    file_path = f"file:{raw_dir}/march/a +b%.csv"
    lines = RAW_CSV.splitlines()
    rejected_df = output.rejected().select(
        "file_path", "line_no", "line_text", "reject_reason"
    )
    assert_rows(
        rejected_df,
        [
            (file_path, 5, lines[4], "field_count"),
            (file_path, 6, lines[5], "field_count"),
        ],
    )


def test_csv_round_trip_preserves_all_rows(spark, tmp_path):
    values = [
        (None,),
        (None,),
        ("  ",),
        ("value",),
        ('a,"b"',),
        ("\\N",),
        ("#",),
        ("a\rb",),
        ("\ufeffa",),
        ("\0",),
    ]
    write_csv(spark.createDataFrame(values, "value string"), str(tmp_path))
    assert_rows(read_written_csv(spark, str(tmp_path), "value string"), values)


def test_extract_overwrites_output_and_returns_schema(spark, raw_dir, tmp_path):
    target = str(tmp_path / "output")
    extract_columns(spark, raw_dir, target, ["store", "price"])
    schema = extract_columns(spark, raw_dir, target, ["collected_on"])
    assert schema == {**dict.fromkeys(PRICE_COLUMNS, "string"), "price": "double"}
    expected = [("2025-03-01",), (None,), ("2025-02-30",), ("2025-03-02",)]
    assert_rows(read_written_csv(spark, target, "collected_on string"), expected)


def test_extract_refuses_to_overwrite_non_output_directory(spark, raw_dir, tmp_path):
    (tmp_path / "notes").mkdir()
    (tmp_path / "notes" / "keep.txt").write_text("keep")
    for target in (raw_dir, tmp_path, tmp_path / "notes"):
        with pytest.raises(ValueError):
            extract_columns(spark, raw_dir, str(target), ["store"])
    assert (tmp_path / "notes" / "keep.txt").exists()


def test_append_new_runs_skips_existing_runs(spark, tmp_path):
    history_path = str(tmp_path / "history")
    assert not has_run(spark, history_path, Run("t", "a"))
    append_history(
        spark.createDataFrame([("a",), ("a",)], "execution_id string"),
        history_path,
        files=1,
    )
    for _ in range(2):
        append_new_runs(
            spark.createDataFrame([("a",), ("b",), ("b",)], "execution_id string"),
            history_path,
        )
    assert_rows(read_history(spark, history_path), [("a",), ("a",), ("b",), ("b",)])


def test_run_lookup_and_replacement_are_scoped_to_date_partition(spark, tmp_path):
    history_path = str(tmp_path / "history")
    old_run, new_run = (
        Run("t", name, datetime(2025, 3, day)) for name, day in (("old", 1), ("new", 2))
    )
    append_run(with_run_metadata(spark.range(2), old_run), history_path, old_run)
    old_files = read_history(spark, history_path).inputFiles()
    with unreadable(old_files):
        for _ in range(2):
            append_run(
                with_run_metadata(spark.range(3), new_run), history_path, new_run
            )
    assert_rows(
        read_history(spark, history_path).groupBy("execution_id").count(),
        [("old", 2), ("new", 3)],
    )

    replacement_df = with_run_metadata(spark.range(1), new_run)
    replace_runs(replacement_df, history_path, replacement_df.select("execution_id"))
    with unreadable(old_files):
        assert has_run(spark, history_path, new_run) and not has_run(
            spark, history_path, Run("t")
        )
    assert set(old_files) < set(read_history(spark, history_path).inputFiles())
    assert_rows(
        read_history(spark, history_path).groupBy("execution_id").count(),
        [("old", 2), ("new", 1)],
    )


def test_append_to_unpartitioned_history_preserves_existing_runs(spark, tmp_path):
    history_path = str(tmp_path / "history")
    old_run = Run("t", "old", datetime(2025, 3, 1))
    new_run = Run("t", "new")
    with_run_metadata(spark.range(1), old_run).write.parquet(history_path)
    for run in (new_run, old_run):
        append_run(with_run_metadata(spark.range(1), run), history_path, run)
    assert_rows(
        read_history(spark, history_path).select("execution_id"), [("old",), ("new",)]
    )


def test_failed_write_leaves_versioned_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(3))
    with pytest.raises(WRITE_FAILURE):
        table.replace(inject_failure(spark.range(100), "id = 99"))
    assert_rows(VersionedTable(spark, str(tmp_path)).read(), [(0,), (1,), (2,)])


def test_partition_overwrite_does_not_rewrite_other_partitions(spark, tmp_path):
    table = VersionedTable(
        spark,
        str(tmp_path),
        partition_by="if(id < 2, 'low/er', if(id < 4, 'high', NULL))",
    )
    table.append(spark.range(5))
    snapshot_df = table.read()
    untouched_files = set(table.read(["high"]).inputFiles())
    table.replace(spark.range(-1, 0), ["low/er", "none"])
    assert_rows(table.read(), [(-1,), (2,), (3,)])
    assert untouched_files < set(table.read().inputFiles())
    assert snapshot_df.count() == 5


def test_replayed_batch_is_ignored(spark, tmp_path):
    for batch in (
        Batch("a", 0),
        Batch("a", 0),
        Batch("b", 0),
        Batch("a", 1),
        Batch("a", 0),
    ):
        VersionedTable(spark, str(tmp_path)).append(spark.range(1), batch)
    assert VersionedTable(spark, str(tmp_path)).read().count() == 3


def test_small_appends_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("lakegauge.sources.versioned.MAX_APPENDED_FOLDERS", 3)
    table = VersionedTable(spark, str(tmp_path))
    table.append(spark.range(10, 5000))
    large_folders = set(table.current.folders)
    for batch_id in range(10):
        table.append(spark.range(batch_id, batch_id + 1), Batch("stream", batch_id))
    assert (
        large_folders < set(table.current.folders) and len(table.current.folders) <= 4
    )
    assert_rows(table.read(), spark.range(5000).collect())
    assert VersionedTable(spark, str(tmp_path)).current == table.current


def test_versioned_table_rejects_stale_commit_and_schema_mismatch(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    stale_version = table.stage(spark.range(1))
    table.append(spark.range(2))
    with pytest.raises(FileExistsError):
        table.commit(stale_version)
    with pytest.raises(ValueError, match="columns"):
        table.append(spark.range(1).toDF("other"))
    assert table.read().count() == 2


def test_scratch_storage_uses_shared_checkpoint_directory(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )
    with stored_briefly(spark.range(3), spark) as stored_df:
        files = [Path(urlparse(file).path) for file in stored_df.inputFiles()]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_scratch_scope_cleans_up_only_its_own_files_across_threads(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_dfs = run_concurrently(spark, materialize, [spark.range(3)] * 2)
    assert not any(
        Path(urlparse(file).path).exists()
        for df in scoped_dfs
        for file in df.inputFiles()
    )
    assert unscoped_df.count() == materialize(spark.range(3)).count() == 3
