"""End-to-end tests that run every CLI command through the argument parser on real files."""

import shlex
import shutil

import pytest

from lakegauge.cli import main
from lakegauge.lake.tables import ExpiringTable
from lakegauge.quality.repository import MetricsRepository
from lakegauge.sources.history import read_history
from lakegauge.sources.tables import load_table
from lakegauge.telemetry.capture import measured


@pytest.fixture
def run(spark, small_dir, tmp_path):
    """Return a CLI runner that replaces DATA with the test data directory and OUT with a temporary directory."""
    (tmp_path / "raw" / "lake").mkdir(parents=True)
    (tmp_path / "raw" / "lake" / "a.csv").write_text(
        "collected_on,product_id,product_name,store,price\n2025-03-01,1,Tea,x,2\n,,,,\n"
    )
    return lambda command: main(
        shlex.split(command.replace("DATA", small_dir).replace("OUT", str(tmp_path)))
    )


@pytest.fixture
def rows_at(spark, tmp_path):
    return lambda path: read_history(spark, str(tmp_path / path)).count()


def test_csv_commands(spark, run, rows_at, tmp_path):
    run("extract OUT/raw OUT/output --columns store price")
    assert spark.read.csv(str(tmp_path / "output"), header=True).collect() == [
        ("x", "2"),
        (None, None),
    ]
    run("ingest OUT/raw OUT/typed")
    run("audited-extract OUT/raw OUT/output --zone OUT/zone --warehouse OUT/warehouse")
    assert (
        rows_at("typed"),
        rows_at("warehouse/check_results"),
        rows_at("warehouse/agg_stg_metrics"),
    ) == (2, 6, 1)


def test_quality_commands(spark, small_dir, run, rows_at, tmp_path):
    load_table(spark, small_dir, "quality_rules").filter(
        "check_name = 'Keys'"
    ).write.parquet(str(tmp_path / "rules"))
    run("profile OUT/raw --zone OUT/zone")
    run(
        "check OUT/raw --format csv --zone OUT/zone --run-id one --run-time 2025-07-01T00:00:00Z"
    )
    run("load-checks OUT/zone/check_results --warehouse OUT/warehouse")
    input_args = "DATA/prices.parquet --format parquet --rules OUT/rules"
    run(f"publish-quality {input_args} --zone OUT/zone --warehouse OUT/warehouse")
    run(
        "repair-checks OUT/zone/check_results --warehouse OUT/warehouse --table repaired"
    )
    run("follow-checks OUT/zone/check_results OUT/stream --warehouse OUT/streamed")
    row_counts = {
        rows_at(table)
        for table in (
            "warehouse/check_results",
            "warehouse/repaired",
            "streamed/check_results",
        )
    }
    assert row_counts == {6 + rows_at("rules")}
    run("merge-metrics --zone OUT/zone --plans OUT/plans")
    save_ids = (
        MetricsRepository(spark, str(tmp_path / "zone" / "repository"))
        .load()
        .select("save_id")
        .distinct()
    )
    assert save_ids.count() == 5 and rows_at("plans/merged_metrics") >= 3


def test_check_references_command(run, rows_at):
    table_args = "--table orders=DATA/orders.parquet --table nation=DATA/nation.parquet"
    run(
        f"check-references orders.o_custkey=nation.n_nationkey {table_args} --quarantine OUT/orphans --zone OUT/zone"
    )
    assert rows_at("zone/check_results") == 1 and rows_at("orphans/orders") > 0


def test_price_commands(spark, small_dir, run, rows_at):
    for command in (
        "gate",
        "quarantine",
        "merge-prices",
        "update-profile",
        "follow daily-metrics",
    ):
        run(f"{command} DATA/prices.parquet OUT/{command.split()[0]}")
    input_count = load_table(spark, small_dir, "prices").count()
    assert rows_at("gate/rows") == rows_at("quarantine") == input_count
    assert input_count > rows_at("merge-prices/prices") > rows_at("follow/table") > 0
    assert rows_at("update-profile/tallies") > 0


def test_publish_logs_is_idempotent(spark, run, rows_at, tmp_path):
    with measured(spark) as measurement:
        spark.range(0, 9, 1, 3).collect()
    shutil.copytree(
        measurement.log_dir.removeprefix("file:"), tmp_path / "staging" / "spark-events"
    )
    for _ in range(2):
        run(
            "publish-logs OUT/staging OUT/store --zone OUT/zone --warehouse OUT/warehouse"
        )
    assert (
        rows_at("warehouse/task_metrics"),
        rows_at("warehouse/agg_task_metrics"),
    ) == (3, 1)


def test_catalog_commands(spark, run, tmp_path):
    run(
        "sync-catalog DATA/staged_files.parquet OUT/catalog --listing DATA/lake_objects.parquet --plans OUT/plans"
    )
    run("expire OUT/catalog --plans OUT/plans --days 30 --as-of 2025-07-01")
    run("purge-prefixes OUT/catalog --plans OUT/plans --prefixes lake/output")
    run("purge-buckets OUT/catalog --plans OUT/plans --buckets teste absent")
    paths = [
        row.object_path
        for row in read_history(spark, str(tmp_path / "catalog")).collect()
    ]
    assert paths and not any(
        path.startswith(("lake/output/", "teste/")) for path in paths
    )


def test_file_and_table_commands(spark, small_dir, run, rows_at, tmp_path):
    run("sync OUT/raw OUT/store --plans OUT/plans")
    run("inventory OUT/raw OUT/store --output OUT/listing")
    run("compact DATA/stage_history.parquet --target OUT/compact")
    ExpiringTable(spark, str(tmp_path / "prices"), "received_at").table.append(
        load_table(spark, small_dir, "prices")
    )
    run("expire-rows OUT/prices --as-of 2030-01-01")
    run("plan-superseded OUT/prices --plans OUT/plans --days 0")
    assert (rows_at("listing"), rows_at("prices")) == (2, 0)
    assert rows_at("compact") > 0 and rows_at("plans/superseded") > 0


def test_file_maintenance_logs_plan_path_without_deleting_files(
    spark, run, tmp_path, caplog
):
    run("keep-up OUT/raw OUT/store --plans OUT/plans --expiring --purged lake")
    plan_dir = caplog.messages[-1].split()[-1]
    assert spark.read.parquet(plan_dir).select("object_path").collect() == [
        ("lake/a.csv",)
    ]
    assert (tmp_path / "store" / "lake" / "a.csv").exists()


def test_query_and_report_commands(run, rows_at, capsys):
    run(
        "sql 'SELECT :word AS word FROM {prices}' --table prices=DATA/prices.parquet --param word=hello --limit 3"
    )
    assert capsys.readouterr().out.count("hello") == 3
    run("queries")
    assert "price_check: Whether the prices pass" in capsys.readouterr().out
    run("report price_check DATA --output OUT/report")
    assert rows_at("report") == 6
