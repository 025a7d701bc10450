"""Trial runs of the end-to-end jobs against a directory of tables.

Each job runs in scratch space, with a lake and warehouse seeded from the directory's history tables, and returns the
output it wrote there. The input directory is never modified.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lakegauge.functions.expressions import alias_columns
from lakegauge.operators.combine import merge_summaries, union_by_name
from lakegauge.operators.conform import TableSpec
from lakegauge.operators.lineage import RUN_METADATA_COLUMNS, Run
from lakegauge.operators.relational import row_count
from lakegauge.plans.audited import run_audited_extract
from lakegauge.plans.extract import extract_columns
from lakegauge.plans.layout import MetricsZone
from lakegauge.plans.logged import LOG_FOLDER, publish_staged_logs, run_with_event_log
from lakegauge.plans.quality import (
    check_references,
    check_table,
    check_tables,
    profile_table,
    publish_quality,
)
from lakegauge.plans.telemetry import (
    WORKLOAD_SIZES,
    measure_workload,
    publish_telemetry,
)
from lakegauge.prices.basics import SAMPLE_RUN
from lakegauge.prices.rules import PRICE_COLUMNS, PRICE_SUITE, SUBJECT_TABLE
from lakegauge.quality.checks import FAILURE, Check
from lakegauge.quality.references import Link
from lakegauge.quality.repository import METRIC_COLUMNS
from lakegauge.session import STANDARD_SETTINGS
from lakegauge.sources.csv import read_records, read_written_csv
from lakegauge.sources.history import read_history
from lakegauge.sources.scratch import materialize, create_scratch_folder
from lakegauge.sources.tables import load_table, table_path
from lakegauge.sources.versioned import VersionedTable
from lakegauge.telemetry.events import get_logged_settings, parse_lines, read_event_logs
from lakegauge.warehouse.tables import (
    CHECK_RESULTS,
    STAGE_METRICS,
    STAGE_ROLLUPS,
    TASK_METRICS,
    TASK_ROLLUPS,
    TELEMETRY_TABLES,
)

# Table name -> (primary key columns, required column, amount column).
SALES_TABLES = {
    "orders": (["o_orderkey"], "o_custkey", "o_totalprice"),
    "lineitem": (["l_orderkey", "l_linenumber"], "l_partkey", "l_extendedprice"),
    "customer": (["c_custkey"], "c_name", "c_acctbal"),
    "events": (["event_id"], "user_id", "value"),
}
# Foreign keys and the columns they reference. The last entry checks that every order has a line item.
SALES_LINKS = (
    Link.between("lineitem.l_orderkey", "orders.o_orderkey"),
    Link.between("lineitem.l_partkey", "part.p_partkey"),
    Link.between("lineitem.l_suppkey", "supplier.s_suppkey"),
    Link.between("orders.o_custkey", "customer.c_custkey"),
    Link.between("orders.o_orderkey", "lineitem.l_orderkey"),
)


def extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the collection date of every raw price record to CSV and read the output back."""
    output_path = f"{create_scratch_folder(spark, 'extract')}/output"
    extract_columns(
        spark,
        table_path(data_dir, "price_csv"),
        output_path,
        ["collected_on"],
        header=list(PRICE_COLUMNS),
    )
    return read_written_csv(spark, output_path, "collected_on string")


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw price files, save the metrics, record the run, and return the six results with run metadata."""
    return check_table(
        _load_raw_prices(spark, data_dir),
        PRICE_SUITE,
        SAMPLE_RUN,
        _create_scratch_zone(spark),
    ).drop("metric_name")


def quality_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw price files and return the eight metrics saved to the repository."""
    repository = profile_table(
        _load_raw_prices(spark, data_dir),
        PRICE_SUITE,
        SAMPLE_RUN,
        _create_scratch_zone(spark),
    )
    return repository.load().select(*METRIC_COLUMNS)


def many_table_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check key uniqueness, completeness and non-negative amounts on four sales tables in one recorded run."""
    tables = {
        name: (
            load_table(spark, data_dir, name),
            [
                Check("Basics")
                .is_unique(key_columns)
                .is_complete(required_column)
                .is_non_negative(amount_column)
            ],
        )
        for name, (key_columns, required_column, amount_column) in SALES_TABLES.items()
    }
    results = check_tables(tables, SAMPLE_RUN, _create_scratch_zone(spark))
    return results.select(
        "subject_table",
        "metric_name",
        "metric_value",
        "constraint_status",
        "check_status",
    )


def referential_integrity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the referential integrity of the sales tables, quarantine orphan rows and record the run."""
    table_names = {
        name for fk in SALES_LINKS for name in (fk.child_table, fk.parent_table)
    }
    tables = {name: load_table(spark, data_dir, name) for name in table_names}
    results = check_references(
        tables,
        SALES_LINKS,
        create_scratch_folder(spark, "orphans"),
        SAMPLE_RUN,
        _create_scratch_zone(spark),
    )
    count_columns = ["child_rows", "null_rows", "orphan_rows", "orphan_keys"]
    return results.select(
        "child_column",
        "parent_column",
        *count_columns,
        "match_share",
        "constraint_status",
        "check_status",
    )


def measured_workload_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the standard workload, append its metrics to the history tables, and count existing and new rows."""
    task_path = table_path(data_dir, "task_history")
    stage_path = table_path(data_dir, "stage_history")
    run = Run(SUBJECT_TABLE)
    zone = _create_scratch_zone(
        spark, (TASK_METRICS, task_path), (STAGE_METRICS, stage_path)
    )
    row_count = measure_workload(spark, WORKLOAD_SIZES, run, zone)

    run_metadata = union_by_name(
        read_history(spark, zone.history(table)).select(
            *RUN_METADATA_COLUMNS, lit(table.name).alias("history")
        )
        for table in TELEMETRY_TABLES
    )
    is_task = f"history = '{TASK_METRICS.name}'"
    is_stage = f"history = '{STAGE_METRICS.name}'"
    return run_metadata.withColumn(
        "is_new", col("execution_id") == run.execution_id
    ).agg(
        *alias_columns(
            product_rows=f"{row_count}L",
            earlier_task_rows=f"count_if({is_task} AND NOT is_new)",
            earlier_stage_rows=f"count_if({is_stage} AND NOT is_new)",
            new_rollup_rows=f"count_if(is_new AND NOT {is_task} AND NOT {is_stage})",
            new_stamps=f"count(DISTINCT if(is_new, struct({', '.join(RUN_METADATA_COLUMNS)}), NULL))",
            new_task_rows=f"count_if({is_task} AND is_new)",
            new_stage_rows=f"count_if({is_stage} AND is_new)",
        )
    )


def _create_scratch_zone(
    spark: SparkSession, *histories: tuple[TableSpec, str]
) -> MetricsZone:
    """Create a scratch metrics zone, seeding the given history tables from existing Parquet data without copying it."""
    zone = MetricsZone(create_scratch_folder(spark, "metrics"))
    for table, path in histories:
        VersionedTable(spark, zone.history(table)).adopt(path)
    return zone


def _load_raw_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed records, materialized to avoid reparsing because each grouping key needs a separate scan."""
    return materialize(
        read_records(spark, table_path(data_dir, "price_csv"), PRICE_COLUMNS).drop(
            "product_name"
        )
    )
