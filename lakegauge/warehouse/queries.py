"""Warehouse loads and audits over a directory of tables. Loads write to a warehouse in scratch space."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegauge.functions.expressions import alias_columns
from lakegauge.operators.combine import union_by_name
from lakegauge.operators.conform import (
    TableSpec,
    enforce_schema,
    split_valid_and_rejected,
)
from lakegauge.operators.lineage import RUN_METADATA_COLUMNS
from lakegauge.session import run_concurrently
from lakegauge.sources.scratch import materialize, create_scratch_folder
from lakegauge.sources.tables import load_table, table_path
from lakegauge.sources.versioned import VersionedTable
from lakegauge.warehouse.reconcile import compare_runs, repair_runs
from lakegauge.warehouse.tables import (
    CHECK_RESULTS,
    STAGE_METRICS,
    STAGE_ROLLUPS,
    TASK_METRICS,
    TASK_ROLLUPS,
)


def conformed_stage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the stage history to its warehouse schema, which uses 32-bit IDs, and return the valid rows."""
    valid_df, _ = split_valid_and_rejected(
        load_table(spark, data_dir, "stage_history"), STAGE_METRICS
    )
    return valid_df


def warehouse_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the warehouse's check results with the lake's, run by run."""
    lake_df, warehouse_df = (
        enforce_schema(load_table(spark, data_dir, name), CHECK_RESULTS)
        for name in ("check_history", "warehouse_checks")
    )
    return compare_runs(lake_df, warehouse_df)
