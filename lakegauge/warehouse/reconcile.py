"""Detect and repair missing, partial and duplicate warehouse loads."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from lakegauge.functions.expressions import alias_columns
from lakegauge.operators.conform import TableSpec, enforce_schema
from lakegauge.operators.joins import StoredPartners, join_per_key
from lakegauge.sources.history import RUN_ID, read_history
from lakegauge.sources.scratch import materialize, scratch_scope
from lakegauge.warehouse.base import Warehouse


def compare_runs(lake_df: DataFrame, warehouse_df: DataFrame) -> DataFrame:
    """Return each run's lake and warehouse row counts, missing and surplus row counts, and ``load_state``.

    Identical rows can be legitimate, so the two sides are compared as multisets.
    """
    combined_df = lake_df.withColumn("_in_lake", lit(True)).unionByName(
        warehouse_df.withColumn("_in_lake", lit(False))
    )
    load_state = """CASE
        WHEN warehouse_rows = 0 THEN 'not_loaded'
        WHEN lake_rows = 0 THEN 'warehouse_only'
        WHEN missing_rows > 0 THEN 'incomplete'
        WHEN surplus_rows > 0 THEN 'surplus'
        ELSE 'equal' END"""
    return (
        combined_df.groupBy(*lake_df.columns)
        .agg(
            *alias_columns(
                lake_copies="count_if(_in_lake)",
                warehouse_copies="count_if(NOT _in_lake)",
            )
        )
        .groupBy(RUN_ID)
        .agg(
            *alias_columns(
                lake_rows="sum(lake_copies)",
                warehouse_rows="sum(warehouse_copies)",
                missing_rows="sum(greatest(lake_copies - warehouse_copies, 0))",
                surplus_rows="sum(greatest(warehouse_copies - lake_copies, 0))",
            )
        )
        .withColumn("load_state", expr(load_state))
    )


def repair_runs(history_path: str, warehouse: Warehouse, table: TableSpec) -> None:
    """Reload runs whose warehouse rows differ from the lake history. Warehouse-only runs are left unchanged."""
    lake_df = enforce_schema(read_history(warehouse.spark, history_path), table)
    load_states = compare_runs(lake_df, warehouse.read(table))
    mismatched_ids = load_states.filter(
        "load_state NOT IN ('equal', 'warehouse_only')"
    ).select(RUN_ID)
    with scratch_scope(warehouse.spark):
        mismatched_runs = StoredPartners.of(mismatched_ids, [RUN_ID])
        if not mismatched_runs.rows.isEmpty():
            warehouse.replace_runs(table, mismatched_runs.join(lake_df, "left_semi"))


def deduplicate_loads(warehouse_df: DataFrame) -> DataFrame:
    """Remove duplicate loads of each run. Intended for runs that can no longer be reconciled against the lake.

    Identical rows can be legitimate, so ``distinct()`` would lose data. Instead, a run's load count is inferred from
    its least frequent row, and each row's occurrence count is divided by it.
    """
    row_counts = materialize(
        warehouse_df.groupBy(*warehouse_df.columns).agg(
            *alias_columns(_copies="count(*)")
        )
    )
    load_counts = row_counts.groupBy(RUN_ID).agg(*alias_columns(_loads="min(_copies)"))
    copy_index = expr("explode(sequence(1L, _copies div _loads))")
    return (
        join_per_key(row_counts, load_counts, [RUN_ID])
        .withColumn("_copy", copy_index)
        .select(*warehouse_df.columns)
    )
