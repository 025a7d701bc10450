"""Telemetry pipeline: build four metrics tables from Spark events, write them to the lake and reload the warehouse."""

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, to_date

from lakegauge.functions.expressions import alias_columns
from lakegauge.functions.times import millis_to_timestamp
from lakegauge.operators.conform import TableSpec
from lakegauge.operators.joins import StoredPartners
from lakegauge.operators.lineage import Run, with_run_metadata
from lakegauge.operators.relational import cross_join_ranges
from lakegauge.plans.layout import MetricsZone
from lakegauge.session import run_concurrently
from lakegauge.sources.history import RUN_ID, append_run, replace_runs
from lakegauge.sources.scratch import materialize, scratch_scope
from lakegauge.sources.versioned import VersionedTable
from lakegauge.telemetry.capture import Measurement, measured
from lakegauge.telemetry.facts import stage_facts, task_facts, work_events
from lakegauge.telemetry.rollups import roll_up_stages, roll_up_tasks
from lakegauge.warehouse.base import Warehouse
from lakegauge.warehouse.loading import reload_tables, require_loaded
from lakegauge.warehouse.tables import (
    STAGE_METRICS,
    STAGE_ROLLUPS,
    TASK_METRICS,
    TASK_ROLLUPS,
    TELEMETRY_TABLES,
)

WORKLOAD_SIZES = (500, 1000, 1500)


def record_applications(
    event_log: DataFrame, job_group: str | None, run: Run, zone: MetricsZone
) -> None:
    """Record the metrics of a job group (or all jobs if None) as one run per application in the event log.

    Each run uses its application ID and the time of its first work event, so run metadata is stable across retries.
    ``run`` supplies the subject table and a fallback timestamp for applications with no work events. An application
    with no jobs in the group still gets its two rollup rows.

    The zone keeps a checkpoint for each log. Logs that have not grown since are skipped without parsing. A log that has
    grown, such as that of a running application, overwrites its run. The checkpoint is written last, so a retry
    reprocesses anything that was interrupted.
    """
    spark = event_log.sparkSession
    checkpoints = VersionedTable(spark, zone.recorded_logs)
    with scratch_scope(spark):
        updated_logs = StoredPartners.of(
            _find_updated_logs(event_log, checkpoints), ["app_id"]
        )
        if checkpoints.exists() and updated_logs.rows.isEmpty():
            return
        events = work_events(
            updated_logs.join(event_log, "left_semi")
            if checkpoints.exists()
            else event_log
        )
        builders = [
            lambda: StoredPartners.of(
                _build_application_runs(updated_logs.rows, events, run), ["app_id"]
            ),
            lambda: task_facts(events, job_group),
            lambda: materialize(stage_facts(events, job_group)),
        ]
        runs, tasks, stages = run_concurrently(spark, operator.call, builders)

        def fill_missing_runs(rollups: DataFrame, count_column: str) -> DataFrame:
            return runs.rows.join(rollups, "app_id", "left").fillna({count_column: 0})

        tables = {
            TASK_METRICS.name: runs.join(tasks),
            STAGE_METRICS.name: runs.join(stages),
            TASK_ROLLUPS.name: fill_missing_runs(
                roll_up_tasks(tasks, ["app_id"]), "num_tasks"
            ),
            STAGE_ROLLUPS.name: fill_missing_runs(
                roll_up_stages(stages, ["app_id"]), "num_stages"
            ),
        }

        def write_history(table: TableSpec) -> None:
            replace_runs(
                tables[table.name].selectExpr(*table.columns),
                zone.history(table),
                runs.rows.select(RUN_ID),
            )

        run_concurrently(spark, write_history, TELEMETRY_TABLES)
        checkpoints.append(updated_logs.rows)


def record_measurement(measurement: Measurement, run: Run, zone: MetricsZone) -> None:
    """Record the metrics of a measured code block in the current application as one run."""
    spark = measurement.spark
    run = zone.first_attempt(spark, run)

    def append_history(table: TableSpec, df: DataFrame) -> None:
        append_run(
            with_run_metadata(df, run).selectExpr(*table.columns),
            zone.history(table),
            run,
        )

    def record_grain(
        build_facts: Callable,
        roll_up: Callable,
        fact_table: TableSpec,
        rollup_table: TableSpec,
    ) -> None:
        facts = materialize(build_facts(events, measurement.job_group))
        run_concurrently(
            spark,
            lambda output: append_history(*output),
            [(fact_table, facts), (rollup_table, roll_up(facts))],
        )

    with scratch_scope(spark):
        events = work_events(measurement.log())
        grains = [
            (task_facts, roll_up_tasks, TASK_METRICS, TASK_ROLLUPS),
            (stage_facts, roll_up_stages, STAGE_METRICS, STAGE_ROLLUPS),
        ]
        run_concurrently(spark, lambda grain: record_grain(*grain), grains)


def reload_telemetry(zone: MetricsZone, warehouse: Warehouse) -> None:
    """Attempt to reload all four warehouse tables from their history tables, then raise if any load failed."""
    require_loaded(
        reload_tables(
            [(table, zone.history(table)) for table in TELEMETRY_TABLES], warehouse
        )
    )


def publish_telemetry(
    event_log: DataFrame,
    job_group: str | None,
    run: Run,
    zone: MetricsZone,
    warehouse: Warehouse,
) -> None:
    """Record the applications in an event log, then reload the warehouse. Both steps are idempotent."""
    record_applications(event_log, job_group, run, zone)
    reload_telemetry(zone, warehouse)


def measure_workload(
    spark: SparkSession, sizes: Sequence[int], run: Run, zone: MetricsZone
) -> int:
    """Benchmark a cross join of generated ranges, record the run, and return the row count.

    The workload is fixed, so changes in its metrics reflect the cluster rather than the data.
    """
    with measured(spark) as measurement:
        row_count = cross_join_ranges(spark, sizes).count()
    record_measurement(measurement, run, zone)
    return row_count


def _find_updated_logs(event_log: DataFrame, checkpoints: VersionedTable) -> DataFrame:
    """Find applications whose log is new or has grown past its checkpoint (later or longer last line, or more lines)."""
    offsets = event_log.groupBy("app_id").agg(
        *alias_columns(
            reach="max(struct(line_no, octet_length(line_text) AS line_bytes))",
            lines="count(*)",
        )
    )
    if not checkpoints.exists():
        return offsets
    saved_offsets = (
        checkpoints.read()
        .groupBy("app_id")
        .agg(*alias_columns(known="max(struct(reach, lines))"))
    )
    return (
        offsets.join(saved_offsets, "app_id", "left")
        .filter("known IS NULL OR struct(reach, lines) > known")
        .drop("known")
    )


def _build_application_runs(logs: DataFrame, events: DataFrame, run: Run) -> DataFrame:
    start_times = events.groupBy("app_id").agg(
        *alias_columns(first_work=millis_to_timestamp("min(event_ms)"))
    )
    applications = with_run_metadata(
        logs.select("app_id").join(start_times, "app_id", "left"), run
    )
    execution_ts = coalesce("first_work", "execution_ts")
    return applications.withColumns(
        {
            "execution_id": col("app_id"),
            "execution_ts": execution_ts,
            "execution_date": to_date(execution_ts),
        }
    )
