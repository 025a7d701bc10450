"""Data quality pipeline: profile and validate a table, persist the results, and load them into the warehouse."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit

from lakegauge.operators.combine import union_by_name
from lakegauge.operators.lineage import Run, with_run_metadata
from lakegauge.plans.layout import MetricsZone
from lakegauge.quality.analysis import Measurements
from lakegauge.quality.checks import (
    ERROR,
    Check,
    Suite,
    evaluate_checks,
    get_required_metrics,
    verify,
)
from lakegauge.quality.references import (
    ForeignKeyResult,
    Link,
    build_foreign_key_check_results,
)
from lakegauge.quality.repository import MetricsRepository, ResultKey, build_save_record
from lakegauge.session import run_concurrently
from lakegauge.sources.history import append_run, has_run, read_run
from lakegauge.sources.scratch import materialize
from lakegauge.sources.versioned import VersionedTable
from lakegauge.warehouse.base import Warehouse
from lakegauge.warehouse.loading import load_new_runs
from lakegauge.warehouse.tables import CHECK_RESULTS


class CheckFailed(RuntimeError):
    """Raised when an error-level check fails, after its results have been recorded."""


def check_table(df: DataFrame, suite: Suite, run: Run, zone: MetricsZone) -> DataFrame:
    """Profile and validate a table, record both, and return results with run metadata. Failed checks do not raise."""
    return record_check(measure_suite(df, suite), suite, run, zone)


def measure_suite(df: DataFrame, suite: Suite) -> Measurements:
    """Compute and materialize all metrics required by the suite's profile and checks."""
    return Measurements.of(
        df, [*suite.profile, *get_required_metrics(suite.checks)]
    ).stored()


def record_check(
    measurements: Measurements, suite: Suite, run: Run, zone: MetricsZone
) -> DataFrame:
    """Save the profile and check metrics, and append the results with run metadata to the history once per run.

    The history is written last, so any run it contains is fully recorded. A retry reuses the first attempt's timestamp,
    so its metrics overwrite those of that attempt.
    """
    spark = measurements.values.sparkSession
    run = zone.first_attempt(spark, run)
    save_records = [
        build_save_record(
            measurements.listed(suite.profile), _build_result_key(run, suite.label)
        ),
        build_save_record(
            measurements.listed(get_required_metrics(suite.checks)),
            _build_result_key(run, f"verify_{suite.label}"),
        ),
    ]
    MetricsRepository(spark, zone.repository).save(union_by_name(save_records))
    results = with_run_metadata(
        evaluate_checks(measurements, suite.checks), run, with_date=False
    )
    _append_results_once(results, run, zone)
    return results


def profile_table(
    df: DataFrame, suite: Suite, run: Run, zone: MetricsZone
) -> MetricsRepository:
    """Save only the suite's profile metrics, keyed by run timestamp and tagged with the suite label and run date."""
    run = zone.first_attempt(df.sparkSession, run)
    repository = MetricsRepository(df.sparkSession, zone.repository)
    profile = Measurements.of(df, suite.profile).listed(suite.profile)
    repository.save(build_save_record(profile, _build_result_key(run, suite.label)))
    return repository


def check_tables(
    tables: Mapping[str, tuple[DataFrame, Sequence[Check]]], run: Run, zone: MetricsZone
) -> DataFrame:
    """Validate multiple tables in one query and record the results under one run ID, labeled by table name."""
    table_results = (
        verify(*df_and_checks).withColumn("subject_table", lit(name))
        for name, df_and_checks in tables.items()
    )
    return _record_results(union_by_name(table_results), run, zone)


def check_references(
    tables: Mapping[str, DataFrame],
    foreign_keys: Sequence[Link],
    quarantine_dir: str,
    run: Run,
    zone: MetricsZone,
) -> DataFrame:
    """Check foreign keys at warning level, record the results under each child table's name, and return them.

    Each child table's orphan rows, labeled with the violated foreign key, overwrite the table of the same name under
    ``quarantine_dir``.
    """
    spark = tables[foreign_keys[0].child_table].sparkSession
    fk_results = run_concurrently(
        spark, lambda fk: ForeignKeyResult(tables, fk), foreign_keys
    )

    def quarantine_orphans(table_name: str) -> None:
        orphans = union_by_name(
            result.orphans()
            for result in fk_results
            if result.link.child_table == table_name
        )
        VersionedTable(spark, f"{quarantine_dir}/{table_name}").replace(orphans)

    run_concurrently(spark, quarantine_orphans, {fk.child_table for fk in foreign_keys})
    return _record_results(build_foreign_key_check_results(fk_results), run, zone)


def publish_quality(
    df: DataFrame, suite: Suite, run: Run, zone: MetricsZone, warehouse: Warehouse
) -> None:
    """Validate the table, then load the warehouse. A retry skips validation if the run is already recorded.

    If an error-level check fails, its results are still published before ``CheckFailed`` is raised.
    """
    spark = df.sparkSession
    history_path = zone.history(CHECK_RESULTS)
    run = zone.first_attempt(spark, run)
    if not has_run(spark, history_path, run):
        check_table(df, suite, run, zone)
    load_new_runs(history_path, warehouse, CHECK_RESULTS)
    require_no_errors(read_run(spark, history_path, run))


def find_first_error(results: DataFrame) -> Row | None:
    """Return one result row from a failed error-level check, or None if there are none."""
    return results.filter(col("check_status") == ERROR).first()


def require_no_errors(results: DataFrame) -> None:
    """Raise ``CheckFailed`` if an error-level check failed. Warnings are ignored."""
    first_error = find_first_error(results)
    if first_error is not None:
        raise CheckFailed(
            f"the check {first_error.check_name!r} failed on {first_error.subject_table}"
        )


def _record_results(results: DataFrame, run: Run, zone: MetricsZone) -> DataFrame:
    """Add run metadata, preserving ``subject_table``, append to the history once per run, and return the results."""
    run = zone.first_attempt(results.sparkSession, run)
    annotated_df = with_run_metadata(
        results.withColumnRenamed("subject_table", "_table"), run, with_date=False
    )
    materialized_df = materialize(
        annotated_df.withColumn("subject_table", col("_table")).drop("_table")
    )
    _append_results_once(materialized_df, run, zone)
    return materialized_df


def _build_result_key(run: Run, label: str) -> ResultKey:
    return ResultKey(
        run.subject_table, run.execution_ts, {"tag": f"{label}_{run.execution_date}"}
    )


def _append_results_once(results: DataFrame, run: Run, zone: MetricsZone) -> None:
    append_run(
        results.select(*CHECK_RESULTS.columns),
        zone.history(CHECK_RESULTS),
        run,
        files=1,
    )
