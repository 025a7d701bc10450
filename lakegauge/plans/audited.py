"""Extract job with data quality checks and performance telemetry in a single run."""

import operator
from collections.abc import Sequence

from lakegauge.operators.lineage import Run, with_run_metadata
from lakegauge.operators.relational import select_columns
from lakegauge.plans.layout import MetricsZone
from lakegauge.plans.quality import (
    find_first_error,
    measure_suite,
    record_check,
    require_no_errors,
)
from lakegauge.plans.telemetry import record_measurement, reload_telemetry
from lakegauge.quality.checks import Suite, evaluate_checks
from lakegauge.session import run_concurrently
from lakegauge.sources.csv import Columns, read_records, write_csv
from lakegauge.sources.filesystem import require_disjoint_paths
from lakegauge.sources.scratch import materialize
from lakegauge.telemetry.capture import measured
from lakegauge.warehouse.base import Warehouse
from lakegauge.warehouse.loading import load_new_runs
from lakegauge.warehouse.tables import CHECK_RESULTS


def run_audited_extract(
    source: str,
    schema: Columns,
    target: str,
    columns: Sequence[str],
    suite: Suite,
    run: Run,
    zone: MetricsZone,
    warehouse: Warehouse,
) -> None:
    """Validate raw CSV and extract typed columns from it, then publish the check results and telemetry.

    Telemetry covers validation and extraction only, not publishing. A failed warning-level check does not block the
    extract. A failed error-level check does, and raises ``CheckFailed`` after results and telemetry are published.
    """
    spark = warehouse.spark
    require_disjoint_paths(spark, source, target)
    with measured(spark) as measurement:
        records = materialize(read_records(spark, source, schema))
        metrics = measure_suite(records, suite)
        results = with_run_metadata(evaluate_checks(metrics, suite.checks), run)
        if find_first_error(results) is None:
            write_csv(select_columns(records, columns), target)

    def publish_check_results() -> None:
        record_check(metrics, suite, run, zone)
        load_new_runs(zone.history(CHECK_RESULTS), warehouse, CHECK_RESULTS)

    def publish_run_telemetry() -> None:
        record_measurement(measurement, run, zone)
        reload_telemetry(zone, warehouse)

    run_concurrently(
        spark, operator.call, [publish_check_results, publish_run_telemetry]
    )
    require_no_errors(results)
