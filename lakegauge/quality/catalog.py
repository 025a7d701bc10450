"""Checks defined as rows of a rule catalog table instead of in code."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import expr, get, posexplode, when

from lakegauge.functions.expressions import struct_array_literal, to_ddl
from lakegauge.operators.combine import union_by_name
from lakegauge.operators.joins import join_null_safe
from lakegauge.quality.analysis import Measurements
from lakegauge.quality.checks import (
    FAILURE,
    SUCCESS,
    Assertion,
    Check,
    with_check_status,
)
from lakegauge.quality.metrics import (
    Completeness,
    ContainedIn,
    Distinctness,
    Maximum,
    Metric,
    NonNegative,
    Size,
    Uniqueness,
    InvalidMetric,
)
from lakegauge.session import run_concurrently
from lakegauge.sources.scratch import materialize

# Limit the metrics per query to keep the query plan small regardless of catalog size.
METRICS_PER_QUERY = 200

_METRIC_SPEC_COLUMNS = ("metric_name", "column_names", "allowed_values")


def build_catalog_checks(catalog_df: DataFrame) -> list[Check]:
    """Build one check per catalog rule, ordered by rule ID. Checks with the same name and level share a status.

    Each rule has ``rule_id``, ``check_name``, ``check_level``, ``metric_name``, ``column_names``, ``allowed_values``
    and the inclusive bounds ``min_value`` and ``max_value``. A rule whose metric cannot be computed fails without
    preventing the other rules from being evaluated.
    """
    return [_check(rule) for rule in catalog_df.orderBy("rule_id").toLocalIterator()]


def verify_catalog(
    df: DataFrame, catalog_df: DataFrame, metrics_per_query: int = METRICS_PER_QUERY
) -> DataFrame:
    """Return every catalog rule with its ``metric_value``, ``constraint_status`` and ``check_status``.

    The rules stay in a DataFrame. Only the distinct metric specs are collected to the driver; their values are
    computed in batches and joined back to the rules.
    """
    specs_df = catalog_df.select(*_METRIC_SPEC_COLUMNS).distinct()
    specs = specs_df.collect()
    batches = [
        specs[start : start + metrics_per_query]
        for start in range(0, len(specs), metrics_per_query)
    ]

    def measure_batch(batch: list[Row]) -> DataFrame:
        measurements = Measurements.of(df, map(_build_metric, batch))
        values = expr(
            f"CAST(array({', '.join(measurements.names[_build_metric(spec)] for spec in batch)}) AS array<double>)"
        )
        labels = struct_array_literal(
            [spec.asDict() for spec in batch], to_ddl(dict(specs_df.dtypes))
        )
        exploded_df = measurements.values.select(
            posexplode(values).alias("place", "metric_value")
        )
        return exploded_df.select(
            get(labels, "place").alias("label"), "metric_value"
        ).select("label.*", "metric_value")

    materialized_dfs = run_concurrently(
        df.sparkSession, lambda batch: materialize(measure_batch(batch)), batches[1:]
    )
    values_df = union_by_name(
        [measure_batch(specs[:metrics_per_query]), *materialized_dfs]
    )
    in_range = "metric_value >= nvl(min_value, metric_value) AND metric_value <= nvl(max_value, metric_value)"
    status = when(expr(in_range), SUCCESS).otherwise(FAILURE)
    return with_check_status(
        join_null_safe(catalog_df, values_df, _METRIC_SPEC_COLUMNS).withColumn(
            "constraint_status", status
        )
    )


def _check(rule: Row) -> Check:
    return Check(rule.check_name, rule.check_level).requires(
        _build_metric(rule), _build_range_assertion(rule.min_value, rule.max_value)
    )


def _build_metric(rule: Row) -> Metric:
    columns = tuple(name or "" for name in rule.column_names)
    match rule.metric_name, columns:
        case "Size", _:
            return Size()
        case "Distinctness", _:
            return Distinctness(columns)
        case "Uniqueness", _:
            return Uniqueness(columns)
        case "Completeness", (column,):
            return Completeness(column)
        case "NonNegative", (column,):
            return NonNegative(column)
        case "Maximum", (column,):
            return Maximum(column)
        case "ContainedIn", (column,):
            return ContainedIn(
                column,
                tuple(
                    value for value in rule.allowed_values or () if value is not None
                ),
            )
        case name, _:
            return InvalidMetric(name, columns)


def _build_range_assertion(
    min_value: float | None, max_value: float | None
) -> Assertion:
    def is_in_range(value: Column) -> Column:
        meets_min = value.isNotNull() if min_value is None else value >= min_value
        return meets_min if max_value is None else meets_min & (value <= max_value)

    return is_in_range
