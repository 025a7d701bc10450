"""Compute metrics in bulk, using one scan for all simple aggregates and one frequency table per key."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, get, posexplode

from lakegauge.functions.expressions import struct_array_literal, alias_columns, quoted
from lakegauge.operators.combine import merge_summaries
from lakegauge.operators.grouping import aggregate_per_key
from lakegauge.quality.metrics import KeyMetric, Metric, ScanMetric
from lakegauge.sources.scratch import materialize

ROW_COUNT = "_rows"
OCCURRENCES = "_occurrences"


def measure(
    df: DataFrame, metrics: Mapping[str, Metric], by: Sequence[str] = ()
) -> DataFrame:
    """Compute one column per named metric, with one row for the whole table or one per ``by`` group."""
    applicable = {
        name: metric for name, metric in metrics.items() if metric.applies_to(df)
    }
    summaries = [
        compute_scan_metrics(
            compute_scan_aggregates(df, applicable, by), applicable, by
        )
    ]
    for key, key_metrics in group_metrics_by_key(applicable).items():
        summaries.append(
            compute_key_metrics(compute_key_totals(df, key, by), key_metrics, by)
        )
    metric_exprs = {
        name: quoted(name) if name in applicable else "double(NULL)" for name in metrics
    }
    return merge_summaries(summaries, by).select(
        *map(quoted, by), *alias_columns(**metric_exprs)
    )


def analyze(
    df: DataFrame, metrics: Sequence[Metric], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per metric, with ``entity``, ``metric_instance``, ``metric_name`` and ``metric_value``."""
    return Measurements.of(df, metrics, by).listed(metrics)


@dataclass(frozen=True)
class Measurements:
    """Metric values that can be reused to build both a profile and check results."""

    values: DataFrame
    names: Mapping[Metric, str]
    by: Sequence[str] = ()

    @classmethod
    def of(
        cls, df: DataFrame, metrics: Iterable[Metric], by: Sequence[str] = ()
    ) -> "Measurements":
        aliases = {
            metric: f"metric_{index}"
            for index, metric in enumerate(dict.fromkeys(metrics))
        }
        return cls(
            measure(df, {alias: metric for metric, alias in aliases.items()}, by),
            aliases,
            by,
        )

    def stored(self) -> "Measurements":
        """Materialize the values so that later actions do not rescan the table."""
        return replace(self, values=materialize(self.values))

    def listed(self, metrics: Iterable[Metric]) -> DataFrame:
        """Unpivot the given metrics to one row per metric."""
        metrics = list(dict.fromkeys(metrics))
        labels = struct_array_literal(
            [
                {
                    "entity": m.entity,
                    "metric_instance": m.instance,
                    "metric_name": m.name,
                }
                for m in metrics
            ],
            "entity string, metric_instance string, metric_name string",
        )
        group_cols = [quoted(name) for name in self.by]
        values = expr(
            f"CAST(array({', '.join(self.names[metric] for metric in metrics)}) AS array<double>)"
        )
        return (
            self.values.select(
                *group_cols, posexplode(values).alias("_place", "metric_value")
            )
            .withColumn("_label", get(labels, "_place"))
            .select(*group_cols, "_label.*", "metric_value")
        )


def compute_scan_aggregates(
    df: DataFrame, metrics: Mapping[str, Metric], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the row count and each scan metric's aggregate. Also supports streaming DataFrames."""
    agg_exprs = {
        name: metric.tally()
        for name, metric in metrics.items()
        if isinstance(metric, ScanMetric)
    }
    return df.groupBy(*map(quoted, by)).agg(
        *alias_columns(**{ROW_COUNT: "count(*)"}, **agg_exprs)
    )


def compute_scan_metrics(
    aggregates_df: DataFrame, metrics: Mapping[str, Metric], by: Sequence[str] = ()
) -> DataFrame:
    """Derive the scan metrics from their aggregates."""
    metric_exprs = {
        name: (
            f"try_divide({quoted(name)}, {ROW_COUNT})"
            if metric.is_share
            else quoted(name)
        )
        for name, metric in metrics.items()
        if isinstance(metric, ScanMetric)
    }
    return aggregates_df.select(
        *map(quoted, by), ROW_COUNT, *alias_columns(**metric_exprs)
    )


def group_metrics_by_key(
    metrics: Mapping[str, Metric],
) -> dict[tuple[str, ...], dict[str, KeyMetric]]:
    """Group the key metrics by their key columns, ignoring column order."""
    canonical_keys, metrics_by_key = {}, {}
    for name, metric in metrics.items():
        if isinstance(metric, KeyMetric):
            key = canonical_keys.setdefault(frozenset(metric.columns), metric.columns)
            metrics_by_key.setdefault(key, {})[name] = metric
    return metrics_by_key


def drop_null_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Drop rows in which every key column is null."""
    return df.filter(" OR ".join(f"{quoted(name)} IS NOT NULL" for name in key))


def compute_key_frequencies(
    df: DataFrame, key: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count the rows per key (``OCCURRENCES``) within each ``by`` group."""
    group_cols = list(dict.fromkeys([*by, *key]))
    return aggregate_per_key(
        drop_null_keys(df, key), group_cols, count("*").alias(OCCURRENCES)
    )


def compute_key_totals(
    df: DataFrame, key: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count rows with a non-null key, distinct keys, and keys that occur exactly once."""
    agg_exprs = alias_columns(
        keyed_rows=f"sum({OCCURRENCES})",
        distinct_keys="count(*)",
        once_keys=f"count_if({OCCURRENCES} = 1)",
    )
    return (
        compute_key_frequencies(df, key, by).groupBy(*map(quoted, by)).agg(*agg_exprs)
    )


def compute_key_metrics(
    totals_df: DataFrame, metrics: Mapping[str, KeyMetric], by: Sequence[str] = ()
) -> DataFrame:
    """Derive the metrics for one key from its totals."""
    metric_exprs = {
        name: f"try_divide({metric.numerator}, keyed_rows)"
        for name, metric in metrics.items()
    }
    return totals_df.select(*map(quoted, by), *alias_columns(**metric_exprs))
