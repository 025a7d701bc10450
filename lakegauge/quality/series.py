"""Anomaly detection and forecasting on daily time series of saved metrics."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, inline, stddev_samp

from lakegauge.functions.expressions import is_finite, alias_columns
from lakegauge.functions.times import millis_to_date
from lakegauge.operators.upsert import get_latest_per_key

_SERIES_KEY = ("subject_table", "metric_name", "metric_instance")

# Prevents floating-point noise in a constant series from being flagged as an anomaly.
_RELATIVE_TOLERANCE = 1e-6


def find_anomalies(
    saves_df: DataFrame,
    window_size: int = 30,
    min_points: int = 5,
    z_threshold: float = 3,
) -> DataFrame:
    """Find days on which a metric is over ``z_threshold`` standard deviations from the mean of its preceding points."""
    metrics_df = _get_finite_metrics(saves_df).dropna(
        subset=["metric_name", "metric_instance"]
    )
    # Each series has one point per day, so the window partition size is bounded by the number of days.
    baseline_window = (
        Window.partitionBy(*_SERIES_KEY)
        .orderBy("metric_day")
        .rowsBetween(-window_size, -1)
    )
    stats_df = _get_latest_per_day(metrics_df, _SERIES_KEY).withColumns(
        {
            "baseline_points": count("*").over(baseline_window).cast("int"),
            "baseline_mean": avg("metric_value").over(baseline_window),
            "spread": stddev_samp("metric_value").over(baseline_window),
        }
    )
    tolerance = z_threshold * col("spread") + _RELATIVE_TOLERANCE * F.abs(
        "baseline_mean"
    )
    is_anomaly = (col("baseline_points") >= min_points) & (
        expr("abs(metric_value - baseline_mean)") > tolerance
    )
    return stats_df.filter(is_anomaly).drop("spread")


def forecast_sizes(saves_df: DataFrame, start_date: date, days: int = 7) -> DataFrame:
    """Forecast each table's daily row count using a linear trend with a weekend offset.

    The least-squares fit is two parallel lines through the weekday and weekend centroids, so it can be computed with
    two aggregations. A table needs at least two weekday and two weekend data points.
    """
    return _forecast(_get_daily_sizes(saves_df), start_date, days)


def compare_sizes_to_forecast(
    saves_df: DataFrame, start_date: date, days: int = 7, tolerance: float = 0.2
) -> DataFrame:
    """Compare saved row counts from ``start_date`` onward with a forecast fitted on the earlier days.

    ``unexpected`` flags row counts that deviate by more than ``tolerance`` times the forecast. Unlike a fixed
    threshold, this accounts for growth and lower weekend volume.
    """
    sizes_df = _get_daily_sizes(saves_df)
    forecast_df = _forecast(
        sizes_df.filter(col("metric_day") < start_date), start_date, days
    )
    actual_df = sizes_df.select(
        "subject_table",
        *alias_columns(forecast_day="metric_day", saved_size="metric_value"),
    )
    is_unexpected = expr("abs(saved_size - expected_size)") > tolerance * F.abs(
        "expected_size"
    )
    return forecast_df.join(actual_df, ["subject_table", "forecast_day"]).withColumn(
        "unexpected", is_unexpected
    )


def _forecast(sizes_df: DataFrame, start_date: date, days: int) -> DataFrame:
    start_literal = f"DATE '{start_date.isoformat()}'"
    day_type_stats_df = (
        sizes_df.withColumn(
            "day", expr(f"double(datediff(metric_day, {start_literal}))")
        )
        .groupBy("subject_table", *alias_columns(is_weekend="weekday(metric_day) >= 5"))
        .agg(
            *alias_columns(
                points="count(*)",
                centre="struct(avg(day) AS day, avg(metric_value) AS size)",
                day_squares="regr_sxx(metric_value, day)",
                products="regr_sxy(metric_value, day)",
            )
        )
    )
    models_df = (
        day_type_stats_df.filter("points >= 2")
        .groupBy("subject_table")
        .agg(
            *alias_columns(
                training_days="int(sum(points))",
                growth="sum(products) / sum(day_squares)",
                weekdays="max(centre) FILTER (WHERE NOT is_weekend)",
                weekends="max(centre) FILTER (WHERE is_weekend)",
            )
        )
        .filter("weekdays IS NOT NULL AND weekends IS NOT NULL")
    )
    return (
        models_df.withColumn("day", expr(f"explode(sequence(0, {days - 1:d}))"))
        .withColumn("forecast_day", expr(f"date_add({start_literal}, day)"))
        .withColumn(
            "centre", expr("if(weekday(forecast_day) >= 5, weekends, weekdays)")
        )
        .select(
            "subject_table",
            "forecast_day",
            "training_days",
            *alias_columns(expected_size="centre.size + growth * (day - centre.day)"),
        )
    )


def _get_daily_sizes(saves_df: DataFrame) -> DataFrame:
    return _get_latest_per_day(
        _get_finite_metrics(saves_df).filter("metric_name = 'Size'"), ["subject_table"]
    )


def _get_finite_metrics(saves_df: DataFrame) -> DataFrame:
    metrics_df = saves_df.select(
        "subject_table",
        "save_id",
        *alias_columns(metric_day=millis_to_date("result_ms")),
        inline("metric_list"),
    )
    return metrics_df.filter(is_finite("metric_value"))


def _get_latest_per_day(metrics_df: DataFrame, series_key: Sequence[str]) -> DataFrame:
    """Return the latest saved value for each series and day."""
    key_cols = [*series_key, "metric_day"]
    order_cols = ["save_id", "metric_value"]
    return get_latest_per_key(
        metrics_df.select(*key_cols, *order_cols), key_cols, order_cols
    ).drop("save_id")
