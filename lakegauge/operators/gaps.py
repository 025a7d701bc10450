"""Staleness and gap detection for daily time series."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, datediff, lag, lit

from lakegauge.functions.expressions import alias_columns
from lakegauge.sources.scratch import materialize


def find_date_gaps(
    daily_df: DataFrame, key_col: str, date_col: str, **aggregates: str
) -> DataFrame:
    """Return each key's first and last day, staleness relative to the latest day overall, and missing day counts.

    ``daily_df`` has one row per key and day, so each window partition is bounded by the date range. ``aggregates`` are
    additional per-key aggregate expressions.
    """
    daily_df = materialize(daily_df)
    prev_date = lag(date_col).over(Window.partitionBy(key_col).orderBy(date_col))
    gap_stats = alias_columns(
        first_day=F.min(date_col),
        last_day=F.max(date_col),
        missing_days="int(sum(_gap))",
        longest_gap="max(_gap)",
    )
    days_stale = datediff(daily_df.agg(F.max(date_col)).scalar(), "last_day").alias(
        "days_stale"
    )
    return (
        daily_df.withColumn("_gap", coalesce(datediff(date_col, prev_date) - 1, lit(0)))
        .groupBy(key_col)
        .agg(*gap_stats, *alias_columns(**aggregates))
        .select(
            key_col,
            "first_day",
            "last_day",
            days_stale,
            "missing_days",
            "longest_gap",
            *aggregates
        )
    )
