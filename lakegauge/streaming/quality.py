"""Streaming data quality metrics for the price feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from lakegauge.functions.expressions import alias_columns, sum_aggregates, to_ddl
from lakegauge.prices.rules import DELIVERED_COLUMNS, PRICE_KEY, PRICE_PROFILE
from lakegauge.quality.analysis import compute_scan_aggregates, compute_scan_metrics
from lakegauge.quality.incremental import KEY_TOTALS, KeyStateStore
from lakegauge.quality.metrics import MatchingRows, NonNegative
from lakegauge.sources.versioned import Batch, VersionedTable
from lakegauge.streaming.runner import FileStreamSource, run_stream

DAILY_METRICS = {
    "row_count": PRICE_PROFILE["row_count"],
    "late_rows": MatchingRows("late", "date(received_at) > collected_on"),
    "product_completeness": PRICE_PROFILE["product_completeness"],
    "store_completeness": PRICE_PROFILE["store_completeness"],
    "store_compliance": PRICE_PROFILE["store_compliance"],
    "non_negative_share": NonNegative("price"),
    "max_price": PRICE_PROFILE["max_price"],
}


def follow_daily_metrics(
    spark: SparkSession, feed: FileStreamSource, root: str
) -> VersionedTable:
    """Maintain ``DAILY_METRICS`` per collection day. State is one row per day, so each batch overwrites the table."""
    table = VersionedTable(spark, f"{root}/table")
    group_cols = ["collected_on"]
    aggregates_df = compute_scan_aggregates(
        feed.read(spark, to_ddl(DELIVERED_COLUMNS)), DAILY_METRICS, group_cols
    )
    metrics_df = compute_scan_metrics(aggregates_df, DAILY_METRICS, group_cols).select(
        *group_cols, *DAILY_METRICS
    )
    run_stream(
        metrics_df,
        feed,
        root,
        lambda batch_df, batch: table.replace(batch_df),
        "complete",
    )
    return table


def follow_key_uniqueness(
    spark: SparkSession, feed: FileStreamSource, root: str
) -> VersionedTable:
    """Maintain key totals and uniqueness per store.

    A duplicate can arrive at any time, so every key must be retained. Keys are persisted in a ``KeyStateStore`` rather
    than in executor state, and each batch applies only its deltas to the totals.
    """
    table = VersionedTable(spark, f"{root}/table")
    key_state = KeyStateStore(
        spark,
        f"{root}/keys",
        PRICE_KEY,
        period="batch_no",
        by=["store"],
        partition_by="collected_on",
    )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        key_state.add_next(batch_df, batch.number)
        changes_df = (
            key_state.changes().filter(col("batch_no") == batch.number).drop("batch_no")
        )
        if table.exists():
            changes_df = changes_df.unionByName(table.read().drop("uniqueness"))
        totals_df = changes_df.groupBy("store").agg(
            *alias_columns(**sum_aggregates(*KEY_TOTALS))
        )
        table.replace(
            totals_df.withColumn("uniqueness", expr("once_keys / keyed_rows")),
            batch=batch,
        )

    run_stream(
        feed.read(spark, to_ddl(DELIVERED_COLUMNS)).select(*PRICE_KEY),
        feed,
        root,
        write_batch,
    )
    return table
