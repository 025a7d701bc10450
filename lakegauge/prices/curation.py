"""Ingest raw deliveries into a typed table and upsert them into a curated table with a unique, non-null key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from lakegauge.functions.expressions import alias_columns
from lakegauge.functions.times import month_start
from lakegauge.operators.upsert import upsert_latest
from lakegauge.prices.rules import PRICE_COLUMNS, PRICE_KEY
from lakegauge.session import run_concurrently
from lakegauge.sources.csv import Columns, require_header, validate_records
from lakegauge.sources.lines import is_line_table, read_lines
from lakegauge.sources.scratch import scratch_scope
from lakegauge.sources.split import SplitOutput
from lakegauge.sources.versioned import VersionedTable

# For duplicate keys, keep the most recently received row, which is treated as a correction.
_DEDUP_ORDER = ("received_at", "delivery_id", "price")


def ingest_csv(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    columns: Columns = PRICE_COLUMNS,
) -> SplitOutput:
    """Write valid records to a typed table and quarantine invalid ones with their file, line, raw text and reason.

    Nothing is written if any file has an unexpected header.
    """
    output = SplitOutput(spark, target_path)
    with scratch_scope(spark):
        lines = read_lines(spark, source_path)
        if not is_line_table(source_path):
            require_header(lines, list(columns))
        records = validate_records(lines, columns)
        output.replace(
            records,
            col("reject_reason").isNotNull(),
            reasons=["line_text", "reject_reason"],
        )
    return output


def count_rejects_per_file(
    lines: DataFrame, columns: Columns = PRICE_COLUMNS
) -> DataFrame:
    """Count the records ingestion would reject, by file and reason. A reject rate near 1 suggests a format change."""
    reason_counts = (
        validate_records(lines, columns)
        .groupBy("file_path", "reject_reason")
        .agg(*alias_columns(records="count(*)", first_line_no="min(line_no)"))
    )
    # Each file has one row per reason, so the window partition size is bounded by the number of columns.
    reason_rates = reason_counts.withColumn(
        "rejected_share", expr("records / sum(records) OVER (PARTITION BY file_path)")
    )
    return reason_rates.filter("reject_reason IS NOT NULL").withColumnRenamed(
        "records", "rejected_records"
    )


class CuratedPrices:
    """Latest price per key, stored under ``root`` and partitioned by month so merges rewrite only affected months."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = VersionedTable(
            spark, f"{root}/prices", partition_by=month_start("collected_on")
        )
        self.quarantine = VersionedTable(
            spark, f"{root}/quarantine", partition_by=month_start("received_at")
        )

    def merge(self, deliveries: DataFrame) -> None:
        """Upsert deliveries by price key and quarantine rows with a null key column. The merge is idempotent."""
        has_complete_key = expr(
            " AND ".join(f"{name} IS NOT NULL" for name in PRICE_KEY)
        )
        valid_df = deliveries.filter(has_complete_key).select(
            *PRICE_KEY, "price", "delivery_id", "received_at"
        )
        quarantine_key = [name for name in deliveries.columns if name != "delivery_id"]
        upserts = [
            (self.table, valid_df, PRICE_KEY, _DEDUP_ORDER),
            (
                self.quarantine,
                deliveries.filter(~has_complete_key),
                quarantine_key,
                ["delivery_id"],
            ),
        ]
        run_concurrently(
            deliveries.sparkSession, lambda args: upsert_latest(*args), upserts
        )
