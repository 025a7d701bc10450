"""Streaming ingestion of a growing history table into the warehouse."""

from pyspark.sql import DataFrame

from lakegauge.operators.conform import TableSpec, enforce_schema
from lakegauge.operators.joins import StoredPartners
from lakegauge.sources.history import RUN_ID
from lakegauge.sources.versioned import Batch, VersionedTable
from lakegauge.streaming.runner import FileStreamSource, run_stream
from lakegauge.warehouse.base import Warehouse
from lakegauge.warehouse.tables import CHECK_RESULTS


def stream_check_results(
    feed: FileStreamSource,
    warehouse: Warehouse,
    root: str,
    table: TableSpec = CHECK_RESULTS,
) -> None:
    """Append each incoming row exactly once, skipping runs that were loaded before the stream first started.

    The preloaded run IDs are snapshotted under ``root`` on the first start. Querying the warehouse in every batch
    instead would drop rows from runs that span multiple batches.
    """
    preloaded = VersionedTable(warehouse.spark, f"{root}/preloaded_runs")
    if not preloaded.exists():
        preloaded.replace(warehouse.run_ids(table))
    skipped_runs = StoredPartners(preloaded.read(), [RUN_ID], preloaded.size_bytes())

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        warehouse.append(
            table,
            enforce_schema(skipped_runs.join(batch_df, "left_anti"), table),
            batch,
        )

    run_stream(feed.read(warehouse.spark, table.ddl), feed, root, write_batch)
