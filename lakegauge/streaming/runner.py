"""File stream source and helpers for running streaming queries."""

import posixpath
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lakegauge.sources.scratch import scratch_scope, stored_briefly
from lakegauge.sources.versioned import Batch

_STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

BatchWriter = Callable[[DataFrame, Batch], None]


@dataclass(frozen=True)
class FileStreamSource:
    """A streaming source for the Parquet files at ``path``, with its trigger settings.

    With a trigger ``interval``, such as ``"1 minute"``, a job runs until stopped; without one it processes the
    available files and returns. Each micro-batch reads at most ``files_per_batch`` files.
    """

    path: str
    files_per_batch: int = 10_000
    interval: str | None = None

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        # File streams reject a single-file path, so use a glob, which matches either a file or a folder.
        parent, name = posixpath.split(self.path.rstrip("/"))
        reader = spark.readStream.schema(schema).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        return reader.parquet(
            posixpath.join(parent, "{" + name + "}"), recursiveFileLookup=True
        )


def run_stream(
    stream_df: DataFrame,
    feed: FileStreamSource,
    root: str,
    batch_writer: BatchWriter,
    output_mode: str = "append",
) -> None:
    """Run a streaming query that passes each micro-batch to ``batch_writer``, checkpointing under ``root``.

    The last batch may be replayed after a restart, so ``batch_writer`` must use its ``Batch`` to stay idempotent.
    """
    checkpoint = f"{root}/checkpoint"
    trigger = (
        {"processingTime": feed.interval} if feed.interval else {"availableNow": True}
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint. A new checkpoint restarts batch IDs at 0 under a new query ID.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope(stream_df.sparkSession):
            batch_writer(batch_df, Batch(query_id or checkpoint, batch_id))

    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
    )
    with _use_rocksdb_state_store(stream_df.sparkSession):
        query = writer.foreachBatch(write_batch).start()
    query.awaitTermination()


def run_update_stream(
    aggregated_df: DataFrame,
    feed: FileStreamSource,
    root: str,
    batch_writer: BatchWriter,
) -> None:
    """Pass each micro-batch's updated groups to ``batch_writer``, materialized so they can be safely read twice."""

    def write_materialized(changes_df: DataFrame, batch: Batch) -> None:
        with stored_briefly(changes_df, aggregated_df.sparkSession) as materialized_df:
            batch_writer(materialized_df, batch)

    run_stream(aggregated_df, feed, root, write_materialized, "update")


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB unless the session configures a state store, since state without a watermark outgrows the heap."""
    if spark.conf.get(_STATE_STORE_CONF, None):
        yield
        return
    spark.conf.set(_STATE_STORE_CONF, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_CONF)
