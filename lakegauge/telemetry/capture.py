"""Capture Spark events for a block of code in the running application."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lakegauge.functions.expressions import alias_columns
from lakegauge.sources.scratch import create_scratch_folder

_JOB_GROUP = "spark.jobGroup.id"
_FLUSH_TIMEOUT_MS = 300_000


@dataclass(frozen=True)
class Measurement:
    """The event log captured for a code block, and the job group that identifies the block's jobs in it."""

    spark: SparkSession
    log_dir: str
    job_group: str

    def log(self) -> DataFrame:
        """Read the captured log. It is a single file written once, so line numbers only need to be unique."""
        lines = self.spark.read.text(self.log_dir)
        return lines.select(
            *alias_columns(
                app_id="_metadata.file_name",
                line_no="monotonically_increasing_id()",
                line_text="value",
            )
        )


@contextmanager
def measured(
    spark: SparkSession, job_group: str | None = None
) -> Iterator[Measurement]:
    """Record the Spark jobs that this thread runs inside the ``with`` block. Read the result after the block exits.

    Events are written to a log in the shared scratch folder rather than held in memory, so the workload can be of
    any size. Works whether or not the application was started with event logging enabled.
    """
    measurement = Measurement(
        spark,
        create_scratch_folder(spark, "events"),
        job_group or f"measured-{uuid.uuid4().hex}",
    )
    sc = spark.sparkContext
    previous_job_group = sc.getLocalProperty(_JOB_GROUP)
    with _attach_event_log_writer(spark, measurement.log_dir):
        sc.setLocalProperty(_JOB_GROUP, measurement.job_group)
        try:
            yield measurement
        finally:
            sc.setLocalProperty(_JOB_GROUP, previous_job_group)


@contextmanager
def _attach_event_log_writer(spark: SparkSession, folder: str) -> Iterator[None]:
    """Temporarily attach Spark's ``EventLoggingListener``. Calls into the JVM because PySpark has no API for this."""
    jvm, scala_sc = spark._jvm, spark._jsc.sc()
    conf = (
        scala_sc.getConf()
        .set("spark.eventLog.rolling.enabled", "false")
        .set("spark.eventLog.compress", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        scala_sc.applicationId(),
        jvm.scala.Option.empty(),
        jvm.org.apache.hadoop.fs.Path(folder).toUri(),
        conf,
        scala_sc.hadoopConfiguration(),
    )
    listener.start()
    scala_sc.addSparkListener(listener)
    try:
        yield
        scala_sc.listenerBus().waitUntilEmpty(_FLUSH_TIMEOUT_MS)
    finally:
        scala_sc.removeSparkListener(listener)
        listener.stop()
