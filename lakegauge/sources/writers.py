"""Concurrent output writers for partitioned writes that skip the sort."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def files_kept_open(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Let each task write up to ``partitions`` partitions concurrently without sorting its rows first.

    A task that exceeds the limit falls back to sorting its remaining rows. A limit already set on the session takes
    precedence.
    """
    if spark.conf.get(_MAX_WRITERS_CONF, None):
        yield
        return
    # Add one because Spark falls back to sorting as soon as the limit is reached.
    spark.conf.set(_MAX_WRITERS_CONF, str(partitions + 1))
    try:
        yield
    finally:
        spark.conf.unset(_MAX_WRITERS_CONF)
