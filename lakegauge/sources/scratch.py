"""Scratch space in the cluster's shared checkpoint folder, so intermediate results survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lakegauge.sources.filesystem import Location

# Thread-local Spark property that holds the current scratch scope's folder. Child threads inherit it.
_SCOPE = "lakegauge.scratch.scope"


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty shared folder, deleted when its ``scratch_scope`` exits or, without one, on application exit."""
    scope_folder = spark.sparkContext.getLocalProperty(_SCOPE)
    if scope_folder:
        return Location(spark, scope_folder).new_folder(prefix)
    return Location(spark, _get_shared_root(spark)).new_temporary_folder(prefix)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all scratch data created in this context. Write out any results before leaving it."""
    sc = spark.sparkContext
    outer_scope = sc.getLocalProperty(_SCOPE)
    with Location(spark, _get_shared_root(spark)).temporary_folder("scope") as folder:
        sc.setLocalProperty(_SCOPE, folder)
        try:
            yield
        finally:
            sc.setLocalProperty(_SCOPE, outer_scope)


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, to avoid recomputing an expensive result that is reused."""
    spark = rows.sparkSession
    path = path or f"{create_scratch_folder(spark, 'rows')}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def stored_briefly(rows: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Like ``materialize``, for long-running jobs: yield a copy read through ``spark`` and delete it on exit."""
    with Location(spark, _get_shared_root(spark)).temporary_folder("batch") as folder:
        rows.write.parquet(f"{folder}/rows")
        yield spark.read.schema(rows.schema).parquet(f"{folder}/rows")


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lakegauge-"))
    return sc.getCheckpointDir()
