"""Projection, row counts, generated ranges and SQL previews."""

import re
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from lakegauge.functions.expressions import column, alias_columns

_SMALL_INPUT_BYTES = 8 * 2**20
_MAX_SMALL_TASKS = 32

# Matches a quoted string or identifier, a comment, a {name} placeholder, or any other brace.
_BRACE_CONTEXT = re.compile(
    r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`|--[^\n]*|/\*.*?\*/|\{(\w+)\}|[{}]""",
    re.S,
)


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the named columns. Names are treated literally, since CSV headers may contain dots or spaces."""
    return df.select(*map(column, names))


def row_count(df: DataFrame, name: str = "row_count") -> DataFrame:
    """Return the row count as a single-row DataFrame."""
    return df.agg(*alias_columns(**{name: "count(*)"}))


def is_small(df: DataFrame) -> bool:
    """Return whether the optimizer estimates ``df`` at a few megabytes or less. ``df`` must not be streaming."""
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= _SMALL_INPUT_BYTES
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input that is too small for Spark to split, to parallelize expensive per-row work.

    Spark sizes input partitions by compressed bytes, so a few megabytes run on one core regardless of row count.
    Larger inputs and streaming DataFrames are returned unchanged.
    """
    if df.isStreaming or not is_small(df):
        return df
    return df.repartition(
        min(df.sparkSession.sparkContext.defaultParallelism, _MAX_SMALL_TASKS)
    )


def cross_join_ranges(spark: SparkSession, sizes: Sequence[int]) -> DataFrame:
    """Return the Cartesian product of the ranges ``0 .. size - 1``, in columns ``id_0``, ``id_1`` and so on.

    This generates a synthetic workload of a given size. The first range is partitioned across the cluster and each
    task explodes the remaining ranges locally, so no join, shuffle or broadcast is needed.
    """
    if not sizes or min(sizes) < 0:
        raise ValueError("give at least one size, and none below 0")
    product_df = spark.range(sizes[0] if all(sizes) else 0).toDF("id_0")
    for index, size in enumerate(sizes[1:], start=1):
        product_df = product_df.withColumn(
            f"id_{index}", expr(f"explode(sequence(0L, {size - 1:d}L))")
        )
    return product_df


def preview_sql(
    spark: SparkSession,
    statement: str,
    parameters: Mapping[str, Any] | None = None,
    limit: int = 20,
    **tables: DataFrame,
) -> DataFrame:
    """Return the first ``limit`` rows of a SQL statement, numbered by ``row_no`` in result order.

    ``:name`` is a parameter marker, bound as a value to prevent SQL injection. ``{name}`` references one of
    ``tables``, except inside quotes and comments. All other braces are treated literally.
    """

    def escape_braces(match: re.Match) -> str:
        return (
            match[0]
            if match[1] in tables
            else match[0].replace("{", "{{").replace("}", "}}")
        )

    query = _BRACE_CONTEXT.sub(escape_braces, statement) if tables else statement
    preview_df = (
        spark.sql(query, args=dict(parameters or {}), **tables).limit(limit).coalesce(1)
    )
    return preview_df.select(
        *alias_columns(row_no="int(monotonically_increasing_id() + 1)"), "*"
    )
