"""Read text files as a line table with the columns ``file_path``, ``line_no`` (1-based) and ``line_text``."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lakegauge.functions.expressions import alias_columns
from lakegauge.operators.joins import join_per_key
from lakegauge.sources.scratch import materialize


def is_line_table(source: str) -> bool:
    """Return whether ``source`` is a Parquet line table rather than raw text files."""
    return source.rstrip("/").endswith(".parquet")


def read_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read all files under ``source`` as numbered lines.

    Large files are still read in parallel. A line's number is its position in its split plus the line count of the
    preceding splits. The scan is materialized because a rescan may split files differently if executors are added
    or removed.
    """
    if is_line_table(source):
        return spark.read.parquet(source)
    raw_lines = spark.read.text(source, recursiveFileLookup=True).select(
        *alias_columns(
            file_uri="_metadata.file_path",
            split_start="_metadata.file_block_start",
            place="monotonically_increasing_id()",
            line_text="value",
        )
    )
    indexed_lines = materialize(raw_lines)
    split_key = ["file_uri", "split_start"]
    cumulative_line_count = F.sum("lines").over(
        Window.partitionBy("file_uri").orderBy("split_start")
    )
    split_offsets = (
        indexed_lines.groupBy(*split_key)
        .agg(*alias_columns(lines="count(*)", last_place="max(place)"))
        .select(*split_key, (cumulative_line_count - col("last_place")).alias("shift"))
    )
    return join_per_key(indexed_lines, split_offsets, split_key).select(
        *alias_columns(
            file_path="url_decode(replace(file_uri, '+', '%2B'))",
            line_no="place + shift",
        ),
        "line_text"
    )
