"""Helpers to load Parquet tables by name, list their data files and create small metadata DataFrames."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, inline, lit, substr

from lakegauge.functions.expressions import struct_array_literal, alias_columns
from lakegauge.functions.times import to_utc_ntz
from lakegauge.sources.filesystem import Location


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name``, which may be a Parquet file or a folder of Parquet files."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def list_data_files(spark: SparkSession, paths: Sequence[str], root: str) -> DataFrame:
    """List the data files at or in ``paths`` without opening them. Returned paths are relative to ``root``."""
    file_path = expr("url_decode(replace(_metadata.file_path, '+', '%2B'))")
    relative_path = substr(file_path, lit(len(Location(spark, root).uri) + 2))
    files = spark.read.format("binaryFile").load(list(paths))
    return files.select(
        *alias_columns(
            object_path=relative_path,
            size_bytes="length",
            modified_at=to_utc_ntz("modificationTime"),
        )
    )


def create_metadata_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame of job metadata, such as load outcomes, with the given DDL ``schema``."""
    return spark.range(0, 1, 1, 1).select(inline(struct_array_literal(rows, schema)))
