"""Reports on an object listing: storage usage, compaction candidates and incomplete job outputs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from lakegauge.functions.expressions import alias_columns
from lakegauge.functions.paths import (
    as_folder,
    extract_folder,
    is_under_prefixes,
    is_data_file,
)
from lakegauge.lake.planning import RetentionPolicy

SMALL_FILE_BYTES = 128 * 2**20
TARGET_FILE_BYTES = 200 * 2**20


def usage_per_folder(listing_df: DataFrame, retention: RetentionPolicy) -> DataFrame:
    """Return the object count, total bytes and expired bytes for each folder, including all its subfolders.

    Objects are first aggregated by parent folder, so only folder rows, not object rows, are exploded per ancestor.
    """
    folder_totals_df = listing_df.groupBy(
        extract_folder("object_path").alias("own_folder")
    ).agg(
        *alias_columns(
            object_count="count(*)",
            total_bytes="sum(size_bytes)",
            old_bytes=F.sum(
                when(retention.has_expired("modified_at"), col("size_bytes")).otherwise(
                    0
                )
            ),
            last_modified_at="max(modified_at)",
        )
    )
    return (
        folder_totals_df.filter("own_folder != ''")
        .withColumn(
            "depth", expr("explode(sequence(1, regexp_count(own_folder, '/')))")
        )
        .groupBy(
            *alias_columns(
                folder_path="substring_index(own_folder, '/', depth) || '/'"
            ),
            "depth",
        )
        .agg(
            *alias_columns(
                object_count="sum(object_count)",
                total_bytes="sum(total_bytes)",
                old_bytes="sum(old_bytes)",
                last_modified_at="max(last_modified_at)",
            )
        )
    )


def find_compaction_candidates(
    listing_df: DataFrame,
    small_bytes: int = SMALL_FILE_BYTES,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Return the folders whose small data files could be compacted into fewer files of the target size."""
    is_small = f"size_bytes < {small_bytes:d}"
    return (
        listing_df.filter(is_data_file("object_path"))
        .groupBy(extract_folder("object_path").alias("folder_path"))
        .agg(
            *alias_columns(
                file_count="count(*)",
                small_files=f"count_if({is_small})",
                small_bytes=f"sum(if({is_small}, size_bytes, 0))",
            )
        )
        .withColumn(
            "target_files",
            expr(
                f"greatest((small_bytes + {target_bytes - 1:d}) div {target_bytes:d}, 1)"
            ),
        )
        .filter("small_files > target_files")
    )


def find_incomplete_outputs(
    listing_df: DataFrame, prefix: str, levels: int = 2
) -> DataFrame:
    """Return job outputs, ``levels`` folders below the prefix, that lack a success marker or have temporary files."""
    depth = as_folder(prefix).count("/") + levels
    is_temporary = "contains('/' || inner_path, '/_temporary/')"
    return (
        listing_df.filter(is_under_prefixes("object_path", [prefix]))
        .withColumn(
            "output_folder", expr(f"substring_index(object_path, '/', {depth}) || '/'")
        )
        .filter("startswith(object_path, output_folder)")
        .withColumn(
            "inner_path", expr("substring(object_path, length(output_folder) + 1)")
        )
        .groupBy("output_folder")
        .agg(
            *alias_columns(
                has_marker="bool_or(inner_path = '_SUCCESS')",
                object_count="count(*)",
                total_bytes="sum(size_bytes)",
                temporary_objects=f"count_if({is_temporary})",
                temporary_bytes=f"sum(if({is_temporary}, size_bytes, 0))",
                last_modified_at="max(modified_at)",
            )
        )
        .filter("NOT has_marker OR temporary_objects > 0")
    )
