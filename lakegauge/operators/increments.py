"""Detect new rows in input that may already have been fully or partially loaded."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from lakegauge.functions.expressions import alias_columns, quoted
from lakegauge.operators.joins import StoredPartners, join_null_safe


def row_fingerprint(df: DataFrame) -> Column:
    """Return a 128-bit hash of all columns as a struct. ``xxhash64`` skips nulls, so null flags are hashed too."""
    hash_inputs = ", ".join(
        f"{quoted(name)}, {quoted(name)} IS NULL" for name in sorted(df.columns)
    )
    return expr(
        f"struct(xxhash64(0, {hash_inputs}) AS low, xxhash64(1, {hash_inputs}) AS high)"
    )


def find_new_rows(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``df`` EXCEPT ALL ``existing_df``, where ``keys`` identifies a group of rows that arrive together.

    Groups are first compared by row count and checksum. New groups pass through and unchanged groups are skipped, so
    only the rows of changed groups are shuffled.
    """
    existing_df = existing_df.select(*map(quoted, df.columns))

    def summarize(side_df: DataFrame, name: str) -> DataFrame:
        checksum = F.sum(row_fingerprint(side_df)["low"].cast("decimal(28, 0)"))
        return side_df.groupBy(*keys).agg(
            struct(*alias_columns(size="count(*)", checksum=checksum)).alias(name)
        )

    stats_df = join_null_safe(
        summarize(df, "_offered"), summarize(existing_df, "_recorded"), keys, "left"
    )
    diff_df = stats_df.filter("NOT _offered <=> _recorded").select(
        *keys, *alias_columns(_is_new="_recorded IS NULL")
    )
    changed_groups = StoredPartners.of(diff_df, keys)
    source_df = changed_groups.join(df)
    target_df = changed_groups.join(existing_df)
    return (
        source_df.filter("_is_new")
        .unionByName(source_df.filter("NOT _is_new").exceptAll(target_df))
        .drop("_is_new")
    )
