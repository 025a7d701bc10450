"""Planning for sync, expiry and purge operations. These functions only return plans and have no side effects."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, extract, lit

from lakegauge.functions.expressions import alias_columns
from lakegauge.functions.paths import (
    extract_bucket,
    first_matching_prefix,
    is_under_prefixes,
)
from lakegauge.functions.times import to_naive_utc, timestamp_literal

LISTING_COLUMNS = ("object_path", "size_bytes", "modified_at")

COPY = "copy"
OVERWRITE = "overwrite"
SKIP = "skip"


@dataclass(frozen=True)
class RetentionPolicy:
    """Retains data that is at most ``days`` old at ``as_of``, including data dated after ``as_of``."""

    as_of: datetime
    days: int = 7

    def __post_init__(self) -> None:
        if self.days < 0:
            raise ValueError("a negative retention would expire everything")

    @property
    def cutoff(self) -> datetime:
        return to_naive_utc(self.as_of) - timedelta(days=self.days)

    def has_expired(self, time_column: str) -> Column:
        return col(time_column) < timestamp_literal(self.cutoff)


def plan_expiry(
    listing_df: DataFrame, prefixes: Sequence[str], retention: RetentionPolicy
) -> DataFrame:
    """Return the expired objects under the prefixes, with the matched prefix and their age in whole days."""
    age = timestamp_literal(retention.as_of) - col("modified_at")
    return listing_df.filter(
        is_under_prefixes("object_path", prefixes)
        & retention.has_expired("modified_at")
    ).select(
        "object_path",
        first_matching_prefix("object_path", prefixes).alias("matched_prefix"),
        "size_bytes",
        "modified_at",
        extract(lit("DAY"), age).cast("bigint").alias("age_days"),
    )


def plan_prefix_purge(listing_df: DataFrame, prefixes: Sequence[str]) -> DataFrame:
    """Return all objects under the prefixes, matching only on path boundaries. An empty prefix is rejected."""
    return listing_df.filter(is_under_prefixes("object_path", prefixes)).select(
        *LISTING_COLUMNS
    )


def plan_bucket_purge(listing_df: DataFrame, buckets: Sequence[str]) -> DataFrame:
    """Return all objects in the buckets. Buckets that do not exist are ignored."""
    return listing_df.filter(extract_bucket("object_path").isin(*buckets)).select(
        *LISTING_COLUMNS
    )


def plan_sync(
    staged_df: DataFrame, stored_df: DataFrame, buckets: Sequence[str]
) -> DataFrame:
    """Return the staged files in the buckets, each with its ``sync_action``.

    The action is copy if the file is missing from the store, overwrite if the sizes differ or the staged file is
    newer, and skip otherwise. Objects that exist only in the store are never included in the plan.
    """
    in_buckets = is_under_prefixes("object_path", buckets)
    existing_df = stored_df.filter(in_buckets).select(
        "object_path",
        *alias_columns(stored_bytes="size_bytes", stored_at="modified_at"),
    )
    action = f"""CASE
        WHEN stored_bytes IS NULL THEN '{COPY}'
        WHEN size_bytes != stored_bytes OR modified_at > stored_at THEN '{OVERWRITE}'
        ELSE '{SKIP}' END"""
    return (
        staged_df.filter(in_buckets)
        .join(existing_df, "object_path", "left")
        .select(*LISTING_COLUMNS, *alias_columns(sync_action=action))
    )


def get_files_to_transfer(sync_plan_df: DataFrame) -> DataFrame:
    """Return the files in a sync plan that need to be written to the store."""
    return sync_plan_df.filter(col("sync_action") != SKIP).select(*LISTING_COLUMNS)
