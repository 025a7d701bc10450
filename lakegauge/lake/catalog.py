"""A persisted object store listing that is updated only by applying saved plans."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from lakegauge.functions.paths import extract_bucket
from lakegauge.lake.planning import LISTING_COLUMNS, get_files_to_transfer
from lakegauge.operators.combine import merge_summaries
from lakegauge.sources.tables import create_metadata_df
from lakegauge.sources.versioned import VersionedTable

logger = logging.getLogger(__name__)


def write_plan(plan_df: DataFrame, path: str) -> DataFrame:
    """Write a plan and return the persisted copy for the caller to apply. Earlier plans are kept as older versions."""
    table = VersionedTable(plan_df.sparkSession, path)
    table.replace(plan_df)
    logger.info(
        "wrote a plan as Parquet to %s", *map(table.path_of, table.current.folders)
    )
    return table.read()


class ObjectCatalog:
    """An object listing stored at ``root``. Applying a plan is atomic and idempotent."""

    def __init__(self, spark: SparkSession, root: str):
        self._table = VersionedTable(spark, root)

    def start_from(self, listing_path: str) -> "ObjectCatalog":
        """Initialize the catalog from a Parquet listing, such as an inventory report, unless it already exists."""
        if not self._table.exists():
            self._table.adopt(listing_path)
        return self

    def listing(self) -> DataFrame:
        return self._table.read().select(*LISTING_COLUMNS)

    def apply_removals(self, plan_df: DataFrame) -> None:
        """Remove only the planned objects from the listing. Objects rewritten since planning are kept."""
        self._table.replace(self._without(plan_df, ["object_path", "modified_at"]))

    def apply_sync(self, plan_df: DataFrame) -> None:
        """Upsert the planned copies and overwrites into the listing."""
        self._table.replace(
            self._without(get_files_to_transfer(plan_df), ["object_path"]).unionByName(
                get_files_to_transfer(plan_df)
            )
        )

    def _without(self, plan_df: DataFrame, join_keys: list[str]) -> DataFrame:
        return (
            self.listing()
            .join(plan_df.select(join_keys), join_keys, "left_anti")
            .select(*LISTING_COLUMNS)
        )


def build_purge_report(
    removed_df: DataFrame, retained_df: DataFrame, buckets: Sequence[str]
) -> DataFrame:
    """Summarize removed and retained objects and bytes per bucket. Purged ``buckets`` appear even if they were empty."""
    summary_dfs = [
        objects_df.groupBy(extract_bucket("object_path").alias("bucket_name")).agg(
            count("*").alias(f"{status}_objects"),
            F.sum("size_bytes").alias(f"{status}_bytes"),
        )
        for status, objects_df in (("removed", removed_df), ("kept", retained_df))
    ]
    purged_buckets_df = create_metadata_df(
        retained_df.sparkSession,
        [{"bucket_name": bucket} for bucket in buckets],
        "bucket_name string",
    )
    return merge_summaries([*summary_dfs, purged_buckets_df], ["bucket_name"]).fillna(0)
