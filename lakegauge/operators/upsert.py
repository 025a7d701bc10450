"""Deduplicate DataFrames by key and upsert into versioned tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from lakegauge.operators.joins import StoredPartners, join_null_safe
from lakegauge.sources.versioned import NO_VALUE, Batch, VersionedTable

# Upsert tasks write directly if each produces at most this many files. Otherwise, rows are repartitioned first.
_MAX_FILES_PER_TASK = 8


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` value for each key. Nulls sort lowest and NaN highest.

    Map-side partial aggregation means that a key with many versions costs no more than any other.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest_df = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *value_cols)).alias("winner")
    )
    return latest_df.select(*keys, "winner.*").select(*df.columns)


def upsert_latest(
    table: VersionedTable, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> None:
    """Insert new keys and update existing keys where ``df`` has a version with a higher ``order_by`` value.

    The upsert is idempotent and independent of batching and arrival order. The table must be partitioned by a
    function of the key; only the partitions affected by ``df`` are read and rewritten.
    """
    partitions = table.partitions_of(df)
    versions = table.read(partitions).unionByName(df) if table.exists() else df
    table.replace(
        get_latest_per_key(versions, keys, order_by),
        partitions,
        gather=len(partitions) > _MAX_FILES_PER_TASK,
    )


def apply_changes(
    table: VersionedTable,
    changes_df: DataFrame,
    keys: Sequence[str],
    batch: Batch | None = None,
    deleted: str | None = None,
) -> None:
    """Merge ``changes_df``, which must have one row per key, into the table, replacing rows with matching keys.

    A change whose boolean column ``deleted`` is true deletes its key. The table must be partitioned by a function of
    the key; only the partitions with changes are read and rewritten.
    """
    if table.has_batch(batch):
        return
    upserts_df = (
        changes_df.filter(~col(deleted)).drop(deleted) if deleted else changes_df
    )
    if not table.exists():
        table.replace(upserts_df, batch=batch)
        return
    partitions = table.partitions_of(changes_df)
    unchanged_df = join_null_safe(
        table.read(partitions), changes_df.select(*keys), keys, "left_anti"
    )
    table.replace(unchanged_df.unionByName(upserts_df), partitions, batch)


def replace_groups(
    table: VersionedTable,
    keys_df: DataFrame,
    df: DataFrame,
    partition_by: str,
    sort_key: Sequence[str] = (),
) -> None:
    """Atomically delete the rows whose key is in ``keys_df`` and insert ``df``.

    Only partitions that contain a matching key are rewritten. Unpartitioned rows, such as those adopted from existing
    data, are partitioned the first time one of them is deleted.
    """
    version = table.current
    partition_by = version.partition_by or partition_by
    retained_folders = version.folders
    if retained_folders and not keys_df.isEmpty():
        delete_keys = StoredPartners.of(keys_df, keys_df.columns)
        matched_df = delete_keys.join(
            table.read(table.partitions()), "left_semi"
        ).selectExpr(f"string({partition_by})")
        partitions = {name or NO_VALUE for (name,) in matched_df.distinct().collect()}
        if (
            None in retained_folders.values()
            and not delete_keys.join(table.read([None]), "left_semi").isEmpty()
        ):
            partitions.add(None)
        df = delete_keys.join(table.read(partitions), "left_anti").unionByName(df)
        retained_folders = {
            folder: name
            for folder, name in retained_folders.items()
            if name not in partitions
        }
    sorted_df = df.sortWithinPartitions(expr(partition_by), *sort_key)
    staged = table.stage(sorted_df, gather=False, partition_by=partition_by)
    if staged.number != version.number + 1:
        raise FileExistsError(
            f"another job changed the table at {table.root} meanwhile"
        )
    table.commit(staged, retained_folders)
