"""Versioned tables with atomic commits.

Overwriting a Parquet folder deletes its contents first, so a job that fails midway loses data. Here every change is a
regular Spark write to a new folder under ``data/``, and becomes visible once a manifest in ``versions/`` lists it. A
failure before that commit leaves the table unchanged. Files are never modified or deleted, so readers get snapshot
isolation. Concurrent writers are not supported.
"""

import dataclasses
import json
import uuid
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass, field
from datetime import datetime
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, spark_partition_id
from pyspark.sql.types import StructType

from lakegauge.functions.times import epoch_millis, utc_now
from lakegauge.sources.filesystem import Location

PARTITION = "table_part"
# Default partition for rows whose partition expression is null or empty.
NO_VALUE = "none"

# Number of salt buckets per partition when rebalancing. Spark then coalesces small buckets and splits large ones.
_LANES = 4

# Above this many folders, an append to an unpartitioned table first compacts the smaller half of them.
MAX_APPENDED_FOLDERS = 30


class Batch(NamedTuple):
    """Identifies a streaming micro-batch, so that table writes are idempotent when it is replayed."""

    stream: str
    number: int


@dataclass(frozen=True)
class Version:
    """A table snapshot. ``folders`` maps each data folder to its partition value, or to None if unpartitioned."""

    number: int = 0
    schema: dict | None = None
    format: str = "parquet"
    partition_by: str | None = None
    folders: dict[str, str | None] = field(default_factory=dict)
    last_batches: dict[str, int] = field(default_factory=dict)
    committed_ms: int = 0

    def only(self, folders: Iterable[str]) -> "Version":
        return dataclasses.replace(
            self, folders={folder: self.folders[folder] for folder in folders}
        )

    def added_after(self, version_number: int) -> "Version":
        """Return a copy with only the folders written after the given version."""
        managed_folders = (
            folder for folder in self.folders if folder.startswith("data/")
        )
        return self.only(
            folder
            for folder in managed_folders
            if folder >= _folder_prefix(version_number + 1)
        )


class VersionedTable:
    """A table stored under ``root`` with atomic appends and overwrites.

    ``partition_by`` is a low-cardinality SQL expression, such as a month. Each value gets its own folder, which can
    be read or overwritten independently. An existing table keeps its format and partitioning.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        partition_by: str | None = None,
        format: str = "parquet",
    ):
        self.spark = spark
        self.root = Location(spark, root).uri
        self._known = Version(format=format, partition_by=partition_by)

    @property
    def current(self) -> Version:
        """The latest committed version. Version numbers are contiguous, so no directory listing is needed."""
        latest_number, step = self._known.number, 1
        while step:
            if self._version_file(latest_number + step).exists():
                latest_number = latest_number + step
                step = step * 2
            else:
                step //= 2
        if latest_number > self._known.number:
            self._known = self._load(self._version_file(latest_number))
        return self._known

    def versions_since(self, timestamp: datetime) -> Iterator[Version]:
        """Yield the versions that were current at any point since ``timestamp``, newest first."""
        for version_number in range(self.current.number, 0, -1):
            version = self._load(self._version_file(version_number))
            yield version
            if version.committed_ms <= epoch_millis(timestamp):
                return

    def exists(self) -> bool:
        return self.current.number > 0

    def has_batch(self, batch: Batch | None) -> bool:
        return (
            batch is not None
            and self.current.last_batches.get(batch.stream, -1) >= batch.number
        )

    def partitions(self) -> set[str]:
        """Return the names of the non-empty partitions."""
        return {name for name in self.current.folders.values() if name is not None}

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the names of the partitions that ``rows`` would be written to."""
        partition_by = self.current.partition_by
        if partition_by is None:
            raise ValueError(f"the table at {self.root} has no partitions")
        values_df = rows.select(expr(partition_by).alias(PARTITION)).distinct()
        return {
            name or NO_VALUE
            for (name,) in values_df.select(col(PARTITION).cast("string")).collect()
        }

    def read(
        self, partitions: Collection[str] | None = None, version: Version | None = None
    ) -> DataFrame:
        """Read the whole table or the given partitions. ``version`` selects an earlier or a staged version."""
        version = version or self.current
        if version.schema is None:
            raise FileNotFoundError(f"there is no table at {self.root}")
        paths = [
            self.path_of(folder)
            for folder, name in version.folders.items()
            if partitions is None or name in partitions
        ]
        reader = self.spark.read.format(version.format).schema(
            StructType.fromJson(version.schema)
        )
        return reader.load(paths)

    def size_bytes(self, version: Version | None = None) -> int:
        """Return the total file size of ``version``, which defaults to the current version."""
        return sum(map(self._folder_bytes, (version or self.current).folders))

    def path_of(self, folder: str) -> str:
        """Return the absolute path of a folder listed in a version."""
        return f"{self.root}/{folder}" if folder.startswith("data/") else folder

    def adopt(self, path: str) -> "VersionedTable":
        """Initialize the table from existing Parquet data, which is never copied or modified."""
        if self.exists():
            raise FileExistsError(f"there is already a table at {self.root}")
        schema = self.spark.read.parquet(path).schema.jsonValue()
        self.commit(Version(1, schema, folders={Location(self.spark, path).uri: None}))
        return self

    def append(
        self, rows: DataFrame, batch: Batch | None = None, gather: bool = True
    ) -> None:
        """Append rows to the table."""
        if not self.has_batch(batch):
            self._merge_small_appends()
            self.commit(self.stage(rows, gather), self.current.folders, batch)

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[str] | None = None,
        batch: Batch | None = None,
        gather: bool = True,
    ) -> None:
        """Overwrite the whole table or the given partitions. ``rows`` may be derived from the table itself."""
        if self.has_batch(batch):
            return
        retained_folders = {}
        if partitions is not None:
            retained_folders = {
                folder: name
                for folder, name in self.current.folders.items()
                if name not in partitions
            }
        self.commit(self.stage(rows, gather), retained_folders, batch)

    def stage(
        self, rows: DataFrame, gather: bool = True, partition_by: str | None = None
    ) -> Version:
        """Write rows without committing them, using the table's partitioning unless ``partition_by`` is given.

        ``gather`` first rebalances the rows by partition into evenly sized tasks, so that each task does not write a
        small file to every partition. A large partition is still written by multiple tasks.
        """
        base = self.current
        partition_by = partition_by or base.partition_by
        folder = _folder_prefix(base.number + 1) + uuid.uuid4().hex
        path = self.path_of(folder)
        if partition_by is None:
            rows.write.format(base.format).save(path)
            folders = {folder: None}
        else:
            output_df = rows.withColumn(PARTITION, expr(partition_by))
            if gather:
                salted_df = output_df.withColumn("_lane", spark_partition_id() % _LANES)
                output_df = salted_df.hint("rebalance", PARTITION, "_lane").drop(
                    "_lane"
                )
            output_df.write.format(base.format).partitionBy(PARTITION).save(path)
            partition_folders = [
                name
                for name in Location(self.spark, path).names()
                if name.startswith(f"{PARTITION}=")
            ]
            folders = {
                f"{folder}/{name}": _parse_partition_value(name)
                for name in partition_folders
            }
        return Version(
            base.number + 1,
            rows.schema.jsonValue(),
            base.format,
            partition_by,
            folders,
            base.last_batches,
        )

    def commit(
        self,
        staged: Version,
        kept: dict[str, str | None] | None = None,
        batch: Batch | None = None,
    ) -> None:
        """Commit a staged version, retaining the ``kept`` folders from the current version."""
        if kept and _column_types(staged) != _column_types(self.current):
            raise ValueError(
                f"the new rows do not have the columns of the table at {self.root}"
            )
        version = dataclasses.replace(
            staged,
            folders={**(kept or {}), **staged.folders},
            last_batches={**staged.last_batches, **dict([batch] if batch else [])},
            committed_ms=epoch_millis(utc_now()),
        )
        self._version_file(version.number).publish_text(
            json.dumps(dataclasses.asdict(version))
        )
        self._known = version

    def _merge_small_appends(self) -> None:
        """Compact the small folders left by streaming appends. Larger folders are rewritten less often."""
        version = self.current
        if version.partition_by is None and len(version.folders) > MAX_APPENDED_FOLDERS:
            by_size = sorted(version.folders, key=self._folder_bytes)
            small_folders = by_size[: len(by_size) // 2]
            large_folders = by_size[len(by_size) // 2 :]
            compacted = self.stage(
                self.read(version=version.only(small_folders)).hint("rebalance")
            )
            self.commit(compacted, version.only(large_folders).folders)

    def _folder_bytes(self, folder: str) -> int:
        return Location(self.spark, self.path_of(folder)).size_bytes()

    def _version_file(self, version_number: int) -> Location:
        return Location(self.spark, f"{self.root}/versions/{version_number:08d}.json")

    @staticmethod
    def _load(manifest: Location) -> Version:
        return Version(**json.loads(manifest.read_text()))


def _folder_prefix(version_number: int) -> str:
    return f"data/{version_number:08d}-"


def _parse_partition_value(folder_name: str) -> str:
    value = unquote(folder_name.partition("=")[2])
    return NO_VALUE if value == "__HIVE_DEFAULT_PARTITION__" else value


def _column_types(version: Version) -> dict[str, str]:
    return {
        column.name: column.dataType.simpleString()
        for column in StructType.fromJson(version.schema)
    }
