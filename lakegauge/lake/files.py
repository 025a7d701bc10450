"""Distributed file listing and copying on the executors.

Spark's built-in file listing skips empty files and names that start with ``_`` or ``.``, and collects the whole result
in one process. Here tasks list and copy files through Arrow's file systems, which support local and mounted folders,
HDFS and the common object stores.
"""

import os
import posixpath
import sys
from collections import deque
from collections.abc import Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import partial
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lakegauge.functions.paths import as_folder
from lakegauge.operators.combine import union_by_name
from lakegauge.session import run_concurrently, get_shuffle_partitions
from lakegauge.sources.scratch import materialize
from lakegauge.sources.tables import create_metadata_df

ENTRIES_PER_TASK = 20_000

_ENTRY_COLUMNS = "object_path string, size_bytes bigint, modified_at timestamp_ntz, is_open_folder boolean"
_ENTRY_SCHEMA = pa.schema(
    [
        ("object_path", pa.string()),
        ("size_bytes", pa.int64()),
        ("modified_at", pa.timestamp("us")),
        ("is_open_folder", pa.bool_()),
    ]
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class FileTree:
    """A root folder accessible from every executor. Object paths are relative to it."""

    filesystem: fs.FileSystem
    root: str

    @classmethod
    def at(cls, uri: str, s3_endpoint: str | None = None) -> "FileTree":
        """Create a tree from a URI or a mounted path. ``s3_endpoint`` is the URL of an S3-compatible store."""
        scheme, _, path = uri.partition(":")
        if scheme == "file":
            return cls(fs.LocalFileSystem(), "/" + path.strip("/"))
        if scheme in ("s3", "s3a"):
            return cls(fs.S3FileSystem(endpoint_override=s3_endpoint), path.strip("/"))
        filesystem, root = fs.FileSystem.from_uri(
            uri if "://" in uri else posixpath.abspath(uri)
        )
        return cls(filesystem, root.rstrip("/"))

    def path_of(self, object_path: str) -> str:
        """Return the full path of an object. Raise ``ValueError`` if the path would escape the root."""
        if object_path.startswith("/") or ".." in object_path.split("/"):
            raise ValueError(f"{object_path!r} is not inside {self.root}")
        return f"{self.root}/{object_path}"


def list_files(
    spark: SparkSession,
    tree: FileTree,
    prefixes: Sequence[str] | None = None,
    entries_per_task: int = ENTRIES_PER_TASK,
) -> DataFrame:
    """Return a snapshot listing of a tree's files, optionally limited to ``prefixes``. Missing folders count as empty.

    Each task traverses its folders until it has seen ``entries_per_task`` entries, then defers unvisited subfolders to
    the next pass. A small tree therefore takes one task, while a large one quickly fans out across the cluster. Tasks
    also emit entries in batches of that size, regardless of how many a folder contains.
    """
    start_paths = {""} if prefixes is None else set(map(as_folder, prefixes))
    root_rows = [
        {"object_path": path}
        for path in start_paths
        if not path.startswith(tuple(start_paths - {path}))
    ]
    folders_df = create_metadata_df(spark, root_rows, "object_path string")
    listing_dfs = []
    while True:
        entries_df = materialize(
            folders_df.mapInArrow(
                partial(_list_partition, tree, entries_per_task), _ENTRY_COLUMNS
            )
        )
        listing_dfs.append(
            entries_df.filter("NOT is_open_folder").drop("is_open_folder")
        )
        folders_df = entries_df.filter("is_open_folder").select("object_path")
        if folders_df.isEmpty():
            return union_by_name(listing_dfs)
        folders_df = folders_df.repartition(
            get_shuffle_partitions(spark), "object_path"
        )


def build_inventory(spark: SparkSession, trees: Sequence[FileTree]) -> DataFrame:
    """Union the listings of several trees. The ``root`` column holds the root each object path is relative to."""
    return union_by_name(
        run_concurrently(
            spark,
            lambda tree: list_files(spark, tree).withColumn("root", lit(tree.root)),
            trees,
        )
    )


def copy_files(plan_df: DataFrame, source: FileTree, target: FileTree) -> int:
    """Copy the planned files from ``source`` to the same paths in ``target`` and return the file count.

    A retried task copies its files again. An interrupted copy has the wrong size, so the next sync overwrites it.
    """
    paths_df = plan_df.select("object_path").repartition(
        get_shuffle_partitions(plan_df.sparkSession), "object_path"
    )
    return paths_df.mapInArrow(
        partial(_copy_partition, source, target), "object_path string"
    ).count()


def _list_partition(
    tree: FileTree, batch_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    start_paths = (
        path for batch in batches for path in batch["object_path"].to_pylist()
    )
    entries = _walk_folders(tree, start_paths, budget=batch_size)
    while chunk := list(islice(entries, batch_size)):
        yield pa.RecordBatch.from_struct_array(
            pa.array(chunk, pa.struct(_ENTRY_SCHEMA))
        )


def _walk_folders(
    tree: FileTree, start_paths: Iterator[str], budget: int
) -> Iterator[tuple]:
    """Yield each start folder's files, descending until ``budget`` entries are seen, plus any unvisited subfolders."""
    for start_path in start_paths:
        queue = deque([start_path])
        while queue and (queue[0] == start_path or budget > 0):
            for entry in _list_folder(tree, queue.popleft()):
                budget -= 1
                path, _, _, is_folder = entry
                if is_folder and budget > 0:
                    queue.append(path)
                else:
                    yield entry
        yield from map(_pending_folder_entry, queue)


def _list_folder(tree: FileTree, folder: str) -> Iterator[tuple]:
    """Yield a folder's entries. Mounted folders are streamed; for other stores, Arrow only returns a full listing."""
    if isinstance(tree.filesystem, fs.LocalFileSystem):
        entries = _scan_mounted_folder(tree, folder)
    else:
        entries = tree.filesystem.get_file_info(
            fs.FileSelector(tree.path_of(folder), allow_not_found=True)
        )
    for entry in entries:
        if entry.is_file:
            yield folder + entry.base_name, entry.size, entry.mtime, False
        elif entry.type == fs.FileType.Directory:
            yield _pending_folder_entry(f"{folder}{entry.base_name}/")


def _scan_mounted_folder(tree: FileTree, folder: str) -> Iterator[fs.FileInfo]:
    with suppress(FileNotFoundError, NotADirectoryError), os.scandir(
        tree.path_of(folder)
    ) as entries:
        yield from (tree.filesystem.get_file_info(entry.path) for entry in entries)


def _pending_folder_entry(path: str) -> tuple:
    return path, None, None, True


def _copy_partition(
    source: FileTree, target: FileTree, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch["object_path"].to_pylist():
            destination = target.path_of(path)
            target.filesystem.create_dir(posixpath.dirname(destination))
            fs.copy_files(
                source.path_of(path),
                destination,
                source_filesystem=source.filesystem,
                destination_filesystem=target.filesystem,
            )
        yield batch
