"""Basic file operations on any Hadoop-compatible file system available to the session."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Location:
    """A file or folder on a Hadoop-compatible file system, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._filesystem = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified path, including the scheme."""
        return self._filesystem.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._filesystem.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of this folder's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._filesystem.listStatus(self._path)
        )

    def size_bytes(self) -> int:
        """Return the size of the file, or the recursive size of the folder."""
        return self._filesystem.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        stream = self._filesystem.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
        temp_file = Location(self._spark, f"{self.uri}.{uuid.uuid4().hex}.draft")
        stream = self._filesystem.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._filesystem.rename(temp_file._path, self._path):
            raise FileExistsError(self.uri)

    def move_files_to(self, folder: str) -> None:
        """Move this folder's files into ``folder`` one at a time. Their names must not already exist there."""
        target = Location(self._spark, folder)._path
        self._filesystem.mkdirs(target)
        for name in self.names():
            if not self._filesystem.rename(
                self._path.suffix(f"/{name}"), target.suffix(f"/{name}")
            ):
                raise OSError(f"could not move {name} to {folder}")

    def make_folder(self) -> str:
        """Create this folder if it does not exist and return its URI."""
        self._filesystem.mkdirs(self._path)
        return self.uri

    def new_folder(self, prefix: str) -> str:
        """Create a uniquely named subfolder and return its URI."""
        return Location(
            self._spark, f"{self.uri}/{prefix}-{uuid.uuid4().hex}"
        ).make_folder()

    def new_temporary_folder(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        folder = self.new_folder(prefix)
        self._filesystem.deleteOnExit(Location(self._spark, folder)._path)
        return folder

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subfolder and delete it when the context exits."""
        folder = self.new_temporary_folder(prefix)
        hadoop_path = Location(self._spark, folder)._path
        try:
            yield folder
        finally:
            self._filesystem.delete(hadoop_path, True)
            self._filesystem.cancelDeleteOnExit(hadoop_path)


def require_disjoint_paths(spark: SparkSession, source: str, target: str) -> None:
    """Raise ``ValueError`` if ``source`` and ``target`` are the same path or one contains the other."""
    shorter, longer = sorted(
        (Location(spark, path).uri.rstrip("/") + "/" for path in (source, target)),
        key=len,
    )
    if longer.startswith(shorter):
        raise ValueError(f"the target {target} overlaps the source {source}")
