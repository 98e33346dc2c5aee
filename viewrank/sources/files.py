"""File and directory operations on any Hadoop-compatible file system.

Publishing by rename requires a file system with atomic renames, as Spark's own streaming
checkpoints do.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def is_mounted(self) -> bool:
        """Whether this is a locally mounted file system (``file`` scheme)."""
        return self._system.getUri().getScheme() == "file"

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists."""
        return self._system.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        entries = self._system.listStatus(self._path(directory))
        return sorted(entry.getPath().getName() for entry in entries)

    def last_name(self, directory: str, pattern: str) -> str | None:
        """Return the last entry name, in sort order, that matches a glob pattern, or ``None``."""
        escaped_dir = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", directory)
        entries = self._system.globStatus(self._path(f"{escaped_dir}/{pattern}"))
        return entries[len(entries) - 1].getPath().getName() if entries else None

    def is_partitioned(self, path: str) -> bool:
        """Return whether ``path`` has Hive-style ``column=value`` partition directories."""
        name = self.last_name(path, "[!._]*=*")
        if name is None or not self._system.isDirectory(
            self._path(self._path(path), name)
        ):
            return False
        if unpartitioned_file := self.last_name(path, "[!._]*.parquet"):
            raise ValueError(
                f"{path} has {unpartitioned_file} beside its partitions, which Spark skips"
            )
        return True

    def depth(self, path: str) -> int:
        """Return the number of components in the absolute path."""
        return self._system.makeQualified(self._path(path)).depth()

    def size(self, directory: str) -> int:
        """Return the total size in bytes of all files under a directory."""
        return self._system.getContentSummary(self._path(directory)).getLength()

    def split_values(self, directory: str, column: str) -> list[str]:
        """Return the sorted partition values of a directory partitioned by ``column``."""
        name_parts = (name.partition("=") for name in self.names(directory))
        return [value for prefix, _, value in name_parts if prefix == column]

    def make_folder(self, directory: str) -> None:
        """Create a directory and its parents if it does not exist."""
        if not self.exists(directory):
            self._system.mkdirs(self._path(directory))

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Atomically create a UTF-8 text file using :meth:`publish_bytes`."""
        self.publish_bytes(path, text.encode())

    def publish_bytes(self, path: str, content: bytes) -> None:
        """Atomically create a small file."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.publish(temp_path, path)

    def publish(self, temp_path: str, path: str) -> None:
        """Rename a completed file or directory to its final path, which must not exist yet."""
        if self.exists(path):
            raise FileExistsError(f"{path} was written by someone else in the meantime")
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory."""
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")


class ManagedFolder(HadoopFileSystem):
    """A new, uniquely named directory under ``parent``. The library deletes no other paths."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, parent)
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.location = f"{parent.rstrip('/')}/{self.name}"
        self._made = self._path(self.location)
        self._system.mkdirs(self._made)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._system.delete(self._made, True)

    def remove_at_exit(self) -> None:
        """Delete the directory when the application exits."""
        self._system.deleteOnExit(self._made)


@contextmanager
def stage(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield an empty staging directory for ``target`` and delete it on exit.

    The directory is inside the target but hidden from Spark readers. Each attempt gets a new one,
    so staged data left by a killed run is never read.
    """
    staging_dir = ManagedFolder(spark, f"{target}/_stage", "attempt")
    try:
        yield staging_dir.location
    finally:
        staging_dir.remove()
