"""Folder operations through the Hadoop file systems that Spark is configured with."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession

from sunledger.errors import InputError


class Folder:
    """A folder, resolved the way Spark resolves paths: against the default file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._new_path(path)
        self._file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._file_system.makeQualified(hadoop_path)

    @property
    def uri(self) -> str:
        """The fully qualified, percent-encoded URI, which resolves the same way on every node."""
        return self._path.toUri().toASCIIString()

    @property
    def depth(self) -> int:
        """The number of segments in the folder's absolute path."""
        return self._path.depth()

    def create(self) -> None:
        self._file_system.mkdirs(self._path)

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def require(self) -> None:
        if not self.exists():
            raise InputError(f"No such folder: {self._path.toString()}")

    def holds(self, name: str) -> bool:
        return self._file_system.exists(self._new_path(self._path, f"./{name}"))

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._file_system.getContentSummary(self._path).getLength()

    def read_note(self, name: str) -> str | None:
        """Read a small text file in the folder, or return None if it does not exist."""
        if not self.holds(name):
            return None
        with closing(
            self._file_system.open(self._new_path(self._path, name))
        ) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_note(self, name: str, text: str) -> None:
        with closing(
            self._file_system.create(self._new_path(self._path, name))
        ) as stream:
            stream.write(text.encode())

    def remove(self) -> None:
        """Delete the folder recursively. Use only for scratch folders created by the current run."""
        self._file_system.delete(self._path, True)
