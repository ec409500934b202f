"""Path utilities for any Hadoop-compatible file system: local, HDFS or an object store."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession


class StoragePath:
    """A file or directory path with the operations that DataFrame readers and writers lack."""

    def __init__(self, spark: SparkSession, uri: object) -> None:
        self.spark = spark
        self.uri = str(uri).rstrip("/")

    def __str__(self) -> str:
        return self.uri

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.uri}/{name}")

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    def absolute(self) -> StoragePath:
        """Return the fully qualified path, including its URI scheme."""
        return StoragePath(
            self.spark, self._file_system.makeQualified(self._path).toString()
        )

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def is_folder(self) -> bool:
        return self._file_system.isDirectory(self._path)

    def entries(self) -> Iterator[StoragePath]:
        """Yield the directory's entries, skipping the hidden ones that Spark also ignores."""
        if not self.is_folder():
            return
        statuses = self._file_system.listStatusIterator(self._path)
        while statuses.hasNext():
            name = statuses.next().getPath().getName()
            if not name.startswith(("_", ".")):
                yield self / name

    def children(self) -> list[StoragePath]:
        """Return `entries` as a list sorted by name."""
        return sorted(self.entries(), key=lambda entry: entry.name)

    def first_line(self) -> str:
        """Read the first line of a UTF-8 text file, stripping any byte order mark."""
        decoder = self._java("java.io.InputStreamReader")(
            self._file_system.open(self._path), "UTF-8"
        )
        with closing(self._java("java.io.BufferedReader")(decoder)) as reader:
            return (reader.readLine() or "").removeprefix("\N{BYTE ORDER MARK}")

    def ends_with(self, suffix: bytes) -> bool:
        """Return whether the file's content ends with `suffix`."""
        size = self._file_system.getFileStatus(self._path).getLen()
        with closing(self._file_system.open(self._path)) as stream:
            stream.seek(max(size - len(suffix), 0))
            return stream.readAllBytes() == suffix

    def create(self, content: str | bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = StoragePath(
            self.spark, f"{self.uri.rpartition('/')[0]}/.{uuid4().hex}"
        )
        with closing(self._file_system.create(temp_path._path, False)) as stream:
            stream.write(
                bytearray(content.encode() if isinstance(content, str) else content)
            )
        temp_path.move_to(self)

    def move_to(self, target: StoragePath) -> None:
        """Rename this file or directory, raising `FileExistsError` if `target` already exists."""
        if target.exists():
            raise FileExistsError(target.uri)
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _path(self):
        return self._java("org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class ManagedFolder(StoragePath):
    """A subdirectory with a unique generated name; the only path type that supports deletion."""

    def __init__(self, parent: StoragePath, prefix: str) -> None:
        super().__init__(parent.spark, f"{parent}/{prefix}{uuid4().hex[:16]}")

    def remove(self) -> None:
        self._file_system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self.make_folder()
        self._file_system.deleteOnExit(self._path)
