"""Utilities for any file system that Spark can read: local, HDFS or an object store."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession

from waymarts.errors import InputError


class FilePath:
    """A path on one of the session's Hadoop file systems."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> FilePath:
        return FilePath(self._spark, f"{self}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, which is interpreted the same way on every node."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._path)

    def overlaps(self, other: FilePath) -> bool:
        """Return whether the paths are equal or one is nested under the other."""
        a, b = (
            f"{path._system.makeQualified(path._path)}".rstrip("/")
            for path in (self, other)
        )
        return f"{a}/".startswith(f"{b}/") or f"{b}/".startswith(f"{a}/")

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def move_to(self, target: FilePath) -> None:
        """Rename this path to ``target``, which must not already exist."""
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str = "") -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_file = FilePath(
            self._spark, f"{self._path.getParent()}/_draft-{uuid.uuid4().hex}"
        )
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)


class TemporaryFolder(FilePath):
    """A new, uniquely named directory that is deleted on application exit unless removed earlier.

    This is the only kind of path that the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/temporary-{uuid.uuid4().hex}")
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)


def require_disjoint_paths(
    spark: SparkSession, output: str, inputs: Iterable[str]
) -> None:
    """Raise :class:`InputError` if the output path would overwrite an input or add files to one."""
    for path in inputs:
        if FilePath(spark, output).overlaps(FilePath(spark, path)):
            raise InputError(f"the output {output} overlaps the input {path}")
