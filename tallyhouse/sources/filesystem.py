"""File operations that Spark's readers and writers don't provide, for any storage Spark can access."""

import copy
import re

import pyarrow.fs
from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

UNLIMITED_FILE_AGE = "36500d"
"""A `maxFileAge` for file streams, which by default skip files that are a week older than the newest."""

_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{},]")
# Hadoop URI schemes that have a different name in Arrow.
_ARROW_SCHEMES = {"s3a": "s3"}


def escape_glob(path: str) -> str:
    """Escape glob characters, since Spark's readers treat every path as a glob pattern."""
    return _GLOB_CHARACTER.sub(r"\\\g<0>", path)


class Location:
    """A file or directory path, resolved with the session's Hadoop configuration exactly as Spark resolves it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        raw_path = self._hadoop_path(str(path))
        self._system = raw_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._point_at(self._system.makeQualified(raw_path))

    def __truediv__(self, name: str) -> "Location":
        return copy.copy(self)._point_at(self._hadoop_path(f"{self.path}/{name}"))

    @property
    def parent(self) -> "Location":
        return copy.copy(self)._point_at(self._path.getParent())

    def __repr__(self) -> str:
        return f"Location({self.path!r})"

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def modified_at(self) -> int | None:
        """Return the modification time in epoch milliseconds, or None if the path doesn't exist."""
        return (
            self._system.getFileStatus(self._path).getModificationTime()
            if self.exists()
            else None
        )

    def size(self) -> int:
        """Return the size in bytes of this file or directory tree, or 0 if the path doesn't exist."""
        return (
            self._system.getContentSummary(self._path).getLength()
            if self.exists()
            else 0
        )

    def names(self, *, folders_only: bool = False) -> list[str]:
        """Return the sorted names of this directory's direct children, or an empty list if it doesn't exist."""
        entries = self._system.listStatus(self._path) if self.exists() else []
        return sorted(
            entry.getPath().getName()
            for entry in entries
            if not folders_only or entry.isDirectory()
        )

    def make_folder(self) -> None:
        if not self.exists():
            self._system.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._system.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: "Location") -> None:
        target.parent.make_folder()
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def for_tasks(self) -> tuple[pyarrow.fs.FileSystem, str]:
        """Return an Arrow filesystem and path for Python workers, which have no JVM access."""
        uri = self._path.toUri()
        if uri.getScheme() == "file":
            return pyarrow.fs.LocalFileSystem(), uri.getPath()
        scheme, _, rest = uri.toASCIIString().partition(":")
        return pyarrow.fs.FileSystem.from_uri(
            f"{_ARROW_SCHEMES.get(scheme, scheme)}:{rest}"
        )

    def _point_at(self, hadoop_path: JavaObject) -> "Location":
        self._path = hadoop_path
        self.path: str = hadoop_path.toString()
        self.name = self.path.rpartition("/")[2]
        return self
