"""Directory listings and small-file I/O through the Hadoop FileSystem API.

Spark uses the same API, so any path that it can read also works here, with the same credentials.
"""

from __future__ import annotations

from copy import copy
from uuid import uuid4

from pyspark.sql import SparkSession

# Marker files and staging directories left by completed or interrupted writes.
_COMMIT_MARKERS = ("_SUCCESS", "_temporary", "__magic")


class Location:
    """A file or directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path_of = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_of(self.path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        child = copy(self)
        child.path = f"{self.path}/{name}"
        child._path = self._path_of(child.path)
        return child

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def sizes(self, pattern: str) -> dict[str, int]:
        """Return the size in bytes of each file matching a glob, keyed by relative path."""
        depth = pattern.count("/") + 1
        entries = self._fs.globStatus((self / pattern)._path) or ()
        return {
            "/".join(e.getPath().toString().split("/")[-depth:]): e.getLen()
            for e in entries
        }

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._fs.create(self._path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: Location) -> None:
        """Rename to ``target``, creating parent directories as needed. Fails if it exists."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(f"cannot move {self.path} to {target.path}")

    def mounted_path(self) -> str | None:
        """Return the local file system path, or None for remote storage such as HDFS or S3."""
        uri = self._fs.makeQualified(self._path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def remove(self, recursive: bool = False) -> None:
        """Delete this path. Use only for files and directories created by the current run."""
        self._fs.delete(self._path, recursive)

    def temporary_folder(self, prefix: str) -> Location:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self / f"{prefix}-{uuid4().hex}"
        self._fs.mkdirs(temp_dir._path)
        self._fs.deleteOnExit(temp_dir._path)
        return temp_dir


def check_replaceable(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if the directory contains anything other than Spark output.

    This prevents a mistyped output path from replacing unrelated data.
    """
    prefixes = (*_COMMIT_MARKERS, "part-")
    unexpected = [
        name for name in Location(spark, path).names() if not name.startswith(prefixes)
    ]
    if unexpected:
        raise FileExistsError(
            f"{path} is not an earlier output of this job: it holds {unexpected[0]}"
        )
