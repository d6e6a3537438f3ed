"""Small-file operations on any Hadoop-compatible file system, such as HDFS or an object store."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class HadoopFolder:
    """A directory accessed through the session's Hadoop configuration. File names are relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._as_path(str(location))
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location: str = self._files.makeQualified(path).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.location}/{name}"

    def exists(self, name: str) -> bool:
        return self._files.exists(self._as_path(self / name))

    def is_file(self, name: str) -> bool:
        return self._files.getFileStatus(self._as_path(self / name)).isFile()

    def matches(self, pattern: str) -> list[str]:
        """Return the fully qualified paths that match a glob pattern."""
        return [
            status.getPath().toString()
            for status in self._files.globStatus(self._as_path(self / pattern)) or []
        ]

    def last_match(self, pattern: str) -> str | None:
        """Return the last file name, in sort order, that matches a glob pattern, or None if nothing matches."""
        statuses = self._files.globStatus(self._as_path(self / pattern))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._as_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically by renaming a temporary file. An existing file is never overwritten."""
        temp_path = self._as_path(self / f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._files.rename(
            temp_path, self._as_path(self / name)
        ):
            raise FileExistsError(f"{self / name} was written by another job")

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Create a randomly named subdirectory, yield its path, and delete it on exit."""
        location = self / uuid.uuid4().hex
        self._files.mkdirs(self._as_path(location))
        try:
            yield location
        finally:
            self._files.delete(self._as_path(location), True)
