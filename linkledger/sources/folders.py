"""Small-file I/O and directory listing through the Hadoop FileSystem API."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop file system. It does not need to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self.location = self._hadoop_path(self.path)
        self.filesystem = self.location.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves to the same location in every application."""
        return self.filesystem.makeQualified(self.location).toString()

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob, relative to this directory."""
        depth = pattern.count("/") + 1
        statuses = self.filesystem.globStatus(self._child(pattern)) or []
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def last(self, pattern: str) -> str | None:
        """Return the lexicographically last name in this directory that matches a glob, or None."""
        statuses = self.filesystem.globStatus(self._child(pattern))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def has(self, name: str) -> bool:
        return self.filesystem.exists(self._child(name))

    def is_file(self, name: str) -> bool:
        return (
            self.has(name) and self.filesystem.getFileStatus(self._child(name)).isFile()
        )

    def make(self, name: str) -> str:
        """Create a subdirectory if it does not exist and return its name."""
        self.filesystem.mkdirs(self._child(name))
        return name

    def remove(self, name: str) -> None:
        """Recursively delete a subdirectory created by this run."""
        self.filesystem.delete(self._child(name), True)

    def read_text(self, name: str) -> str:
        stream = self.filesystem.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a new file atomically by writing to a temporary file and renaming it."""
        temp_path = self._child(f".draft-{uuid.uuid4().hex}")
        stream = self.filesystem.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self.filesystem.rename(temp_path, self._child(name)):
            raise FileExistsError(f"another writer has created {self.path}/{name}")

    def _child(self, name: str):
        return self._hadoop_path(self.location, name)
