"""File system utilities for local, HDFS and object store paths."""

from __future__ import annotations

from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or directory accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme, for non-Hadoop clients."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create(self, content: str | bytes) -> None:
        """Create the file atomically via a temp file, or raise ``FileExistsError`` if it exists."""
        temp_path = self._path.suffix(f".{uuid4().hex}.draft")
        with closing(self._fs.create(temp_path, False)) as stream:
            stream.write(content.encode() if isinstance(content, str) else content)
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(self._path.toString())

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Create the directory and register it for deletion when the application exits."""
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)
