"""Small-file I/O through the Hadoop FileSystem API (local, HDFS or object store)."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class HadoopPath:
    """A path resolved through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def uri(self) -> str:
        """Return the fully qualified URI, usable on any node and outside Hadoop."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def child_names(self) -> list[str]:
        """List the names of the files and subdirectories in this directory."""
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def last_match(self) -> str | None:
        """Expand the path as a glob and return the last match in sort order, or None."""
        matches = self._files.globStatus(self._path)
        return matches[-1].getPath().toString() if matches else None

    def read_text(self) -> str:
        """Return the content of a small UTF-8 file."""
        stream = self._files.open(self._path)
        try:
            return getattr(self._jvm, "org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small UTF-8 file, failing if it already exists."""
        temp_path = self._path_class(
            self._path.getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(self._path.toString())

    def create_temporary_folder(self) -> None:
        """Create this directory and delete it on application exit. Fail if it already exists."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    @contextmanager
    def new_folder(self) -> Iterator[None]:
        """Create this directory and delete it on context exit. Fail if it already exists."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        self._files.mkdirs(self._path)
        try:
            yield
        finally:
            self._files.delete(self._path, True)
