"""Small-file I/O and directory listing on any file system that Spark can access."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. Intended for pointer files and headers, not row data."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def uri(self) -> str:
        """Return the fully qualified, escaped URI, matching how Spark reports paths under this directory."""
        qualified_path = self._fs.makeQualified(self._hadoop_path(self.path)).toString()
        return self._hadoop_path(qualified_path).toUri().toString()

    def names(self, pattern: str) -> list[str]:
        """Return the base names of the entries that match a glob pattern."""
        return [entry.getPath().getName() for entry in self._glob(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the base name of the last glob match in sort order, or None if nothing matches."""
        entries = self._glob(pattern)
        return entries[len(entries) - 1].getPath().getName() if len(entries) else None

    def size_of(self, name: str) -> int:
        """Return the total size in bytes of all files under a subdirectory."""
        return self._fs.getContentSummary(
            self._hadoop_path(self.child(name))
        ).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._hadoop_path(self.child(name)))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        self.publish(name, text.encode("utf-8"))

    def publish(self, name: str, content: bytes) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        target_path = self._hadoop_path(self.child(name))
        temp_path = self._hadoop_path(
            f"{posixpath.dirname(self.child(name))}/.draft-{uuid.uuid4().hex}"
        )
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            self._fs.delete(temp_path, False)
            error_type = FileExistsError if self._fs.exists(target_path) else OSError
            raise error_type(f"could not create {self.child(name)}")

    def child_until_exit(self, prefix: str) -> str:
        """Create a uniquely named temporary subdirectory that is deleted when the application exits."""
        path = self.child(f"{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._hadoop_path(path))
        self._fs.deleteOnExit(self._hadoop_path(path))
        return path

    @contextmanager
    def child_for_now(self, prefix: str) -> Iterator[str]:
        """Yield a unique temporary subdirectory path and delete it when the context exits."""
        path = self.child(f"{prefix}-{uuid.uuid4().hex}")
        try:
            yield path
        finally:
            self._fs.delete(self._hadoop_path(path), True)

    def _glob(self, pattern: str):
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)
        entries = self._fs.globStatus(self._hadoop_path(f"{escaped_path}/{pattern}"))
        return [] if entries is None else entries
