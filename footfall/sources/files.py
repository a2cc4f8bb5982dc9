"""Hadoop FileSystem operations that PySpark does not expose, for any file system Spark supports."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

# Spark readers ignore files whose names start with an underscore.
_METADATA_FILE = "_notes.json"


class Folder:
    """A directory on local disk, HDFS or an object store. Paths passed to methods are relative to its root."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root).rstrip("/")
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path_type(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._disposable: set[str] = set()

    def path(self, rel_path: str) -> str:
        return f"{self.root}/{rel_path}".rstrip("/")

    def require(self, rel_path: str = "") -> str:
        """Return a directory's fully qualified path. Raises ``FileNotFoundError`` if it does not exist."""
        if not self.exists(rel_path):
            raise FileNotFoundError(self.path(rel_path))
        return self._files.makeQualified(self._hadoop(rel_path)).toString()

    def make(self, rel_path: str) -> str:
        """Create a directory if it does not exist and return its path."""
        self._files.mkdirs(self._hadoop(rel_path))
        return self.path(rel_path)

    def exists(self, rel_path: str) -> bool:
        return self._files.exists(self._hadoop(rel_path))

    def is_empty(self, rel_path: str) -> bool:
        """Return whether a directory is missing or empty, without fully listing a large directory."""
        return not (
            self.exists(rel_path)
            and self._files.listStatusIterator(self._hadoop(rel_path)).hasNext()
        )

    def size(self) -> int:
        """Return the total size in bytes of the root, which may be a directory or a single file."""
        return self._files.getContentSummary(self._hadoop("")).getLength()

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        return [
            _relative_path(status, pattern)
            for status in self._files.globStatus(self._hadoop(pattern)) or []
        ]

    def last(self, pattern: str) -> str | None:
        """Return the last relative path in sort order that matches a glob pattern, or ``None`` if none match."""
        statuses = self._files.globStatus(self._hadoop(pattern))
        return _relative_path(statuses[-1], pattern) if statuses else None

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Yield a new staging directory hidden from readers. Anything left in it is deleted on exit."""
        staging_dir = f"_staging/{uuid.uuid4().hex}"
        self.make(staging_dir)
        self._disposable.add(staging_dir)
        try:
            yield staging_dir
        finally:
            self.discard(staging_dir)

    def move(self, source: str, target: str, disposable: bool = False) -> None:
        """Atomically rename a fully written file or directory.

        A staging directory moved with ``disposable=True`` can still be discarded at its new path.
        """
        source_path = self._hadoop(source)
        target_path = self._hadoop(target)
        self._files.mkdirs(target_path.getParent())
        if self._files.exists(target_path):
            raise FileExistsError(self.path(target))
        if not self._files.rename(source_path, target_path):
            error_type = FileExistsError if self.exists(target) else OSError
            raise error_type(
                f"Could not move {self.path(source)} to {self.path(target)}"
            )
        if disposable and source in self._disposable:
            self._disposable.add(target)

    def discard(self, rel_path: str | None) -> None:
        """Delete a directory only if this instance created it with :meth:`staging`; otherwise do nothing."""
        if rel_path in self._disposable:
            self._disposable.remove(rel_path)
            self._files.delete(self._hadoop(rel_path), True)

    def notes(self, rel_path: str | None) -> dict[str, Any]:
        """Read a directory's JSON metadata, returning an empty dict if there is none."""
        if rel_path is None or not self.exists(f"{rel_path}/{_METADATA_FILE}"):
            return {}
        return json.loads(self.read(f"{rel_path}/{_METADATA_FILE}"))

    def read(self, rel_path: str) -> bytes:
        """Read a small file into memory."""
        stream = self._files.open(self._hadoop(rel_path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def note(self, rel_path: str, metadata: dict[str, Any]) -> None:
        """Write a directory's JSON metadata file. It can only be written once."""
        self.publish(f"{rel_path}/{_METADATA_FILE}", json.dumps(metadata).encode())

    def publish(self, rel_path: str, content: bytes) -> None:
        """Write a small file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = f"{rel_path}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._hadoop(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_path, rel_path)

    def _hadoop(self, rel_path: str):
        return self._path_type(self.path(rel_path))


def _relative_path(status, pattern: str) -> str:
    return "/".join(status.getPath().toString().split("/")[-1 - pattern.count("/") :])
