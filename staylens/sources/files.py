"""Utilities for any file system Spark can access, built on the Hadoop FileSystem API."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system that contains ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._client = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._client.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._client.isFile(self._path(path))

    def partition_values(self, path: str, column: str) -> list[str]:
        """List the partition values of the ``column=value`` subdirectories of ``path``."""
        names = (
            entry.getPath().getName()
            for entry in self._client.listStatus(self._path(path))
        )
        return [
            name.removeprefix(f"{column}=")
            for name in names
            if name.startswith(f"{column}=")
        ]

    def file_sizes(self, path: str, max_entries: int) -> list[int] | None:
        """Return the size in bytes of each data file at ``path``.

        Returns None if there are subdirectories or more than ``max_entries`` entries.
        """
        entries = self._client.listStatus(self._path(path)) if self.exists(path) else []
        if len(entries) > max_entries or any(entry.isDirectory() for entry in entries):
            return None
        return [
            entry.getLen()
            for entry in entries
            if not entry.getPath().getName().startswith(("_", "."))
        ]

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files at or below ``path``."""
        return self._client.getContentSummary(self._path(path)).getLength()

    def make_folder(self, path: str) -> None:
        self._client.mkdirs(self._path(path))

    def rename(self, source: str, target: str) -> None:
        if not self._client.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def remove(self, path: str) -> None:
        self._client.delete(self._path(path), True)

    def read_json(self, path: str) -> Any:
        stream = self._client.open(self._path(path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, path: str, content: Any) -> None:
        """Write ``content`` to a new JSON file. Fails if the file already exists."""
        stream = self._client.create(self._path(path), False)
        try:
            stream.write(bytearray(json.dumps(content), "utf-8"))
        finally:
            stream.close()
