"""Utilities for accessing small files on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``.

    Deletion is only used for temporary directories created by the same run.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._hadoop.isFile(self._path(path))

    def glob(self, pattern: str) -> list[str]:
        return [
            status.getPath().toString()
            for status in self._hadoop.globStatus(self._path(pattern)) or ()
        ]

    def names_in(self, directory: str) -> list[str]:
        return [
            status.getPath().getName()
            for status in self._hadoop.listStatus(self._path(directory))
        ]

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it.

        Raises ``FileExistsError`` if the file exists. This catches accidental concurrent writers, but does not
        guarantee mutual exclusion on object stores.
        """
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._hadoop.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._hadoop.rename(temp_path, self._path(path)):
            raise FileExistsError(f"{path} was written by another job")

    def remove(self, path: str) -> None:
        self._hadoop.delete(self._path(path), True)

    def remove_on_exit(self, path: str) -> None:
        self._hadoop.deleteOnExit(self._path(path))
