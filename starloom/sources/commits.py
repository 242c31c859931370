"""Versioned JSON commits that track the active data files. Publishing a commit makes a write visible atomically."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession

from starloom.sources.files import FileSystem


class CommitLog:
    """Commit log for one data directory. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, base_path: str):
        self._folder = f"{base_path}/_commits"
        self._files = FileSystem(spark, base_path)
        self._known: tuple[int, dict[str, Any]] = (0, {})

    def latest(self) -> tuple[int, dict[str, Any]]:
        """Return the latest version and its commit, using exponential search to avoid listing all commit files."""
        version, step = self._known[0], 1
        while step:
            if self._files.exists(self._path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        self._known = (version, self.read(version))
        return self._known

    def read(self, version: int) -> dict[str, Any]:
        cached_version, commit = self._known
        return (
            commit
            if version == cached_version
            else json.loads(self._files.read_text(self._path(version)))
        )

    def publish(self, commit: dict[str, Any], after: int) -> None:
        """Publish ``commit`` as version ``after + 1``. Fails if another writer has already committed that version."""
        self._files.publish_text(self._path(after + 1), json.dumps(commit))
        self._known = (after + 1, commit)

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:010d}.json"
