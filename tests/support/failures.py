"""Fault injection helpers for failing a job at a chosen point."""

from __future__ import annotations

from itertools import count
from unittest.mock import patch

from starloom.sources.files import FileSystem


def inject_commit_failure(table: str, after: int = 0):
    """Return a context manager that fails the table's commits beyond the first ``after``. Data writes still succeed."""
    original_publish = FileSystem.publish_text
    attempts = count()

    def publish_or_fail(fs, path, text):
        if f"/{table}/_commits/" in path and next(attempts) >= after:
            raise OSError("the disk is gone")
        original_publish(fs, path, text)

    return patch.object(FileSystem, "publish_text", publish_or_fail)
