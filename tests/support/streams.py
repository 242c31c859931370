"""Helpers for running a streaming job under the worst-case delivery its source allows."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from starloom.sources.messages import FileSource
from tests.support.awkward import write_messages
from tests.support.failures import inject_commit_failure


def run_shuffled_with_crash(
    job_factory, messages: list[dict], source_dir: Path, failing_table: str
):
    """Deliver the messages out of order in three overlapping batches and return the job after the last batch.

    The second batch fails just before committing to ``failing_table``, and a new job instance then resumes.
    """
    rng = random.Random(7)
    shuffled = rng.sample(messages, len(messages))
    batches = [
        shuffled[n::3] + rng.sample(messages, len(messages) // 10) for n in range(3)
    ]
    source = FileSource(str(source_dir), files_per_batch=1)
    write_messages(batches[0], source_dir / "0.parquet")
    job_factory().run(source)
    write_messages(batches[1], source_dir / "1.parquet")
    with inject_commit_failure(failing_table), pytest.raises(
        StreamingQueryException, match="disk is gone"
    ):
        job_factory().run(source)
    write_messages(batches[2], source_dir / "2.parquet")
    return job_factory().run(source)
