"""Base class for streaming jobs: the micro-batch loop and its processing guarantees.

A job stores its state in tables under its destination, next to the stream's checkpoint. Every micro-batch write is
tagged with the checkpoint and batch IDs, so a batch retried after a failure skips the writes it already committed.
A new checkpoint replays the source, which is idempotent because jobs already have to handle duplicate messages.
There is no watermark: a change may arrive days late and must still be applied.
"""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starloom.operators.changes.decoding import LOG_ORDER, prepare_messages
from starloom.operators.frames import create_empty_df
from starloom.runtime import Staging
from starloom.sources.files import FileSystem
from starloom.sources.messages import MessageSource, read_change_stream
from starloom.sources.tables import Table


class StreamJob(ABC):
    def __init__(self, spark: SparkSession, destination: str):
        self.spark = spark
        self.destination = destination.rstrip("/")
        self.checkpoint = f"{self.destination}/_checkpoint"

    @abstractmethod
    def process(self, messages: DataFrame, tag: str, staging: Staging) -> None:
        """Apply one micro-batch of messages to the job's tables."""

    @property
    @abstractmethod
    def has_output(self) -> bool:
        """Whether the job's tables exist yet."""

    def table(self, name: str, sort_by: Sequence[str] = ()) -> Table:
        """Return a table under the job's destination. Set ``sort_by`` to the lookup keys to enable data skipping."""
        return Table(self.spark, f"{self.destination}/{name}", sort_by=sort_by)

    def handle_batch(self, messages: DataFrame, batch_id: int | str) -> None:
        metadata = json.loads(
            FileSystem(self.spark, self.checkpoint).read_text(
                f"{self.checkpoint}/metadata"
            )
        )
        with Staging(self.spark) as staging:
            self.process(messages, f"{metadata['id']}/{batch_id}", staging)

    def start(
        self,
        source: MessageSource,
        topics: Sequence[str] | None = None,
        every: str | None = None,
    ) -> StreamingQuery:
        """Resume from the checkpoint. Trigger at interval ``every`` (e.g. '1 minute'), or stop once caught up if unset."""
        writer = read_change_stream(
            self.spark, source, topics
        ).writeStream.foreachBatch(self.handle_batch)
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return writer.option("checkpointLocation", self.checkpoint).start()

    def run(
        self,
        source: MessageSource,
        topics: Sequence[str] | None = None,
        every: str | None = None,
    ) -> Self:
        """Start the job and await termination. Output tables are created even if no messages arrive."""
        self.start(source, topics, every).awaitTermination()
        if not self.has_output:
            self.handle_batch(
                create_empty_df(
                    self.spark, read_change_stream(self.spark, source, topics).schema
                ),
                "empty",
            )
        return self


def filter_unseen_messages(messages: DataFrame, seen: Table) -> DataFrame:
    """Drop messages that an earlier batch recorded in ``seen``. Duplicates within the batch are not removed.

    A redelivered message keeps its arrival time, so only files overlapping the batch's time range are read.
    """
    batch = prepare_messages(messages)
    if not seen.exists:
        return batch
    min_time, max_time = messages.selectExpr(
        "CAST(min(msg_time) AS string)", "CAST(max(msg_time) AS string)"
    ).first()
    if min_time is None:
        return batch
    seen_in_range = seen.read().filter(
        f"msg_time BETWEEN TIMESTAMP_NTZ '{min_time}' AND TIMESTAMP_NTZ '{max_time}'"
    )
    return batch.join(seen_in_range.select(*LOG_ORDER), LOG_ORDER, "left_anti")
