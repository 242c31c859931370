"""Streaming jobs on the change log: routing by collection, message deduplication and rate monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.changes.decoding import (
    MESSAGE_KEY,
    accepted_changes,
    deduplicate_messages,
    read_changes,
)
from starloom.operators.changes.monitoring import combine_rates, hourly_rates
from starloom.operators.changes.typed import quarantine_changes, clear_accepted_raw_text
from starloom.operators.frames import to_aliased_columns, with_columns
from starloom.operators.key_filter import KeyFilter
from starloom.runtime import Staging, run_concurrently
from starloom.sources.partitioned import PartitionedLog
from starloom.streaming.job import StreamJob, filter_unseen_messages


class CollectionRoutingJob(StreamJob):
    """Writes each accepted change exactly once, partitioned by the collection named in its payload."""

    def __init__(self, spark: SparkSession, destination: str):
        super().__init__(spark, destination)
        self.changes = PartitionedLog(
            spark, f"{self.destination}/changes", "collection"
        )
        self.rejects = self.table("rejects")
        self._seen = self.table("_state/seen", sort_by=["msg_time"])

    @property
    def has_output(self) -> bool:
        return self.changes.exists

    def process(self, messages: DataFrame, tag: str, staging: Staging) -> None:
        changes = clear_accepted_raw_text(
            read_changes(filter_unseen_messages(messages, self._seen))
        ).drop("content")
        changes = staging.keep(deduplicate_messages(changes))
        accepted = changes.filter("reason IS NULL").drop(
            "reason", "msg_key", "msg_value"
        )
        run_concurrently(
            self.spark,
            [
                lambda: self.changes.append(accepted, tag),
                lambda: self.rejects.merge(
                    quarantine_changes(changes), MESSAGE_KEY, tag=tag
                ),
            ],
        )
        self._seen.append(changes.select(*MESSAGE_KEY, "msg_time"), tag)


class MessageDeduplicationJob(StreamJob):
    """Deduplicates messages by topic, key and value across the entire log, keeping the first in log order.

    Duplicates are matched by SHA-256 digest. ``kept`` has one row per digest, with the occurrence count in ``copies``.
    """

    _MESSAGE = [
        "msg_offset",
        "partition_id",
        "topic",
        "msg_time",
        "msg_key",
        "msg_value",
    ]

    def __init__(self, spark: SparkSession, destination: str):
        super().__init__(spark, destination)
        self.kept = self.table("kept", sort_by=["digest"])
        self._seen = self.table("_state/seen", sort_by=["msg_time"])

    @property
    def has_output(self) -> bool:
        return self.kept.exists

    def process(self, messages: DataFrame, tag: str, staging: Staging) -> None:
        messages = messages.filter("msg_value IS NOT NULL")
        hashed = with_columns(
            deduplicate_messages(filter_unseen_messages(messages, self._seen)),
            digest="unhex(sha2(to_json(array(topic, msg_key, msg_value)), 256))",
            copies="1L",
            last_offset="msg_offset",
        )
        if self.kept.exists and not self.kept.has(tag):
            hashed = staging.keep(hashed)
            hashed = hashed.unionByName(
                self.kept.read_matching(KeyFilter(hashed, ["digest"]))
            )
        first_expr = f"min(struct({', '.join(self._MESSAGE)}))"
        deduplicated = hashed.groupBy("digest").agg(
            *to_aliased_columns(
                first=first_expr, copies="sum(copies)", last_offset="max(last_offset)"
            )
        )
        # Mark messages as seen only after their counts are committed.
        self.kept.merge(
            deduplicated.select("digest", "first.*", "copies", "last_offset"),
            ["digest"],
            tag=tag,
        )
        self._seen.append(messages.select(*MESSAGE_KEY, "msg_time"), tag)


class ChangeRatesJob(StreamJob):
    """Maintains ``hours``: change volume and capture latency per collection and event-time hour."""

    _HOUR = ["collection", "hour_start"]

    def __init__(
        self, spark: SparkSession, destination: str, late_after_ms: int = 10 * 60 * 1000
    ):
        super().__init__(spark, destination)
        self.late_after_ms = late_after_ms
        self.hours = self.table("hours")
        self._seen = self.table("_state/seen", sort_by=["msg_time"])

    @property
    def has_output(self) -> bool:
        return self.hours.exists

    def process(self, messages: DataFrame, tag: str, staging: Staging) -> None:
        rates = hourly_rates(
            deduplicate_messages(
                accepted_changes(filter_unseen_messages(messages, self._seen))
            ),
            self.late_after_ms,
        )
        if self.hours.exists and not self.hours.has(tag):
            rates = staging.keep(rates)
            rates = combine_rates(
                rates.unionByName(
                    self.hours.read().join(rates, self._HOUR, "left_semi")
                )
            )
        # Mark messages as seen only after their counts are committed.
        self.hours.merge(rates, self._HOUR, tag=tag)
        self._seen.append(messages.select(*MESSAGE_KEY, "msg_time"), tag)
