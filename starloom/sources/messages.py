"""Change data capture (CDC) message sources: Kafka, or Parquet files containing the same records."""

from __future__ import annotations

import posixpath
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.sources.files import FileSystem
from starloom.sources.tables import scan_table

_MESSAGE_COLUMNS = {
    "msg_key": "string",
    "msg_value": "string",
    "topic": "string",
    "partition_id": "int",
    "msg_offset": "bigint",
    "msg_time": "timestamp_ntz",
}
MESSAGE_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in _MESSAGE_COLUMNS.items()
)


@dataclass(frozen=True)
class FileSource:
    """Streaming source that reads messages from a Parquet file or monitors a directory for new ones."""

    path: str
    files_per_batch: int | None = None

    def read(self, spark: SparkSession, topics: Sequence[str] | None) -> DataFrame:
        reader = spark.readStream.schema(MESSAGE_SCHEMA)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        path = self.path
        if FileSystem(spark, path).is_file(path):
            # The file stream source only accepts directories and glob patterns, so wrap the file name in a glob.
            parent_dir, file_name = posixpath.split(path)
            path = posixpath.join(parent_dir, "{" + file_name + "}")
        messages_df = reader.parquet(path)
        return (
            messages_df.filter(F.col("topic").isin(*topics)) if topics else messages_df
        )


@dataclass(frozen=True)
class KafkaSource:
    """Kafka streaming source. Requires Spark's Kafka connector on the classpath; ``options`` are forwarded to it."""

    bootstrap_servers: str
    topic_pattern: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def reader_options(self, topics: Sequence[str] | None) -> dict[str, str]:
        if not topics and not self.topic_pattern:
            raise ValueError("name the topics to read, or give a topic pattern")
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "startingOffsets": "earliest",
            **(
                {"subscribe": ",".join(topics)}
                if topics
                else {"subscribePattern": self.topic_pattern}
            ),
            **self.options,
        }

    def read(self, spark: SparkSession, topics: Sequence[str] | None) -> DataFrame:
        return from_kafka_records(
            spark.readStream.format("kafka")
            .options(**self.reader_options(topics))
            .load()
        )


MessageSource = FileSource | KafkaSource


def from_kafka_records(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka connector records to the message schema."""
    return kafka_df.selectExpr(
        "CAST(key AS string) AS msg_key",
        "CAST(value AS string) AS msg_value",
        "topic",
        "partition AS partition_id",
        "offset AS msg_offset",
        "TIMESTAMP_NTZ '1970-01-01 00:00:00' + INTERVAL '0.000001' SECOND * unix_micros(timestamp) AS msg_time",
    )


def read_change_stream(
    spark: SparkSession, source: MessageSource, topics: Sequence[str] | None = None
) -> DataFrame:
    """Stream messages from ``topics`` (by default, all of the source's topics), starting at the earliest offset."""
    return source.read(spark, topics)


def read_change_log(spark: SparkSession, path: str) -> DataFrame:
    """Read stored messages or a compacted log as a batch DataFrame for replays and audits."""
    return scan_table(spark, path, MESSAGE_SCHEMA).selectExpr(*_MESSAGE_COLUMNS)
