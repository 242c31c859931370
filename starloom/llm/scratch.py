"""Checkpoints for corpus-sized intermediate tables, deleted as soon as they are no longer needed."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession

from starloom.operators.frames import to_aliased_columns
from starloom.runtime import new_scratch_path
from starloom.sources.files import FileSystem

# A row can be several megabytes. Small row groups, size-checked after every row, bound reader and writer memory.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}
# Deletes a query's shuffle files when it finishes instead of when its plan is garbage-collected.
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Checkpoint:
    """Materialise ``rows`` in a new directory under ``spark.checkpoint.dir`` so that they survive executor loss.

    ``totals`` holds the results of the global ``aggregates``, computed during the write. The files are deleted on
    ``discard``, on leaving a ``with`` block or at application exit, whichever comes first.
    """

    def __init__(
        self, rows: DataFrame, partition_by: str | None = None, /, **aggregates: str
    ):
        spark = rows.sparkSession
        observation = Observation()
        self._folder = new_scratch_path(spark, "scratch")
        self._files = FileSystem(spark, self._folder)
        observed = (
            rows.observe(observation, *to_aliased_columns(**aggregates))
            if aggregates
            else rows
        )
        with setting(spark, _SHUFFLE_CLEANUP, True):
            observed.write.options(**_PARQUET_OPTIONS).parquet(
                self._folder, partitionBy=partition_by
            )
        self._files.remove_on_exit(self._folder)
        self.rows = spark.read.schema(rows.schema).parquet(self._folder)
        self.totals = observation.get if aggregates else {}

    def discard(self) -> None:
        self._files.remove(self._folder)

    def __enter__(self) -> Checkpoint:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.discard()


@contextmanager
def setting(spark: SparkSession, name: str, value: bool | int) -> Iterator[None]:
    """Temporarily override a session config. The change is visible to other threads, so it must not affect results."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)
