"""Shared scratch storage, lineage truncation that survives executor loss, and concurrent Spark actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starloom.sources.files import FileSystem

MAX_CONCURRENT_ACTIONS = 8


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def _materialize_to_parquet(
    rows: DataFrame, path: str, partition_by: str | None
) -> DataFrame:
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _run_with_metrics(
    rows: DataFrame,
    aggregates: Mapping[str, str],
    action: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, dict[str, Any]]:
    observation = Observation()
    observed_df = rows.observe(
        observation, *(F.expr(f"{expr} AS {name}") for name, expr in aggregates.items())
    )
    return action(observed_df), observation.get


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize ``rows`` as Parquet files in the shared directory, retained until the application exits.

    Filters on ``partition_by`` benefit from partition pruning. Unlike a checkpoint, Parquet supports column pruning
    and gives Spark the actual data size instead of an estimate that each pass of an iterative join would square.
    """
    path = new_scratch_path(rows.sparkSession, "scratch")
    materialized_df = _materialize_to_parquet(rows, path, partition_by)
    FileSystem(rows.sparkSession, path).remove_on_exit(path)
    return materialized_df


def measure(rows: DataFrame, /, **aggregates: str) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute global ``aggregates`` in the same pass."""
    return _run_with_metrics(rows, aggregates, materialize)


def repartition_small_scan(rows: DataFrame, *partition_columns: str) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work. Larger scans are not shuffled.

    With at most one input split per core, a single full row group can leave all other cores idle.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism, *partition_columns)
        if rows.rdd.getNumPartitions() < 2 * parallelism
        else rows
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


class Staging:
    """Context manager that deletes intermediate tables on exit, so long-running streams do not accumulate them."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark, "staging")

    def __enter__(self) -> Staging:
        return self

    def __exit__(self, *exc_info: object) -> None:
        FileSystem(self._spark, self._folder).remove(self._folder)

    def keep(self, rows: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Like ``materialize``, but the files are deleted when the context exits."""
        return _materialize_to_parquet(
            rows, f"{self._folder}/{uuid.uuid4().hex}", partition_by
        )

    def measure(
        self, rows: DataFrame, /, **aggregates: str
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like ``measure``, but the files are deleted when the context exits."""
        return _run_with_metrics(rows, aggregates, self.keep)
