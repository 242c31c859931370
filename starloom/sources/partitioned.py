"""An append-only Parquet table with atomic writes, partitioned by a single column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starloom.functions.expressions import is_in, quoted
from starloom.sources.commits import CommitLog
from starloom.sources.tables import WRITE_ID_COLUMN, new_write_id


class PartitionedLog:
    """An append-only partitioned table. Commits list only incomplete writes, so they stay small without compaction."""

    def __init__(self, spark: SparkSession, path: str, partition_column: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.column = partition_column
        self._commits = CommitLog(spark, self.path)

    @property
    def exists(self) -> bool:
        return self._commits.latest()[0] > 0

    def read(self) -> DataFrame:
        version, commit = self._commits.latest()
        if not commit:
            raise FileNotFoundError(f"there is no table at {self.path}")
        schema = StructType.fromJson(commit["schema"])
        is_uncommitted = is_in(quoted(WRITE_ID_COLUMN), commit["unfinished"])
        df = self.spark.read.schema(
            StructType([*schema]).add(WRITE_ID_COLUMN, "string")
        ).parquet(self.path)
        committed_df = df.filter(
            f"{quoted(WRITE_ID_COLUMN)} < '{version + 1:010d}' AND NOT {is_uncommitted}"
        )
        return committed_df.selectExpr(*map(quoted, schema.names))

    def append(self, df: DataFrame, tag: str) -> None:
        """Append ``df``, skipping the write if the last committed write has the same ``tag``."""
        version, commit = self._commits.latest()
        if commit.get("tag") == tag:
            return
        commit = {"schema": df.schema.jsonValue(), "unfinished": [], **commit}
        write_id = new_write_id(version)
        self._commits.publish(
            {**commit, "unfinished": [*commit["unfinished"], write_id]}, version
        )
        output_df = df.hint("rebalance", self.column).selectExpr(
            "*", f"'{write_id}' AS {quoted(WRITE_ID_COLUMN)}"
        )
        output_df.write.parquet(
            self.path, mode="append", partitionBy=[self.column, WRITE_ID_COLUMN]
        )
        self._commits.publish({**commit, "tag": tag}, version + 1)
