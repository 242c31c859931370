"""Versioned Parquet tables with atomic, idempotent writes.

Each commit references a snapshot directory and the batch directories written since. Every write goes to a new
directory and becomes visible on commit. Files are never overwritten or deleted, so a failed job leaves the table
unchanged and concurrent readers are unaffected.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from starloom.functions.expressions import is_in, literal, quoted
from starloom.operators.frames import (
    conform_to_target,
    to_aliased_columns,
    create_empty_df,
)
from starloom.operators.key_filter import KeyFilter
from starloom.operators.skew import null_safe_join
from starloom.sources.commits import CommitLog
from starloom.sources.files import FileSystem

# The hyphens prevent collisions with column names derived from document fields.
WRITE_ID_COLUMN = "write-id"
_TOMBSTONE_COLUMN = "is-removed"

# A Parquet page is the smallest unit that a key lookup reads from a file.
_ROWS_PER_SORTED_PAGE = 1000


def new_write_id(base_version: int) -> str:
    """Generate a write ID that sorts in commit order and is unique across attempts at the same commit."""
    return f"{base_version + 1:010d}-{uuid.uuid4().hex[:12]}"


class _Write(NamedTuple):
    """A data directory whose rows supersede earlier rows matching on ``key``, the ``within`` predicate, or both."""

    id: str
    key: list[str]
    within: str | None = None


@dataclass(frozen=True)
class _TableState:
    version: int
    schema: StructType | None
    writes: list[_Write]
    tag: str | None
    partition_by: list[str]

    @property
    def merges(self) -> list[_Write]:
        return [write for write in self.writes if write.key]


class Table:
    """A single-writer, merge-on-read table that supports overwrite, append and upsert by key.

    A merge writes only changed rows and tombstones for deleted keys; reads resolve each key to its latest write. After
    ``max_batches`` such writes, the next one compacts the table first. A write with the same ``tag`` as the latest
    write is skipped, which makes micro-batch retries idempotent.

    Data is either partitioned by ``partition_by`` or sorted by ``sort_by``, so that filters on those columns can skip
    most files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        max_batches: float = 100,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.max_batches = max_batches
        self._partition_by = list(partition_by)
        self._sort_by = list(map(quoted, sort_by))
        self._commits = CommitLog(spark, self.path)

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._commits.latest()[0]

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def is_empty(self) -> bool:
        """Whether the table has no committed writes."""
        return not self._state().writes

    @property
    def schema(self) -> StructType:
        return self._existing().schema

    def has(self, tag: str | None) -> bool:
        """Return whether the latest write has the given tag."""
        return tag is not None and self._state().tag == tag

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version`` (the latest by default). The result is isolated from later writes."""
        return self._current_rows(self._existing(version))

    def read_matching(self, key_filter: KeyFilter) -> DataFrame:
        """Read rows matching ``key_filter``. If the table is sorted by key, only pages near those keys are scanned."""
        return key_filter.confirm(self._current_rows(self._existing(), key_filter))

    def last_written(self) -> DataFrame:
        """Return the rows stored by the latest write."""
        state = self._existing()
        return _drop_tombstones(self._scan(state, state.writes[-1:]), state)

    def merged_since(self, version: int) -> KeyFilter | None:
        """Return the keys changed since ``version``, or None if there are no newer writes or any is not a merge."""
        state = self._existing()
        base_writes = self._existing(version).writes
        new_writes = state.writes[len(base_writes) :]
        if (
            not new_writes
            or state.writes[: len(base_writes)] != base_writes
            or not all(write.key for write in new_writes)
        ):
            return None
        return KeyFilter(self._scan(state, new_writes), new_writes[0].key)

    def unused_folders(self) -> list[str]:
        """List directories of superseded and failed writes, safe to delete once no reader uses an older version."""
        state = self._existing()
        active_ids = {write.id for write in state.writes}
        next_version_prefix = f"{state.version + 1:010d}"
        write_dirs = FileSystem(self.spark, self.path).glob(
            f"{self.path}/{'*/' * len(state.partition_by)}{WRITE_ID_COLUMN}=*"
        )
        ids_by_path = {path: path.rpartition("=")[2] for path in write_dirs}
        return [
            path
            for path, write_id in ids_by_path.items()
            if write_id not in active_ids and write_id < next_version_prefix
        ]

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not (state := self._state()).version:
            self._publish(state, schema, [], None)

    def replace(
        self, rows: DataFrame, tag: str | None = None, schema: StructType | None = None
    ) -> Table:
        """Overwrite the table's data and schema with a new snapshot. ``rows`` may be derived from the table itself.

        ``schema`` is the schema of ``rows``, including any column metadata to persist.
        """
        if not self.has(tag):
            state = self._state()
            self._publish(
                state,
                schema or rows.schema,
                [_Write(self._store(rows, state, is_snapshot=True), [])],
                tag,
            )
        return self

    def compact(self) -> Table:
        """Rewrite the current rows as a single snapshot, whose directory can be read as plain Parquet."""
        state = self._existing()
        self._publish(
            state,
            state.schema,
            [_Write(self._store(self.read(), state, is_snapshot=True), [])],
            state.tag,
        )
        return self

    def append(self, rows: DataFrame, tag: str | None = None) -> Table:
        """Append rows by column name, creating the table if needed. Missing columns are set to null."""
        return self.merge(rows, key=(), tag=tag)

    def replace_where(self, rows: DataFrame, condition: str) -> Table:
        """Replace the existing rows matching ``condition`` with ``rows``, without rewriting any files."""
        return self.merge(rows, key=(), within=condition)

    def merge(
        self,
        rows: DataFrame,
        key: Sequence[str],
        covering: DataFrame | None = None,
        tag: str | None = None,
        within: str | None = None,
    ) -> Table:
        """Upsert ``rows`` by ``key``, superseding all existing rows whose key appears in ``rows`` or ``covering``.

        If those keys can only occur in rows matching a predicate, pass it as ``within`` to exclude all other rows
        from the merge-on-read join.
        """
        if self.has(tag):
            return self
        if len((state := self._state()).writes) > self.max_batches:
            state = self.compact()._state()
        schema, key = state.schema or rows.schema, list(key)
        if missing_columns := set(key) - set(schema.names):
            raise ValueError(
                f"{self.path} has no columns {sorted(missing_columns)} to merge by"
            )
        if key and any(
            (merge.key, merge.within) != (key, within) for merge in state.merges
        ):
            raise ValueError(
                f"{self.path} is merged by {state.merges[0].key}, not by {key}"
            )
        if schema.simpleString() != rows.schema.simpleString():
            rows = conform_to_target(rows, schema)
        if not state.writes:
            return self.replace(rows, tag, schema)
        if covering is not None:
            tombstones_df = covering.selectExpr(
                *map(quoted, key), f"true AS {quoted(_TOMBSTONE_COLUMN)}"
            )
            rows = rows.unionByName(tombstones_df, allowMissingColumns=True)
        self._publish(
            state,
            schema,
            [*state.writes, _Write(self._store(rows, state), key, within)],
            tag,
        )
        return self

    def add_columns(self, columns: Iterable[StructField]) -> None:
        """Add missing columns to the schema without rewriting data. The new columns are null for existing rows."""
        state = self._existing()
        existing_names = {name.lower() for name in state.schema.names}
        if new_columns := [
            column for column in columns if column.name.lower() not in existing_names
        ]:
            self._publish(
                state,
                StructType([*state.schema, *new_columns]),
                state.writes,
                state.tag,
            )

    def _state(self, version: int | None = None) -> _TableState:
        version, commit = (
            self._commits.latest()
            if version is None
            else (version, self._commits.read(version))
        )
        if not version:
            return _TableState(0, None, [], None, self._partition_by)
        schema = StructType.fromJson(commit["schema"])
        writes = [_Write(*write) for write in commit["writes"]]
        return _TableState(
            version, schema, writes, commit["tag"], commit.get("partition_by", [])
        )

    def _existing(self, version: int | None = None) -> _TableState:
        state = self._state(version)
        if not state.version:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return state

    def _publish(
        self,
        base_state: _TableState,
        schema: StructType,
        writes: Sequence[_Write],
        tag: str | None,
    ) -> None:
        commit = {
            "schema": schema.jsonValue(),
            "writes": writes,
            "tag": tag,
            "partition_by": base_state.partition_by,
        }
        self._commits.publish(commit, base_state.version)

    def _store(
        self, rows: DataFrame, base_state: _TableState, is_snapshot: bool = False
    ) -> str:
        """Write rows under a new ID and return it. Sorted tables sort snapshots globally and batches per file."""
        write_id = new_write_id(base_state.version)
        write_dir = f"{self.path}/{WRITE_ID_COLUMN}={write_id}"
        if base_state.partition_by:
            output_df = rows.hint("rebalance", *base_state.partition_by).selectExpr(
                "*", f"'{write_id}' AS `{WRITE_ID_COLUMN}`"
            )
            output_df.write.parquet(
                self.path,
                mode="append",
                partitionBy=[*base_state.partition_by, WRITE_ID_COLUMN],
            )
        elif self._sort_by:
            sorted_df = (
                rows.orderBy(*self._sort_by)
                if is_snapshot
                else rows.sortWithinPartitions(*self._sort_by)
            )
            sorted_df.write.option(
                "parquet.page.row.count.limit", _ROWS_PER_SORTED_PAGE
            ).parquet(write_dir)
        else:
            rows.write.parquet(write_dir)
        return write_id

    def _scan(self, state: _TableState, writes: Sequence[_Write]) -> DataFrame:
        schema = (
            StructType([*state.schema])
            .add(_TOMBSTONE_COLUMN, BooleanType())
            .add(WRITE_ID_COLUMN, StringType())
        )
        if not writes:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema)
        write_ids = [write.id for write in writes]
        if state.partition_by:
            return reader.parquet(self.path).filter(
                is_in(quoted(WRITE_ID_COLUMN), write_ids)
            )
        return reader.option("basePath", self.path).parquet(
            *(f"{self.path}/{WRITE_ID_COLUMN}={write_id}" for write_id in write_ids)
        )

    def _current_rows(
        self, state: _TableState, key_filter: KeyFilter | None = None
    ) -> DataFrame:
        """Return rows not superseded by a later write. Only merged keys are aggregated, not the full table."""
        df = self._scan(state, state.writes)
        for write in state.writes:
            if write.within and not write.key:
                df = df.filter(
                    f"{quoted(WRITE_ID_COLUMN)} >= {literal(write.id)} OR ({write.within}) IS NOT TRUE"
                )
        if key_filter:
            df = key_filter.thin_out(key_filter.prune(df))
        if not state.merges:
            return _drop_tombstones(df, state)

        (_, key, within), changes_df = state.merges[0], self._scan(state, state.merges)
        if key_filter and set(key_filter.keys) <= set(key):
            changes_df = key_filter.thin_out(key_filter.prune(changes_df))
        latest_writes_df = changes_df.groupBy(*map(quoted, key)).agg(
            *to_aliased_columns(**{"last-merge": f"max({quoted(WRITE_ID_COLUMN)})"})
        )
        joined_df = null_safe_join(
            df.filter(within) if within else df, latest_writes_df, key, "left"
        )
        current_df = _drop_tombstones(
            joined_df.filter(
                f"`last-merge` IS NULL OR `{WRITE_ID_COLUMN}` >= `last-merge`"
            ),
            state,
        )
        return (
            current_df.union(
                _drop_tombstones(df.filter(f"({within}) IS NOT TRUE"), state)
            )
            if within
            else current_df
        )


def _drop_tombstones(rows: DataFrame, state: _TableState) -> DataFrame:
    return rows.filter(f"{quoted(_TOMBSTONE_COLUMN)} IS NULL").selectExpr(
        *map(quoted, state.schema.names)
    )


def scan_table(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read the ``Table`` at ``path``, falling back to plain Parquet files with an optional explicit schema."""
    table = Table(spark, path)
    if table.exists:
        return table.read()
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def create_table(spark: SparkSession, path: str, schema: StructType) -> Table:
    """Return the table at ``path``, creating it with ``schema`` if it does not exist."""
    table = Table(spark, path)
    table.create(schema)
    return table


def write_table(rows: DataFrame, table: Table, mode: str = "append") -> Table:
    """Append to or overwrite an existing table, matching columns by name and casting to the table's types."""
    if mode not in ("append", "replace"):
        raise ValueError(f"mode must be 'append' or 'replace', not {mode!r}")
    if not set(rows.columns) & set(table.schema.names):
        raise ValueError(f"the rows share no column with {table.path}")
    return (
        table.append(rows)
        if mode == "append"
        else table.replace(conform_to_target(rows, table.schema))
    )
