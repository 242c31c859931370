"""Readers for the shop data directory: Parquet landing tables, the change log, dumps and catalogs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom.model import TableSchema
from starloom.operators.changes.decoding import (
    accepted_changes,
    deduplicate_messages,
    prepare_messages,
)
from starloom.operators.changes.typed import filter_well_typed_changes, merge_changes
from starloom.operators.matching.catalog import (
    COLUMNS_SCHEMA,
    FOREIGN_KEYS_SCHEMA,
    ROWS_SCHEMA,
)
from starloom.runtime import run_concurrently
from starloom.shop.model import SHOP
from starloom.sources.messages import FileSource, read_change_log
from starloom.sources.tables import scan_table


class ShopData(Mapping[str, DataFrame]):
    """Lazily loaded mapping of collection name to landing table, restricted to the declared columns."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.folder = str(data_dir).rstrip("/")
        self.stream = FileSource(self._path("change_messages"))
        self._opened: dict[str, DataFrame] = {}

    def _path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = scan_table(
                self.spark, self._path(f"shop_{name}"), SHOP.table(name).landing_struct
            )
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(SHOP.names)

    def __len__(self) -> int:
        return len(SHOP.tables)

    def stored(self, name: str) -> DataFrame:
        """Read a landing table with all stored columns, including undeclared ones."""
        return scan_table(self.spark, self._path(f"shop_{name}"))

    def landing(self) -> dict[str, DataFrame]:
        """Read every landing table with all stored columns."""
        return dict(
            zip(
                self,
                run_concurrently(
                    self.spark, [partial(self.stored, name) for name in self]
                ),
            )
        )

    def log(self, collections: Sequence[str] | None = None) -> DataFrame:
        """Read the change log with duplicates, optionally limited to messages that may belong to ``collections``."""
        return prepare_messages(
            read_change_log(self.spark, self.stream.path), collections
        )

    def changes(
        self, collections: Sequence[str] | None = None, distinct: bool = True
    ) -> DataFrame:
        """Return accepted changes. ``distinct`` deduplicates, shuffling only the columns used; replays can skip it."""
        changes = accepted_changes(self.log(collections), collections)
        return deduplicate_messages(changes) if distinct else changes

    def usable(self, *schemas: TableSchema, distinct: bool = True) -> DataFrame:
        """Return the changes that conform to the given schemas."""
        return filter_well_typed_changes(
            self.changes([schema.name for schema in schemas], distinct), schemas
        )

    def current(self, schema: TableSchema) -> DataFrame:
        """Return a landing table with all valid changes merged in."""
        return merge_changes(
            self[schema.name], self.usable(schema, distinct=False), schema
        )

    def dump_files(self) -> DataFrame:
        return scan_table(
            self.spark, self._path("dump_files"), "file_name string, content string"
        )

    def catalog_columns(self) -> DataFrame:
        return scan_table(self.spark, self._path("catalog_columns"), COLUMNS_SCHEMA)

    def catalog_foreign_keys(self) -> DataFrame:
        return scan_table(
            self.spark, self._path("catalog_foreign_keys"), FOREIGN_KEYS_SCHEMA
        )

    def catalog_rows(self) -> DataFrame:
        return scan_table(self.spark, self._path("catalog_rows"), ROWS_SCHEMA)
