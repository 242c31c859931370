"""Data lake landing zone, with one directory per collection containing its root and child tables."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.expressions import complex_literal, literal
from starloom.model import ForeignKey, TableSchema
from starloom.operators.documents.layout import (
    LandingTable,
    declared_table,
    plan_tables,
    stored_cells,
)
from starloom.operators.frames import create_empty_df
from starloom.runtime import Staging, run_concurrently
from starloom.sources.commits import CommitLog
from starloom.sources.files import FileSystem
from starloom.sources.tables import Table

_MAX_FOLDER_NAME = 200


def folder_name(name: str) -> str:
    """Escape a name from the source data into a single non-hidden path segment, preventing path traversal."""
    escaped = quote(name, safe="").replace(".", "%2E")
    if escaped.startswith("_"):
        escaped = "%5F" + escaped[1:]
    return (
        escaped
        if len(escaped) <= _MAX_FOLDER_NAME
        else hashlib.sha256(name.encode()).hexdigest()
    )


class Lake:
    """The landing tables and their metadata.

    ``fields`` maps every field seen so far to its inferred type and column name. Declared schemas are also persisted
    so that all subsequent jobs conform to them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.fields = Table(spark, f"{path}/_meta/fields")
        self._declarations = CommitLog(spark, f"{path}/_meta/declared")
        self._tables: dict[tuple[str, str], Table] = {}

    @property
    def declared(self) -> dict[str, TableSchema]:
        return {
            name: TableSchema(**schema)
            for name, schema in self._declarations.latest()[1].items()
        }

    def declare(self, schemas: Iterable[TableSchema]) -> None:
        """Register schemas, replacing any previously declared for the same collections."""
        version, existing = self._declarations.latest()
        if (
            updated := existing
            | {schema.name: asdict(schema) for schema in schemas if schema.columns}
        ) != existing:
            self._declarations.publish(updated, version)

    def table(self, collection: str, name: str | None = None) -> Table:
        """Return the collection's root table, or its child table ``name`` if given."""
        key = (collection, name or collection)
        if key not in self._tables:
            # Only declared tables can contain rows that predate the stream, which batches must look up by ID.
            sort_columns = (
                ["doc_id"] if key[0] == key[1] and collection in self.declared else []
            )
            self._tables[key] = Table(
                self.spark,
                "/".join([self.path, *map(folder_name, key)]),
                sort_by=sort_columns,
            )
        return self._tables[key]

    def stored(self, layout: LandingTable) -> Table:
        return self.table(layout.collection, layout.name)

    def layouts(self) -> list[LandingTable]:
        """Return the layouts of all existing tables, parents before children."""
        schemas = list(self.declared.values())
        planned = (
            plan_tables(self.fields.read(), schemas)
            if self.fields.exists
            else map(declared_table, schemas)
        )
        return [layout for layout in planned if self.stored(layout).exists]

    def catalog(self) -> tuple[dict[str, DataFrame], list[ForeignKey]]:
        """Return all tables by name, with all their columns, and the foreign keys from child to parent tables."""
        layouts = self.layouts()
        foreign_keys = [
            ForeignKey(layout.name, ["doc_id"], layout.parent, ["doc_id"])
            for layout in layouts
            if layout.parent
        ]
        return {
            layout.name: self.stored(layout).read() for layout in layouts
        }, foreign_keys

    def cells(self) -> DataFrame:
        """Return the non-null cells of all tables."""
        tables = [(layout, self.stored(layout).read()) for layout in self.layouts()]
        empty_layout = declared_table(TableSchema("", {}))
        return stored_cells(
            tables or [(empty_layout, create_empty_df(self.spark, empty_layout.struct))]
        )

    def ensure(self, layout: LandingTable) -> Table:
        """Return the table for ``layout``, creating it or adding missing columns as needed."""
        table = self.stored(layout)
        if table.exists:
            table.add_columns(layout.struct)
        else:
            table.create(layout.struct)
        return table

    def outdated_collections(self, layouts: Sequence[LandingTable]) -> list[str]:
        """Return the collections in which an existing column or table needs a type change or a rename."""
        with_orphans = {collection for collection, _ in self._abandoned_tables(layouts)}
        return sorted(
            with_orphans
            | {layout.collection for layout in layouts if self._is_outdated(layout)}
        )

    def replace(
        self,
        flattened_df: DataFrame,
        layouts: Sequence[LandingTable],
        staging: Staging,
        tag: str | None = None,
    ) -> None:
        """Overwrite all tables in the layouts' collections with the flattened rows."""

        def overwrite_table(layout: LandingTable, df: DataFrame) -> None:
            self.stored(layout).replace(df, tag, layout.struct)

        self._write_each(flattened_df, layouts, staging, overwrite_table)
        for _, table in self._abandoned_tables(layouts):
            table.replace(create_empty_df(self.spark, table.schema[:1]))

    def merge(
        self,
        flattened_df: DataFrame,
        layouts: Sequence[LandingTable],
        changed_docs_df: DataFrame,
        staging: Staging,
        tag: str,
    ) -> None:
        """Upsert the flattened rows, replacing all existing rows for the documents in ``changed_docs_df``.

        This ensures that deleted documents and replaced objects leave no stale rows in any table.
        """

        def upsert_table(layout: LandingTable, df: DataFrame) -> None:
            if self.stored(layout).is_empty:
                self.stored(layout).replace(df, tag, layout.struct)
            else:
                changed_keys_df = changed_docs_df.filter(
                    f"collection = {literal(layout.collection)}"
                )
                self.ensure(layout).merge(df, ["doc_id"], changed_keys_df, tag)

        self._write_each(flattened_df, layouts, staging, upsert_table)

    def _write_each(
        self,
        flattened_df: DataFrame,
        layouts: Sequence[LandingTable],
        staging: Staging,
        write_fn: Callable[[LandingTable, DataFrame], None],
    ) -> None:
        """Materialize the flattened rows once, partitioned by table, and write each table from its own partition."""
        table_indexes: dict[str, dict[str, int]] = {}
        for index, layout in enumerate(layouts):
            table_indexes.setdefault(layout.collection, {})[
                "" if layout.path is None else f".{layout.path}"
            ] = index
        index_expr = (
            complex_literal(table_indexes, "map<string, map<string, int>>")
            + "[collection][concat_ws('.', '', path)]"
        )
        indexed_df = flattened_df.selectExpr(
            "doc_id", "texts", f"{index_expr} AS number"
        )
        staged_df = staging.keep(
            indexed_df.hint("rebalance", "number"), partition_by="number"
        )

        def write_partition(index: int, layout: LandingTable) -> None:
            write_fn(layout, layout.typed_rows(staged_df.filter(f"number = {index}")))

        # Outdated tables trigger a rebuild, so write them last to ensure that an interrupted rebuild is retried.
        outdated_indexes = {
            index for index, layout in enumerate(layouts) if self._is_outdated(layout)
        }
        for indexes in (set(range(len(layouts))) - outdated_indexes, outdated_indexes):
            run_concurrently(
                self.spark,
                [partial(write_partition, index, layouts[index]) for index in indexes],
            )

    def _is_outdated(self, layout: LandingTable) -> bool:
        table = self.stored(layout)
        expected_columns = {column.name: column for column in layout.struct}
        return table.exists and any(
            expected_columns.get(column.name) != column for column in table.schema
        )

    def _abandoned_tables(
        self, layouts: Sequence[LandingTable]
    ) -> list[tuple[str, Table]]:
        """Find orphaned tables, left when a child table is renamed because a new field or collection takes its name."""
        fs, candidates = FileSystem(self.spark, self.path), []
        for collection in {layout.collection for layout in layouts}:
            collection_dir = f"{self.path}/{folder_name(collection)}"
            expected_names = {
                folder_name(layout.name)
                for layout in layouts
                if layout.collection == collection
            }
            orphaned_names = (
                set(fs.names_in(collection_dir) if fs.exists(collection_dir) else ())
                - expected_names
            )
            candidates += [
                (collection, Table(self.spark, f"{collection_dir}/{name}"))
                for name in orphaned_names
            ]
        return [
            (collection, table)
            for collection, table in candidates
            if table.exists and len(table.schema) > 1
        ]
