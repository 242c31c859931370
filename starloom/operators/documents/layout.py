"""Plan typed landing tables for inferred document fields."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.types import StructType

from starloom.functions.expressions import complex_literal, literal, quoted
from starloom.functions.values import COLUMN_TYPES, try_cast_strict
from starloom.model import TableSchema
from starloom.operators.frames import union_all


@dataclass(frozen=True)
class LandingColumn:
    name: str
    type: str
    field: str
    is_declared: bool = False


@dataclass(frozen=True)
class LandingTable:
    """Table layout for a collection's root documents (``path`` is None) or for the nested objects at one path."""

    collection: str
    path: str | None
    name: str
    columns: tuple[LandingColumn, ...]
    parent: str | None = None

    def path_of(self, column: LandingColumn) -> str:
        return column.field if self.path is None else f"{self.path}.{column.field}"

    @property
    def struct(self) -> StructType:
        """The storage schema, with each column's source field path in its metadata."""
        schema = TableSchema(
            self.name, {column.name: column.type for column in self.columns}
        ).landing_struct
        for struct_field, column in zip(schema[1:], self.columns):
            struct_field.metadata = {"path": self.path_of(column)}
        return schema

    def typed_rows(self, flattened_df: DataFrame) -> DataFrame:
        """Cast this table's flattened rows to one typed column per field. Inferred types always fit their values."""

        def cast_expr(column: LandingColumn) -> str:
            text_expr = f"texts[{literal(column.field)}]"
            return (
                try_cast_strict(text_expr, column.type)
                if column.is_declared
                else f"try_cast({text_expr} AS {column.type})"
            )

        return flattened_df.selectExpr(
            "doc_id",
            *(
                f"{cast_expr(column)} AS {quoted(column.name)}"
                for column in self.columns
            ),
        )


def _reserve_unique_name(
    name: str, used_names: set[str], normalize: Callable[[str], str] = str
) -> str:
    """Append underscores to ``name`` until its normalized form is unique, and add that form to ``used_names``."""
    while normalize(name) in used_names:
        name += "_"
    used_names.add(normalize(name))
    return name


def _columns(
    fields: Sequence[Row],
    declared_schema: TableSchema | None = None,
    text_columns: Collection[str] = (),
) -> tuple[LandingColumn, ...]:
    """Build a table's columns, keeping declared names and types. Conflicting inferred names get underscore suffixes."""
    columns = [
        LandingColumn(name, data_type, declared_schema.field_of(name), is_declared=True)
        for name, data_type in (
            declared_schema.types if declared_schema else {}
        ).items()
    ]
    declared_fields = {column.field for column in columns}
    reserved_names = {"", "doc_id", *(column.name.lower() for column in columns)}
    used_names = reserved_names | {field.column_name.lower() for field in fields}
    for field in fields:
        if field.name not in declared_fields:
            name = field.column_name
            name = (
                _reserve_unique_name(name, used_names, str.lower)
                if name.lower() in reserved_names
                else name
            )
            data_type = (
                "string"
                if name in text_columns
                else COLUMN_TYPES.get(field.data_type, "string")
            )
            columns.append(LandingColumn(name, data_type, field.name))
    return tuple(columns)


def declared_table(schema: TableSchema) -> LandingTable:
    return LandingTable(schema.name, None, schema.name, _columns([], schema))


def plan_tables(
    named_fields_df: DataFrame,
    declared_schemas: Sequence[TableSchema] = (),
    collections: Sequence[str] = (),
    text_columns: Collection[str] = (),
) -> list[LandingTable]:
    """Plan one table per collection and per nested object path, ordered by depth, collection and path.

    A child table is named after its parent table and column, with underscores appended to resolve name collisions.
    Every entry in ``declared_schemas`` and ``collections`` gets a table, even if its documents have no fields.
    """
    fields = named_fields_df.select(
        "collection", "parent", "name", "kinds", "data_type", "column_name"
    ).collect()
    fields_by_parent = defaultdict(list)
    for field in sorted(fields, key=lambda field: field.column_name):
        fields_by_parent[field.collection, field.parent].append(field)
    object_fields = {
        (field.collection, field.parent, field.name)
        for field in fields
        if "object" in field.kinds
    }

    schemas = {schema.name: schema for schema in declared_schemas}
    used_names = set()
    tables = []
    next_level = [
        (name, None, name, None)
        for name in {*schemas, *collections, *(field.collection for field in fields)}
    ]
    while next_level:
        current_level, next_level = sorted(next_level), []
        for collection, path, name, parent in current_level:
            columns = _columns(
                fields_by_parent[collection, path],
                None if parent else schemas.get(collection),
                text_columns,
            )
            tables.append(
                table := LandingTable(
                    collection,
                    path,
                    _reserve_unique_name(name, used_names),
                    columns,
                    parent,
                )
            )
            next_level += [
                (
                    collection,
                    table.path_of(column),
                    f"{table.name}_{column.name}",
                    table.name,
                )
                for column in columns
                if (collection, path, column.field) in object_fields
            ]
    return tables


def stored_cells(tables: Sequence[tuple[LandingTable, DataFrame]]) -> DataFrame:
    """Unpivot tables to one row per non-null cell, so they can be compared or searched regardless of schema."""
    column_metadata, table_dfs = [], []
    for table, df in tables:
        string_casts = ", ".join(
            f"CAST({quoted(column.name)} AS string)" for column in table.columns
        )
        row_expr = f"CAST(array({string_casts}) AS array<string>) AS row"
        table_dfs.append(
            df.selectExpr("doc_id", f"{len(column_metadata)} AS first", row_expr)
        )
        column_metadata += [
            {
                "collection": table.collection,
                "table": table.name,
                "path": table.path_of(column),
                **asdict(column),
            }
            for column in table.columns
        ]
    metadata_type = "array<struct<collection: string, table: string, path: string, name: string, type: string>>"
    is_number = "column.type IN ('bigint', 'int', 'double')"
    is_timestamp = "column.type = 'timestamp_ntz'"
    return (
        union_all(table_dfs)
        .selectExpr("doc_id", "first", "posexplode(row) AS (place, text)")
        .filter("text IS NOT NULL")
        .selectExpr(
            "doc_id",
            "text",
            f"{complex_literal(column_metadata, metadata_type)}[first + place] AS column",
        )
        .selectExpr(
            "column.collection",
            "doc_id",
            "column.path",
            "column.table AS table_name",
            "column.name AS column_name",
            f"if({is_number} OR {is_timestamp}, NULL, text) AS text_value",
            f"if({is_number}, CAST(text AS double), NULL) AS number_value",
            f"if({is_timestamp}, CAST(text AS timestamp_ntz), NULL) AS time_value",
        )
    )
