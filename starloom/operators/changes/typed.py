"""Validate changes against their collection's declared schema and merge them into existing rows."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame

from starloom.functions.documents import top_level_fields
from starloom.functions.expressions import complex_literal, quoted_list, literal, quoted
from starloom.functions.values import try_cast_strict
from starloom.model import TableSchema
from starloom.operators.changes.decoding import (
    DOCUMENT_KEY,
    MESSAGE_KEY,
    POSITION,
    accepted_changes,
    in_collections,
)
from starloom.operators.documents.inference import ensure_cells
from starloom.operators.frames import (
    with_columns_no_pushdown,
    to_aliased_columns,
    with_columns,
)

_VALUE_COLUMNS = {
    "long_value": "bigint",
    "double_value": "double",
    "time_value": "timestamp_ntz",
    "text_value": "string",
}


def _mistyped_fields(schemas: Sequence[TableSchema]) -> str:
    """Return SQL for the sorted names of fields in ``texts`` that cannot be cast to the collection's declared types."""
    fields_by_collection = {
        schema.name: [
            {"field": schema.field_of(column), "type": schema.types[column]}
            for column in sorted(schema.columns, key=schema.field_of)
            if schema.types[column] != "string"
        ]
        for schema in schemas
    }
    declared_fields = complex_literal(
        fields_by_collection, "map<string, array<struct<field: string, type: string>>>"
    )
    raw_value = "texts[declared.field]"
    data_types = sorted(
        {dtype for schema in schemas for dtype in schema.types.values()}
    )
    cast_failure_cases = " ".join(
        f"WHEN '{dtype}' THEN {try_cast_strict(raw_value, dtype)} IS NULL"
        for dtype in data_types
    )
    return f"filter({declared_fields}[collection], declared -> {raw_value} IS NOT NULL AND CASE declared.type {cast_failure_cases} END).field"


def _escape_declared_subpaths(schemas: Sequence[TableSchema]) -> str:
    """Return SQL for ``content`` with patch paths under declared fields escaped, e.g. ``city.code`` to ``city/code``."""

    def build_pattern(schema: TableSchema) -> str:
        fields = map(schema.field_of, schema.columns)
        key_prefixes = {
            json.dumps(field, ensure_ascii=escaped)[:-1]
            for field in fields
            for escaped in (False, True)
        }
        prefix_pattern = "|".join(rf"\Q{prefix}\E" for prefix in sorted(key_prefixes))
        return rf'([{{,]\s*(?:{prefix_pattern}))\.(?=(?:[^"\\]|\\.)*+"\s*:)'

    cases = (
        f"WHEN {literal(s.name)} THEN regexp_replace(content, {literal(build_pattern(s))}, '$1/')"
        for s in schemas
    )
    return f"if(kind = 'patch', CASE collection {' '.join(cases)} ELSE content END, content)"


def check_declared_types(
    changes: DataFrame, schemas: Sequence[TableSchema]
) -> DataFrame:
    """Reject as 'bad_type' any upsert or patch with a value that cannot be cast to its declared column type.

    Adds ``bad_fields`` (the names of those fields), the change's ``cells``, and ``texts`` (each cell's text value).

    A declared column holds a scalar and is only set by an exact field name match. A patch to a path nested under that
    field sets an undeclared sibling field instead. Every replay of declared collections starts with this step.
    """
    escaped = with_columns_no_pushdown(
        changes, renamed=_escape_declared_subpaths(schemas)
    )
    parsed = ensure_cells(with_columns(escaped, content="renamed").drop("renamed"))
    parsed = with_columns(
        parsed, texts="map_from_arrays(map_keys(cells), map_values(cells).text)"
    )
    return with_columns(
        with_columns_no_pushdown(
            parsed, misfits=f"array_join({_mistyped_fields(schemas)}, ',')"
        ),
        bad_fields="if(misfits != '', misfits, NULL)",
        kind="if(misfits != '', 'reject', kind)",
        reason="if(misfits != '', 'bad_type', reason)",
    ).drop("misfits")


def clear_accepted_raw_text(changes: DataFrame) -> DataFrame:
    """Null out the raw key and value of accepted messages. Rejected messages keep them for the quarantine."""
    return with_columns(
        changes,
        **{
            name: f"if(reason IS NULL, NULL, {name})"
            for name in ("msg_key", "msg_value")
        },
    )


def quarantine_changes(changes: DataFrame) -> DataFrame:
    """Return the rejected messages in full with their reasons. Once fixed, they can be replayed directly to a stream."""
    bad_fields = (
        "bad_fields"
        if "bad_fields" in changes.columns
        else "CAST(NULL AS string) AS bad_fields"
    )
    rejected = changes.filter("reason IS NOT NULL")
    message_columns = ["msg_key", "msg_value", "msg_time"]
    return rejected.selectExpr(
        *MESSAGE_KEY, *DOCUMENT_KEY, "reason", bad_fields, *message_columns
    ).distinct()


def filter_well_typed_changes(
    changes: DataFrame, schemas: Sequence[TableSchema]
) -> DataFrame:
    """Filter accepted changes to those that pass type validation."""
    return check_declared_types(changes, schemas).filter("bad_fields IS NULL")


def read_valid_changes(
    messages: DataFrame, schemas: Sequence[TableSchema]
) -> DataFrame:
    """Decode changes for the declared collections, dropping those that are malformed or fail type validation."""
    return filter_well_typed_changes(
        accepted_changes(messages, [schema.name for schema in schemas]), schemas
    )


def typed_value(schema: TableSchema, column: str) -> str:
    """Return SQL that casts a type-checked change's value for ``column`` to its declared type."""
    return try_cast_strict(
        f"texts[{literal(schema.field_of(column))}]", schema.types[column]
    )


def apply_declared_schema(upserts: DataFrame, schema: TableSchema) -> DataFrame:
    """Convert one collection's upserts to typed rows. Values that fail to cast are null and listed in ``bad_fields``.

    Fields that the schema does not declare are kept in ``undeclared``, each as JSON.
    """
    declared_fields = complex_literal(
        list(map(schema.field_of, schema.columns)), "array<string>"
    )
    collection_upserts = upserts.filter(in_collections([schema.name]))
    type_checked = (
        collection_upserts
        if "bad_fields" in collection_upserts.columns
        else check_declared_types(collection_upserts, [schema])
    )
    return type_checked.withColumn("fields", top_level_fields("content")).selectExpr(
        *MESSAGE_KEY,
        "doc_id",
        *(
            f"{typed_value(schema, column)} AS {quoted(column)}"
            for column in schema.columns
        ),
        f"map_filter(map_from_entries(fields), (name, value) -> NOT array_contains({declared_fields}, name)) AS undeclared",
        "bad_fields",
    )


def unpivot_fields(
    df: DataFrame, schema: TableSchema, keep: Sequence[str]
) -> DataFrame:
    """Unpivot the declared columns into rows with the ``keep`` columns, ``field`` and one value column per type."""

    def build_stack_args(column: str) -> str:
        column_by_type = {schema.types[column]: quoted(column)}
        values = (
            f"CAST({column_by_type.get(dtype, 'NULL')} AS {dtype})"
            for dtype in _VALUE_COLUMNS.values()
        )
        return ", ".join([literal(schema.field_of(column)), *values])

    stack_expr = f"stack({len(schema.columns)}, {', '.join(map(build_stack_args, schema.columns))})"
    return df.selectExpr(
        *keep, f"{stack_expr} AS (field, {quoted_list(_VALUE_COLUMNS)})"
    )


def explode_declared_fields(typed_rows: DataFrame, schema: TableSchema) -> DataFrame:
    """Unpivot ``apply_declared_schema`` output to one row per field, with its typed value and ``fits`` validity flag."""
    return unpivot_fields(
        typed_rows, schema, [*MESSAGE_KEY, "doc_id", "bad_fields"]
    ).selectExpr(
        *MESSAGE_KEY,
        "field",
        f"{literal(schema.name)} AS collection",
        "doc_id",
        "bad_fields IS NULL OR find_in_set(field, bad_fields) = 0 AS fits",
        *_VALUE_COLUMNS,
    )


def build_column_changes(
    valid_changes: DataFrame,
    schema: TableSchema,
    columns: Sequence[str] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Convert one collection's valid changes to column-level updates with ``doc_id``, ``position`` and ``kind``.

    Each column holds a struct with the new ``value``, or null if the change does not set it. This distinguishes
    a patch that sets a field to null from one that omits the field.
    """

    def build_update_expr(column: str) -> str:
        is_set = f"kind != 'patch' OR map_contains_key(texts, {literal(schema.field_of(column))})"
        return f"if({is_set}, struct({typed_value(schema, column)} AS value), NULL) AS {quoted(column)}"

    return valid_changes.filter(in_collections([schema.name])).selectExpr(
        "doc_id",
        f"{POSITION} AS position",
        "kind",
        *keep,
        *map(build_update_expr, columns or schema.columns),
    )


def net_changes(
    changes: DataFrame,
    columns: Sequence[str],
    previous_net_df: DataFrame | None = None,
    by: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Reduce ``build_column_changes`` output and any previous net changes to one row per document or ``by`` group.

    ``whole_row`` holds the latest upsert or delete and each column holds its latest update, all with their positions.
    """
    updates = changes.selectExpr(
        *by,
        "if(kind = 'patch', NULL, struct(position, kind = 'upsert' AS exists)) AS whole_row",
        *(
            f"if({c} IS NULL, NULL, struct(position, {c}.value AS value)) AS {c}"
            for c in map(quoted, columns)
        ),
    )
    return combine_net_changes(
        updates if previous_net_df is None else updates.unionByName(previous_net_df),
        columns,
        by,
    )


def combine_net_changes(
    net_df: DataFrame, columns: Sequence[str], by: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Reduce several rows of ``net_changes`` to one per group."""
    return net_df.groupBy(*by).agg(
        *to_aliased_columns(**{c: f"max({quoted(c)})" for c in ["whole_row", *columns]})
    )


def apply_net_changes(snapshot: DataFrame, net_df: DataFrame) -> DataFrame:
    """Apply net changes to the snapshot, returning ``doc_id`` and the data columns present in ``net_df``."""
    columns = [
        quoted(column)
        for column in net_df.columns
        if column not in ("doc_id", "whole_row")
    ]
    joined = snapshot.selectExpr(
        "doc_id", f"struct({', '.join(columns)}) AS stored"
    ).join(net_df, "doc_id", "full")
    return joined.filter("coalesce(whole_row.exists, stored IS NOT NULL)").selectExpr(
        "doc_id", *(f"if({c} IS NULL, stored.{c}, {c}.value) AS {c}" for c in columns)
    )


def merge_changes(
    snapshot: DataFrame,
    valid_changes: DataFrame,
    schema: TableSchema,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Merge upserts, patches and deletes into a landing table in log order."""
    columns = list(columns or schema.columns)
    return apply_net_changes(
        snapshot,
        net_changes(build_column_changes(valid_changes, schema, columns), columns),
    )


def apply_inserts(
    snapshot: DataFrame, valid_changes: DataFrame, schema: TableSchema
) -> DataFrame:
    """Insert the first upsert of each document missing from the snapshot. Existing rows are unchanged."""
    upserts = build_column_changes(valid_changes.filter("kind = 'upsert'"), schema)
    first_upserts = upserts.groupBy("doc_id").agg(
        *to_aliased_columns(
            first=f"min(struct(position, {quoted_list(schema.columns)}))"
        )
    )
    candidate_rows = first_upserts.selectExpr(
        "doc_id",
        *(
            f"first.{column}.value AS {column}"
            for column in map(quoted, schema.columns)
        ),
    )
    return snapshot.unionByName(
        candidate_rows.join(snapshot, "doc_id", "left_anti"), allowMissingColumns=True
    )


def apply_updates(
    snapshot: DataFrame, valid_changes: DataFrame, schema: TableSchema
) -> DataFrame:
    """Update only the fields present in patches. No rows are inserted."""
    return merge_changes(snapshot, valid_changes.filter("kind = 'patch'"), schema)


def apply_deletes(
    snapshot: DataFrame, valid_changes: DataFrame, schema: TableSchema
) -> DataFrame:
    """Remove the rows whose ``doc_id`` matches a delete."""
    deletes = valid_changes.filter(
        f"kind = 'delete' AND {in_collections([schema.name])}"
    )
    return snapshot.join(deletes.select("doc_id").distinct(), "doc_id", "left_anti")
