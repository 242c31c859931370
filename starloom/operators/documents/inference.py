"""Infer document fields and their data types across an entire change log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starloom.functions.documents import document_cells
from starloom.functions.values import common_type, infer_value_type
from starloom.operators.frames import to_aliased_columns, with_columns

FIELD_KEY = ["collection", "path"]
IS_TOP_LEVEL = "NOT contains(path, '.')"

_KINDS = ["boolean", "double", "long", "object", "string", "timestamp"]
_SKETCH_SIZE_LOG2 = 14


def ensure_cells(changes_df: DataFrame) -> DataFrame:
    """Parse each change's content into a ``cells`` column, unless the column already exists."""
    return (
        changes_df
        if "cells" in changes_df.columns
        else changes_df.withColumn("cells", document_cells("content"))
    )


def explode_change_cells(
    changes_df: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Explode upserts and patches into one row per field, at any depth, with ``json_type``, ``text`` and ``kind``."""
    parsed_df = ensure_cells(changes_df.filter("kind != 'delete'"))
    cells_df = parsed_df.selectExpr(
        "collection", *passthrough_cols, "explode(cells) AS (path, cell)"
    )
    return cells_df.selectExpr(
        *FIELD_KEY,
        *passthrough_cols,
        "cell.*",
        f"{infer_value_type('cell.json_type', 'cell.text')} AS kind",
    )


def _distinct_kinds_expr(over_clause: str = "") -> str:
    """Build SQL for the sorted distinct kinds in a group or window.

    Using boolean flags instead of collecting a set keeps this a plain hash aggregate.
    """
    flags = ", ".join(
        f"if(bool_or(kind = '{kind}') {over_clause}, '{kind}', NULL)" for kind in _KINDS
    )
    return f"array_compact(array({flags}))"


def infer_schema(cells_df: DataFrame, **extra_aggs: str) -> DataFrame:
    """Return one row per field with its observed ``kinds``, their common ``data_type`` and any extra aggregates."""
    fields_df = cells_df.groupBy(*FIELD_KEY).agg(
        *to_aliased_columns(kinds=_distinct_kinds_expr(), **extra_aggs)
    )
    name_expr = "substring_index(path, '.', -1)"
    parent_expr = (
        f"if({IS_TOP_LEVEL}, NULL, left(path, length(path) - length({name_expr}) - 1))"
    )
    return with_columns(
        fields_df, data_type=common_type("kinds"), parent=parent_expr, name=name_expr
    )


def widen_schema(schema_df: DataFrame, cells_df: DataFrame) -> DataFrame:
    """Merge new cells into a previous ``infer_schema`` result, adding fields and widening types as needed."""
    existing_kinds_df = schema_df.selectExpr(*FIELD_KEY, "explode_outer(kinds) AS kind")
    return infer_schema(
        existing_kinds_df.unionByName(cells_df.select(*FIELD_KEY, "kind"))
    )


def detect_new_fields(named_fields_df: DataFrame, columns_df: DataFrame) -> DataFrame:
    """Return top-level fields whose ``column_name`` is missing from their table in ``columns_df``, ignoring case."""
    existing_columns_df = columns_df.groupBy(
        *to_aliased_columns(collection="table_name")
    ).agg(*to_aliased_columns(stored="collect_set(lower(column_name))"))
    joined_df = named_fields_df.filter("parent IS NULL").join(
        existing_columns_df, "collection", "left"
    )
    new_fields_df = joined_df.filter(
        "stored IS NULL OR NOT array_contains(stored, lower(column_name))"
    )
    return with_columns(new_fields_df, table_exists="stored IS NOT NULL").drop("stored")


def detect_schema_drift(cells_df: DataFrame) -> DataFrame:
    """Return the date each field first appeared and each later date on which its inferred type changed."""
    first_seen_df = cells_df.groupBy("collection", "path", "kind").agg(
        *to_aliased_columns(change_date="CAST(min(msg_time) AS date)")
    )
    over_clause = "OVER (PARTITION BY collection, path ORDER BY change_date)"
    typed_df = with_columns(
        with_columns(first_seen_df, kinds=_distinct_kinds_expr(over_clause)),
        new_type=f"if(size(kinds) = 0, 'unknown', {common_type('kinds')})",
    )
    type_history_df = typed_df.selectExpr(
        *FIELD_KEY,
        "change_date",
        f"lag(new_type) {over_clause} AS old_type",
        "new_type",
    )
    return type_history_df.filter("NOT old_type <=> new_type")


def estimate_field_cardinality(cells_df: DataFrame) -> DataFrame:
    """Count each field's scalar values and estimate its distinct count with HyperLogLog."""
    decimal_expr = "try_cast(text AS decimal(38, 18))"
    double_expr = "CAST(text AS double)"
    number_expr = f"if(CAST({decimal_expr} AS double) = {double_expr}, CAST({decimal_expr} AS string), CAST({double_expr} AS string))"
    sketch_expr = f"hll_sketch_agg(concat(json_type, if(json_type = 'number', {number_expr}, text)), {_SKETCH_SIZE_LOG2})"
    return (
        cells_df.filter("json_type != 'object'")
        .groupBy(*FIELD_KEY)
        .agg(
            *to_aliased_columns(
                value_count="count(*)",
                distinct_estimate=f"least(hll_sketch_estimate({sketch_expr}), count(*))",
            )
        )
    )
