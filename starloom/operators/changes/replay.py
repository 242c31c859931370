"""Replay upserts, patches and deletes into full documents without a declared schema.

A change is split into *writes*: an upsert or delete writes the whole document (``target`` is null), and a patch
writes each field that it contains. Only the latest write per target matters, and it is found with partial aggregation
before the shuffle. A document with millions of changes is therefore reduced to one write per patched field before its
writes are collected into one row, and out-of-order or duplicate messages do not affect the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starloom.functions.documents import (
    document_cells,
    merged_content,
    top_level_fields,
)
from starloom.functions.expressions import literal, quoted
from starloom.model import TableSchema
from starloom.operators.changes.decoding import (
    SNAPSHOT_POSITION,
    DOCUMENT_KEY,
    POSITION,
)
from starloom.operators.frames import to_aliased_columns, with_columns
from starloom.operators.skew import lookup

# JSON with no dot or escape sequence cannot contain a dotted path, so it does not need to be parsed.
IS_DOTTED_PATCH = r"""kind = 'patch' AND (contains(content, '.') OR contains(content, '\\'))
                      AND contains(array_join(json_object_keys(content), ''), '.')"""

# These aggregations are sort-based, so they are fastest with the highest-cardinality key first.
_BY_DOCUMENT = ["doc_id", "collection"]


def extract_field_writes(changes: DataFrame) -> DataFrame:
    """Explode accepted changes into writes with a ``target``, ``position`` and JSON ``value`` (null for deletes)."""
    parsed = changes.withColumn(
        "patched", top_level_fields("if(kind = 'patch', content, NULL)")
    )
    writes = "coalesce(patched, array(struct(NULL AS name, content AS value)))"
    return parsed.selectExpr("*", f"posexplode({writes}) AS (place, write)").selectExpr(
        *DOCUMENT_KEY,
        "write.name AS target",
        f"struct({POSITION} AS message, place) AS position",
        "write.value",
    )


def snapshot_to_writes(snapshot: DataFrame, schema: TableSchema) -> DataFrame:
    """Convert the rows of a landing table to upserts ordered before the start of the log."""
    fields = (
        f"{literal(schema.field_of(column))}, CAST({quoted(column)} AS string)"
        for column in schema.columns
    )
    return snapshot.selectExpr(
        f"{literal(schema.name)} AS collection",
        "doc_id",
        "CAST(NULL AS string) AS target",
        f"struct({SNAPSHOT_POSITION} AS message, 0 AS place) AS position",
        f"to_json(named_struct({', '.join(fields)})) AS value",
    )


def get_latest_writes(writes: DataFrame) -> DataFrame:
    """Return the latest write per document and target. The result can be unioned with more writes and reduced again."""
    latest_writes = writes.groupBy(*_BY_DOCUMENT, "target").agg(
        *to_aliased_columns(latest="max(struct(position, value))")
    )
    return latest_writes.selectExpr(*DOCUMENT_KEY, "target", "latest.*")


def get_nested_write_positions(changes: DataFrame) -> DataFrame:
    """Return the position of every write to a dotted path. The first write sets the field's order within its object."""
    patch_paths = changes.filter("kind = 'patch'").selectExpr(
        "*", "posexplode(json_object_keys(content)) AS (place, target)"
    )
    # Shift the index below the patch's first write so that each position sorts before its corresponding write.
    position = f"struct({POSITION} AS message, place - 2147483647 AS place) AS position"
    return patch_paths.filter(
        "contains(target, '.') AND NOT startswith(target, '_id.')"
    ).selectExpr(*DOCUMENT_KEY, "target", position)


def _build_placeholder_writes(
    latest_writes: DataFrame, nested_positions: DataFrame
) -> DataFrame:
    """Build a null-valued placeholder at each dotted path's first write after each overwrite of one of its parents."""
    matched_writes = latest_writes.join(
        nested_positions.select(*_BY_DOCUMENT).distinct(), _BY_DOCUMENT, "left_semi"
    )
    positions_by_doc = matched_writes.groupBy(*_BY_DOCUMENT).agg(
        *to_aliased_columns(marks="collect_list(struct(target, position))")
    )
    patched_docs = positions_by_doc.filter(
        "exists(marks, mark -> contains(mark.target, '.'))"
    )
    replaces_parent = (
        "mark.target IS NULL OR startswith(target, concat(mark.target, '.'))"
    )
    replacement_count = (
        f"size(filter(marks, mark -> mark.position < position AND ({replaces_parent})))"
    )
    return (
        lookup(nested_positions, patched_docs, _BY_DOCUMENT, "inner")
        .groupBy(
            *_BY_DOCUMENT, "target", *to_aliased_columns(replacements=replacement_count)
        )
        .agg(
            *to_aliased_columns(position="min(position)", value="CAST(NULL AS string)")
        )
        .drop("replacements")
    )


def assemble_documents(
    latest_writes: DataFrame, nested_positions: DataFrame | None = None
) -> DataFrame:
    """Merge the latest writes into one row per document with its ``net_kind`` and JSON ``content``.

    ``net_kind`` is 'upsert' for an active document, 'delete' for a deleted one and 'patch' if there were only patches,
    in which case ``content`` is the merged patch. Omitting ``nested_positions`` gives the same values, but fields added
    through dotted paths may be ordered differently.
    """
    if nested_positions is not None:
        latest_writes = latest_writes.unionByName(
            _build_placeholder_writes(latest_writes, nested_positions)
        )
    writes_by_doc = latest_writes.groupBy(*_BY_DOCUMENT).agg(
        *to_aliased_columns(
            writes="sort_array(collect_list(struct(position, target, value)))",
            start="max(position) FILTER (WHERE target IS NULL)",
            net_kind="coalesce(max(if(value IS NULL, 'delete', 'upsert')) FILTER (WHERE target IS NULL), 'patch')",
        )
    )
    effective_writes = (
        "filter(writes, write -> start IS NULL OR write.position >= start)"
    )
    assignments = f"transform({effective_writes}, write -> struct(write.target AS target, write.value AS value))"
    documents = with_columns(writes_by_doc, writes=assignments)
    return documents.select(
        *DOCUMENT_KEY, "net_kind", merged_content("writes").alias("content")
    )


def apply_changes(changes: DataFrame, keep_field_order: bool = False) -> DataFrame:
    """Replay accepted changes from an empty state and return active documents: ``collection``, ``doc_id``, ``content``.

    Field order determines the links of nested objects. Preserving it requires a second pass over the patches, so
    ``changes`` should be materialized when ``keep_field_order`` is set.
    """
    nested_positions = get_nested_write_positions(changes) if keep_field_order else None
    documents = assemble_documents(
        get_latest_writes(extract_field_writes(changes)), nested_positions
    )
    return documents.filter("net_kind = 'upsert'").drop("net_kind")


def leaf_values(
    documents: DataFrame, keep: Sequence[str] = tuple(DOCUMENT_KEY)
) -> DataFrame:
    """Flatten ``content`` to one row per non-null, non-object value, held in ``number_value`` or ``text_value``."""
    return (
        documents.withColumn("content", document_cells("content"))
        .selectExpr(*keep, "explode(content) AS (path, cell)")
        .filter("cell.json_type != 'object'")
        .selectExpr(
            *keep,
            "path",
            "if(cell.json_type = 'number', NULL, cell.text) AS text_value",
            "if(cell.json_type = 'number', CAST(cell.text AS double), NULL) AS number_value",
        )
    )
