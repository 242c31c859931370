"""Parse and audit ``{"<collection>": [<document>, ...], ...}`` dump files, given as ``file_name`` and ``content``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starloom.functions.documents import dump_members
from starloom.functions.expressions import complex_literal, quoted
from starloom.operators.frames import to_aliased_columns, with_columns
from starloom.operators.skew import lookup


def _open(files: DataFrame, collections: Sequence[str]) -> DataFrame:
    """Parse each file into top-level ``members`` and the requested collections' ``lists``; both null if unreadable."""
    is_requested = f"member.entries IS NOT NULL AND array_contains({complex_literal(collections, 'array<string>')}, member.name)"
    parsed = files.withColumn("members", dump_members("content"))
    return with_columns(parsed, lists=f"filter(members, member -> {is_requested})")


def explode_dump_entries(files: DataFrame, collections: Sequence[str]) -> DataFrame:
    """Explode dumps to one row per list entry with its ``doc_index`` and ``document``, and at least one row per file.

    ``status`` is 'document', 'not_an_object', 'unreadable_file', or 'empty' for a list or file without entries. Original
    IDs are dropped; ``doc_id`` is a hash of the file name, collection and index. Input columns except ``content`` are kept.
    """
    status = """CASE WHEN unreadable THEN 'unreadable_file' WHEN doc_index IS NULL THEN 'empty'
                     WHEN document IS NULL THEN 'not_an_object' ELSE 'document' END"""
    doc_id = "left(sha2(to_json(array(file_name, collection, CAST(doc_index AS string))), 256), 32)"
    passthrough_columns = [
        quoted(column) for column in files.columns if column != "content"
    ]
    return (
        _open(files, collections)
        .selectExpr(
            *passthrough_columns,
            "lists IS NULL AS unreadable",
            "inline_outer(lists) AS (collection, entries)",
        )
        .selectExpr(
            *passthrough_columns,
            "unreadable",
            "collection",
            "posexplode_outer(entries) AS (doc_index, document)",
        )
        .selectExpr(
            *passthrough_columns,
            "collection",
            "doc_index",
            f"{doc_id} AS doc_id",
            "document",
            f"{status} AS status",
        )
    )


def audit_dumps(files: DataFrame, collections: Sequence[str]) -> DataFrame:
    """Report each file's readability, entry counts, missing and unexpected collections, and any file it duplicates."""
    expected_collections = complex_literal(collections, "array<string>")
    hashed = files.selectExpr("file_name", "content", "sha2(content, 256) AS digest")
    file_stats = with_columns(
        _open(hashed, collections), entries="flatten(lists.entries)"
    ).selectExpr(
        "file_name",
        "digest",
        "members IS NOT NULL AS readable",
        "CAST(array_size(array_compact(entries)) AS bigint) AS documents",
        "CAST(array_size(filter(entries, entry -> entry IS NULL)) AS bigint) AS bad_entries",
        f"array_join(sort_array(array_except({expected_collections}, lists.name)), ',') AS missing",
        f"array_join(sort_array(array_except(members.name, {expected_collections})), ',') AS unlisted",
    )
    originals = hashed.groupBy("digest").agg(
        *to_aliased_columns(original="min(file_name)")
    )
    report = lookup(file_stats, originals, ["digest"]).selectExpr(
        "*", "nullif(original, file_name) AS copy_of"
    )
    return report.drop("digest", "original")
