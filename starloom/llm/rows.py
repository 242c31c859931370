"""Helpers for keying documents and joining results back to the input rows without column name collisions."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame

from starloom.functions.expressions import quoted

# Rows with the same id and text count as one document. Documents sort by id, with nulls last.
DOCUMENT_KEY = ["doc_order", "text_hash"]
_DOCUMENT_KEY_EXPRS = [
    f"coalesce(CAST(doc_id AS bigint), {2**63 - 1}L) AS doc_order",
    "xxhash64(text) AS text_hash",
]


def select_with_document_key(documents: DataFrame, *expressions: str) -> DataFrame:
    """Select the ``DOCUMENT_KEY`` columns, which are never null, followed by the given expressions."""
    return documents.selectExpr(*_DOCUMENT_KEY_EXPRS, *expressions)


def join_on_document_key(
    documents: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Wrap each input row in a ``row`` struct and join it to ``results`` on ``DOCUMENT_KEY``."""
    return select_with_document_key(documents, "struct(*) AS row").join(
        results, DOCUMENT_KEY, how
    )


def flatten_row(df: DataFrame, /, **result_exprs: str) -> DataFrame:
    """Expand the ``row`` struct into columns and append ``result_exprs``, replacing any field with the same name."""
    field_names = df.schema["row"].dataType.names
    columns = {
        name.lower(): f"row.{quoted(name)} AS {quoted(name)}" for name in field_names
    }
    columns.update({name: f"{expr} AS {name}" for name, expr in result_exprs.items()})
    return df.selectExpr(*columns.values())


def ascii_lower(text_expr: str) -> str:
    """Return a SQL expression that lowercases ASCII letters only."""
    return f"translate({text_expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
