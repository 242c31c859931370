"""Flatten documents into one row per document and one row per nested object.

A flattened row has the document's ``collection`` and ``doc_id``, the object's ``path`` (null for the root document)
and ``texts``, a map of raw field names to values in document order. A nested object is replaced by its *link*, the
value of its first field. Links are not necessarily unique, so ``doc_id`` is the reliable join key for child rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.documents import flat_objects
from starloom.operators.changes.decoding import DOCUMENT_KEY
from starloom.operators.documents.layout import LandingTable
from starloom.operators.frames import create_metadata_df, to_aliased_columns
from starloom.operators.skew import lookup


def split_documents(documents_df: DataFrame) -> DataFrame:
    """Flatten documents into parent and child rows in a single pass."""
    return documents_df.withColumn("content", flat_objects("content")).selectExpr(
        *DOCUMENT_KEY, "inline(content)"
    )


def link_parent_to_child(documents_df: DataFrame) -> DataFrame:
    """Return one flattened row per document, with nested objects replaced by their links."""
    return split_documents(documents_df).filter("path IS NULL")


def extract_child_rows(documents_df: DataFrame) -> DataFrame:
    """Return one flattened row per non-empty nested object, at any depth."""
    return split_documents(documents_df).filter("path IS NOT NULL")


def get_child_table_names(
    spark: SparkSession, layouts: Sequence[LandingTable]
) -> DataFrame:
    """Return the planned ``table_name``, ``parent_table`` and ``depth`` for each path that has held an object."""
    rows = [
        {
            "collection": layout.collection,
            "path": layout.path,
            "table_name": layout.name,
            "parent_table": layout.parent,
        }
        for layout in layouts
        if layout.parent
    ]
    names_df = create_metadata_df(
        spark,
        rows,
        "collection string, path string, table_name string, parent_table string",
    )
    return names_df.selectExpr("*", "size(split(path, '[.]')) AS depth")


def discover_child_tables(
    named_fields_df: DataFrame, layouts: Sequence[LandingTable]
) -> DataFrame:
    """Return the child tables in the ``layouts`` planned for these fields, listing their columns as ``name:type``."""
    column_list_expr = "listagg(concat(column_name, ':', data_type), ',') WITHIN GROUP (ORDER BY column_name)"
    nested_fields_df = named_fields_df.filter("parent IS NOT NULL")
    columns_df = nested_fields_df.groupBy(
        "collection", *to_aliased_columns(path="parent")
    ).agg(*to_aliased_columns(child_columns=column_list_expr))
    tables_df = get_child_table_names(named_fields_df.sparkSession, layouts)
    return tables_df.join(columns_df, ["collection", "path"], "left").fillna(
        "", "child_columns"
    )


def count_rows_per_link(child_rows_df: DataFrame) -> DataFrame:
    """Return each child row's link with ``sharing_rows``, the number of rows in its table that have that link."""
    links_df = child_rows_df.selectExpr(
        *DOCUMENT_KEY,
        "path",
        "size(texts) AS field_count",
        "map_keys(texts)[0] AS link_field",
        "map_values(texts)[0] AS link_value",
    )
    join_keys = ["collection", "path", "link_value"]
    return lookup(
        links_df,
        links_df.groupBy(*join_keys).agg(*to_aliased_columns(sharing_rows="count(*)")),
        join_keys,
    )
