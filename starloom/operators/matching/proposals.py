"""Propose the parts of a star definition that matching does not determine."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.operators.frames import to_aliased_columns
from starloom.operators.matching.catalog import (
    STAR_KEY,
    TARGET_KEY,
    get_join_keys,
    source_columns,
)
from starloom.operators.matching.stars import StarMatch
from starloom.runtime import materialize

_IS_TEMPORAL = "lower(data_type) RLIKE '^(date|timestamp)'"
_IS_AUDIT_COLUMN = "lower(column_name) RLIKE 'updated|modified|changed|loaded'"


def propose_star_definition(match: StarMatch) -> DataFrame:
    """Infer the settings otherwise configured manually, returning one row per dimension that has a main table.

    * ``natural_key``: the main table's key most often referenced by foreign keys, falling back to its first column.
      ``key_in_dimension`` is true if the dimension contains all the key columns, which fact lookups require.
    * ``join_type``: 'left' if any hop in ``join_path`` goes from a parent table to a child table, where a fact may
      match zero or many rows; otherwise 'inner'.
    * ``date_table`` and ``date_column``: the date or timestamp closest to the fact source; audit columns rank last.
    """
    source_key = ["catalog_id", "source_table"]
    paths = materialize(match.join_paths)
    columns = source_columns(match.columns).selectExpr(
        "catalog_id",
        "table_name AS source_table",
        "column_name",
        "column_ord",
        "data_type",
    )

    references = get_join_keys(match.foreign_keys).filter("from_child")
    reference_counts = references.groupBy(
        "catalog_id",
        *to_aliased_columns(source_table="right_table", key="right_columns"),
    ).count()
    fallback_keys = columns.groupBy(*source_key).agg(
        *to_aliased_columns(key="array(min_by(column_name, column_ord))", count="0L")
    )
    natural_keys = (
        reference_counts.unionByName(fallback_keys)
        .groupBy(*source_key)
        .agg(*to_aliased_columns(key="min_by(key, struct(-count, size(key), key))"))
    )

    hops = paths.selectExpr(
        *TARGET_KEY,
        "inline(arrays_zip(slice(path, 1, depth), slice(path, 2, depth))) AS (child_table, parent_table)",
    )
    reverse_hops = hops.join(
        match.foreign_keys, ["catalog_id", "child_table", "parent_table"], "left_anti"
    )
    optional_dimensions = reverse_hops.selectExpr(
        *TARGET_KEY, "true AS is_optional"
    ).distinct()

    nearest_date = f"min(struct({_IS_AUDIT_COLUMN} AS is_stamp, depth, source_table, column_ord, column_name))"
    date_columns = (
        match.reachable.join(columns.filter(_IS_TEMPORAL), source_key)
        .groupBy(*STAR_KEY)
        .agg(*to_aliased_columns(date=nearest_date))
    )

    return (
        paths.join(
            match.mapping.select(*TARGET_KEY, "source_table", "shared_columns"),
            [*TARGET_KEY, "source_table"],
        )
        .join(natural_keys, source_key)
        .join(optional_dimensions, TARGET_KEY, "left")
        .join(date_columns, STAR_KEY, "left")
        .selectExpr(
            *TARGET_KEY,
            "source_table",
            "array_join(key, ',') AS natural_key",
            "size(array_except(key, shared_columns)) = 0 AS key_in_dimension",
            "array_join(path, '>') AS join_path",
            "if(is_optional, 'left', 'inner') AS join_type",
            "date.source_table AS date_table",
            "date.column_name AS date_column",
        )
    )
