"""Check the constraints a relational warehouse would enforce and report violations as a DataFrame."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from starloom.functions.expressions import complex_literal, literal, quoted
from starloom.model import Dimension, Star
from starloom.operators.frames import to_aliased_columns, union_all, with_columns


def _row_key_expr(dimension: Dimension) -> str:
    return f"CAST({quoted(dimension.surrogate_key)} AS bigint) AS row_key"


def _get_text_lengths(rows: DataFrame, dimension: Dimension) -> DataFrame:
    limits = dimension.schema.length_limits
    length_structs = ", ".join(
        f"struct({literal(name)}, length({quoted(name)}), {limit})"
        for name, limit in limits.items()
    )
    return rows.selectExpr(
        f"{literal(dimension.name)} AS table_name",
        _row_key_expr(dimension),
        f"CAST(array({length_structs}) AS array<struct<column_name: string, text_length: int, length_limit: int>>) AS cells",
    )


def _find_length_violations(tables: Mapping[str, DataFrame], star: Star) -> DataFrame:
    lengths = union_all(
        _get_text_lengths(tables[dimension.name], dimension)
        for dimension in star.all_dimensions
    )
    exploded = lengths.selectExpr(
        "table_name", "'too_long' AS rule", "row_key", "inline(cells)"
    )
    return exploded.filter("text_length > length_limit")


def _find_key_violations(tables: Mapping[str, DataFrame], star: Star) -> DataFrame:
    """Find primary and foreign key violations with one fact table scan and one count of dimension rows per key."""
    dimensions = star.all_dimensions
    primary_keys = union_all(
        tables[dimension.name].selectExpr(
            f"{index} AS dimension", _row_key_expr(dimension), "1 AS holders"
        )
        for index, dimension in enumerate(dimensions)
    )
    fact_keys = ", ".join(
        f"CAST({quoted(dimension.fact_key)} AS bigint)" for dimension in dimensions
    )
    referenced_keys = tables[star.fact.name].selectExpr(
        f"posexplode(array({fact_keys})) AS (dimension, row_key)", "0 AS holders"
    )
    key_counts = (
        primary_keys.unionByName(referenced_keys)
        .dropna()
        .groupBy("dimension", "row_key")
        .agg(*to_aliased_columns(holders="sum(holders)"))
    )
    violations = key_counts.filter("holders != 1").unionByName(
        primary_keys.filter("row_key IS NULL")
    )

    metadata = [
        {"name": d.name, "surrogate_key": d.surrogate_key, "fact_key": d.fact_key}
        for d in dimensions
    ]
    metadata_expr = complex_literal(
        metadata, "array<struct<name: string, surrogate_key: string, fact_key: string>>"
    )
    return with_columns(violations, dimension=f"{metadata_expr}[dimension]").selectExpr(
        f"if(holders = 0, {literal(star.fact.name)}, dimension.name) AS table_name",
        "if(holders = 0, dimension.fact_key, dimension.surrogate_key) AS column_name",
        "if(row_key IS NULL, 'null_key', if(holders = 0, 'missing_parent', 'repeated_key')) AS rule",
        "row_key",
    )


def check_constraints(tables: Mapping[str, DataFrame], star: Star) -> DataFrame:
    """Return one row per null or duplicate surrogate key, orphaned fact key, and string over its length limit."""
    return _find_key_violations(tables, star).unionByName(
        _find_length_violations(tables, star), allowMissingColumns=True
    )
