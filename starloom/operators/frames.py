"""Shared DataFrame helpers for projections and unions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.functions.expressions import complex_literal, quoted


def to_aliased_columns(**expressions: str) -> list[Column]:
    """Convert named SQL expressions to aliased columns for ``agg`` and ``groupBy``."""
    return [F.expr(f"{expr} AS {quoted(name)}") for name, expr in expressions.items()]


def with_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns."""
    return rows.withColumns({name: F.expr(expr) for name, expr in expressions.items()})


def with_columns_no_pushdown(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add expensive columns through a generator, so that predicate pushdown does not recompute them in filters."""
    fields = ", ".join(
        f"{expr} AS {quoted(name)}" for name, expr in expressions.items()
    )
    return rows.selectExpr("*", f"inline(array(struct({fields})))")


def union_all(dfs: Iterable[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Union one or more DataFrames by column name."""
    dfs = list(dfs)
    if len(dfs) == 1:
        return dfs[0]
    if not dfs:
        raise ValueError("there is nothing to combine")
    mid = len(dfs) // 2
    return union_all(dfs[:mid], allow_missing).unionByName(
        union_all(dfs[mid:], allow_missing), allow_missing
    )


def conform_to_target(rows: DataFrame, target_schema: StructType) -> DataFrame:
    """Select and cast columns to the target schema, matching by exact name. Missing columns are filled with nulls."""
    source_cols = set(rows.columns)
    return rows.selectExpr(
        *(
            f"try_cast({quoted(field.name) if field.name in source_cols else 'NULL'} "
            f"AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
            for field in target_schema
        )
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return conform_to_target(spark.range(0).limit(0), schema)


def create_metadata_df(
    spark: SparkSession, rows: Sequence[dict[str, Any]], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame of schema metadata from a SQL literal, so reading it requires no Python worker."""
    return spark.range(1, numPartitions=1).selectExpr(
        f"inline({complex_literal(rows, f'array<struct<{schema_ddl}>>')})"
    )
