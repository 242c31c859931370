"""Control totals for a loaded star schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from starloom.functions.expressions import literal, quoted
from starloom.functions.money import total
from starloom.model import Star
from starloom.operators.frames import create_metadata_df, to_aliased_columns, union_all


def _build_count_inputs(tables: Mapping[str, DataFrame], star: Star) -> DataFrame:
    """Union the row counters, natural keys and surrogate keys referenced by facts, tagged with ``table_name``."""
    fact_df = tables[star.fact.name]
    dimensions = star.all_dimensions
    stack_rows = [
        f"{literal(dimension.name)}, CAST({quoted(dimension.fact_key)} AS bigint), 0"
        for dimension in dimensions
    ]
    stack_rows.append(f"{literal(star.fact.name)}, NULL, 1")
    unpivoted_df = fact_df.selectExpr(
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (table_name, used_key, rows)"
    )
    dimension_dfs = [
        tables[dimension.name].selectExpr(
            f"{literal(dimension.name)} AS table_name",
            f"CAST({quoted(dimension.natural_key)} AS string) AS natural_key",
            "1 AS rows",
        )
        for dimension in dimensions
    ]
    # Add a placeholder row per table so that empty tables are reported too.
    table_names_df = create_metadata_df(
        fact_df.sparkSession,
        [{"table_name": name} for name in tables],
        "table_name string",
    )
    return union_all([unpivoted_df, *dimension_dfs, table_names_df], allow_missing=True)


def summarize_star(
    tables: Mapping[str, DataFrame], mapping_df: DataFrame, star: Star
) -> DataFrame:
    """Report each table's sources and row count, plus each dimension's natural key count and surrogate key usage."""
    key_totals = {
        "natural_keys": "count(natural_key)",
        "used_keys": "count(used_key)",
        "fact_key_sum": total("uses"),
    }
    is_fact = f"table_name = {literal(star.fact.name)}"
    dimension_totals = {
        name: f"if({is_fact}, NULL, {expr})" for name, expr in key_totals.items()
    }
    sources_df = mapping_df.groupBy(*to_aliased_columns(table_name="target_table")).agg(
        *to_aliased_columns(
            sources="listagg(source_table, ',') WITHIN GROUP (ORDER BY role, source_table)"
        )
    )
    return (
        _build_count_inputs(tables, star)
        .groupBy("table_name", "natural_key", "used_key")
        .agg(*to_aliased_columns(rows="sum(rows)", uses="sum(used_key)"))
        .groupBy("table_name")
        .agg(*to_aliased_columns(row_count=total("rows"), **dimension_totals))
        .join(sources_df, "table_name", "left")
        .select("table_name", "sources", "row_count", *key_totals)
    )
