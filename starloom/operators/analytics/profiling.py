"""Data profiling for landing tables: column statistics, foreign key discovery and key validation."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from starloom.functions.expressions import literal, quoted
from starloom.model import ForeignKey
from starloom.operators.frames import to_aliased_columns, union_all
from starloom.operators.matching.catalog import build_column_catalog
from starloom.operators.skew import lookup
from starloom.runtime import materialize

_COLUMN_KEY = ["table_name", "column_name"]


def _value_counts(
    tables: Mapping[str, DataFrame], column_filter: Callable[[str, str], bool]
) -> DataFrame:
    """Count ``rows`` per value (cast to string) of each selected column, with one scan per table and one shuffle."""

    def build_cell_expr(name: str, dtype: str) -> str:
        # Adding zero normalizes -0.0 to 0.0 so both cast to the same string.
        value = f"{quoted(name)} + 0.0D" if dtype == "double" else quoted(name)
        return f"struct({literal(name)} AS column_name, {literal(dtype)} AS data_type, CAST({value} AS string) AS value)"

    unpivoted = [
        df.selectExpr(
            f"{literal(table)} AS table_name", f"inline(array({', '.join(cell_exprs)}))"
        )
        for table, df in tables.items()
        if (
            cell_exprs := [
                build_cell_expr(name, dtype)
                for name, dtype in df.dtypes
                if column_filter(name, dtype)
            ]
        )
    ]
    return (
        union_all(unpivoted)
        .groupBy(*_COLUMN_KEY, "data_type", "value")
        .agg(*to_aliased_columns(rows="count(*)"))
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact statistics for every column, including columns of empty tables."""
    count_exprs = {
        "row_count": "sum(rows)",
        "null_count": "sum(rows) FILTER (WHERE value IS NULL)",
        "distinct_count": "count(value)",
        "top_count": "max(rows) FILTER (WHERE value IS NOT NULL)",
    }
    profiles = (
        _value_counts(tables, lambda name, dtype: True)
        .groupBy(*_COLUMN_KEY)
        .agg(
            *to_aliased_columns(
                **count_exprs,
                max_length="max(length(value)) FILTER (WHERE data_type = 'string')",
            )
        )
    )
    catalog = build_column_catalog(
        profiles.sparkSession, {name: df.schema for name, df in tables.items()}
    )
    return (
        catalog.select(*_COLUMN_KEY, "column_ord", "data_type")
        .join(profiles, _COLUMN_KEY, "left")
        .fillna(0, list(count_exprs))
    )


def _ratio_at_least(numerator: str, denominator: str, min_ratio: float) -> str:
    threshold = Fraction(str(min_ratio))
    return f"{numerator} * {threshold.denominator} >= {denominator} * {threshold.numerator}"


def discover_foreign_keys(
    tables: Mapping[str, DataFrame],
    min_uniqueness: float = 0.8,
    min_coverage: float = 0.9,
) -> DataFrame:
    """Find column pairs in different tables where a nearly unique parent contains nearly all of the child's values.

    Values are pre-aggregated per column, so even a frequent value joins to at most one row per parent column.
    """
    counts = _value_counts(
        tables,
        lambda name, dtype: name != "doc_id" and dtype in ("bigint", "int", "string"),
    )
    values = materialize(counts.filter("value IS NOT NULL"))
    column_stats = materialize(
        values.groupBy(*_COLUMN_KEY).agg(
            *to_aliased_columns(child_rows="sum(rows)", distinct_values="count(*)")
        )
    )
    candidate_keys = column_stats.filter(
        _ratio_at_least("distinct_values", "child_rows", min_uniqueness)
    )
    parent_values = values.join(candidate_keys, _COLUMN_KEY, "left_semi").selectExpr(
        "table_name AS parent_table",
        "column_name AS parent_column",
        "data_type",
        "value",
    )
    return (
        values.join(parent_values, ["data_type", "value"])
        .filter("table_name != parent_table")
        .groupBy(*_COLUMN_KEY, "parent_table", "parent_column")
        .agg(*to_aliased_columns(matched_rows="sum(rows)"))
        .join(column_stats, _COLUMN_KEY)
        .filter(_ratio_at_least("matched_rows", "child_rows", min_coverage))
        .selectExpr(
            "table_name AS child_table",
            "column_name AS child_column",
            "parent_table",
            "parent_column",
            "child_rows",
            "matched_rows",
            "matched_rows / child_rows AS coverage",
            "column_name = parent_column AS same_name",
        )
    )


def check_source_keys(
    tables: Mapping[str, DataFrame],
    natural_keys: Mapping[str, str],
    foreign_keys: Sequence[ForeignKey],
) -> DataFrame:
    """Return one row per document, column and violated ``rule``: 'null_key', 'repeated_key' or 'dangling'.

    All keys are validated together against a single aggregation of row counts per key and value.
    """

    def select_key_values(
        table: str, columns: Sequence[str], referenced_key: tuple[str, ...], role: str
    ) -> DataFrame:
        cast_exprs = [f"CAST({quoted(column)} AS string)" for column in columns]
        all_not_null = " AND ".join(f"{expr} IS NOT NULL" for expr in cast_exprs)
        value = (
            cast_exprs[0]
            if len(cast_exprs) == 1
            else f"if({all_not_null}, to_json(array({', '.join(cast_exprs)})), NULL)"
        )
        return tables[table].selectExpr(
            f"{literal(table)} AS table_name",
            "doc_id",
            f"{literal(','.join(columns))} AS column_name",
            f"{literal('.'.join(referenced_key))} AS key",
            f"{value} AS key_value",
            f"'{role}' AS role",
        )

    referenced_keys = {
        *natural_keys.items(),
        *((key.parent, *key.parent_columns) for key in foreign_keys),
    }
    referenced_values = union_all(
        select_key_values(key[0], key[1:], key, "owner")
        for key in sorted(referenced_keys)
    )
    natural_key_values = [
        select_key_values(table, [column], (table, column), "natural")
        for table, column in natural_keys.items()
    ]
    foreign_key_values = [
        select_key_values(
            key.child, key.child_columns, (key.parent, *key.parent_columns), "foreign"
        )
        for key in foreign_keys
    ]
    values_to_check = union_all([*natural_key_values, *foreign_key_values])
    rule = """CASE WHEN role = 'foreign' THEN if(key_value IS NOT NULL AND count IS NULL, 'dangling', NULL)
                   WHEN key_value IS NULL THEN 'null_key' WHEN count > 1 THEN 'repeated_key' END"""
    return (
        lookup(
            values_to_check,
            referenced_values.groupBy("key", "key_value").count(),
            ["key", "key_value"],
        )
        .selectExpr(
            "table_name", "doc_id", "column_name", f"{rule} AS rule", "key_value"
        )
        .filter("rule IS NOT NULL")
    )
