"""Surrogate key assignment and lookup."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.expressions import complex_literal, literal, quoted
from starloom.model import Dimension
from starloom.operators.frames import to_aliased_columns, with_columns
from starloom.operators.skew import lookup
from starloom.runtime import measure

# monotonically_increasing_id() stores the row number in this many low bits, and the partition ID in the upper bits.
_ROW_BITS = 33
_NATURAL_KEY_COLUMN = "natural-key"


def assign_surrogate_keys(
    df: DataFrame, key_column: str, order_by: Sequence[str], first: int = 1
) -> DataFrame:
    """Assign consecutive keys in ascending order, nulls last, without moving all rows to a single partition.

    The sorted rows are materialized because range partition bounds are sampled and would differ on recomputation.
    Only one count per partition is collected to the driver.
    """
    sorted_df = df.orderBy(
        *(F.expr(quoted(column)).asc_nulls_last() for column in order_by)
    )
    partition_expr = f"CAST(shiftright(`row-place`, {_ROW_BITS}) AS int)"
    indexed_df = sorted_df.selectExpr(
        "*", "monotonically_increasing_id() AS `row-place`"
    )
    indexed_df, partition_stats = measure(
        indexed_df, last=f"coalesce(max({partition_expr}), 0)"
    )
    partition_sizes = (
        dict(indexed_df.groupBy(F.expr(partition_expr)).count().collect())
        if partition_stats["last"]
        else {}
    )
    offsets = list(
        accumulate(
            (
                partition_sizes.get(partition_id, 0)
                for partition_id in range(partition_stats["last"])
            ),
            initial=first,
        )
    )
    key_expr = f"{complex_literal(offsets, 'array<bigint>')}[{partition_expr}] + (`row-place` & {2**_ROW_BITS - 1})"
    return indexed_df.selectExpr(
        f"{key_expr} AS {quoted(key_column)}", *map(quoted, df.columns)
    )


def lookup_surrogate_key(
    df: DataFrame, column: str, dimension: Dimension, dimension_df: DataFrame
) -> DataFrame:
    """Add the dimension's fact key: the lowest surrogate key for the natural key in ``column``, or null if unmatched.

    The lookup never duplicates input rows.
    """
    cast_expr = (
        f"try_cast({quoted(column)} AS {dimension.schema.types[dimension.natural_key]})"
    )
    lookup_df = dimension_df.groupBy(
        *to_aliased_columns(**{_NATURAL_KEY_COLUMN: quoted(dimension.natural_key)})
    ).agg(
        *to_aliased_columns(
            **{dimension.fact_key: f"min({quoted(dimension.surrogate_key)})"}
        )
    )
    return lookup(
        df.selectExpr("*", f"{cast_expr} AS {quoted(_NATURAL_KEY_COLUMN)}"),
        lookup_df,
        [_NATURAL_KEY_COLUMN],
    ).drop(_NATURAL_KEY_COLUMN)


def lookup_surrogate_keys(
    extract_df: DataFrame,
    dimensions: Sequence[Dimension],
    dimension_dfs: Mapping[str, DataFrame],
) -> DataFrame:
    """Add the fact keys of several dimensions to an extract."""
    for dimension in dimensions:
        extract_df = lookup_surrogate_key(
            extract_df,
            dimension.extract_column,
            dimension,
            dimension_dfs[dimension.name],
        )
    return extract_df


def validate_fact_keys(
    keyed_df: DataFrame, dimensions: Sequence[Dimension]
) -> DataFrame:
    """Add ``missing_keys``: a comma-separated list of dimensions whose key lookup failed, or null if all matched."""
    missing_label_exprs = ", ".join(
        f"if({quoted(d.fact_key)} IS NULL, {literal(d.label)}, NULL)"
        for d in dimensions
    )
    return with_columns(
        keyed_df, missing_keys=f"nullif(concat_ws(',', {missing_label_exprs}), '')"
    )
