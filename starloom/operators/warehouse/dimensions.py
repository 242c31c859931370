"""Build dimension tables from their matched source tables."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from starloom.functions.expressions import quoted
from starloom.model import Dimension, ForeignKey
from starloom.operators.frames import conform_to_target, to_aliased_columns
from starloom.operators.skew import left_join_many, lookup
from starloom.operators.warehouse.keys import assign_surrogate_keys
from starloom.runtime import measure


def denormalize(
    tables: Mapping[str, DataFrame],
    sources: Sequence[str],
    foreign_keys: Sequence[ForeignKey],
    distinct_on: Collection[str] | None = None,
) -> DataFrame:
    """Left-join the first source table to every other source related to it by a foreign key in either direction.

    On a column name collision, the earlier table takes precedence. Pass ``distinct_on`` when only distinct combinations
    of those columns are needed: each related table is pruned to them and its join key and deduplicated before the join,
    or skipped if it adds none of them.
    """
    main_table, *related_tables = sources
    joined_df = tables[main_table]
    for name in related_tables:
        foreign_key = next(
            (fk for fk in foreign_keys if fk.pairs(main_table, name)), None
        )
        new_columns = [
            column for column in tables[name].columns if column not in joined_df.columns
        ]
        if distinct_on is not None:
            new_columns = [column for column in new_columns if column in distinct_on]
        if foreign_key is None or (distinct_on is not None and not new_columns):
            continue
        join_keys = dict(foreign_key.pairs(main_table, name))
        right_df = (
            tables[name]
            .select(*map(quoted, [*join_keys.values(), *new_columns]))
            .toDF(*join_keys, *new_columns)
        )
        if distinct_on is not None:
            right_df = right_df.distinct()
        join_fn = left_join_many if foreign_key.child == name else lookup
        joined_df = join_fn(joined_df, right_df, list(join_keys)).select(
            *map(quoted, [*joined_df.columns, *new_columns])
        )
    return joined_df


def _select_attributes(df: DataFrame, dimension: Dimension) -> DataFrame:
    if not set(df.columns) & set(dimension.attributes):
        df = df.limit(0)
    target_schema = dimension.schema.struct
    return conform_to_target(
        df, StructType([target_schema[name] for name in dimension.attributes])
    )


def get_distinct_attributes(df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the dimension's distinct attribute combinations, matched by name and cast to the declared types.

    The result is empty if ``df`` has none of the attribute columns.
    """
    return _select_attributes(df, dimension).distinct()


def build_dimension(
    tables: Mapping[str, DataFrame],
    sources: Sequence[str],
    foreign_keys: Sequence[ForeignKey],
    dimension: Dimension,
) -> DataFrame:
    """Build a dimension, assigning surrogate keys in attribute order so that they are deterministic."""
    attributes_df = get_distinct_attributes(
        denormalize(tables, sources, foreign_keys, dimension.attributes), dimension
    )
    return assign_surrogate_keys(
        attributes_df, dimension.surrogate_key, dimension.attributes
    )


def deduplicate_by_natural_key(df: DataFrame, dimension: Dimension) -> DataFrame:
    """Keep one attribute row per natural key: the one that gets the lowest surrogate key, which facts reference."""
    non_key_columns = [quoted(name) for name in dimension.attributes[1:]]
    nulls_last_order = ", ".join(f"{name} IS NULL, {name}" for name in non_key_columns)
    grouped = _select_attributes(df, dimension).groupBy(dimension.natural_key)
    deduplicated_df = grouped.agg(
        *to_aliased_columns(first=f"min(struct({nulls_last_order}))")
    )
    return deduplicated_df.selectExpr(
        quoted(dimension.natural_key), *(f"first.{name}" for name in non_key_columns)
    )


def refresh_dimension(
    existing_df: DataFrame, incoming_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Merge incoming rows into a dimension, preserving existing surrogate keys and assigning the next ones to new rows.

    ``is_current`` flags the rows present in ``incoming_df``. The merge is idempotent.
    """
    key = dimension.surrogate_key
    attributes = dimension.attributes
    current_df = get_distinct_attributes(incoming_df, dimension).selectExpr(
        "*", "true AS is_current"
    )
    combined_df = existing_df.select(key, *attributes).unionByName(
        current_df, allowMissingColumns=True
    )
    merged_df = combined_df.groupBy(*attributes).agg(
        *to_aliased_columns(
            **{key: f"min({quoted(key)})"}, is_current="count(is_current) > 0"
        )
    )
    merged_df, key_stats = measure(merged_df, highest=f"max({quoted(key)})")
    new_df = merged_df.filter(f"{quoted(key)} IS NULL").drop(key)
    inserts_df = assign_surrogate_keys(
        new_df, key, attributes, first=(key_stats["highest"] or 0) + 1
    )
    return (
        merged_df.filter(f"{quoted(key)} IS NOT NULL")
        .unionByName(inserts_df)
        .select(*dimension.schema.columns, "is_current")
    )


def get_current_rows(dimension_df: DataFrame) -> DataFrame:
    """Return the rows present in the sources at the last refresh, or all rows if the dimension was never refreshed."""
    return (
        dimension_df.filter("is_current")
        if "is_current" in dimension_df.columns
        else dimension_df
    )
