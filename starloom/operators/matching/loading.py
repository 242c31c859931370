"""Load the dimensions of all matched stars in a single metadata-driven job.

One query plan per dimension does not scale to thousands of stars. Instead, all source rows arrive in one table of
``catalog_id``, ``table_name`` and ``row`` (a map from column name to string), and join columns are resolved per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.operators.frames import to_aliased_columns, with_columns
from starloom.operators.matching.catalog import (
    TABLE_KEY,
    TARGET_KEY,
    get_first_join_keys,
    source_columns,
)
from starloom.operators.matching.lineage import map_target_columns
from starloom.operators.matching.stars import StarMatch
from starloom.operators.skew import left_join_many, lookup
from starloom.operators.warehouse.keys import assign_surrogate_keys
from starloom.runtime import materialize, measure

# The Spark type used to validate values of each SQL type; all other types accept any string.
_CHECKED_TYPES = {
    "integer": "int",
    "bigint": "bigint",
    "double precision": "double",
    "boolean": "boolean",
    "date": "date",
    "timestamp": "timestamp_ntz",
}


def map_cells_to_columns(rows: DataFrame, columns: DataFrame) -> DataFrame:
    """Replace the positional ``cells`` array of each source row with a ``row`` map keyed by column name.

    Missing cells become null. Extra cells and rows from tables not in the catalog are dropped.
    """
    column_positions = (
        source_columns(columns)
        .groupBy(*TABLE_KEY)
        .agg(
            *to_aliased_columns(places="collect_list(struct(column_name, column_ord))")
        )
    )
    row_expr = "map_from_arrays(places.column_name, transform(places, place -> get(cells, place.column_ord - 1)))"
    return with_columns(
        lookup(rows, column_positions, TABLE_KEY, "inner"), row=row_expr
    ).drop("cells", "places")


def _build_join_plan(match: StarMatch) -> DataFrame:
    """Build the ordered join steps for each dimension.

    The lead source is ``step`` 0, followed by each source that populates a column and has a join key to the lead.
    """
    sources = match.dimension_sources
    mapped_columns = (
        map_target_columns(match.columns, sources)
        .groupBy(*TARGET_KEY, "source_table")
        .agg(
            *to_aliased_columns(
                fills="collect_list(struct(column_ord, column_name, target_type))"
            )
        )
    )
    lead_sources = sources.groupBy(*TARGET_KEY).agg(
        *to_aliased_columns(lead="min(struct(role, source_table)).source_table")
    )
    join_keys = get_first_join_keys(match.foreign_keys).withColumnsRenamed(
        {"left_table": "lead", "right_table": "source_table"}
    )
    step_expr = f"row_number() OVER (PARTITION BY {', '.join(TARGET_KEY)} ORDER BY source_table != lead, source_table) - 1"
    return (
        sources.join(lead_sources, TARGET_KEY)
        .join(mapped_columns, [*TARGET_KEY, "source_table"], "left")
        .join(join_keys, ["catalog_id", "lead", "source_table"], "left")
        .filter(
            "source_table = lead OR (fills IS NOT NULL AND left_columns IS NOT NULL)"
        )
        .selectExpr(
            *TARGET_KEY,
            "source_table AS table_name",
            "coalesce(fills, array()) AS fills",
            "left_columns",
            "right_columns",
            f"{step_expr} AS step",
        )
    )


def join_key_expr(columns: str) -> str:
    """Build a join key expression from the given columns. The key is null, and never matches, if any value is null."""
    values = f"transform({columns}, name -> row[name])"
    return f"if(exists({values}, value -> value IS NULL), NULL, {values})"


def _normalized_cells_expr() -> str:
    """Build an expression that normalizes each column in ``fills`` by its target type; failed casts become null."""
    raw_value = "row[fill.column_name]"
    casts = (
        f"WHEN '{sql_type}' THEN CAST(try_cast({raw_value} AS {spark_type}) AS string)"
        for sql_type, spark_type in _CHECKED_TYPES.items()
    )
    value = f"CASE lower(fill.target_type) {' '.join(casts)} ELSE {raw_value} END"
    return f"transform(fills, fill -> struct(fill.column_ord AS place, fill.column_name AS name, {value} AS value))"


def _join_related(
    rows: DataFrame, source_rows: DataFrame, join_step: DataFrame
) -> DataFrame:
    """Left-join each dimension's rows to its related table in ``join_step``, if any, and append to their ``cells``."""
    related = source_rows.join(join_step, TABLE_KEY).selectExpr(
        *TARGET_KEY,
        f"{join_key_expr('right_columns')} AS key",
        f"{_normalized_cells_expr()} AS more",
    )
    with_join_columns = lookup(
        rows, join_step.select(*TARGET_KEY, "left_columns"), TARGET_KEY
    )
    keyed = materialize(
        with_columns(with_join_columns, key=join_key_expr("left_columns")).drop(
            "left_columns"
        )
    )
    joined = left_join_many(
        keyed.filter("key IS NOT NULL"), related.distinct(), [*TARGET_KEY, "key"]
    )
    return joined.unionByName(
        keyed.filter("key IS NULL"), allowMissingColumns=True
    ).selectExpr(*TARGET_KEY, "row", "coalesce(concat(cells, more), cells) AS cells")


def denormalize_lead_rows(source_rows: DataFrame, match: StarMatch) -> DataFrame:
    """Return every ``row`` of each dimension's lead source, with its non-null dimension values in ``cells``.

    Related tables are left-joined to the lead source. Values that cannot be cast to the target type become null.
    """
    plan, metrics = measure(_build_join_plan(match), steps="max(step)")
    rows = source_rows.join(plan.filter("step = 0"), TABLE_KEY).selectExpr(
        *TARGET_KEY, "row", f"{_normalized_cells_expr()} AS cells"
    )
    for step in range(1, (metrics["steps"] or 0) + 1):
        rows = _join_related(rows, source_rows, plan.filter(f"step = {step}"))
    non_empty = rows.filter("size(cells) > 0")
    return with_columns(
        non_empty, cells="sort_array(filter(cells, cell -> cell.value IS NOT NULL))"
    )


def assign_dimension_keys(denormalized: DataFrame) -> DataFrame:
    """Deduplicate each dimension's ``cells``, adding a 1-based ``surrogate_key`` and JSON ``attributes``."""
    numbered = assign_surrogate_keys(
        denormalized.select(*TARGET_KEY, "cells").distinct(),
        "number",
        [*TARGET_KEY, "cells"],
    )
    offsets = numbered.groupBy(*TARGET_KEY).agg(
        *to_aliased_columns(first="min(number)")
    )
    return lookup(numbered, offsets, TARGET_KEY).selectExpr(
        *TARGET_KEY,
        "number - first + 1 AS surrogate_key",
        "to_json(map_from_arrays(cells.name, cells.value)) AS attributes",
        "cells",
    )


def load_matched_dimensions(source_rows: DataFrame, match: StarMatch) -> DataFrame:
    """Return the distinct rows of every dimension, each with its ``surrogate_key`` and ``attributes``."""
    return assign_dimension_keys(denormalize_lead_rows(source_rows, match)).drop(
        "cells"
    )
