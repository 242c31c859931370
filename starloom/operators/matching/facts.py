"""Extract facts for all matched star schemas in one job, deriving joins from each catalog's foreign keys.

Source rows use the same format as in ``loading``, with an additional ``row_id`` column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.operators.frames import to_aliased_columns, with_columns
from starloom.operators.matching.catalog import (
    STAR_KEY,
    TABLE_KEY,
    TARGET_KEY,
    get_first_join_keys,
)
from starloom.operators.matching.loading import join_key_expr
from starloom.operators.matching.stars import StarMatch, find_join_paths
from starloom.operators.skew import lookup
from starloom.runtime import Staging, materialize

FACT_ROW_KEY = [*STAR_KEY, "row_id"]


def natural_key_expr(columns_expr: str) -> str:
    """Build SQL that comma-joins a ``row``'s values for a comma-separated column list; null if any value is null."""
    return f"array_join({join_key_expr(f"split({columns_expr}, ',')")}, ',')"


def extract_matched_facts(
    source_df: DataFrame, match: StarMatch, proposal_df: DataFrame
) -> DataFrame:
    """Return one row per fact source row and dimension proposed for its star in ``proposal_df``.

    ``key_value`` is the minimum natural key among the rows that the fact joins to in the dimension's main table, and
    ``fact_time`` is the minimum date it joins to. A fact is marked ``loaded`` if it has all its dimension keys and,
    when its star has a date column, a date.
    """
    date_columns_df = (
        proposal_df.filter("date_column IS NOT NULL")
        .select(*STAR_KEY, "date_table", "date_column")
        .distinct()
    )
    # The join path to the date column uses the fact table's name as its target_table.
    endpoints_expr = (
        "array(struct(fact_table AS target_table, date_table AS source_table))"
    )
    date_paths_df = find_join_paths(
        with_columns(match.stars.join(date_columns_df, STAR_KEY), ends=endpoints_expr)
    ).join(date_columns_df, STAR_KEY)
    key_paths_df = match.join_paths.join(proposal_df, TARGET_KEY).selectExpr(
        *TARGET_KEY, "path", "natural_key AS wanted"
    )
    join_paths_df = key_paths_df.union(
        date_paths_df.select(*TARGET_KEY, "path", "date_column")
    )

    measures_df = match.mapping.filter("role = 'fact'").selectExpr(
        *STAR_KEY, "target_table AS fact_table", "shared_columns"
    )
    is_date = "target_table = fact_table"
    over_clause = f"OVER (PARTITION BY {', '.join(FACT_ROW_KEY)})"
    return (
        lookup(
            _find_min_reachable_values(source_df, join_paths_df, match.foreign_keys),
            measures_df,
            STAR_KEY,
            "inner",
        )
        .selectExpr(
            *FACT_ROW_KEY,
            "target_table",
            "value AS key_value",
            f"min(if({is_date}, value, NULL)) {over_clause} AS fact_time",
            "map_from_arrays(shared_columns, transform(shared_columns, name -> row[name])) AS measures",
            f"every(value IS NOT NULL) {over_clause} AS loaded",
            f"{is_date} AS is_date",
        )
        .filter("NOT is_date")
        .drop("is_date")
    )


def _find_min_reachable_values(
    source_df: DataFrame, join_paths_df: DataFrame, foreign_keys_df: DataFrame
) -> DataFrame:
    """For each row at the start of a join ``path``, find the minimum ``value`` of the ``wanted`` columns at its end.

    Values propagate backwards from the last table and are aggregated per join key at each hop to avoid join fan-out.
    """
    join_keys_df = get_first_join_keys(foreign_keys_df)
    forward_keys_df = join_keys_df.selectExpr(
        "catalog_id",
        "left_table AS table_name",
        "right_table AS next",
        "left_columns AS onward",
    )
    backward_keys_df = join_keys_df.selectExpr(
        "catalog_id",
        "right_table AS table_name",
        "left_table AS previous",
        "right_columns AS back",
    )
    hops_df = with_columns(
        join_paths_df.selectExpr("*", "posexplode(path) AS (hop, table_name)"),
        previous="get(path, hop - 1)",
        next="get(path, hop + 1)",
    )
    hops_df = hops_df.join(forward_keys_df, [*TABLE_KEY, "next"], "left").join(
        backward_keys_df, [*TABLE_KEY, "previous"], "left"
    )

    with Staging(join_paths_df.sparkSession) as staging:
        hops_df, metrics = staging.measure(hops_df, hops="coalesce(max(hop), 0)")
        hop_rows_df = source_df.join(hops_df, TABLE_KEY).selectExpr(
            *TARGET_KEY,
            "row_id",
            "if(hop = 0, row, NULL) AS row",
            f"{join_key_expr('back')} AS back",
            # Salt null forward join keys with the row ID to avoid skewing those rows into one task.
            f"coalesce({join_key_expr('onward')}, array(NULL, CAST(row_id AS string))) AS key",
            f"if(next IS NULL, {natural_key_expr('wanted')}, NULL) AS own",
            "hop",
        )
        hop_rows_df = staging.keep(hop_rows_df, partition_by="hop")
        resolved_df = with_columns(
            hop_rows_df.filter(f"hop = {metrics['hops']}"), value="own"
        )
        for hop in reversed(range(metrics["hops"])):
            grouped_by_key = resolved_df.filter("back IS NOT NULL").groupBy(
                *TARGET_KEY, *to_aliased_columns(key="back")
            )
            min_values_df = grouped_by_key.agg(*to_aliased_columns(value="min(value)"))
            joined_df = lookup(
                hop_rows_df.filter(f"hop = {hop}"),
                staging.keep(min_values_df),
                [*TARGET_KEY, "key"],
            )
            resolved_df = with_columns(joined_df, value="coalesce(own, value)")
        return materialize(resolved_df.select(*TARGET_KEY, "row_id", "row", "value"))
