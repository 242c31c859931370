"""Column-level lineage for dimensions, with fuzzy match suggestions for unmapped columns."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.operators.frames import to_aliased_columns, with_columns
from starloom.operators.matching.catalog import STAR_KEY, TARGET_KEY, source_columns
from starloom.operators.matching.stars import overlaps
from starloom.operators.skew import get_shuffle_partitions

IS_SURROGATE = "startswith(column_name, 'sk_')"


def get_dimension_columns(columns: DataFrame) -> DataFrame:
    return columns.filter("table_role = 'dimension'").selectExpr(
        *STAR_KEY,
        "table_name AS target_table",
        "column_name",
        "column_ord",
        "data_type AS target_type",
    )


def map_target_columns(columns: DataFrame, dimension_sources: DataFrame) -> DataFrame:
    """Map each dimension column to the first of the dimension's source tables with an exact column name match."""
    candidates = source_columns(columns).selectExpr(
        "catalog_id", "table_name AS source_table", "column_name", "data_type"
    )
    providers = (
        dimension_sources.join(candidates, ["catalog_id", "source_table"])
        .groupBy(*TARGET_KEY, "column_name")
        .agg(*to_aliased_columns(provider="min(struct(role, source_table, data_type))"))
    )
    status = f"""CASE WHEN provider IS NULL THEN if({IS_SURROGATE}, 'surrogate', 'unfilled')
                      WHEN provider.data_type = target_type THEN 'mapped' ELSE 'converted' END"""
    mapped = get_dimension_columns(columns).join(
        providers, [*TARGET_KEY, "column_name"], "left"
    )
    source_exprs = {
        "source_table": "provider.source_table",
        "source_type": "provider.data_type",
    }
    return with_columns(mapped, **source_exprs, status=status).drop("provider")


def _fuzzy_join_names(
    target_names: DataFrame, source_names: DataFrame, max_distance: int
) -> DataFrame:
    """Return all target/source name pairs in the same catalog within ``max_distance`` edits, without a cross join.

    Each source name is split into ``max_distance + 1`` segments. In any match, at least one segment is unchanged and
    its shift is bounded by the edits on either side of it (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011).
    """
    # The names are small but expensive to process, so set the partition count explicitly to prevent coalescing.
    target_names, source_names = (
        df.repartition(get_shuffle_partitions(df), *df.columns)
        for df in (target_names, source_names)
    )
    target_names, source_names, num_segments = (
        target_names.distinct(),
        source_names.distinct(),
        max_distance + 1,
    )
    start = f"CAST(size * piece div {num_segments} AS int)"
    width = f"CAST(size * (piece + 1) div {num_segments} AS int) - {start}"
    explode_segments = f"explode(sequence(0, {max_distance})) AS piece"
    index = source_names.selectExpr(
        "*", "length(offered) AS size", explode_segments
    ).selectExpr("*", f"substring(offered, {start} + 1, {width}) AS text")
    candidate_lengths = (
        f"sequence(length(wanted) - {max_distance}, length(wanted) + {max_distance})"
    )
    probes = (
        target_names.selectExpr("*", f"explode({candidate_lengths}) AS size")
        .selectExpr("*", explode_segments)
        .selectExpr("*", "explode(sequence(-piece, piece)) AS shift")
        .filter(
            f"size >= 0 AND {start} + shift >= 0 AND abs(length(wanted) - size - shift) <= {max_distance} - piece"
        )
        .selectExpr("*", f"substring(wanted, {start} + shift + 1, {width}) AS text")
    )
    return (
        probes.join(index.hint("merge"), ["catalog_id", "size", "piece", "text"])
        .selectExpr(
            "catalog_id",
            "wanted",
            "offered",
            "levenshtein(wanted, offered) AS distance",
        )
        .filter(f"distance <= {max_distance}")
        .distinct()
    )


def suggest_column_matches(columns: DataFrame, max_distance: int = 2) -> DataFrame:
    """Suggest the closest source column, ignoring case, for each dimension column with no exact name match.

    Ties are broken by the most column names shared with the dimension, then by table and column order.
    """
    sources = source_columns(columns)
    unmatched = (
        get_dimension_columns(columns)
        .filter(f"NOT {IS_SURROGATE}")
        .join(
            sources.select("catalog_id", "column_name").distinct(),
            ["catalog_id", "column_name"],
            "left_anti",
        )
        .selectExpr(*TARGET_KEY, "column_name", "lower(column_name) AS wanted")
    )
    candidates = sources.selectExpr(
        "catalog_id",
        "lower(column_name) AS offered",
        "table_name AS source_table",
        "column_name AS source_column",
        "table_ord",
        "column_ord",
    )
    fuzzy_matches = _fuzzy_join_names(
        unmatched.select("catalog_id", "wanted"),
        candidates.select("catalog_id", "offered"),
        max_distance,
    )
    scores = overlaps(columns).select(*TARGET_KEY, "source_table", "score")
    nearest = "min(struct(distance, -coalesce(score, 0), table_ord, column_ord, source_table, source_column))"
    return (
        unmatched.join(fuzzy_matches, ["catalog_id", "wanted"])
        .join(candidates, ["catalog_id", "offered"])
        .join(scores, [*TARGET_KEY, "source_table"], "left")
        .groupBy(*TARGET_KEY, "column_name")
        .agg(*to_aliased_columns(nearest=nearest))
        .select(
            *TARGET_KEY,
            "column_name",
            "nearest.source_table",
            "nearest.source_column",
            "nearest.distance",
        )
    )
