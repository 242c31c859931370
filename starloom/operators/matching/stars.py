"""Match source tables to each star schema using shared column names and foreign keys.

A catalog is the schema of one database, and no step crosses catalogs. Columns and keys are therefore each shuffled
once, by catalog, and all steps reuse that partitioning. ``aggregate_star_inputs`` produces one row per star, and
later steps add columns to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.operators.frames import (
    with_columns_no_pushdown,
    to_aliased_columns,
    with_columns,
)
from starloom.operators.graphs.base import collect_edges_by_group
from starloom.operators.graphs.paths import distances, shortest_paths
from starloom.operators.matching.catalog import (
    CATALOG_KEY,
    STAR_KEY,
    TARGET_KEY,
    neighbours,
)
from starloom.operators.skew import get_shuffle_partitions
from starloom.runtime import materialize

_FIRST_SOURCE = "struct(source_ord, source_table)"


def get_target_tables(columns: DataFrame) -> DataFrame:
    targets = columns.filter("table_role != 'source'")
    return targets.selectExpr(
        *STAR_KEY, "table_name AS target_table", "table_role"
    ).distinct()


def _compute_column_overlaps(columns: DataFrame) -> DataFrame:
    """Return the rows of ``overlaps``, plus a null-source row for each target with columns found in no source."""
    target = "struct(schema_name, table_role, table_name AS target_table, table_ord AS target_ord)"
    source = "struct(table_name AS source_table, table_ord AS source_ord)"
    aggregations = to_aliased_columns(
        targets=f"collect_list({target}) FILTER (WHERE table_role != 'source')",
        sources=f"collect_list({source}) FILTER (WHERE table_role = 'source')",
    )
    return (
        columns.repartition(get_shuffle_partitions(columns), *CATALOG_KEY)
        .groupBy(*CATALOG_KEY, "column_name")
        .agg(*aggregations)
        .selectExpr("*", "inline(targets)")
        .selectExpr("*", "inline_outer(sources)")
        .groupBy(*TARGET_KEY, "table_role", "target_ord", "source_table", "source_ord")
        .agg(*to_aliased_columns(shared_columns="sort_array(collect_set(column_name))"))
        .selectExpr("*", "size(shared_columns) AS score")
    )


def overlaps(columns: DataFrame) -> DataFrame:
    """Return each target/source table pair in a catalog that shares column names, with the names and a ``score``."""
    return _compute_column_overlaps(columns).filter("source_table IS NOT NULL")


def match_fact(column_overlaps: DataFrame) -> DataFrame:
    """Select each star's fact source: the first table that shares any column with the fact, regardless of score.

    ``best_table`` holds the top-scoring table to help spot questionable matches. Stars with no overlap are omitted.
    """
    return (
        column_overlaps.filter("table_role = 'fact'")
        .groupBy(*TARGET_KEY)
        .agg(
            *to_aliased_columns(
                source_table=f"min_by(source_table, {_FIRST_SOURCE})",
                measures=f"min_by(shared_columns, {_FIRST_SOURCE})",
                candidates="CAST(count(*) AS int)",
                best_table=f"min_by(source_table, struct(-score, {_FIRST_SOURCE}))",
            )
        )
    )


def score_dimensions(column_overlaps: DataFrame) -> DataFrame:
    """Rank each dimension's overlaps by descending score. ``score_rank`` starts at 1, and ties share a rank."""
    rank = f"rank() OVER (PARTITION BY {', '.join(TARGET_KEY)} ORDER BY score DESC)"
    return with_columns(
        column_overlaps.filter("table_role = 'dimension'"), score_rank=rank
    )


def aggregate_star_inputs(columns: DataFrame, foreign_keys: DataFrame) -> DataFrame:
    """Return one row per star with ``fact_table``, ``dimensions``, ``fact_source``, ``overlaps`` and FK ``edges``."""
    overlap = "struct(target_table, source_table, target_ord, score, shared_columns)"
    is_fact = "table_role = 'fact'"
    is_overlap = "source_table IS NOT NULL"
    aggregations = to_aliased_columns(
        fact_table=f"min(target_table) FILTER (WHERE {is_fact})",
        dimensions=f"collect_set(target_table) FILTER (WHERE NOT {is_fact})",
        fact_source=f"min_by(source_table, {_FIRST_SOURCE}) FILTER (WHERE {is_fact} AND {is_overlap})",
        overlaps=f"collect_list({overlap}) FILTER (WHERE {is_overlap})",
    )
    graphs = collect_edges_by_group(neighbours(foreign_keys), CATALOG_KEY).hint("merge")
    stars = (
        _compute_column_overlaps(columns)
        .groupBy(*STAR_KEY)
        .agg(*aggregations)
        .join(graphs, CATALOG_KEY, "left")
    )
    return with_columns(stars, edges="coalesce(edges, array())")


def add_reachable_tables(stars: DataFrame) -> DataFrame:
    """Add ``depths``: the minimum number of foreign key hops from the fact source to each reachable table."""
    return stars.withColumn(
        "depths", distances("fact_source", "edges.source", "edges.target")
    )


def assign_dimensions(stars: DataFrame) -> DataFrame:
    """Add ``mains`` by greedily assigning each dimension, in definition order, the best unassigned reachable table.

    Ties are broken by distance from the fact source, then by name. ``preference`` is the assigned table's rank among
    the dimension's candidates.
    """
    candidates = "filter(overlaps, o -> o.target_table != fact_table AND map_contains_key(depths, o.source_table))"
    sort_key = """struct(o.target_ord AS target_ord, o.target_table AS target_table, -o.score, depths[o.source_table],
                      o.source_table AS source_table)"""
    ranked = with_columns_no_pushdown(
        stars, choices=f"sort_array(transform({candidates}, o -> {sort_key}))"
    )

    is_assigned = """array_contains(taken.target_table, choice.target_table)
                   OR array_contains(taken.source_table, choice.source_table)"""
    merge_expr = f"(taken, choice) -> if({is_assigned}, taken, taken || array(choice))"
    assignments = f"aggregate(choices, slice(choices, 1, 0), {merge_expr})"
    preference = "array_position(choices, main) - array_position(choices.target_table, main.target_table) + 1"
    main_struct = f"struct(main.target_table, main.source_table, CAST({preference} AS int) AS preference)"
    return with_columns_no_pushdown(
        ranked, mains=f"transform({assignments}, main -> {main_struct})"
    ).drop("choices")


def attach_related_tables(stars: DataFrame) -> DataFrame:
    """Add ``sources``: the main tables, plus their other neighbours as 'related' to the first adjacent dimension.

    The fact source is excluded from dimension sources, and no other table is assigned in its place.
    """

    def build_candidate_expr(table: str, role: str) -> str:
        return f"struct({table} AS source_table, '{role}' AS role, turn, main.target_table AS target_table)"

    main_tables = f"transform(mains, (main, turn) -> {build_candidate_expr('main.source_table', 'main')})"
    adjacent = f"transform(filter(edges, e -> e.source = main.source_table), e -> {build_candidate_expr('e.target', 'related')})"
    related_tables = f"flatten(transform(mains, (main, turn) -> {adjacent}))"
    with_candidates = with_columns_no_pushdown(
        stars, claims=f"sort_array({main_tables} || {related_tables})"
    )
    is_highest_priority = "NOT claim.source_table <=> get(claims, n - 1).source_table"
    sources = f"filter(claims, (claim, n) -> {is_highest_priority} AND claim.source_table != fact_source)"
    return with_columns_no_pushdown(with_candidates, sources=sources).drop("claims")


def run_matching_steps(columns: DataFrame, foreign_keys: DataFrame) -> DataFrame:
    """Run all matching steps and return one row per star with the columns each step adds."""
    return attach_related_tables(
        assign_dimensions(
            add_reachable_tables(aggregate_star_inputs(columns, foreign_keys))
        )
    )


def build_star_mapping(stars: DataFrame) -> DataFrame:
    """Return one row per target table and source, with the source's ``role``, ``score`` and ``shared_columns``.

    A target with no sources gets one 'unmatched' row. A star with no fact source gets only its fact's 'unmatched' row.
    """
    fact = (
        "array((fact_table, fact_source, if(fact_source IS NULL, 'unmatched', 'fact')))"
    )
    matched = "transform(sources, s -> (s.target_table, s.source_table, s.role))"
    unmatched_names = "if(fact_source IS NULL, array(), array_except(dimensions, sources.target_table))"
    unmatched = f"transform({unmatched_names}, name -> (name, NULL, 'unmatched'))"
    row_type = "array<struct<target_table: string, source_table: string, role: string>>"
    rows = stars.selectExpr(
        "*",
        f"inline({' || '.join(f'CAST({part} AS {row_type})' for part in (fact, matched, unmatched))})",
    )
    overlap = "get(filter(overlaps, o -> o.target_table = target_table AND o.source_table = source_table), 0)"
    return with_columns(rows, overlap=overlap).selectExpr(
        *TARGET_KEY,
        "source_table",
        "role",
        "if(source_table IS NULL, NULL, coalesce(overlap.score, 0)) AS score",
        "overlap.shared_columns",
        "target_table = fact_table AS is_fact",
    )


def match_star(columns: DataFrame, foreign_keys: DataFrame) -> DataFrame:
    """Return the source-to-target mapping for every star in the catalogs."""
    return build_star_mapping(run_matching_steps(columns, foreign_keys))


class StarMatch:
    """Materialized match results for all stars, for jobs that need several views of the same result."""

    def __init__(self, columns: DataFrame, foreign_keys: DataFrame):
        self.columns = columns
        self.foreign_keys = foreign_keys
        self.stars = materialize(run_matching_steps(columns, foreign_keys))

    @property
    def mapping(self) -> DataFrame:
        return build_star_mapping(self.stars)

    @property
    def reachable(self) -> DataFrame:
        return self.stars.selectExpr(
            *STAR_KEY, "explode(depths) AS (source_table, depth)"
        )

    @property
    def dimension_sources(self) -> DataFrame:
        """Each dimension's main and related tables."""
        return self.stars.selectExpr(*STAR_KEY, "inline(sources)").select(
            *TARGET_KEY, "source_table", "role"
        )

    @property
    def join_paths(self) -> DataFrame:
        """The shortest ``path`` of tables from the fact source to each dimension's main table, and its ``depth``."""
        return find_join_paths(
            with_columns(
                self.stars, ends="filter(sources, source -> source.role = 'main')"
            )
        )


def find_join_paths(stars: DataFrame) -> DataFrame:
    """Return one row per (target, reachable source) pair in ``ends``, with its ``path`` from the fact source."""
    paths = shortest_paths(
        "fact_source", "ends.source_table", "edges.source", "edges.target"
    )
    with_paths = stars.withColumn("paths", paths)
    return with_paths.selectExpr(
        *STAR_KEY, "inline(arrays_zip(ends, paths))"
    ).selectExpr(
        *STAR_KEY,
        "ends.target_table",
        "ends.source_table",
        "size(paths) - 1 AS depth",
        "paths AS path",
    )
