"""Schema matching jobs that produce source-to-target mappings for the loaders."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from starloom.model import ForeignKey, Star, StarMapping
from starloom.operators.matching.catalog import (
    TARGET_KEY,
    build_column_catalog,
    build_foreign_key_catalog,
    source_columns,
)
from starloom.operators.matching.stars import match_fact, match_star, overlaps
from starloom.sources.tables import Table


def match_catalogs(
    sources_df: DataFrame,
    targets_df: DataFrame,
    foreign_keys_df: DataFrame,
    destination: str,
) -> DataFrame:
    """Match all stars in ``targets_df`` to the tables in ``sources_df``, and overwrite ``mapping`` with the result.

    Stars without a fact source do not fail the job; they are listed in ``stars_without_fact``.
    """
    columns_df = source_columns(sources_df).unionByName(
        targets_df.filter("table_role != 'source'")
    )
    return store_mapping(match_star(columns_df, foreign_keys_df), destination)


def store_mapping(mapping_df: DataFrame, destination: str) -> DataFrame:
    """Overwrite the destination's ``mapping`` and ``stars_without_fact`` tables, and return the stored mapping."""
    spark = mapping_df.sparkSession
    mapping_df = Table(spark, f"{destination}/mapping").replace(mapping_df).read()
    unmatched_df = mapping_df.filter("is_fact AND role = 'unmatched'").select(
        *TARGET_KEY
    )
    Table(spark, f"{destination}/stars_without_fact").replace(unmatched_df)
    return mapping_df


def _build_catalog(tables: Mapping[str, DataFrame], star: Star) -> DataFrame:
    spark = next(iter(tables.values())).sparkSession
    return build_column_catalog(
        spark, {name: df.schema for name, df in tables.items()}, star
    )


def _no_fact_source_error(star: Star) -> ValueError:
    return ValueError(f"no source table shares a column with {star.fact.name}")


def match_fact_source(tables: Mapping[str, DataFrame], star: Star) -> StarMapping:
    """Match only the fact source and measures of a single star."""
    fact_match = match_fact(overlaps(_build_catalog(tables, star))).first()
    if fact_match is None:
        raise _no_fact_source_error(star)
    return StarMapping(fact_match.source_table, fact_match.measures, {})


def match_tables(
    tables: Mapping[str, DataFrame],
    foreign_keys: Sequence[ForeignKey],
    star: Star,
    mapping_table: Table,
) -> StarMapping:
    """Match one star to ``tables`` by their schemas, persist the result, and return it as a ``StarMapping``."""
    mapping_table.replace(
        match_star(
            _build_catalog(tables, star),
            build_foreign_key_catalog(mapping_table.spark, foreign_keys),
        )
    )
    return read_mapping(mapping_table.read(), star)


def read_mapping(mapping_df: DataFrame, star: Star) -> StarMapping:
    """Collect a single star's mapping rows (at most one per source table) into a ``StarMapping``."""
    rows = sorted(
        mapping_df.filter("role != 'unmatched'").collect(),
        key=lambda row: (row.role, row.source_table),
    )
    if not rows or rows[0].role != "fact":
        raise _no_fact_source_error(star)
    dimension_sources = {
        d.name: [row.source_table for row in rows if row.target_table == d.name]
        for d in star.dimensions
    }
    return StarMapping(rows[0].source_table, rows[0].shared_columns, dimension_sources)
