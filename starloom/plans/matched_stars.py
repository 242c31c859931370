"""Load every star schema across multiple catalogs using inferred definitions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.operators.frames import to_aliased_columns, with_columns
from starloom.operators.matching.catalog import TARGET_KEY
from starloom.operators.matching.facts import (
    FACT_ROW_KEY,
    extract_matched_facts,
    natural_key_expr,
)
from starloom.operators.matching.loading import (
    map_cells_to_columns,
    assign_dimension_keys,
    denormalize_lead_rows,
)
from starloom.operators.matching.proposals import propose_star_definition
from starloom.operators.matching.stars import StarMatch
from starloom.operators.skew import lookup
from starloom.plans.matching import store_mapping
from starloom.runtime import run_concurrently, materialize
from starloom.sources.tables import Table


def load_matched_stars(
    columns_df: DataFrame,
    foreign_keys_df: DataFrame,
    rows_df: DataFrame,
    destination: str,
) -> DataFrame:
    """Match all stars, overwrite the destination's ``mapping``, ``dimensions`` and ``facts``, and return the extract.

    Each fact has ``measures``, a ``day`` and a map of surrogate ``keys``. Facts are partitioned by ``outcome``:
    'loaded', or 'rejected' with ``missing_keys`` set. Stars with no fact source are written to ``stars_without_fact``.
    """
    spark = columns_df.sparkSession
    match = StarMatch(columns_df, foreign_keys_df)
    source_df, proposal_df, _ = run_concurrently(
        spark,
        [
            lambda: materialize(map_cells_to_columns(rows_df, columns_df)),
            lambda: materialize(propose_star_definition(match)),
            lambda: store_mapping(match.mapping, destination),
        ],
    )
    extract_df, surrogate_keys_df = run_concurrently(
        spark,
        [
            lambda: extract_matched_facts(source_df, match, proposal_df),
            lambda: _load_dimensions(
                source_df, match, proposal_df, Table(spark, f"{destination}/dimensions")
            ),
        ],
    )
    missing_keys_expr = "listagg(if(key_value IS NULL, target_table, NULL), ',') WITHIN GROUP (ORDER BY target_table)"
    aggregations = to_aliased_columns(
        day="try_cast(min(fact_time) AS date)",
        measures="any_value(measures)",
        keys="map_from_entries(sort_array(collect_list(struct(target_table, surrogate_key))))",
        missing_keys=f"if(every(loaded), NULL, coalesce({missing_keys_expr}, 'time'))",
        outcome="if(every(loaded), 'loaded', 'rejected')",
    )
    fact_df = (
        lookup(extract_df, surrogate_keys_df, [*TARGET_KEY, "key_value"])
        .groupBy(*FACT_ROW_KEY)
        .agg(*aggregations)
    )
    Table(spark, f"{destination}/facts", partition_by=["outcome"]).replace(fact_df)
    return extract_df


def _load_dimensions(
    source_df: DataFrame, match: StarMatch, proposal_df: DataFrame, table: Table
) -> DataFrame:
    """Write all dimensions and return the lowest ``surrogate_key`` for each ``key_value`` in their main tables."""
    denormalized_df = materialize(denormalize_lead_rows(source_df, match))
    keyed_df = materialize(assign_dimension_keys(denormalized_df))
    table.replace(keyed_df.drop("cells"))
    return (
        lookup(
            denormalized_df.join(proposal_df, TARGET_KEY),
            keyed_df,
            [*TARGET_KEY, "cells"],
            "inner",
        )
        .groupBy(
            *TARGET_KEY, *to_aliased_columns(key_value=natural_key_expr("natural_key"))
        )
        .agg(*to_aliased_columns(surrogate_key="min(surrogate_key)"))
    )
