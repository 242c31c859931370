"""Operators for hierarchies stored as one row per ``node``, whose ``parent`` is null or another row's node.

Both operators use pointer doubling: each iteration doubles the distance from a node to the ancestor it points to, so
the number of joins is logarithmic in the chain length and no ancestor lists are built.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from starloom.operators.frames import to_aliased_columns
from starloom.operators.skew import lookup
from starloom.runtime import Staging, materialize


def flatten_hierarchy(nodes_df: DataFrame) -> DataFrame:
    """Add each node's ``root`` and ``depth`` (both null if it never reaches a root) and its ``cycle``.

    ``cycle`` is the minimum node of the cycle containing the node, or null if the node is not part of a cycle.
    """
    initial_df = nodes_df.selectExpr(
        "node",
        "parent",
        "coalesce(parent, node) AS reached",
        "if(parent IS NULL, 0L, 1L) AS steps",
        "parent IS NULL AS ended",
        "node AS lowest",
    )
    with Staging(nodes_df.sparkSession) as staging:
        walks_df, metrics = staging.measure(initial_df, open="count_if(NOT ended)")
        walk_length, prev_open_count = 1, None
        # Once no more walks reach a root, continue only until the rest are long enough to have traversed their cycles.
        while metrics["open"] and (
            metrics["open"] != prev_open_count or walk_length < metrics["open"]
        ):
            walk_length, prev_open_count = walk_length * 2, metrics["open"]
            walks_df, metrics = staging.measure(
                _double_walks(walks_df), open="count_if(NOT ended)"
            )
        walks_df = materialize(walks_df)

    cycle_nodes_df = (
        walks_df.filter("NOT ended")
        .selectExpr("reached AS node", "true AS in_cycle")
        .distinct()
    )
    return walks_df.join(cycle_nodes_df, "node", "left").selectExpr(
        "node",
        "parent",
        "if(ended, reached, NULL) AS root",
        "CAST(if(ended, steps, NULL) AS int) AS depth",
        "if(in_cycle, lowest, NULL) AS cycle",
    )


def _double_walks(walks_df: DataFrame) -> DataFrame:
    """Run one pointer-doubling step, extending each walk with the walk of the ancestor it has reached."""
    ancestor_walks_df = walks_df.selectExpr(
        "node AS reached", "struct(reached, steps, ended, lowest) AS onward"
    )
    return walks_df.join(ancestor_walks_df, "reached").selectExpr(
        "node",
        "parent",
        "onward.reached",
        "steps + onward.steps AS steps",
        "onward.ended",
        "least(lowest, onward.lowest) AS lowest",
    )


def roll_up(hierarchy_df: DataFrame, measures: Mapping[str, str]) -> DataFrame:
    """Sum ``measures`` over each node of a flattened hierarchy and all of its descendants.

    The node's own values are returned as ``own_<name>``. Every node counts once, so a cycle's members get equal sums.
    """
    own_cols = [f"own_{name}" for name in measures]
    sum_aggs = {name: f"sum({name})" for name in measures}
    passthrough_aggs = {name: f"max({name})" for name in ["cycle", "above", *own_cols]}
    measure_exprs = (
        f"{expr} AS {prefix}{name}"
        for name, expr in measures.items()
        for prefix in ("own_", "")
    )
    initial_df = hierarchy_df.selectExpr(
        "node", "cycle", "if(cycle IS NULL, parent, NULL) AS above", *measure_exprs
    )
    with Staging(hierarchy_df.sparkSession) as staging:
        totals_df, metrics = staging.measure(initial_df, open="count(above)")
        while metrics["open"]:
            ancestors_df = totals_df.selectExpr("node AS above", "above AS beyond")
            advanced_df = (
                totals_df.join(ancestors_df, "above", "left")
                .drop("above")
                .withColumnRenamed("beyond", "above")
            )
            contributions_df = totals_df.filter("above IS NOT NULL").selectExpr(
                "above AS node", *measures
            )
            next_totals_df = (
                advanced_df.unionByName(contributions_df, allowMissingColumns=True)
                .groupBy("node")
                .agg(*to_aliased_columns(**passthrough_aggs, **sum_aggs))
            )
            totals_df, metrics = staging.measure(next_totals_df, open="count(above)")
        totals_df = materialize(totals_df)

    cycle_totals_df = (
        totals_df.filter("cycle IS NOT NULL")
        .groupBy("cycle")
        .agg(*to_aliased_columns(**sum_aggs))
    )
    cycle_lookup_df = cycle_totals_df.selectExpr(
        "cycle", f"struct({', '.join(measures)}) AS shared"
    )
    return lookup(totals_df, cycle_lookup_df, ["cycle"]).selectExpr(
        "node",
        *own_cols,
        *(f"coalesce(shared.{name}, {name}) AS {name}" for name in measures),
    )
