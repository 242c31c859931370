"""Connected components of undirected graphs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starloom.operators.frames import to_aliased_columns
from starloom.operators.graphs.base import add_reverse_edges
from starloom.operators.skew import lookup
from starloom.runtime import Staging, materialize


def connected_components(
    edges_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Label each ``node`` that has an edge with its ``component`` (the minimum node) and that component's ``size``.

    ``edges_df`` is read twice and only needs each edge in one direction. ``group_cols`` identify independent graphs.

    Uses graph contraction (Boegeholz, Brand and Todor, ICDE 2020): each node selects itself or a neighbour as its
    representative, and the process repeats on the graph of representatives. The iteration count is logarithmic even for
    long chains. To limit skew, a high-degree node's edges are only processed in aggregations or splittable joins.
    """
    with Staging(edges_df.sparkSession) as staging:
        mapping_dfs, metrics = [], {"edges": 1}
        while metrics["edges"]:
            mapping_dfs.append(
                staging.keep(
                    _select_representatives(edges_df, group_cols, len(mapping_dfs))
                )
            )
            edges_df, metrics = staging.measure(
                _contract_edges(edges_df, mapping_dfs[-1], group_cols), edges="count(*)"
            )
        labels_df = mapping_dfs.pop()
        for mapping_df in reversed(mapping_dfs):
            final_labels_df = labels_df.selectExpr(
                *group_cols, "node AS pick", "pick AS last"
            )
            labels_df = lookup(
                mapping_df, final_labels_df, [*group_cols, "pick"]
            ).selectExpr(*group_cols, "node", "coalesce(last, pick) AS pick")
        labels_df = materialize(labels_df)
    components_df = labels_df.groupBy(*group_cols, "pick").agg(
        *to_aliased_columns(component="min(node)", size="count(*)")
    )
    return lookup(labels_df, components_df, [*group_cols, "pick"], "inner").select(
        *group_cols, "node", "component", "size"
    )


def _select_representatives(
    edges_df: DataFrame, group_cols: Sequence[str], iteration: int
) -> DataFrame:
    """Select each node's representative from itself and its neighbours.

    Even iterations use the minimum node, which contracts a star graph in one step. Odd iterations use the minimum
    hash, which halves chains.
    """
    hashed_nodes = ", ".join(
        f"struct(xxhash64({endpoint}, {iteration}) AS draw, {endpoint} AS node)"
        for endpoint in ("source", "target")
    )
    representative_expr = (
        f"min(least({hashed_nodes})).node"
        if iteration % 2
        else "min(least(source, target))"
    )
    return (
        add_reverse_edges(edges_df)
        .groupBy(*group_cols, *to_aliased_columns(node="source"))
        .agg(*to_aliased_columns(pick=representative_expr))
    )


def _contract_edges(
    edges_df: DataFrame, mapping_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    for endpoint in ("source", "target"):
        joined_df = lookup(
            edges_df,
            mapping_df.withColumnRenamed("node", endpoint),
            [*group_cols, endpoint],
            "inner",
        )
        edges_df = joined_df.drop(endpoint).withColumnRenamed("pick", endpoint)
    return edges_df.filter("source != target").distinct()
