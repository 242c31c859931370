"""Topological levels and cycle detection for directed graphs in which ``source`` depends on ``target``."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import DataFrame

from starloom.functions.arrow import arrow_row_udf
from starloom.operators.graphs.base import build_adjacency_list, collect_edges_by_group


def compute_dependency_levels(
    edges_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return the ``level`` and ``in_cycle`` flag of each ``node`` that has an edge. There must be no self-loops.

    The level is the length of the node's longest dependency chain, or null if any chain reaches a cycle.
    """
    levels_df = collect_edges_by_group(edges_df, group_cols).withColumn(
        "levels", _levels("edges.source", "edges.target")
    )
    return levels_df.selectExpr(*group_cols, "inline(levels)")


def _depth_first_search(
    successors: defaultdict[str, list[str]], roots: Iterable[str]
) -> Iterator[list[str]]:
    """Yield the newly visited nodes for each root in post-order. An already visited root yields an empty list."""
    visited = set()
    for root in roots:
        stack = [] if root in visited else [(root, iter(successors[root]))]
        postorder = []
        while stack:
            node, successor_iter = stack[-1]
            visited.add(node)
            successor = next(
                (successor for successor in successor_iter if successor not in visited),
                None,
            )
            if successor is None:
                postorder.append(stack.pop()[0])
            else:
                stack.append((successor, iter(successors[successor])))
        yield postorder


@arrow_row_udf("array<struct<node: string, level: int, in_cycle: boolean>>")
def _levels(
    sources: Sequence[str], targets: Sequence[str]
) -> list[tuple[str, int | None, bool]]:
    """Detect cycles with Kosaraju's algorithm, reusing its first pass as the topological order for assigning levels."""
    dependencies = build_adjacency_list(sources, targets)
    postorder = [
        node for tree in _depth_first_search(dependencies, sources) for node in tree
    ]
    cycle_nodes = {
        node
        for tree in _depth_first_search(
            build_adjacency_list(targets, sources), postorder[::-1]
        )
        if len(tree) > 1
        for node in tree
    }
    levels = {}
    for node in postorder:
        if all(dependency in levels for dependency in dependencies[node]):
            levels[node] = max(
                (levels[dependency] + 1 for dependency in dependencies[node]), default=0
            )
    return [(node, levels.get(node), node in cycle_nodes) for node in postorder]
