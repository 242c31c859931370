"""Breadth-first search UDFs that take a start node and the sources and targets of a collected, sorted edge list."""

from __future__ import annotations

from collections.abc import Sequence

from starloom.functions.arrow import arrow_row_udf
from starloom.operators.graphs.base import build_adjacency_list


@arrow_row_udf("map<string, int>")
def distances(
    start: str, sources: Sequence[str], targets: Sequence[str]
) -> list[tuple[str, int]]:
    """Return the minimum hop count to each node reachable from ``start``."""
    depths = {}
    for node, predecessor in _breadth_first_search(start, sources, targets).items():
        depths[node] = 0 if predecessor is None else depths[predecessor] + 1
    return list(depths.items())


@arrow_row_udf("array<array<string>>")
def shortest_paths(
    start: str, ends: Sequence[str], sources: Sequence[str], targets: Sequence[str]
) -> list[list[str]]:
    """Return the shortest path to each of ``ends``, which must be reachable. Ties are broken lexicographically."""
    predecessors = _breadth_first_search(start, sources, targets)
    paths = [[end] for end in ends]
    for path in paths:
        while path[-1] != start:
            path.append(predecessors[path[-1]])
    return [path[::-1] for path in paths]


def _breadth_first_search(
    start: str, sources: Sequence[str], targets: Sequence[str]
) -> dict[str, str | None]:
    """Map each node reachable from ``start`` to its predecessor, in order of increasing distance."""
    successors = build_adjacency_list(sources, targets)
    predecessors = {start: None}
    queue = [start]
    for node in queue:
        for successor in successors[node]:
            if successor not in predecessors:
                predecessors[successor] = node
                queue.append(successor)
    return predecessors
