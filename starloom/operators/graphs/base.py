"""Helpers for graphs stored as edge lists with ``source`` and ``target`` columns."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame

from starloom.operators.frames import to_aliased_columns


def add_reverse_edges(edges_df: DataFrame) -> DataFrame:
    """Return every edge in both directions."""
    other_cols = [
        column for column in edges_df.columns if column not in ("source", "target")
    ]
    return edges_df.selectExpr(
        *other_cols, "stack(2, source, target, target, source) AS (source, target)"
    )


def collect_edges_by_group(edges_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Collect each group's sorted distinct ``edges`` into one row, so all graphs can be traversed in a single stage.

    Intended for schema graphs, which may be numerous but do not grow with data volume. For row-level graphs, use
    ``components`` and ``hierarchy``, which keep the edges distributed.
    """
    return edges_df.groupBy(*group_cols).agg(
        *to_aliased_columns(edges="sort_array(collect_set(struct(source, target)))")
    )


def build_adjacency_list(
    sources: Sequence[str], targets: Sequence[str]
) -> defaultdict[str, list[str]]:
    """Map each node of a collected graph to its successors."""
    successors = defaultdict(list)
    for source, target in zip(sources, targets):
        successors[source].append(target)
    return successors
