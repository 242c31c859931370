"""Deterministic sampling of related rows across tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from starloom.functions.expressions import quoted
from starloom.model import ForeignKey
from starloom.operators.frames import to_aliased_columns
from starloom.operators.skew import lookup

_HASH_RANGE = 2**63


def sample_with_dependants(
    tables: Mapping[str, DataFrame],
    foreign_keys: Sequence[ForeignKey],
    root_table: str,
    key: str,
    fraction: float,
    seed: int = 0,
) -> dict[str, DataFrame]:
    """Sample a fraction of the root table's keys, with all rows that reference them directly or transitively.

    Keys are selected by hash alone, so the selection is stable across runs and as the tables grow. Each sampled row
    gets a ``sampled_for`` column holding the lowest sampled root key that it belongs to.
    """
    is_sampled = f"shiftrightunsigned(xxhash64({quoted(key)}, {seed}), 1) < {int(fraction * _HASH_RANGE)}"
    root_sample = tables[root_table].filter(
        f"{quoted(key)} IS NOT NULL AND {is_sampled}"
    )
    samples = {root_table: root_sample.selectExpr("*", f"{quoted(key)} AS sampled_for")}
    queue = [root_table]
    while queue:
        parent = queue.pop(0)
        for fk in foreign_keys:
            if fk.parent == parent and fk.child in tables and fk.child not in samples:
                join_keys = {
                    child: quoted(column)
                    for child, column in zip(fk.child_columns, fk.parent_columns)
                }
                parent_keys = (
                    samples[parent]
                    .groupBy(*to_aliased_columns(**join_keys))
                    .agg(*to_aliased_columns(sampled_for="min(sampled_for)"))
                )
                child_sample = lookup(
                    tables[fk.child], parent_keys, fk.child_columns, "inner"
                )
                samples[fk.child] = child_sample.select(
                    *tables[fk.child].columns, "sampled_for"
                )
                queue.append(fk.child)
    return samples
