"""Entity resolution: group documents that describe the same entity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starloom.operators.frames import to_aliased_columns
from starloom.operators.graphs.components import connected_components
from starloom.operators.skew import lookup
from starloom.runtime import materialize


def group_duplicates(df: DataFrame, match_keys: Sequence[str]) -> DataFrame:
    """Add ``master_doc_id``, the lowest id in the row's duplicate group, and ``group_size``.

    Rows match if any of the ``match_keys`` (string-valued SQL expressions) is equal and non-null; groups are connected
    components. Each row is linked only to the lowest id with its key, so hot keys do not cause a pairwise explosion.
    """
    keys = df.selectExpr(
        "doc_id", f"posexplode(array({', '.join(match_keys)})) AS (rule, key)"
    ).dropna()
    duplicate_keys = (
        keys.groupBy("rule", "key")
        .agg(*to_aliased_columns(target="min(doc_id)", holders="count(*)"))
        .filter("holders > 1")
    )
    edges = lookup(keys, duplicate_keys, ["rule", "key"], "inner").selectExpr(
        "doc_id AS source", "target"
    )
    components = connected_components(materialize(edges.filter("source != target")))
    members = components.selectExpr(
        "node AS doc_id", "struct(component AS master, size AS members) AS found"
    )
    return (
        df.join(members, "doc_id", "left")
        .selectExpr(
            "*",
            "coalesce(found.master, doc_id) AS master_doc_id",
            "coalesce(found.members, 1) AS group_size",
        )
        .drop("found")
    )
