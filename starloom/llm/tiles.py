"""Verify near-duplicate edges within candidate groups of any size, without materializing all pairs.

A candidate group is partitioned into *blocks* of bounded size. A *tile* is one block or a pair of blocks that is
compared in a single task and emits only a spanning forest of its edges. A single-block group is one tile. A multi-block
group takes two passes:

1. Compare members within random blocks, which connects true near-duplicates at linear cost.
2. Compare pairs of blocks, but only where an edge is still both needed and possible. No edge is needed within the
   largest component. None is possible for a document with too many shingles that occur in no other component, so pages
   that share a template are also resolved at linear cost.

No candidate that could add an edge is skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.llm.arrays import lengths_to_offsets, concat_ranges, sum_runs
from starloom.llm.min_max_hash import SimilarityConfig, shingle_sets
from starloom.llm.scratch import Checkpoint
from starloom.llm.texts import split_text_batches
from starloom.operators.frames import to_aliased_columns, with_columns
from starloom.operators.graphs.components import connected_components
from starloom.operators.key_filter import KeyFilter
from starloom.operators.skew import lookup, get_shuffle_partitions

_TILE_KEY = ["pivot", "low", "high"]

# Bit flags for a member's ``kind``. Two members that share a flag do not need to be compared.
_IN_LARGEST, _NEEDS_SMALLER_PARTNER = 1, 2
_NUM_KINDS = 4


def verify_candidate_edges(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``source``-``target`` edges with the same connected components as all matching pairs within the groups.

    ``members`` has one row per candidate group and document: the group's ``pivot``, the ``doc_id``, its ``n_shingles``
    and a bitmask of the ``bands`` it shares with the pivot. ``texts`` has the ``text`` of each ``doc_id``.
    """
    load = f"least(1, greatest(n_shingles / {similarity.block_shingles}, 1 / {similarity.block_documents}))"
    weighted = with_columns(members, load=load)
    block_counts = weighted.groupBy("pivot").agg(
        *to_aliased_columns(blocks="ceil(sum(load))")
    )
    with Checkpoint(
        lookup(weighted, block_counts, ["pivot"], "inner"), crowded="any(blocks > 1)"
    ) as candidates:
        edges = _compare(_random_tiles(candidates.rows), texts, similarity)
        if not candidates.totals["crowded"]:
            return edges
        with _find_unresolved_members(
            candidates.rows.filter("blocks > 1"), edges
        ) as unresolved:
            if not unresolved.totals["count"]:
                return edges
            texts = KeyFilter(
                unresolved.rows, ["doc_id"], unresolved.totals["count"]
            ).thin_out(texts)
            with _filter_linkable_members(
                unresolved.rows, texts, similarity
            ) as linkable:
                return edges.union(
                    _compare(_remaining_tiles(linkable.rows), texts, similarity)
                )


def _random_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per random block. Multi-block groups are partitioned in two ways so that edges can span blocks."""
    replicated = members.selectExpr(
        "*", "explode(if(blocks > 1, array(0, 1), array(0))) AS cut"
    )
    assigned = replicated.selectExpr(
        "*", "cut * blocks + pmod(xxhash64(pivot, doc_id, cut), blocks) AS block"
    )
    return assigned.selectExpr(
        "pivot",
        "block AS low",
        "block AS high",
        "block",
        "doc_id",
        "bands",
        "doc_id AS label",
    )


def _find_unresolved_members(members: DataFrame, edges: DataFrame) -> Checkpoint:
    """Return members of groups that are not yet connected, with their component ``label`` and the ``largest`` one's."""
    components = connected_components(edges).selectExpr("node AS doc_id", "component")
    labelled = members.join(components, "doc_id", "left").selectExpr(
        "pivot",
        "doc_id",
        "n_shingles",
        "bands",
        "load",
        "coalesce(component, doc_id) AS label",
    )
    component_loads = labelled.groupBy("pivot", "label").agg(
        *to_aliased_columns(load="sum(load)")
    )
    group_stats = component_loads.groupBy("pivot").agg(
        *to_aliased_columns(largest="max(struct(load, label)).label", pieces="count(*)")
    )
    return Checkpoint(
        lookup(labelled, group_stats.filter("pieces > 1"), ["pivot"], "inner"),
        count="count(*)",
    )


def _filter_linkable_members(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> Checkpoint:
    """Return the members that could have an edge to another component, each with its ``kind``.

    At a threshold t, matching documents share at least t of the larger one's shingles, and 2t / (1 + t) of the
    smaller one's (Bayardo, Ma and Srikant, "Scaling Up All Pairs Similarity Search", WWW 2007).
    """
    documents = texts.join(members.select("doc_id", "label").distinct(), "doc_id")
    shingles = documents.mapInArrow(
        partial(_explode_shingles, similarity),
        "doc_id bigint, label bigint, shingle bigint",
    )
    shared_shingles = (
        shingles.groupBy("shingle")
        .agg(*to_aliased_columns(is_common="min(label) < max(label)"))
        .filter("is_common")
    )
    shared_counts = (
        lookup(shingles, shared_shingles, ["shingle"], "left_semi")
        .groupBy("doc_id")
        .agg(*to_aliased_columns(common="count(*)"))
    )

    numerator, denominator = similarity.ratio
    kind = f"""if(label = largest, {_IN_LARGEST}, 0)
               + if({denominator + numerator} * common < {2 * numerator} * n_shingles, {_NEEDS_SMALLER_PARTNER}, 0)"""
    linkable = members.join(shared_counts, "doc_id").filter(
        f"{denominator} * common >= {numerator} * n_shingles"
    )
    return Checkpoint(
        linkable.selectExpr(
            "pivot", "doc_id", "bands", "load", "label", f"{kind} AS kind"
        )
    )


def _remaining_tiles(members: DataFrame) -> DataFrame:
    """Partition each group into blocks per ``kind``, and build a tile for each block pair whose kinds share no flag."""
    by_kind = members.groupBy("pivot", "kind").agg(
        *to_aliased_columns(blocks="ceil(sum(load))")
    )
    block_counts = by_kind.groupBy("pivot").agg(
        *to_aliased_columns(
            blocks="map_from_entries(collect_list(struct(kind, blocks)))"
        )
    )
    block = f"pmod(xxhash64(pivot, doc_id), blocks[kind]) * {_NUM_KINDS} + kind"
    partner_blocks = (
        f"sequence(other_kind, other_blocks * {_NUM_KINDS} - 1, {_NUM_KINDS})"
    )
    return (
        lookup(members, block_counts, ["pivot"], "inner")
        .selectExpr(
            "*", f"{block} AS block", "explode(blocks) AS (other_kind, other_blocks)"
        )
        .filter("kind & other_kind = 0")
        .selectExpr("*", f"explode({partner_blocks}) AS partner")
        .selectExpr(
            "*", "least(block, partner) AS low", "greatest(block, partner) AS high"
        )
        .select(*_TILE_KEY, "block", "doc_id", "bands", "label")
    )


def _compare(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare the documents in each tile and return the edges between their labels."""
    grouped = (
        tiles.join(texts, "doc_id")
        .repartition(get_shuffle_partitions(tiles), *_TILE_KEY)
        .groupBy(*_TILE_KEY)
    )
    return Checkpoint(
        grouped.applyInArrow(
            lambda tile: _find_tile_edges(tile, similarity),
            "source bigint, target bigint",
        )
    ).rows


def _explode_shingles(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        sets = list(shingle_sets(batch["text"], similarity.shingle_words))
        exploded = batch.select(["doc_id", "label"]).take(
            np.repeat(np.arange(len(sets)), list(map(len, sets)))
        )
        yield exploded.append_column("shingle", np.concatenate(sets).view(np.int64))


def _find_tile_edges(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Compare members that share a band and are not yet connected. In a two-block tile, compare only across blocks."""
    batches = split_text_batches(tile.to_batches())
    sets = [
        shingles
        for batch in batches
        for shingles in shingle_sets(batch["text"], similarity.shingle_words)
    ]
    sizes = np.array([len(shingles) for shingles in sets])
    unique_shingles, shingle_ids = np.unique(np.concatenate(sets), return_inverse=True)
    offsets = lengths_to_offsets(sizes)
    member_mask = np.zeros(len(unique_shingles), bool)
    numerator, denominator = similarity.ratio

    bands = tile["bands"].to_numpy()
    initial_labels = tile["label"].to_numpy()
    sides = (
        np.arange(len(sets))
        if tile["low"][0] == tile["high"][0]
        else tile["block"].to_numpy()
    )
    labels = initial_labels.copy()
    for member in range(len(sets)):
        passes_size_filter = denominator * np.minimum(
            sizes, sizes[member]
        ) >= numerator * np.maximum(sizes, sizes[member])
        is_candidate = (
            (sides > sides[member])
            & (bands & bands[member] != 0)
            & (labels != labels[member])
        )
        candidates = np.flatnonzero(is_candidate & passes_size_filter)
        if not len(candidates):
            continue
        member_shingle_ids = shingle_ids[offsets[member] : offsets[member + 1]]
        member_mask[member_shingle_ids] = True
        overlap = sum_runs(
            member_mask[
                shingle_ids[concat_ranges(offsets[candidates], sizes[candidates])]
            ],
            sizes[candidates],
        ).view(np.int64)
        member_mask[member_shingle_ids] = False
        matches = candidates[
            denominator * overlap
            >= numerator * (sizes[candidates] + sizes[member] - overlap)
        ]
        merged_labels = labels[[member, *matches]]
        labels[np.isin(labels, merged_labels)] = merged_labels.min()
    return pa.table({"source": initial_labels, "target": labels}).filter(
        labels != initial_labels
    )
