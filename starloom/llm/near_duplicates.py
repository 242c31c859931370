"""Near-duplicate detection: find candidates with min-max hash LSH, then verify them on the full shingle sets.

No step materialises all pairs in a bucket:

1. Documents with identical shingle sets are linked to the one with the lowest id, and only that one is compared further.
2. A bucket's *pivot* is its lowest document id, and buckets with the same pivot form one *candidate group*. A text is
   therefore shuffled once per group rather than once per band, with a band bitmask recording its bucket membership.
3. ``tiles`` verifies the edges in each candidate group. The duplicate groups are the connected components of all edges.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from starloom.llm.min_max_hash import SimilarityConfig, shingle_sets
from starloom.llm.rows import flatten_row
from starloom.llm.scratch import Checkpoint
from starloom.llm.texts import split_text_batches
from starloom.llm.tiles import verify_candidate_edges
from starloom.operators.frames import to_aliased_columns
from starloom.operators.graphs.components import connected_components
from starloom.operators.key_filter import KeyFilter
from starloom.operators.skew import lookup

_SET_HASH_EXPR = "xxhash64(digest) AS set_hash"


def group_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each document to a connected component of near duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id in the component) and ``kept`` (whether the
    document has that id) for each input row.

    Texts are never truncated. Null or blank texts have no shingles and match nothing. Rows with a null id also match
    nothing and are kept with a null component. Rows that share an id form one node, linked through any of their texts.
    Other columns are ignored, and empty input produces empty output.
    """
    texts = documents.selectExpr("CAST(doc_id AS bigint) AS doc_id", "text")
    schema = "doc_id bigint, n_shingles bigint, digest binary, buckets array<bigint>"
    with Checkpoint(
        texts.mapInArrow(partial(_compute_sketches, similarity), schema)
    ) as sketches:
        valid_sketches = sketches.rows.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        components = _find_components(valid_sketches, texts, similarity).selectExpr(
            "node AS doc_id", "component"
        )
        labelled = sketches.rows.join(components, "doc_id", "left")
        groups = Checkpoint(
            labelled.selectExpr(
                "doc_id", "n_shingles", "coalesce(component, doc_id) AS component_id"
            )
        )
    return groups.rows.selectExpr("*", "doc_id <=> component_id AS kept")


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the input rows that ``group_near_duplicates`` marks as kept, unchanged.

    If several rows share an id, keep one whose text sorts first.
    """
    duplicates = group_near_duplicates(documents, similarity).filter("NOT kept")
    rows = documents.selectExpr("CAST(doc_id AS bigint) AS doc_id", "struct(*) AS row")
    retained = rows.filter("doc_id IS NOT NULL").join(duplicates, "doc_id", "left_anti")
    ranked = retained.selectExpr(
        "row",
        "row_number() OVER (PARTITION BY doc_id ORDER BY row.text NULLS LAST) AS copy",
    )
    return flatten_row(ranked.filter("copy = 1")).union(
        documents.filter("doc_id IS NULL")
    )


def _find_components(
    sketches: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    duplicate_sets = (
        sketches.groupBy("digest")
        .agg(*to_aliased_columns(target="min(doc_id)", holders="count(*)"))
        .filter("holders > 1")
    )
    duplicate_sketches = lookup(sketches, duplicate_sets, ["digest"], "inner").filter(
        "doc_id != target"
    )
    with (
        Checkpoint(
            duplicate_sketches.selectExpr("doc_id", _SET_HASH_EXPR, "target")
        ) as exact_duplicates,
        _build_candidate_groups(sketches, exact_duplicates.rows) as members,
        _select_member_texts(members, texts) as member_texts,
    ):
        edges = verify_candidate_edges(members.rows, member_texts.rows, similarity)
        return connected_components(
            exact_duplicates.rows.selectExpr("doc_id AS source", "target").union(edges)
        )


def _build_candidate_groups(
    sketches: DataFrame, exact_duplicates: DataFrame
) -> Checkpoint:
    """Return the members of each ``pivot``'s group, with a bitmask of the ``bands`` they share with the pivot."""
    entries = sketches.selectExpr(
        "doc_id", _SET_HASH_EXPR, "n_shingles", "posexplode(buckets) AS (band, bucket)"
    )
    buckets = entries.groupBy("bucket").agg(
        *to_aliased_columns(
            pivot="min(doc_id)", is_mixed="min(set_hash) != max(set_hash)"
        )
    )
    members = (
        lookup(entries, buckets.filter("is_mixed"), ["bucket"], "inner")
        .groupBy("pivot", "doc_id", "set_hash", "n_shingles")
        .agg(*to_aliased_columns(bands="bit_or(shiftleft(1L, band))"))
        .join(exact_duplicates, ["doc_id", "set_hash"], "left")
    )
    return Checkpoint(
        members.filter("target IS NULL").select(
            "pivot", "doc_id", "n_shingles", "bands"
        ),
        count="count(*)",
    )


def _select_member_texts(members: Checkpoint, texts: DataFrame) -> Checkpoint:
    prefiltered = KeyFilter(members.rows, ["doc_id"], members.totals["count"]).thin_out(
        texts
    )
    return Checkpoint(
        prefiltered.join(
            members.rows.select("doc_id").distinct(), "doc_id", "left_semi"
        ).distinct()
    )


def _compute_sketches(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    hasher = similarity.hashing
    for batch in split_text_batches(batches):
        doc_shingles = list(shingle_sets(batch["text"], similarity.shingle_words))
        buckets = hasher.buckets(
            np.stack([hasher.signature(shingles) for shingles in doc_shingles])
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(shingles) for shingles in doc_shingles],
                "digest": [
                    xxhash.xxh3_128_digest(shingles) for shingles in doc_shingles
                ],
                "buckets": list(buckets.view(np.int64)),
            }
        )
