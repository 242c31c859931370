"""Exact k-nearest-neighbour search using a block matrix join on int8-quantised vectors.

Queries and candidates are partitioned into blocks, and each pair of blocks forms a tile of bounded size. Each tile
multiplies the vectors' int8 codes. By the triangle inequality, the true and quantised distances differ by at most the
sum of the two quantisation errors, so pairs whose lower bound exceeds the query's k-th smallest upper bound are pruned.
The few remaining pairs are rescored in double precision, and a heap merges the per-tile top-k lists.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.llm.arrays import find_run_starts
from starloom.operators.skew import get_shuffle_partitions

_TILE_KEY = ["dimensions", "query_block", "candidate_block"]
_TOP_K_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "scores": pa.list_(pa.float64()),
        "vec_ids": pa.list_(pa.int64()),
    }
)
_RESULT_TYPE = pa.struct(
    {
        "query_id": pa.int64(),
        "rank": pa.int32(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
    }
)

_INT8_MAX = 127
_QUERIES_PER_BATCH = 64
_ROWS_PER_BATCH = 10_000
# Relative to the vector norm. Well above the rounding error of a distance computed from norms and a dot product.
_ROUNDING_MARGIN = 1e-6


def nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int = 10, block_values: int = 1 << 19
) -> DataFrame:
    """Find the ``k`` nearest candidates for each query.

    Both inputs need an integer ``vec_id`` and an ``embedding``; other columns are ignored. Returns ``query_id``,
    ``rank`` (1-based), ``vec_id`` and ``score`` (Euclidean distance).

    A block holds about ``block_values`` vector components, which bounds task memory and does not affect the result.
    Each side is shuffled once per block of the other, so for large joins use the largest blocks that fit in memory.

    A query never matches its own id, and gets all candidates if there are fewer than ``k``. Ties go to the lower id.
    Only vectors of the same dimension are compared. Rows are skipped if the id is null or the vector is null, empty,
    all zeros, or has a null or non-finite component. Rows are deduplicated by id, keeping the vector with the lowest
    hash. If either input is empty, the result is empty.
    """
    queries, candidates = _filter_valid_vectors(queries), _filter_valid_vectors(
        candidates
    )
    n_query_blocks, n_candidate_blocks = (
        _block_count(vectors, block_values) for vectors in (queries, candidates)
    )
    left = _replicate_to_tiles(
        queries, "query_block", n_query_blocks, "candidate_block", n_candidate_blocks
    )
    right = _replicate_to_tiles(
        candidates, "candidate_block", n_candidate_blocks, "query_block", n_query_blocks
    )
    tile_results = (
        left.groupBy(*_TILE_KEY)
        .cogroup(right.groupBy(*_TILE_KEY))
        .applyInArrow(
            lambda query_block, candidate_block: _search_tile(
                query_block, candidate_block, k
            ),
            "query_id bigint, scores array<double>, vec_ids array<bigint>",
        )
    )
    by_query = tile_results.repartition("query_id").sortWithinPartitions("query_id")
    return by_query.mapInArrow(
        partial(_merge_top_k, k),
        "query_id bigint, rank int, vec_id bigint, score double",
    )


@dataclass(frozen=True)
class QuantisedVectors:
    """Vectors approximated as int8 ``codes`` times ``scales``. ``errors`` bounds each one's L2 quantisation error."""

    codes: np.ndarray
    scales: np.ndarray
    squared_norms: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> QuantisedVectors:
        max_abs = np.abs(vectors).max(axis=1, keepdims=True)
        codes = np.rint(vectors / max_abs * _INT8_MAX).astype(np.int8)
        scales = max_abs / _INT8_MAX
        squared_norms = np.square(codes * scales).sum(axis=1)
        errors = np.linalg.norm(
            vectors - codes * scales, axis=1
        ) + _ROUNDING_MARGIN * np.sqrt(squared_norms)
        return cls(codes, scales.ravel(), squared_norms, errors)

    def distance_bounds(self, other: QuantisedVectors) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the true pairwise distances between these vectors and ``other``."""
        # NumPy's matrix multiplication is only fast for floats. Pick a dtype that represents every dot product exactly.
        dtype = (
            np.float32 if self.codes.shape[1] * _INT8_MAX**2 < 1 << 24 else np.float64
        )
        products = (self.codes.astype(dtype) @ other.codes.astype(dtype).T) * np.outer(
            self.scales, other.scales
        )
        distances = np.sqrt(
            np.maximum(
                np.add.outer(self.squared_norms, other.squared_norms) - 2 * products, 0
            )
        )
        max_errors = np.add.outer(self.errors, other.errors)
        return distances - max_errors, distances + max_errors


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, value -> value IS NOT NULL AND abs(value) < double('infinity'))"
    valid_vectors = vectors.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, value -> value != 0)"
    )
    return valid_vectors.selectExpr(
        "CAST(vec_id AS bigint) AS vec_id", "embedding", "size(embedding) AS dimensions"
    )


def _block_count(vectors: DataFrame, block_values: int) -> int:
    return math.ceil(
        vectors.selectExpr("coalesce(sum(dimensions), 1)").first()[0] / block_values
    )


def _replicate_to_tiles(
    df: DataFrame, block_col: str, n_blocks: int, other_col: str, n_other_blocks: int
) -> DataFrame:
    """Assign each vector to a block by hashing its id, then replicate it for every block on the other side."""
    replicated = df.selectExpr(
        "*",
        "xxhash64(embedding) AS draw",
        f"CAST(pmod(xxhash64(vec_id), {n_blocks}) AS int) AS {block_col}",
        f"explode(sequence(0, {n_other_blocks - 1})) AS {other_col}",
    )
    return replicated.repartition(get_shuffle_partitions(replicated), *_TILE_KEY)


def _block_to_matrix(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate a block by id and return the sorted ids and their vectors as a float64 matrix."""
    block = block.sort_by([("vec_id", "ascending"), ("draw", "ascending")])
    block = block.take(find_run_starts(block["vec_id"].to_numpy()))
    values = block["embedding"].combine_chunks().flatten().to_numpy()
    return block["vec_id"].to_numpy(), values.astype(np.float64).reshape(len(block), -1)


def _search_tile(query_block: pa.Table, candidate_block: pa.Table, k: int) -> pa.Table:
    """Return each query's ``k`` nearest candidates within one tile, sorted by distance."""
    if not len(query_block) or not len(candidate_block):
        return _TOP_K_SCHEMA.empty_table()
    (query_ids, queries), (candidate_ids, candidates) = _block_to_matrix(
        query_block
    ), _block_to_matrix(candidate_block)
    quantised = QuantisedVectors.of(candidates)
    results = []
    # Use the (k + 1)-th smallest upper bound, since the candidates may include the query itself.
    cutoff_index = min(k, len(candidate_ids) - 1)
    for start in range(0, len(queries), _QUERIES_PER_BATCH):
        batch_slice = slice(start, start + _QUERIES_PER_BATCH)
        lower, upper = QuantisedVectors.of(queries[batch_slice]).distance_bounds(
            quantised
        )
        prune_mask = (
            lower > np.partition(upper, cutoff_index, axis=1)[:, [cutoff_index]]
        )
        for query_id, query, is_pruned in zip(
            query_ids[batch_slice], queries[batch_slice], prune_mask
        ):
            shortlist = np.flatnonzero(~is_pruned & (candidate_ids != query_id))
            # cumsum fixes the summation order, so the score does not depend on the tile's shape.
            scores = np.sqrt(
                np.square(candidates[shortlist] - query).cumsum(axis=1)[:, -1]
            )
            top_k = np.argsort(scores, kind="stable")[:k]
            results.append(
                {
                    "query_id": query_id,
                    "scores": scores[top_k],
                    "vec_ids": candidate_ids[shortlist[top_k]],
                }
            )
    return pa.Table.from_pylist(results, _TOP_K_SCHEMA)


def _merge_top_k(k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each query's per-tile results using a heap of size ``k``. Input must be sorted by ``query_id``."""
    tile_results = (row for batch in batches for row in batch.to_pylist())
    rows = []
    for query_id, query_results in groupby(tile_results, itemgetter("query_id")):
        nearest = heapq.nsmallest(
            k,
            (
                pair
                for row in query_results
                for pair in zip(row["scores"], row["vec_ids"])
            ),
        )
        rows += [
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(nearest, 1)
        ]
        if len(rows) >= _ROWS_PER_BATCH:
            yield pa.RecordBatch.from_struct_array(pa.array(rows, _RESULT_TYPE))
            rows = []
    yield pa.RecordBatch.from_struct_array(pa.array(rows, _RESULT_TYPE))
