"""Test nearest neighbour search against a brute-force sort of all distances."""

import math

import numpy as np
import pytest

from starloom.llm import queries
from starloom.llm.neighbours import QuantisedVectors, nearest_neighbours
from tests.llm.support import sample_dir, table
from tests.support.compare import assert_rows_equal, connect_duckdb

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"
INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [1.0, math.nan],
    [math.inf, 1.0],
    [-math.inf, 1.0],
]


def _expected_neighbours(query_rows, candidate_rows, k):
    for query_id, query in query_rows:
        distances = sorted(
            (math.sqrt(np.square(np.subtract(query, vector)).cumsum()[-1]), vec_id)
            for vec_id, vector in candidate_rows
            if vec_id != query_id and len(vector) == len(query)
        )
        yield from (
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(distances[:k], 1)
        )


@pytest.mark.parametrize("dimensions", [1, 64, 1500])
def test_bounds_contain_true_distances_and_are_tight(dimensions):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(60, dimensions)) * 10.0 ** rng.integers(
        -6, 6, size=(60, 1)
    )
    lower, upper = QuantisedVectors.of(vectors).distance_bounds(
        QuantisedVectors.of(vectors)
    )
    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    norms = np.linalg.norm(vectors, axis=1)
    assert (lower <= distances).all() and (distances <= upper).all()
    assert (upper - lower < 0.03 * np.add.outer(norms, norms)).all()


@pytest.mark.parametrize("block_values", [1 << 19, 200])
def test_results_are_exact_regardless_of_block_size(spark, block_values):
    rng = np.random.default_rng(1)
    scattered = rng.normal(size=(150, 8)) * 10.0 ** rng.integers(-2, 2, size=(150, 1))
    within_quantisation_error = 1 + rng.normal(size=(60, 8)) * 1e-5
    vectors = (
        np.vstack([scattered, within_quantisation_error, np.full((90, 8), 0.5)])
        .astype(np.float32)
        .tolist()
    )
    rows = list(
        zip(rng.permutation(400).tolist(), [*vectors, [1.0, 2.0], [3.0, 2.0], [5.0]])
    )
    ignored_rows = [
        *enumerate(INVALID_EMBEDDINGS, 1000),
        (None, [1.0, 2.5]),
        *rows[:20],
    ]
    query_rows = rows[::6] + rows[-1:]

    neighbours_df = nearest_neighbours(
        table(spark, query_rows + ignored_rows[:9], VECTORS_SCHEMA),
        table(
            spark,
            rows + ignored_rows,
            VECTORS_SCHEMA,
            clashing="dimensions draw query_block score",
        ),
        k=5,
        block_values=block_values,
    )
    assert_rows_equal(neighbours_df, _expected_neighbours(query_rows, rows, 5))


def test_empty_input_returns_no_neighbours(spark):
    vectors_df = table(spark, [(1, [1.0])], VECTORS_SCHEMA)
    empty_df = table(spark, [], VECTORS_SCHEMA)
    assert (
        nearest_neighbours(vectors_df, empty_df).isEmpty()
        and nearest_neighbours(empty_df, vectors_df).isEmpty()
    )


def test_sample_embedding_neighbours_match_duckdb(spark):
    expected = (
        connect_duckdb(sample_dir()).sql(queries.NEAREST_EMBEDDINGS_SQL).fetchall()
    )
    assert_rows_equal(queries.nearest_embeddings(spark, sample_dir()), expected)
