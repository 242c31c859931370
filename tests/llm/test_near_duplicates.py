"""Test near-duplicate detection against brute-force pairwise Jaccard similarity."""

import random
from itertools import combinations

import numpy as np
import pytest

from starloom.llm import queries, tiles
from starloom.llm.min_max_hash import MinMaxHash, SimilarityConfig
from starloom.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    random_words,
    sample_dir,
    table,
    split_words,
)
from tests.support.compare import assert_rows_equal, read_rows


def expected_groups(rows, shingle_size):
    def build_shingles(words):
        return {
            tuple(words[i : i + shingle_size])
            for i in range(max(1, len(words) - shingle_size + 1))
            if words
        }

    shingle_sets = [
        (doc_id, build_shingles(split_words(text))) for doc_id, text in rows
    ]
    labels = {doc_id: doc_id for doc_id, _ in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(
        [(doc_id, s) for doc_id, s in shingle_sets if s and doc_id is not None], 2
    ):
        overlap = len(left & right)
        if 100 * overlap >= 80 * (len(left) + len(right) - overlap):
            low, high = sorted([labels[left_id], labels[right_id]])
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return [
        (doc_id, len(s), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id, s in shingle_sets
    ]


def _apply_random_edits(rng, words, n_edits):
    words = list(words)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return words


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    rng = np.random.default_rng(0)
    hasher = MinMaxHash(bands=4, rows=8)
    estimates = []
    for _ in range(4000):
        union = rng.integers(2**64, size=4, dtype=np.uint64)
        estimates.append(
            np.mean(hasher.signature(union[:3]) == hasher.signature(union[1:]))
        )
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.01)
    assert np.var(estimates) < 0.8 * (0.5 * 0.5 / 32)


@pytest.mark.parametrize("block_documents", [512, 8])
def test_components_match_brute_force_regardless_of_block_size(spark, block_documents):
    rng = random.Random(4)
    base_doc = random_words(rng, 150)
    chain = [random_words(rng, 100)]
    long_doc = random_words(rng, 30_000)
    for _ in range(25):
        chain.append(_apply_random_edits(rng, chain[-1], 2))
    texts = [
        _apply_random_edits(rng, base_doc, rng.choice([0, 1, 2, 3, 5, 8]))
        for _ in range(90)
    ] + chain
    texts += [
        long_doc,
        _apply_random_edits(rng, long_doc, 100),
        long_doc[:20_000] + random_words(rng, 10_000),
    ]
    texts = [
        *map(" ".join, texts),
        "a b c d e f g",
        "A b  c d e f g\nh",
        "b c d e f",
        "x y",
        "X\ty",
        "x y z",
        "É",
        "é",
    ]
    rows = [
        *zip(rng.sample(range(1000), len(texts)), texts),
        *EDGE_CASE_DOCUMENTS,
        (None, "x y"),
    ]

    documents_df = table(spark, rows, clashing="pivot digest component kept")
    groups_df = group_near_duplicates(
        documents_df, SimilarityConfig(shingle_words=4, block_documents=block_documents)
    )
    assert_rows_equal(groups_df, expected_groups(rows, 4))


@pytest.fixture
def placements(monkeypatch):
    """Record the number of document-to-tile assignments in each comparison round."""
    counts, original_compare = [], tiles._compare

    def count_and_compare(assignments_df, *args):
        counts.append(assignments_df.count())
        return original_compare(assignments_df, *args)

    monkeypatch.setattr(tiles, "_compare", count_and_compare)
    return counts


def test_tile_assignments_are_linear_in_duplicate_cluster_size(spark, placements):
    rng = random.Random(5)
    original = random_words(rng, 300)
    rows = [(n, " ".join(_apply_random_edits(rng, original, 1))) for n in range(600)]
    groups_df = group_near_duplicates(
        table(spark, rows), SimilarityConfig(block_documents=16)
    )
    assert_rows_equal(groups_df.select("component_id").distinct(), [(0,)])
    assert sum(placements) < 12 * len(rows)


def test_templated_pages_skip_pairwise_comparison_without_missing_matches(
    spark, placements
):
    rng = random.Random(12)
    template = random_words(rng, 104)
    # The template has 100 shingles. Pages with up to 25 extra match it, but those with 15 or more don't match each other.
    extra_counts = [0, *rng.choices([15, 25, 26, 40], k=599)]
    rows = [
        (n, " ".join(template + [f"own{n}-{word}" for word in range(n_extra)]))
        for n, n_extra in enumerate(extra_counts)
    ]
    groups_df = group_near_duplicates(
        table(spark, rows), SimilarityConfig(block_documents=16)
    )
    assert_rows_equal(
        groups_df.select("doc_id", "component_id"),
        [(n, n if n_extra > 25 else 0) for n, n_extra in enumerate(extra_counts)],
    )
    assert placements[1] < len(rows)


def test_drop_near_duplicates_keeps_all_columns_and_one_row_per_id(spark):
    rows = [
        (2, "one two three four five six"),
        (1, "One two three four five six"),
        (9001, "z"),
        *EDGE_CASE_DOCUMENTS,
    ]
    deduped_df = drop_near_duplicates(table(spark, rows, clashing="row copy kept"))
    assert_rows_equal(
        deduped_df,
        [
            (*row, "extra", "extra", "extra")
            for row in set(rows) - {rows[0], (9001, None)}
        ],
    )


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(table(spark, [])).isEmpty()


def test_sample_corpus_groups_match_brute_force(spark):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_rows(sample_dir("sf0.001"), "documents")
    ]
    assert_rows_equal(
        queries.near_duplicate_groups(spark, sample_dir("sf0.001")),
        expected_groups(rows, 4),
    )
