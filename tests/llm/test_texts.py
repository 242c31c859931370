"""Test the NumPy helpers against plain Python, along with the Bloom filter and checkpoint utilities."""

from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.arrays import chunk_by_size, find
from starloom.llm.bloom import build_bloom_filter, probe_bloom_filter
from starloom.llm.scratch import Checkpoint
from starloom.llm.texts import hash_words, split_text_batches
from starloom.runtime import get_shared_folder
from starloom.sources.files import FileSystem


@settings(deadline=None)
@given(st.lists(st.none() | st.text("ab \n\x00é", max_size=40), max_size=6))
def test_word_hashes_match_iff_words_are_equal(texts):
    expected = [(text or "").encode().split() for text in texts]
    actual = hash_words(pa.array(["cut off", *texts], pa.string())[1:])
    assert actual.lengths.tolist() == list(map(len, expected))
    for (left, left_hash), (right, right_hash) in combinations(
        zip(sum(expected, []), actual.hashes), 2
    ):
        assert (left == right) == (left_hash == right_hash)


def test_batch_splitting_respects_size_limit_and_preserves_rows():
    batch = pa.record_batch({"text": ["abc", None, "x" * 50, "de", "f"]})
    assert [chunk["text"].to_pylist() for chunk in split_text_batches([batch], 8)] == [
        ["abc", None],
        ["x" * 50],
        ["de", "f"],
    ]
    assert list(chunk_by_size(np.array([], int), 8)) == []


def test_find_returns_array_length_for_missing_values():
    assert find(np.array([2, 5]), np.array([5, 1, 2, 9])).tolist() == [1, 2, 0, 2]
    assert find(np.array([], int), np.array([5])).tolist() == [0]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    members_df = spark.range(3000).selectExpr("xxhash64(id) AS hash")
    bloom_filter = build_bloom_filter(members_df, 3000).value
    assert (
        len(
            probe_bloom_filter(
                bloom_filter, members_df.toArrow()["hash"].to_numpy().view(np.uint64)
            )
        )
        == 3000
    )
    assert (
        len(
            probe_bloom_filter(
                bloom_filter,
                np.random.default_rng(0).integers(2**64, size=10**6, dtype=np.uint64),
            )
        )
        < 30
    )


def test_checkpoint_writes_to_shared_folder_and_cleans_up(spark):
    original_setting = spark.conf.get(
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    )
    with Checkpoint(spark.range(5).repartition(2), total="sum(id)") as checkpoint:
        path = checkpoint.rows.inputFiles()[0]
        assert (
            checkpoint.totals == {"total": 10}
            and get_shared_folder(spark).removeprefix("file:") in path
        )
    assert not FileSystem(spark, path).exists(path)
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == original_setting
    )
