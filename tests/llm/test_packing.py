"""Test sequence packing against a reference that tokenizes each full text separately."""

import json
import random
import struct
import zlib
from functools import cache
from itertools import groupby, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starloom.llm import queries
from starloom.llm.packing import pack_documents, unpack_token_ids
from starloom.llm.tokenizing import Encoder
from tests.llm.support import EDGE_CASE_DOCUMENTS, random_words, sample_dir, table
from tests.support.compare import assert_rows_equal, read_rows

FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\u2003",
    "\u3000",
    "\x1f",
    "The",
    "'s",
    "12",
    *"a'é漢!,.",
]


@cache
def _build_encoder_and_tokenizer(definition: str) -> tuple[Encoder, Tokenizer]:
    return Encoder(definition, remembered_words=50), Tokenizer.from_str(definition)


@pytest.fixture(scope="module")
def definition() -> str:
    return queries.read_tokenizer()


def _assert_same_ids(definition, texts):
    encoder, tokenizer = _build_encoder_and_tokenizer(definition)
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [ids[start:stop].tolist() for start, stop in pairwise(offsets)] == expected


def _expected_chunks(definition, text, eos_id, max_length):
    ids = [
        *_build_encoder_and_tokenizer(definition)[1]
        .encode(text or "", add_special_tokens=False)
        .ids,
        eos_id,
    ]
    start = 0
    while start < len(ids):
        length = min(max_length, 2 ** ((len(ids) - start).bit_length() - 1))
        yield len(ids), start, tuple(ids[start : start + length])
        start += length


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>"])).map("".join),
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(definition, texts):
    _assert_same_ids(definition, texts)


def test_tokenizer_with_normalizer_encodes_full_text(definition):
    strip_config = json.loads(definition) | {
        "normalizer": {"type": "Strip", "strip_left": True, "strip_right": True}
    }
    _assert_same_ids(json.dumps(strip_config), ["  two words ", None, "and three more"])


def test_chunks_cover_each_token_once_and_are_numbered_by_length_bucket(
    spark, definition
):
    rng = random.Random(1)
    rows = [
        (n, " ".join(random_words(rng, size)))
        for n, size in enumerate([1, 5, 21, 22, 300, 40_000])
    ]
    rows += [(7, "x" * 30_000), *EDGE_CASE_DOCUMENTS]
    packed = pack_documents(
        table(spark, rows, clashing="length tokens task rank"), definition, 7, 64
    ).collect()

    expected = [
        (doc_id, *chunk)
        for doc_id, text in rows
        for chunk in _expected_chunks(definition, text, 7, 64)
    ]
    actual = [
        (
            c.doc_id,
            c.doc_tokens,
            c.start,
            tuple(unpack_token_ids(c.tokens, c.length).tolist()),
        )
        for c in packed
    ]
    assert_rows_equal(actual, expected)
    packed.sort(key=lambda chunk: (-chunk.length, chunk.bucket_index))
    assert [chunk.sequence_id for chunk in packed] == list(range(len(packed)))
    for _, bucket in groupby(packed, lambda chunk: chunk.length):
        assert all(chunk.bucket_index == i for i, chunk in enumerate(bucket))


def test_handles_empty_input_and_rejects_invalid_parameters(spark, definition):
    assert pack_documents(table(spark, []), definition, 0).isEmpty()
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(table(spark, []), definition, 0, 1000)
    with pytest.raises(ValueError, match="vocabulary"):
        pack_documents(table(spark, []), definition, 70_000)


def test_sample_corpus_checksums_match_reference_token_ids(spark, definition):
    expected = [
        (
            row["doc_id"],
            start,
            len(ids),
            zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
            doc_tokens,
            0,
        )
        for row in read_rows(sample_dir("sf0.001"), "documents")
        for doc_tokens, start, ids in _expected_chunks(definition, row["text"], 0, 1024)
    ]
    assert_rows_equal(
        queries.packed_sequences(spark, sample_dir("sf0.001")).drop(
            "sequence_id", "bucket_index"
        ),
        expected,
    )
