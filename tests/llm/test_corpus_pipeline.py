"""Tests for the corpus pipeline, running each stage on the previous stage's output."""

import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from starloom.llm.packing import unpack_token_ids
from starloom.llm.queries import read_tokenizer
from tests.llm.support import EDGE_CASE_DOCUMENTS, table
from tests.support.compare import assert_rows_equal

CORPUS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
SYLLABLES = ["the", "an", "or", "ing", "st", "re", "on", "ly"]


def _random_text(rng, num_words):
    return " ".join("".join(rng.choices(SYLLABLES, k=3)) for _ in range(num_words))


def _store(spark, directory, rows, benchmark_items):
    table(spark, rows, CORPUS_SCHEMA, clashing="score row kept").write.parquet(
        f"{directory}/documents.parquet"
    )
    table(
        spark, enumerate(benchmark_items), "item_id bigint, text string"
    ).write.parquet(f"{directory}/benchmark.parquet")
    return spark.read.parquet(f"{directory}/documents.parquet")


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    rng = random.Random(11)
    original = _random_text(rng, 400)
    footer = _random_text(rng, 9)
    item = _random_text(rng, 20)
    unique_text = _random_text(rng, 30)
    texts = {
        1: f"{original}\n{footer}",
        2: f"{unique_text}\n{footer} again",
        3: f"{original}\n{footer}",
        4: f"three more words {original}",
        5: f"{_random_text(rng, 50)} {item.upper()}",
        6: "漢字だけの文書",
        7: "12345",
        8: None,
        9: "",
        10: _random_text(rng, 20_000),
        None: _random_text(rng, 15),
    }
    rows = [
        (n, text, "en" if n in (1, 10) else None, None, text and len(text) or None)
        for n, text in texts.items()
    ]
    docs = input_docs = _store(spark, tmp_path, [*rows, rows[1]], [item])

    ids_by_stage = [
        [1, 2, 2, 3, 4, 5, 10, None],
        [1, 2, 2, 4, 5, 10, None],
        [1, 2, 5, 10, None],
        [1, 2, 10, None],
    ]
    for (name, stage), expected_ids in zip(corpus_pipeline.STAGES, ids_by_stage):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.dtypes == input_docs.dtypes
        actual = docs.selectExpr("doc_id", "n_chars = length(text)", "score")
        assert_rows_equal(actual, [(doc_id, True, "extra") for doc_id in expected_ids])

    tokenizer = Tokenizer.from_str(read_tokenizer())
    token_ids = {}
    for segment in corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect():
        token_ids.setdefault(segment.doc_id, []).extend(
            unpack_token_ids(segment.tokens, segment.length)
        )
    decoded = {
        doc_id: tokenizer.decode(tokens[:-1]) for doc_id, tokens in token_ids.items()
    }
    assert decoded == {1: texts[1], 2: unique_text, 10: texts[10], None: texts[None]}


@pytest.mark.parametrize(
    ("name", "copies"), [("line_dedup", 2), ("near_dedup", 1), ("decontamination", 2)]
)
def test_downstream_stages_preserve_edge_case_rows(spark, tmp_path, name, copies):
    rows = [(doc_id, text, None, None, None) for doc_id, text in EDGE_CASE_DOCUMENTS]
    actual = dict(corpus_pipeline.STAGES)[name](
        spark, _store(spark, tmp_path, rows, [None, ""]), str(tmp_path)
    )
    assert_rows_equal(
        actual,
        [(*row, "extra", "extra", "extra") for row in rows[:-2] + rows[-1:] * copies],
    )


def test_language_filter_without_labels_keeps_texts_with_letters(spark):
    rows = [
        (1, "é", None, None, 1),
        (2, "1", None, None, 1),
        (3, None, None, None, None),
    ]
    assert_rows_equal(
        corpus_pipeline.filter_languages(spark, table(spark, rows, CORPUS_SCHEMA), ""),
        rows[:1],
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    _store(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
