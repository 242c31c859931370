"""Test the language model's sampler against enumerated seatings and its scores against a plain Python reference."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from starloom.llm import queries
from starloom.llm.language_model import seating
from starloom.llm.language_model.corpus import encode_corpus
from starloom.llm.language_model.scoring import score_documents
from starloom.llm.language_model.seating import LevelParams
from starloom.llm.language_model.training import TrainingConfig, fit_model
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    random_words,
    sample_dir,
    table,
    split_words,
)
from tests.support.compare import assert_rows_equal, read_rows

END = " end"
FAST_SETTINGS = TrainingConfig(burn_in=0, samples=2, shard_tokens=1500)


def _tokenize(text):
    return [*split_words(text), END]


def _table_count_probabilities(level, customer_counts, parent_probs):
    """Compute the exact distribution of per-dish table counts in the Chinese restaurant process."""
    states = {(0,) * len(customer_counts): 1.0}
    for dish, customers in enumerate(customer_counts):
        for seated in range(customers):
            prev_states, states = states, defaultdict(float)
            for tables, weight in prev_states.items():
                with_new_table = tuple(
                    count + (i == dish) for i, count in enumerate(tables)
                )
                states[with_new_table] += (
                    weight
                    * (level.strength + level.discount * sum(tables))
                    * parent_probs[dish]
                )
                states[tables] += weight * (seated - level.discount * tables[dish])
    return {tables: weight / sum(states.values()) for tables, weight in states.items()}


def _expected_base_rows(rows, is_held_out):
    counts = Counter(
        token
        for doc_id, text in rows
        if not is_held_out(doc_id)
        for token in _tokenize(text)
    )
    denominator = counts.total() + 0.5 * (len(counts) + 1)
    for doc_id, text in rows:
        token_counts = [counts[token] for token in _tokenize(text)]
        base_score = math.fsum(
            math.log10((count + 0.5) / denominator) for count in token_counts
        )
        yield doc_id, is_held_out(doc_id), len(token_counts), np.count_nonzero(
            token_counts
        ), round(base_score, 5)


def _select_base_columns(scores):
    return [
        (row.doc_id, row.held_out, row.n_tokens, row.n_known, round(row.base_score, 5))
        for row in scores
    ]


def test_sampler_matches_chinese_restaurant_process_distribution():
    level = LevelParams(0.6, 1.5)
    rng = np.random.default_rng(0)
    customer_counts = [4, 3, 1]
    parent_probs = [0.5, 0.1, 0.2]
    n_chains = 20_000
    tables = np.ones((n_chains, 3), int)
    for _ in range(15):
        rates = np.outer(level.draw_rates(tables.sum(axis=1), rng), parent_probs)
        tables = level.draw_tables(
            np.tile(customer_counts, n_chains), rates.ravel(), rng
        ).reshape(-1, 3)
    state_counts = Counter(map(tuple, tables.tolist()))
    for state, probability in _table_count_probabilities(
        level, customer_counts, parent_probs
    ).items():
        assert state_counts[state] / n_chains == pytest.approx(probability, abs=0.012)


@pytest.mark.parametrize("rate", [0.01, 30.0, 3000.0])
def test_chunked_sampling_shifts_mean_by_at_most_one_table_per_chunk(monkeypatch, rate):
    def sample_mean_tables():
        return (
            LevelParams(0.8, 1.0)
            .draw_tables(
                np.full(3000, 1800), np.full(3000, rate), np.random.default_rng(0)
            )
            .mean()
        )

    chunked_mean = sample_mean_tables()
    monkeypatch.setattr(seating, "ROOM", 2000)
    assert chunked_mean == pytest.approx(sample_mean_tables(), abs=4)


def test_probabilities_are_exact_when_only_one_seating_is_possible(spark):
    corpus = encode_corpus(
        table(spark, [(1, "a B"), (2, "b new")]), held_out="doc_id = 2"
    )
    with fit_model(corpus, FAST_SETTINGS) as model:
        scores = score_documents(corpus, model)
    p_unknown = (1 + 0.6 * 3) / 4 / (1 + 3)
    p_known = (1 - 0.6) / (1 + 3) + p_unknown
    backoff = (1 + 0.8) / (1 + 1)
    p_seen = (1 - 0.8) / (1 + 1) + backoff * p_known
    expected = {
        1: 3 * math.log10(p_seen),
        2: math.log10(backoff * p_known * backoff * p_unknown * p_known),
    }
    assert dict(scores.select("doc_id", "score").collect()) == pytest.approx(
        expected, rel=1e-6
    )


def test_counts_are_exact_and_scores_are_independent_of_partitioning(spark):
    rng = random.Random(9)
    rows = [(n, " ".join(random_words(rng, rng.randrange(200), 12))) for n in range(60)]
    rows += [(60, "w1 W2 " * 40_000), *EDGE_CASE_DOCUMENTS]
    corpus = encode_corpus(
        table(spark, rows, clashing="block words score"),
        "doc_id % 4 = 0",
        block_bytes=3000,
    )
    with fit_model(corpus, FAST_SETTINGS) as model:
        scores = score_documents(corpus, model).collect()
    assert model.shards > 2 and corpus.block_count > 5
    assert_rows_equal(
        _select_base_columns(scores),
        _expected_base_rows(
            rows, lambda doc_id: doc_id is not None and doc_id % 4 == 0
        ),
    )
    assert all(
        row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))
        for row in scores
    )

    coalesced_corpus = encode_corpus(table(spark, rows).coalesce(1), "doc_id % 4 = 0")
    with fit_model(coalesced_corpus, FAST_SETTINGS) as model:
        assert_rows_equal(score_documents(coalesced_corpus, model), scores)


def test_text_probabilities_sum_to_one(spark):
    train_texts = [""] * 700 + ["a"] * 40 + ["b"] * 25 + ["a b"] * 3
    texts = frontier = [""]
    for _ in range(7):
        frontier = [
            f"{text} {word}" for text in frontier for word in ("a", "b", "unknown")
        ]
        texts = texts + frontier
    with fit_model(
        encode_corpus(table(spark, enumerate(train_texts))),
        TrainingConfig(burn_in=1, samples=2),
    ) as model:
        scores = score_documents(encode_corpus(table(spark, enumerate(texts))), model)
    assert scores.selectExpr("sum(pow(10, score))").first()[0] == pytest.approx(
        1, abs=1e-5
    )


@pytest.mark.parametrize("rows", [[], [(1, "nothing to learn from")]])
def test_empty_training_set_treats_all_words_as_unknown(spark, rows):
    corpus = encode_corpus(table(spark, rows), held_out="true")
    with fit_model(corpus, TrainingConfig(burn_in=0, samples=1)) as model:
        assert_rows_equal(
            score_documents(corpus, model), [(1, True, 5, 0, 0.0, 0.0, 1.0)] * len(rows)
        )


def test_model_outperforms_unigram_baseline_on_structured_held_out_text(spark):
    rng = random.Random(10)

    def generate_markov_text():
        state = 0
        return " ".join(
            f"s{(state := (3 * state + rng.choice([1, 2])) % 101)}" for _ in range(200)
        )

    corpus = encode_corpus(
        table(spark, [(n, generate_markov_text()) for n in range(100)]),
        held_out="doc_id >= 80",
    )
    with fit_model(corpus, TrainingConfig(burn_in=1, samples=1)) as model:
        held_out = score_documents(corpus, model).filter("held_out").collect()
    assert all(
        2 < row.perplexity < 2.3 and row.base_score < 4 * row.score for row in held_out
    )


def test_sample_corpus_counts_match_training_documents(spark):
    rows = [
        (row["doc_id"], row["text"]) for row in read_rows(sample_dir(), "documents")
    ]
    scores = queries.document_perplexities(spark, sample_dir()).collect()
    assert_rows_equal(
        _select_base_columns(scores),
        _expected_base_rows(rows, lambda doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 1),
    )
    assert {row.train_tokens for row in scores} == {
        sum(row.n_tokens for row in scores if not row.held_out)
    }
    assert sum(row.score - row.base_score for row in scores if row.held_out) > 0
