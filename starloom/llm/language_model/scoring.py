"""Score documents with a fitted model.

No part of the model is broadcast. Each block looks up its distinct words and bigrams in the model shards and then
scores its tokens locally, so even a frequent key is requested only once per block.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starloom.llm.arrays import lengths_to_offsets, distinct, find
from starloom.llm.language_model.corpus import Block, Corpus, hash_bigrams
from starloom.llm.language_model.parcels import (
    MESSAGE_SCHEMA,
    ShardRouter,
    flat_map_messages,
    cogroup_apply,
    make_records,
    build_replies,
    unpack_records,
)
from starloom.llm.language_model.training import (
    BIGRAM_MASS_DTYPE,
    SHORT_KEY_DTYPE,
    Model,
    RootStats,
    TrainingConfig,
    emit_bigram_masses,
)
from starloom.llm.scratch import Checkpoint

_WORD_DTYPE = np.dtype("u8")


def score_documents(corpus: Corpus, model: Model, smoothing: float = 0.5) -> DataFrame:
    """Return one row per encoded document with ``doc_id``, ``held_out``, ``n_tokens`` and these metrics:

    * ``score``: the log10 probability of its tokens, with each token's probability averaged over the model's samples.
    * ``perplexity``: the per-token perplexity derived from ``score``.
    * ``n_known``: the number of its tokens seen in training.
    * ``base_score``: the log10 probability under a unigram baseline with additive ``smoothing``.

    The result does not depend on the model's checkpoints, so they can be released once this returns.
    """
    scorer = _Scorer(
        model.settings, model.shards, model.training_tokens, model.roots, smoothing
    )
    bigrams = model.singles.rows.union(
        flat_map_messages(model.dishes.rows, scorer.list_dishes)
    )
    requests = flat_map_messages(corpus.blocks, scorer.ask_for_pairs)
    bigram_replies = Checkpoint(
        cogroup_apply(
            bigrams,
            requests,
            "shard",
            model.shards,
            scorer.answer_pairs,
            MESSAGE_SCHEMA,
        )
    ).rows

    vocabulary = model.vocabulary.rows.filter("sender IS NULL")
    requests = flat_map_messages(
        corpus.blocks.select("block", "words"), scorer.ask_for_words
    )
    word_replies = Checkpoint(
        cogroup_apply(
            vocabulary,
            requests,
            "shard",
            model.shards,
            scorer.answer_words,
            MESSAGE_SCHEMA,
        )
    ).rows

    replies = bigram_replies.selectExpr("*", "true AS is_pair").union(
        word_replies.selectExpr("*", "false")
    )
    schema = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double"
    block_replies = replies.withColumnRenamed("sender", "block")
    scores = cogroup_apply(
        corpus.blocks, block_replies, "block", corpus.block_count, scorer.score, schema
    )
    return scores.selectExpr("*", "pow(10, -score / n_tokens) AS perplexity")


@dataclass(frozen=True)
class _Scorer:
    settings: TrainingConfig
    shards: int
    training_tokens: int
    roots: list[RootStats]
    smoothing: float

    @property
    def _word_facts(self) -> np.dtype:
        return np.dtype(
            [
                (name, self.settings.entry[name])
                for name in ("count", "context_tables", "root_mass")
            ]
        )

    def list_dishes(self, row: pa.RecordBatch) -> pa.RecordBatch:
        # A bigram's probability is linear in its own table count, so the mean count can be used for all samples.
        bigrams = unpack_records(row["dishes"], self.settings.dish)
        mean_tables = bigrams["sampled_tables"] / self.settings.samples
        return emit_bigram_masses(
            bigrams,
            bigrams["customers"] - self.settings.contexts.discount * mean_tables,
            self.shards,
        )

    def ask_for_pairs(self, row: pa.RecordBatch) -> pa.RecordBatch:
        block = Block(row)
        keys = hash_bigrams(*block.hashes(distinct(block.pair_codes())))
        return ShardRouter(keys, self.shards).send(
            block.number, make_records(SHORT_KEY_DTYPE, low=keys, high=keys >> 32)
        )

    def answer_pairs(self, bigram_messages: pa.Table, requests: pa.Table) -> pa.Table:
        bigrams = unpack_records(bigram_messages["records"], BIGRAM_MASS_DTYPE)
        request_records = unpack_records(requests["records"], SHORT_KEY_DTYPE)
        model_keys, request_keys = (
            pa.array(keys["high"].astype(np.int64) << 32 | keys["low"])
            for keys in (bigrams, request_records)
        )
        indices = (
            pc.index_in(request_keys, model_keys).fill_null(len(bigrams)).to_numpy()
        )
        return build_replies(
            requests,
            SHORT_KEY_DTYPE,
            np.append(bigrams["mass"], np.float32(0))[indices],
        )

    def ask_for_words(self, row: pa.RecordBatch) -> pa.RecordBatch:
        words = unpack_records(row["words"], _WORD_DTYPE)
        return ShardRouter(words, self.shards).send(row["block"][0].as_py(), words)

    def answer_words(self, row: pa.Table, requests: pa.Table) -> pa.Table:
        entries = unpack_records(row["records"], self.settings.entry)
        word_stats = np.zeros(len(entries) + 1, self._word_facts)
        word_stats[:-1] = entries[list(self._word_facts.names)]
        indices = find(
            np.ascontiguousarray(entries["word"]),
            unpack_records(requests["records"], _WORD_DTYPE),
        )
        return build_replies(requests, _WORD_DTYPE, word_stats.take(indices))

    def score(self, row: pa.Table, replies: pa.Table) -> pa.Table:
        block = Block(row)
        is_bigram = replies["is_pair"].to_numpy()
        codes, bigram_indices = np.unique(block.pair_codes(), return_inverse=True)
        mass = ShardRouter(hash_bigrams(*block.hashes(codes)), self.shards).receive(
            replies.filter(is_bigram), np.float32
        )
        word_stats = ShardRouter(block.words, self.shards).receive(
            replies.filter(~is_bigram), self._word_facts
        )

        # Every occurrence of a word is followed by one token, so its count equals its customer count as a context.
        context_ids, word_ids = block.split(codes)
        context_counts = word_stats["count"][context_ids]
        probability = np.zeros(len(codes))
        for sample, root in enumerate(self.roots):
            table_counts = word_stats["context_tables"][context_ids, sample]
            parent_probability = root.probability(word_stats["root_mass"][:, sample])
            probability += self.settings.contexts.probability(
                mass, context_counts, table_counts, parent_probability[word_ids]
            ) / len(self.roots)

        vocab_size = self.roots[0].words + 1
        unigram_probability = (word_stats["count"] + self.smoothing) / (
            self.training_tokens + self.smoothing * vocab_size
        )
        doc_starts = lengths_to_offsets(block.documents["n_tokens"])[:-1]
        metrics = {
            "n_known": np.add.reduceat(
                (word_stats["count"] > 0)[block.tokens], doc_starts, dtype=np.int64
            ),
            "base_score": np.add.reduceat(
                np.log10(unigram_probability)[block.tokens], doc_starts
            ),
            "score": np.add.reduceat(np.log10(probability)[bigram_indices], doc_starts),
        }
        return pa.table(
            dict(zip(block.documents.column_names, block.documents.columns)) | metrics
        )
