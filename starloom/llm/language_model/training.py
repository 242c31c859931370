"""Train a hierarchical Pitman-Yor bigram language model with distributed Gibbs sampling.

In Chinese restaurant process terms, each context word has its own restaurant, and all of them share the root (unigram)
restaurant as their parent. A dish is a distinct bigram, and its customers are the occurrences of that bigram.

The sampler state is stored in two sharded datasets. *Dishes* are partitioned by the combined hash of context and word,
so that frequent contexts and bigrams do not cause skew. The *vocabulary* stores each word's totals as a context and its
counts in the root. Each sweep resamples the bigram table counts and sends them to the vocabulary shards. Each table is
a customer of the root, which is resampled next and returns the values needed for the following sweep. The root
probabilities stay fixed while the bigrams are resampled, as is usual in distributed Gibbs sampling.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa

from starloom.llm.arrays import find_run_starts
from starloom.llm.language_model.corpus import Block, Corpus, hash_bigrams
from starloom.llm.language_model.parcels import (
    MESSAGE_SCHEMA,
    ShardRouter,
    flat_map_messages,
    group_by_key,
    cogroup_apply,
    single_row_table,
    make_records,
    build_replies,
    unpack_records,
)
from starloom.llm.language_model.seating import LevelParams
from starloom.llm.scratch import Checkpoint
from starloom.operators.frames import union_all

# Within a shard, bigrams are keyed by the low 48 bits of their hash. About four in a billion lookups hit a collision.
SHORT_KEY_DTYPE = np.dtype([("low", "u4"), ("high", "u2")])
BIGRAM_MASS_DTYPE = np.dtype([*SHORT_KEY_DTYPE.descr, ("mass", "f4")])

# A bigram that occurs once always has exactly one table, so it is excluded from the Gibbs sweeps.
_SINGLETON_DTYPE = np.dtype([("context", "u8"), ("word", "u8")])
_BIGRAM_COUNT_DTYPE = np.dtype([*_SINGLETON_DTYPE.descr, ("customers", "u4")])
_WORD_COUNT_DTYPE = np.dtype(
    [("word", "u8"), ("count", "i8"), ("context_tables", "u4"), ("dish_tables", "u4")]
)
_TABLE_COUNT_DTYPE = np.dtype(
    [("word", "u8"), ("context_tables", "i8"), ("dish_tables", "i8")]
)
_REPLY_DTYPE = np.dtype([("context_rate", "f4"), ("root_mass", "f4")])

# Counting bigrams is the largest shuffle. Each pass processes a subset of the shards to limit peak disk usage.
_COUNTING_PASSES = 2


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Predictions are averaged over ``samples`` sweeps after ``burn_in`` initial sweeps.

    One shard is created per ``shard_tokens`` training tokens, which bounds task memory. Training is deterministic for
    a given corpus and configuration, regardless of how the corpus is partitioned.
    """

    contexts: LevelParams = LevelParams(discount=0.8, strength=1.0)
    root: LevelParams = LevelParams(discount=0.6, strength=1.0)
    burn_in: int = 3
    samples: int = 3
    seed: int = 0
    shard_tokens: int = 2_000_000

    def __post_init__(self):
        if self.burn_in < 0 or self.samples < 1:
            raise ValueError("burn_in must be at least 0 and samples at least 1")

    @property
    def dish(self) -> np.dtype:
        """The dtype of a bigram record. ``sampled_tables`` is the running sum of ``tables`` across samples."""
        return np.dtype(
            [
                *_SINGLETON_DTYPE.descr,
                ("customers", "i8"),
                ("tables", "i8"),
                ("sampled_tables", "i8"),
            ]
        )

    @property
    def entry(self) -> np.dtype:
        """The dtype of a vocabulary entry. ``fixed_*`` fields count singletons; the last two fields are per sample."""
        fixed_fields = [
            ("word", "u8"),
            ("count", "i8"),
            ("fixed_context_tables", "i8"),
            ("fixed_dish_tables", "i8"),
        ]
        return np.dtype(
            [
                *fixed_fields,
                ("context_tables", "f4", (self.samples,)),
                ("root_mass", "f4", (self.samples,)),
            ]
        )


@dataclass(frozen=True)
class RootStats:
    """Root restaurant totals for one sweep. The base distribution is uniform over ``words`` plus one unknown word."""

    level: LevelParams
    words: int
    customers: int
    tables: int

    def probability(self, mass: np.ndarray) -> np.ndarray:
        return self.level.probability(
            mass.astype(np.float64), self.customers, self.tables, 1 / (self.words + 1)
        )


@dataclass(frozen=True)
class Model:
    """A fitted model with one ``roots`` entry per sample. As a context manager, it discards its checkpoints on exit."""

    settings: TrainingConfig
    shards: int
    training_tokens: int
    roots: list[RootStats]
    singles: Checkpoint
    dishes: Checkpoint
    vocabulary: Checkpoint

    def __enter__(self) -> Model:
        return self

    def __exit__(self, *exc_info: object) -> None:
        for checkpoint in (self.singles, self.dishes, self.vocabulary):
            checkpoint.discard()


def fit_model(corpus: Corpus, settings: TrainingConfig = TrainingConfig()) -> Model:
    """Fit the model on all tokens outside the held-out documents, initializing each bigram with one table.

    If there are no training documents, the vocabulary is empty and every word gets the unknown-word probability of 1.
    """
    shards = max(1, math.ceil(corpus.training_tokens / settings.shard_tokens))
    with ExitStack() as stack:
        bigrams_df = union_all(
            stack.enter_context(checkpoint).rows
            for checkpoint in _count_in_passes(corpus, settings, shards)
        )
        singletons = Checkpoint(
            flat_map_messages(
                bigrams_df.select("singles"),
                partial(_emit_singleton_masses, settings, shards),
            )
        )
        dishes = Checkpoint(bigrams_df.select("shard", "dishes"))
        counts_by_shard = group_by_key(
            flat_map_messages(bigrams_df, partial(_count_words, settings, shards)),
            "shard",
            shards,
        )
        vocabulary_df = counts_by_shard.applyInArrow(
            lambda messages: _init_vocabulary(settings, messages), MESSAGE_SCHEMA
        )
        vocabulary = Checkpoint(
            vocabulary_df, bytes="coalesce(sum(length(records)), 0)"
        )
    vocab_size = vocabulary.totals["bytes"] // settings.entry.itemsize

    roots = [
        RootStats(settings.root, vocab_size, customers=vocab_size, tables=vocab_size)
    ]
    for iteration in range(1 + settings.burn_in + settings.samples):
        sweep = _GibbsSweep(settings, shards, iteration, roots[-1])
        if iteration:
            with dishes as previous:
                dishes = sweep.reseat_dishes(previous, vocabulary)
        with vocabulary as previous:
            vocabulary = sweep.reseat_root(dishes, previous)
        roots.append(replace(roots[-1], **vocabulary.totals))
    return Model(
        settings,
        shards,
        corpus.training_tokens,
        roots[-settings.samples :],
        singletons,
        dishes,
        vocabulary,
    )


def emit_bigram_masses(
    bigrams: np.ndarray, mass: np.ndarray | float, shards: int
) -> pa.RecordBatch:
    """Build shard messages containing each bigram's short key and discounted count."""
    keys = hash_bigrams(bigrams["context"], bigrams["word"])
    return ShardRouter(keys, shards).send(
        0, make_records(BIGRAM_MASS_DTYPE, low=keys, high=keys >> 32, mass=mass)
    )


@dataclass(frozen=True)
class _GibbsSweep:
    """One Gibbs sweep over both levels. Sweep 0 only samples the root; ``root`` holds the previous sweep's totals."""

    settings: TrainingConfig
    shards: int
    number: int
    root: RootStats

    def reseat_dishes(self, dishes: Checkpoint, vocabulary: Checkpoint) -> Checkpoint:
        dishes_df = dishes.rows.selectExpr("shard AS sender", "dishes")
        replies_df = vocabulary.rows.filter("sender IS NOT NULL")
        schema = "shard bigint, dishes binary"
        return Checkpoint(
            cogroup_apply(
                dishes_df,
                replies_df,
                "sender",
                self.shards,
                self._reseat_dishes,
                schema,
            )
        )

    def reseat_root(self, dishes: Checkpoint, vocabulary: Checkpoint) -> Checkpoint:
        """Resample the root. Rows with a null sender hold the new vocabulary; the rest are replies to bigram shards."""
        table_counts_df = flat_map_messages(dishes.rows, self._report)
        vocabulary_df = vocabulary.rows.filter("sender IS NULL")
        schema = f"{MESSAGE_SCHEMA}, customers bigint, tables bigint"
        resampled_df = cogroup_apply(
            vocabulary_df,
            table_counts_df,
            "shard",
            self.shards,
            self._reseat_root,
            schema,
        )
        return Checkpoint(
            resampled_df,
            customers="coalesce(sum(customers), 0)",
            tables="coalesce(sum(tables), 0)",
        )

    @property
    def _sample(self) -> int:
        """The index of the sample produced by this sweep, negative during burn-in."""
        return self.number - 1 - self.settings.burn_in

    def _random(self, *stream_ids: int) -> np.random.Generator:
        return np.random.default_rng([self.settings.seed, self.number, *stream_ids])

    def _report(self, row: pa.RecordBatch) -> pa.RecordBatch:
        dishes = unpack_records(row["dishes"], self.settings.dish)
        words, context_idx, word_idx = _distinct_words(dishes)
        table_counts = [
            np.bincount(indices, dishes["tables"], len(words))
            for indices in (context_idx, word_idx)
        ]
        records = make_records(
            _TABLE_COUNT_DTYPE,
            word=words,
            context_tables=table_counts[0],
            dish_tables=table_counts[1],
        )
        return ShardRouter(words, self.shards).send(row["shard"][0].as_py(), records)

    def _reseat_dishes(self, row: pa.Table, replies: pa.Table) -> pa.Table:
        shard = row["sender"][0].as_py()
        dishes = unpack_records(row["dishes"], self.settings.dish).copy()
        words, context_idx, word_idx = _distinct_words(dishes)
        word_stats = ShardRouter(words, self.shards).receive(replies, _REPLY_DTYPE)
        rates = (
            word_stats["context_rate"][context_idx]
            * self.root.probability(word_stats["root_mass"])[word_idx]
        )
        dishes["tables"] = self.settings.contexts.draw_tables(
            dishes["customers"], rates, self._random(1, shard)
        )
        if self._sample >= 0:
            dishes["sampled_tables"] += dishes["tables"]
        return single_row_table(shard=shard, dishes=dishes)

    def _reseat_root(self, row: pa.Table, messages: pa.Table) -> pa.Table:
        shard = row["shard"][0].as_py()
        entries = unpack_records(row["records"], self.settings.entry).copy()
        table_counts = unpack_records(messages["records"], _TABLE_COUNT_DTYPE)
        entry_idx = np.searchsorted(
            np.ascontiguousarray(entries["word"]), table_counts["word"]
        )
        context_tables, customers = (
            entries[f"fixed_{field}"]
            + np.bincount(entry_idx, table_counts[field], len(entries)).astype(np.int64)
            for field in ("context_tables", "dish_tables")
        )

        # The root is shared across shards, so every shard must sample the same rate for it.
        root_params = self.root.level
        rng = self._random(2, shard)
        root_rate = root_params.draw_rates(self.root.tables, self._random(3)) / (
            self.root.words + 1
        )
        tables = root_params.draw_tables(
            customers, np.full(len(entries), root_rate), rng
        )
        root_mass = customers - root_params.discount * tables
        if self._sample >= 0:
            entries["context_tables"][:, self._sample] = context_tables
            entries["root_mass"][:, self._sample] = root_mass

        context_rate = self.settings.contexts.draw_rates(context_tables, rng)
        reply_records = make_records(
            _REPLY_DTYPE,
            context_rate=context_rate[entry_idx],
            root_mass=root_mass[entry_idx],
        )
        state = single_row_table(
            shard=shard, records=entries, customers=customers.sum(), tables=tables.sum()
        )
        return pa.concat_tables(
            [build_replies(messages, _TABLE_COUNT_DTYPE, reply_records), state],
            promote_options="default",
        )


def _distinct_words(bigrams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Dictionary-encode the bigrams, returning the distinct words, the context indices and the word indices."""
    encoded = pa.array(
        np.concatenate([bigrams["context"], bigrams["word"]])
    ).dictionary_encode()
    return encoded.dictionary.to_numpy(), *np.split(encoded.indices.to_numpy(), 2)


def _count_in_passes(
    corpus: Corpus, settings: TrainingConfig, shards: int
) -> Iterator[Checkpoint]:
    """Yield one checkpoint per pass with each shard's singleton (``singles``) and repeated (``dishes``) bigrams."""
    counts_df = flat_map_messages(corpus.blocks, partial(_count_bigrams, shards))
    schema = "shard bigint, singles binary, dishes binary"
    for pass_idx in range(min(shards, _COUNTING_PASSES)):
        counts_by_shard = group_by_key(
            counts_df.filter(f"shard % {_COUNTING_PASSES} = {pass_idx}"),
            "shard",
            shards,
        )
        yield Checkpoint(
            counts_by_shard.applyInArrow(
                lambda messages: _merge_counts(settings, messages), schema
            )
        )


def _count_bigrams(shards: int, row: pa.RecordBatch) -> pa.RecordBatch:
    block = Block(row)
    codes, counts = np.unique(
        block.pair_codes()[block.is_training()], return_counts=True
    )
    contexts, words = block.hashes(codes)
    records = make_records(
        _BIGRAM_COUNT_DTYPE, context=contexts, word=words, customers=counts
    )
    return ShardRouter(hash_bigrams(contexts, words), shards).send(
        block.number, records
    )


def _merge_counts(settings: TrainingConfig, messages: pa.Table) -> pa.Table:
    counts = unpack_records(messages["records"], _BIGRAM_COUNT_DTYPE)
    counts = counts.take(np.lexsort([counts["word"], counts["context"]]))
    run_starts = find_run_starts(hash_bigrams(counts["context"], counts["word"]))
    totals = np.add.reduceat(counts["customers"], run_starts, dtype=np.int64)
    singletons = counts.take(run_starts[totals == 1])
    repeated = counts.take(run_starts[totals > 1])
    return single_row_table(
        shard=messages["shard"][0].as_py(),
        singles=make_records(
            _SINGLETON_DTYPE, context=singletons["context"], word=singletons["word"]
        ),
        dishes=make_records(
            settings.dish,
            context=repeated["context"],
            word=repeated["word"],
            customers=totals[totals > 1],
            tables=1,
        ),
    )


def _emit_singleton_masses(
    settings: TrainingConfig, shards: int, row: pa.RecordBatch
) -> pa.RecordBatch:
    return emit_bigram_masses(
        unpack_records(row["singles"], _SINGLETON_DTYPE),
        1 - settings.contexts.discount,
        shards,
    )


def _count_words(
    settings: TrainingConfig, shards: int, row: pa.RecordBatch
) -> pa.RecordBatch:
    """Emit the counts that stay constant across sweeps: word frequencies and singleton table counts."""
    singletons = unpack_records(row["singles"], _SINGLETON_DTYPE)
    dishes = unpack_records(row["dishes"], settings.dish)
    words, context_idx, word_idx = _distinct_words(
        np.concatenate(
            [singletons, dishes[list(_SINGLETON_DTYPE.names)].astype(_SINGLETON_DTYPE)]
        )
    )
    context_tables, dish_tables = (
        np.bincount(indices[: len(singletons)], None, len(words))
        for indices in (context_idx, word_idx)
    )
    counts = dish_tables + np.bincount(
        word_idx[len(singletons) :], dishes["customers"], len(words)
    )
    records = make_records(
        _WORD_COUNT_DTYPE,
        word=words,
        count=counts,
        context_tables=context_tables,
        dish_tables=dish_tables,
    )
    return ShardRouter(words, shards).send(row["shard"][0].as_py(), records)


def _init_vocabulary(settings: TrainingConfig, messages: pa.Table) -> pa.Table:
    word_counts = unpack_records(messages["records"], _WORD_COUNT_DTYPE)
    words, entry_idx = np.unique(word_counts["word"], return_inverse=True)
    entries = make_records(
        settings.entry,
        word=words,
        count=np.bincount(entry_idx, word_counts["count"]),
        fixed_context_tables=np.bincount(entry_idx, word_counts["context_tables"]),
        fixed_dish_tables=np.bincount(entry_idx, word_counts["dish_tables"]),
    )
    return single_row_table(
        shard=messages["shard"][0].as_py(), records=entries
    ).append_column("sender", pa.nulls(1, pa.int64()))
