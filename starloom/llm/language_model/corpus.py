"""Encode documents as blocks of token ids.

Text is split on ASCII whitespace, A to Z are lowercased, and an EOS token is appended to each document. EOS also serves
as the context for a document's first word. Across blocks, words are identified by their 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from starloom.llm.arrays import mix_hash
from starloom.llm.language_model.parcels import single_row_table, unpack_records
from starloom.llm.scratch import Checkpoint
from starloom.llm.texts import hash_words, split_text_batches

EOS_TOKEN = 0

_BLOCK_COLUMNS = """block bigint, words binary, tokens binary,
                    documents array<struct<doc_id: bigint, held_out: boolean, n_tokens: bigint>>"""


@dataclass(frozen=True)
class Corpus:
    """An encoded corpus, checkpointed with one block per row."""

    blocks: DataFrame
    block_count: int
    training_tokens: int


def encode_corpus(
    documents: DataFrame, held_out: str = "false", block_bytes: int = 16 << 20
) -> Corpus:
    """Encode all rows into blocks of at most ``block_bytes`` of text. An oversized document gets its own block.

    Rows matching the SQL expression ``held_out`` are excluded from training. Null text is treated as empty and produces
    only the EOS token. Every row is counted, including duplicates and rows with null or repeated ids. Other columns are
    ignored, and empty input produces no blocks.
    """
    rows = documents.selectExpr(
        "CAST(doc_id AS bigint) AS doc_id", f"({held_out}) IS TRUE AS held_out", "text"
    )
    training_tokens_expr = "aggregate(documents, 0L, (sum, document) -> sum + if(document.held_out, 0, document.n_tokens))"
    blocks = rows.mapInArrow(partial(_encode_blocks, block_bytes), _BLOCK_COLUMNS)
    checkpoint = Checkpoint(
        blocks, blocks="count(*)", training=f"coalesce(sum({training_tokens_expr}), 0)"
    )
    return Corpus(
        checkpoint.rows, checkpoint.totals["blocks"], checkpoint.totals["training"]
    )


def hash_bigrams(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hash each (context, word) pair."""
    return mix_hash(mix_hash(contexts, 1) + words)


class Block:
    """A deserialized block: metadata for its ``documents``, distinct hashed ``words``, and ``tokens`` indexing ``words``."""

    def __init__(self, row: pa.RecordBatch | pa.Table):
        self.number = row["block"][0].as_py()
        self.documents = pa.RecordBatch.from_struct_array(row["documents"][0].values)
        self.words = unpack_records(row["words"], np.uint64)
        self.tokens = (
            unpack_records(row["tokens"], np.uint8)
            .reshape(4, -1)
            .T.copy()
            .view("<u4")
            .ravel()
        )

    def pair_codes(self) -> np.ndarray:
        """Pack each token and its predecessor into a 64-bit bigram code."""
        return np.roll(self.tokens, 1).astype(np.int64) << 32 | self.tokens

    def is_training(self) -> np.ndarray:
        return np.repeat(
            ~self.documents["held_out"].to_numpy(zero_copy_only=False),
            self.documents["n_tokens"],
        )

    @staticmethod
    def split(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Unpack bigram codes into context and word indices into ``words``."""
        return codes >> 32, codes & 0xFFFFFFFF

    def hashes(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        context_ids, word_ids = self.split(codes)
        return self.words[context_ids], self.words[word_ids]


def _encode_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block_number, batch in enumerate(split_text_batches(batches, block_bytes)):
        hashes, lengths = [], []
        for chunk in split_text_batches([batch]):
            words = hash_words(pc.ascii_lower(chunk["text"]))
            hashes.append(np.insert(words.hashes, words.bounds[1:], EOS_TOKEN))
            lengths.append(words.lengths + 1)
        encoded = pa.chunked_array(hashes).dictionary_encode().combine_chunks()

        # Assign low ids to frequent words and store the ids as separate byte planes to improve compression.
        frequency_order = np.argsort(-np.bincount(encoded.indices), kind="stable")
        tokens = np.argsort(frequency_order).astype("<u4")[encoded.indices.to_numpy()]
        block = single_row_table(
            block=TaskContext.get().partitionId() << 32 | block_number,
            words=encoded.dictionary.to_numpy()[frequency_order],
            tokens=tokens.view(np.uint8).reshape(-1, 4).T,
        )
        documents = (
            batch.drop_columns("text")
            .append_column("n_tokens", np.concatenate(lengths))
            .to_struct_array()
        )
        yield from block.append_column(
            "documents", pa.ListArray.from_arrays([0, len(batch)], documents)
        ).to_batches()
