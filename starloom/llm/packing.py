"""Sequence packing by power-of-two decomposition (Pouransari et al., "Dataset Decomposition", NeurIPS 2024).

A document of 2,373 tokens is split into training sequences of length 1024, 1024, 256, 64, 4 and 1. Sequences of equal
length form a bucket from which batches are sampled. Sequences are never padded and never cross document boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import lengths_to_offsets
from starloom.llm.scratch import Checkpoint, setting
from starloom.llm.texts import binary_column
from starloom.llm.tokenizing import Encoder

# Cap the Arrow batch size, because encoding uses many times the text's size in memory.
_ENCODE_BATCH_BYTES = 8 << 20
_MAX_BROADCAST_COUNTS = 10_000_000


def pack_documents(
    documents: DataFrame, tokenizer: str, end_id: int, max_length: int = 1024
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the tokens into sequences with power-of-two lengths.

    ``tokenizer`` is a ``tokenizers`` definition as a JSON string. Returns one row per sequence:

    * ``doc_id``, the document's token count ``doc_tokens``, and the sequence's ``start`` offset and ``length``;
    * ``tokens``, the packed token ids, which ``unpack_token_ids`` decodes;
    * ``sequence_id``, consecutive from 0, ordered by descending length and then by read order;
    * ``bucket_index``, the index within the bucket, so ``bucket_index div n`` forms batches of n same-length sequences.

    Buckets are stored in separate partition directories, and token data is never shuffled. Texts are never truncated.
    A null text is treated as empty and produces only the end token. Every row is packed, even if its id is null or
    duplicated. Other columns are ignored, and empty input produces no sequences.
    """
    if max_length.bit_count() != 1 or max_length < 0:
        raise ValueError("max_length must be a power of two")
    if not 0 <= end_id < Encoder(tokenizer).vocabulary_size:
        raise ValueError("end_id is not in the vocabulary")
    lengths = [1 << power for power in reversed(range(max_length.bit_length()))]
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer}
    )
    tokenize = partial(
        _tokenize_and_split, tokenizer_broadcast, end_id, np.array(lengths)
    )
    schema = "doc_id bigint, doc_tokens bigint, start bigint, tokens binary, task int, rank bigint, length bigint"
    texts = documents.selectExpr("CAST(doc_id AS bigint) AS doc_id", "text")
    counts = {
        f"longer_than_{length}": f"count_if(length > {length})" for length in lengths
    }
    with setting(
        documents.sparkSession,
        "spark.sql.execution.arrow.maxBytesPerBatch",
        _ENCODE_BATCH_BYTES,
    ):
        buckets = Checkpoint(
            texts.mapInArrow(tokenize, schema),
            "length",
            tasks="coalesce(max(task), 0) + 1",
            **counts,
        )

    # Ranks are local to each task. Cumulative counts per bucket and task give the offsets that make them bucket-wide.
    offset_expr = (
        "sum(count) OVER (PARTITION BY length ORDER BY task) - count AS earlier"
    )
    offsets = (
        buckets.rows.groupBy("length", "task")
        .count()
        .selectExpr("length", "task", offset_expr)
    )
    if buckets.totals["tasks"] * len(lengths) <= _MAX_BROADCAST_COUNTS:
        offsets = F.broadcast(offsets)
    bucket_starts = ", ".join(
        f"{length}L, {buckets.totals[f'longer_than_{length}']}L" for length in lengths
    )
    return buckets.rows.join(offsets, ["length", "task"]).selectExpr(
        "doc_id",
        "doc_tokens",
        "start",
        "length",
        "tokens",
        f"map({bucket_starts})[length] + earlier + rank AS sequence_id",
        "earlier + rank AS bucket_index",
    )


def unpack_token_ids(tokens: bytes, length: int) -> np.ndarray:
    """Decode a sequence's token ids, stored as little-endian uint16 if the vocabulary fits and uint32 otherwise."""
    return np.frombuffer(tokens, f"<u{len(tokens) // length}")


def _get_worker_encoder(shared: Broadcast) -> Encoder:
    """Return the worker's encoder, stored on the broadcast value so that its word cache is reused across tasks."""
    if "encoder" not in shared.value:
        shared.value["encoder"] = Encoder(shared.value["definition"])
    return shared.value["encoder"]


def _tokenize_and_split(
    shared: Broadcast,
    end_id: int,
    lengths: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder = _get_worker_encoder(shared)
    bucket_sizes = np.zeros(len(lengths), np.int64)
    for batch in batches:
        token_ids, doc_offsets = encoder.encode(batch["text"])
        token_ids = np.insert(token_ids, doc_offsets[1:], end_id)
        doc_tokens = np.diff(doc_offsets) + 1

        # Count sequences per document and length: as many full-length ones as fit, then one per set bit of the rest.
        counts = doc_tokens[:, None] // lengths
        counts[:, 1:] %= 2
        doc_indices, bucket_ids = np.divmod(
            np.repeat(np.arange(counts.size), counts.ravel()), len(lengths)
        )
        sequence_offsets = lengths_to_offsets(lengths[bucket_ids])
        ranks = np.empty(len(bucket_ids), np.int64)
        for bucket_id, n_sequences in enumerate(counts.sum(axis=0)):
            ranks[bucket_ids == bucket_id] = bucket_sizes[bucket_id] + np.arange(
                n_sequences
            )
            bucket_sizes[bucket_id] += n_sequences
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "doc_tokens": doc_tokens[doc_indices],
                "start": sequence_offsets[:-1]
                - lengths_to_offsets(doc_tokens)[doc_indices],
                "tokens": binary_column(token_ids, sequence_offsets),
                "task": np.full(
                    len(bucket_ids), TaskContext.get().partitionId(), np.int32
                ),
                "rank": ranks,
                "length": lengths[bucket_ids],
            }
        )
