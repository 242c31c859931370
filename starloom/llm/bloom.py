"""A bounded-size Bloom filter over 64-bit hashes, built with Spark and probed with NumPy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from starloom.llm.arrays import mix_hash
from starloom.operators.frames import to_aliased_columns

# 32 MiB. Above four million hashes the false positive rate increases, but there are never false negatives.
MAX_WORDS = 1 << 22
_NUM_HASHES = 4


def build_bloom_filter(hashes_df: DataFrame, num_items: int) -> Broadcast:
    """Build and broadcast a Bloom filter from a single-column DataFrame of ``num_items`` hashes.

    Allocates at least 64 bits per item, up to the ``MAX_WORDS`` limit.
    """
    num_words = min(MAX_WORDS, 1 << num_items.bit_length())

    def compute_bit_masks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch[0].to_numpy().view(np.uint64)
            for _ in range(_NUM_HASHES):
                word_indexes, bit_masks = _bit_position(hashes, num_words)
                yield pa.record_batch(
                    {"word": word_indexes, "bit": bit_masks.view(np.int64)}
                )
                hashes = mix_hash(hashes)

    bit_masks_df = hashes_df.mapInArrow(compute_bit_masks, "word bigint, bit bigint")
    nonzero_words = (
        bit_masks_df.groupBy("word")
        .agg(*to_aliased_columns(bits="bit_or(bit)"))
        .toArrow()
    )
    bitset = np.zeros(num_words, np.uint64)
    bitset[nonzero_words["word"].to_numpy()] = (
        nonzero_words["bits"].to_numpy().view(np.uint64)
    )
    return hashes_df.sparkSession.sparkContext.broadcast(bitset)


def probe_bloom_filter(bitset: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indexes of all ``hashes`` that may be in the filter, including false positives."""
    indexes = np.arange(len(hashes))
    for _ in range(_NUM_HASHES):
        word_indexes, bit_masks = _bit_position(hashes, len(bitset))
        matches = np.flatnonzero(bitset[word_indexes] & bit_masks != 0)
        indexes = indexes[matches]
        hashes = mix_hash(hashes[matches])
    return indexes


def _bit_position(hashes: np.ndarray, num_words: int) -> tuple[np.ndarray, np.ndarray]:
    return hashes.view(np.int64) & (num_words - 1), np.uint64(1) << (hashes >> 58)
