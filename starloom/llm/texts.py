"""Convert Arrow text columns to NumPy arrays of bytes and word hashes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.llm.arrays import (
    lengths_to_offsets,
    chunk_by_size,
    mix_hash,
    places,
    sum_runs,
)

WHITE_SPACE = " \t\n\v\f\r"

# Sized so that the arrays built from one slice of text fit in the CPU cache.
SLICE_BYTES = 1 << 19


@dataclass(frozen=True)
class HashedSymbols:
    """64-bit word or character hashes for a batch of texts. Text ``i`` spans ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.hashes[start:stop] for start, stop in pairwise(self.bounds.tolist())
        )


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most ``max_bytes`` of ``text``. An oversized text gets its own batch."""
    for batch in batches:
        for row_slice in chunk_by_size(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy() + 1, max_bytes
        ):
            yield batch[row_slice]


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and their offsets. Nulls are treated as empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each slice of ``values`` between consecutive ``bounds``."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(bounds) - 1,
        [None, offsets, pa.py_buffer(values.view(np.uint8))],
    )


def hash_words(texts: pa.Array, separators: str = WHITE_SPACE) -> HashedSymbols:
    """Split each text on runs of the ASCII ``separators`` and hash the words. Nulls are treated as empty."""
    data, text_offsets = get_utf8_buffers(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", separators[0])
    )
    padded = data.tobytes() + separators[0].encode() * 8
    in_word = np.frombuffer(
        padded.translate(bytes(chr(byte) not in separators for byte in range(256))),
        bool,
    )
    word_boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = word_boundaries[::2]
    ends = word_boundaries[1::2]

    # Read each word in 8-byte chunks; the shift discards any bytes past the end of the word.
    chunk_counts = (ends - starts + 7) >> 3
    offsets = np.repeat(starts, chunk_counts) + 8 * places(chunk_counts)
    remaining = np.repeat(ends, chunk_counts) - offsets
    chunks = np.ndarray(len(data), "<u8", padded, strides=(1,))[offsets]
    chunks <<= (8 * np.maximum(8 - remaining, 0)).view(np.uint64)
    return HashedSymbols(
        sum_runs(mix_hash(chunks, remaining), chunk_counts),
        np.searchsorted(starts, text_offsets),
    )


def hash_characters(texts: pa.Array) -> HashedSymbols:
    """Trim ASCII whitespace from each text and hash its code points. Nulls are treated as empty."""
    trimmed = pc.ascii_trim_whitespace(texts.fill_null(""))
    chars = np.frombuffer("".join(trimmed.to_pylist()).encode("utf-32-le"), "<u4")
    return HashedSymbols(
        mix_hash(chars.astype(np.uint64), 1),
        lengths_to_offsets(pc.utf8_length(trimmed).to_numpy()),
    )
