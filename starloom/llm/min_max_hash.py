"""Min-max hash signatures for sets of word shingles (Ji, Li, Yan, Tian and Zhang, ICDM 2013).

Each permutation yields two values: the set's minimum and maximum. Each matches between two sets with probability equal
to their Jaccard similarity, so a signature needs half as many permutations as MinHash. The two values are sampled from
the union without replacement, which also slightly reduces the estimator's variance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.llm.arrays import lengths_to_offsets, distinct, mix_hash, places
from starloom.llm.texts import HashedSymbols, hash_words

# Permute shingles in batches to bound memory usage on long texts.
_SHINGLES_PER_BATCH = 2048


@dataclass(frozen=True)
class MinMaxHash:
    """Compute LSH signatures of ``bands * rows`` values. Half of the bands hold minima and half hold maxima.

    Two sets with similarity s match in no band with probability about ``(1 - s ** rows) ** bands``. With the defaults,
    that is five in a million at s = 0.8 and 99.7% at s = 0.2.
    """

    bands: int = 40
    rows: int = 6
    seed: int = 0

    def __post_init__(self):
        if self.bands % 2 or not 2 <= self.bands <= 64:
            raise ValueError("bands must be an even number from 2 to 64")

    @cached_property
    def _permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """Multipliers (always odd) and addends. Each pair defines an affine permutation of the 32-bit integers."""
        shape = (2, self.bands * self.rows // 2, 1)
        multipliers, addends = np.random.default_rng(self.seed).integers(
            1 << 32, size=shape, dtype=np.uint32
        )
        return multipliers | 1, addends

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum hash under each permutation, followed by the maximum under each."""
        multipliers, addends = self._permutations
        maxima = np.zeros(len(multipliers), np.uint32)
        minima = ~maxima
        for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
            permuted = multipliers * shingles[
                start : start + _SHINGLES_PER_BATCH
            ].astype(np.uint32)
            permuted += addends
            minima = np.minimum(minima, permuted.min(axis=1))
            maxima = np.maximum(maxima, permuted.max(axis=1))
        return np.concatenate([minima, maxima])

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return one bucket hash per band for each signature, salted so that different bands hash differently."""
        salted = mix_hash(
            signatures.astype(np.uint64), np.arange(self.bands * self.rows)
        )
        return salted.reshape(-1, self.bands, self.rows).sum(axis=2)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Documents match if their sets of ``shingle_words``-word shingles have Jaccard similarity of at least ``threshold``.

    Candidates are compared in blocks of about ``block_documents`` documents, or fewer if they total more than
    ``block_shingles`` shingles. Both limits bound task memory and do not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    hashing: MinMaxHash = MinMaxHash()
    block_documents: int = 512
    block_shingles: int = 1 << 19

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle must have a word, and the threshold must be above 0 and at most 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), so that rounding errors cannot affect a match."""
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()


def shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``shingle_words`` words produces
    a single shingle, and a text with no words produces none.
    """
    words = hash_words(pc.ascii_lower(texts))
    counts = np.maximum(words.lengths - shingle_words + 1, words.lengths > 0)
    starts = np.repeat(words.bounds[:-1], counts) + places(counts)
    ends = np.repeat(words.bounds[1:], counts)
    shingles = np.zeros(len(starts), np.uint64)
    for offset in range(shingle_words):
        shingles += mix_hash(
            words.hashes.take(starts + offset, mode="clip"), offset
        ) * (starts + offset < ends)
    return map(distinct, HashedSymbols(shingles, lengths_to_offsets(counts)))
