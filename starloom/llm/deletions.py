"""Deletion neighbourhoods of symbol sequences (Bocek, Hunt and Stiller, "Fast Similarity Search", 2007).

Two sequences are within edit distance k if and only if deleting up to k symbols from each can make them equal, with at
most k *gaps* (deletion positions) in the union of their two gap sets. A gap in both sequences is a substitution, and a
gap in only one is an insertion or deletion.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from starloom.llm.arrays import (
    chunk_by_size,
    hash_runs,
    mix_hash,
    places,
    concat_ranges,
    prefix_sums,
)
from starloom.llm.texts import HashedSymbols

_VARIANTS_PER_BATCH = 1 << 18


class DeletionVariants(NamedTuple):
    """A batch of variants, each with its source sequence index (``owner``), hash ``key`` and ``gaps`` (one per deletion)."""

    owner: np.ndarray
    key: np.ndarray
    gaps: np.ndarray


def deletion_variants(
    symbols: HashedSymbols, max_edits: int
) -> Iterator[DeletionVariants]:
    """Generate all variants of each sequence with up to ``max_edits`` deletions, hashing each in constant time.

    A variant's key is the sum of the hashes of its remaining (symbol, new position) pairs, so it can be computed from
    prefix sums, using one array for each number of preceding deletions.
    """
    starts = symbols.bounds[:-1]
    ends = symbols.bounds[1:]
    positions = places(symbols.lengths)
    hash_sums = [
        prefix_sums(mix_hash(symbols.hashes, positions - num_deleted))
        for num_deleted in range(max_edits + 1)
    ]

    def expand_variants(
        sequence_ids: np.ndarray,
        prefix_hashes: np.ndarray,
        suffix_starts: np.ndarray,
        gaps: np.ndarray,
    ) -> Iterator[DeletionVariants]:
        """Yield the variants with no deletions from ``suffix_starts`` onwards, then recurse with one more deletion."""
        num_deleted = gaps.shape[1]
        prefix_hashes = prefix_hashes - hash_sums[num_deleted][suffix_starts]
        yield DeletionVariants(
            sequence_ids,
            prefix_hashes + hash_sums[num_deleted][ends[sequence_ids]],
            gaps,
        )
        if num_deleted == max_edits:
            return
        suffix_lengths = ends[sequence_ids] - suffix_starts
        for chunk in chunk_by_size(suffix_lengths, _VARIANTS_PER_BATCH):
            parents = np.repeat(
                np.arange(chunk.start, chunk.stop), suffix_lengths[chunk]
            )
            deletion_indices = concat_ranges(
                suffix_starts[chunk], suffix_lengths[chunk]
            )
            # Consecutive deletions map to the same position in the variant, so increment the gap id to keep them distinct.
            gap_ids = np.maximum(
                (positions[deletion_indices] - num_deleted) * max_edits,
                gaps[parents].max(axis=1, initial=-1) + 1,
            )
            extended_gaps = np.column_stack([gaps[parents], gap_ids])
            yield from expand_variants(
                sequence_ids[parents],
                prefix_hashes[parents] + hash_sums[num_deleted][deletion_indices],
                deletion_indices + 1,
                extended_gaps,
            )

    num_sequences = len(starts)
    return expand_variants(
        np.arange(num_sequences),
        np.zeros(num_sequences, np.uint64),
        starts,
        np.empty((num_sequences, 0), np.int64),
    )


def segment_keys(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, max_edits: int
) -> np.ndarray:
    """Return one row of blocking keys per sequence, such that sequences within ``max_edits`` share at least one key.

    If the shorter sequence is split into ``max_edits + 1`` segments, at least one appears unchanged in the longer one,
    with its shift bounded by the edits on either side of it (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011). The
    sequences must be longer than ``2 * max_edits``.
    """
    keys, num_segments = [], max_edits + 1
    for length_diff in range(max_edits + 1):
        shorter_lengths = lengths - length_diff
        for segment in range(num_segments):
            low = shorter_lengths * segment // num_segments
            high = shorter_lengths * (segment + 1) // num_segments
            for shift in range(-segment, segment + 1):
                if abs(length_diff - shift) <= max_edits - segment:
                    keys.append(
                        mix_hash(
                            hash_runs(hashes, starts + low + shift, high - low),
                            shorter_lengths * num_segments + segment,
                        )
                    )
    return np.column_stack(keys)


def within_edit_distance(left: Sequence, right: Sequence, max_edits: int) -> bool:
    """Check whether the Levenshtein distance between two sequences is at most ``max_edits``."""
    if left == right:
        return True
    if not max_edits or abs(len(left) - len(right)) > max_edits:
        return False
    prefix_length = next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )
    edit_steps = (1, 1), (1, 0), (0, 1)
    return any(
        within_edit_distance(
            left[prefix_length + a :], right[prefix_length + b :], max_edits - 1
        )
        for a, b in edit_steps
    )
