"""Detect benchmark contamination in training text using spaced seeds (Ma, Tromp and Li, "PatternHunter", 2002).

A mask such as ``110010111`` hashes the words at its 1 positions and skips those at its 0 positions, so the seed
tolerates substitutions there. Documents are joined to benchmark items on their seeds, and each candidate alignment is
then verified word by word.

Words are runs of letters and digits, lowercased and compared by 64-bit hash. Each Han or kana character is one word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from starloom.llm.arrays import mix_hash, places
from starloom.llm.bloom import build_bloom_filter, probe_bloom_filter
from starloom.llm.rows import (
    DOCUMENT_KEY,
    join_on_document_key,
    select_with_document_key,
    flatten_row,
)
from starloom.llm.scratch import Checkpoint
from starloom.llm.texts import HashedSymbols, hash_words, split_text_batches
from starloom.operators.frames import to_aliased_columns
from starloom.operators.key_filter import KeyFilter
from starloom.operators.skew import lookup

_ASCII_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)
_OTHER_SEPARATORS = r"[^\x00-\x7F\pL\pM\pN]|([\p{Han}\p{Hiragana}\p{Katakana}])"

# Approximate upper bound on the number of candidate items collected into one group for a document.
_ITEMS_PER_GROUP = 1000
_OVERLAP_COLUMNS = ["item_id", "doc_start", "item_start", "n_words", "substitutions"]


@dataclass(frozen=True)
class SpacedSeedConfig:
    """Seed masks and match threshold for overlap detection.

    Two texts overlap where at least ``min_matches`` of ``window`` consecutive aligned words are equal. The default
    masks detect every such window, for any placement of up to three substitutions.
    """

    masks: tuple[str, ...] = (
        "1111011",
        "110010111",
        "1110001011",
        "10010100111",
        "110100100011",
    )
    window: int = 13
    min_matches: int = 10

    @property
    def offsets(self) -> list[list[int]]:
        """The word offsets hashed by each mask."""
        return [
            [offset for offset, bit in enumerate(mask) if bit == "1"]
            for mask in self.masks
        ]

    def is_lossless(self) -> bool:
        """Check that every allowed set of substitutions is avoided by at least one mask placement in the window."""
        placements = [
            {start + offset for offset in offsets}
            for offsets in self.offsets
            for start in range(self.window - offsets[-1])
        ]
        substitutions = combinations(range(self.window), self.window - self.min_matches)
        return all(
            any(placement.isdisjoint(positions) for placement in placements)
            for positions in substitutions
        )


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    design: SpacedSeedConfig = SpacedSeedConfig(),
) -> DataFrame:
    """Add a ``contaminated`` flag, the matching benchmark ``item_ids`` and the ``overlaps`` to each document.

    ``benchmark`` must have an integer ``item_id`` and a ``text`` column. Each overlap records the item, its zero-based
    word offset in both texts, its length ``n_words`` and the number of ``substitutions``.

    Items with fewer than ``min_matches`` words must match exactly and in full. Items shorter than every mask are too
    short to indicate copying and never match, nor do null or empty texts. Items are deduplicated by text and reported
    under their lowest id, and an empty benchmark flags nothing. Every row is preserved and checked on its own full text,
    even if its id is null or duplicated. Existing columns with the output names are overwritten.
    """
    return flatten_row(
        join_on_document_key(documents, _find_overlaps(documents, benchmark, design)),
        contaminated="overlaps IS NOT NULL",
        item_ids="coalesce(array_distinct(overlaps.item_id), array())",
        overlaps="coalesce(overlaps, array())",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    design: SpacedSeedConfig = SpacedSeedConfig(),
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag and return the rest unchanged."""
    return flatten_row(
        join_on_document_key(
            documents, _find_overlaps(documents, benchmark, design), "left_anti"
        )
    )


def _find_overlaps(
    documents: DataFrame, benchmark: DataFrame, design: SpacedSeedConfig
) -> DataFrame:
    """Return the sorted ``overlaps`` for each document that has at least one."""
    texts = select_with_document_key(documents, "text")
    distinct_items = benchmark.groupBy("text").agg(
        *to_aliased_columns(item_id="CAST(min(item_id) AS bigint)")
    )
    with (
        Checkpoint(
            distinct_items.selectExpr("monotonically_increasing_id() AS item", "*"),
            count="count(*)",
        ) as items,
        _find_candidate_alignments(
            texts, items.rows.select("item", "text"), design
        ) as alignments,
    ):
        num_buckets = max(1, math.ceil(items.totals["count"] / _ITEMS_PER_GROUP))
        candidates = (
            lookup(alignments.rows, items.rows, ["item"], "inner")
            .groupBy(
                *DOCUMENT_KEY,
                *to_aliased_columns(lot=f"pmod(xxhash64(item), {num_buckets})"),
            )
            .agg(
                *to_aliased_columns(items="collect_list(struct(item_id, text, shifts))")
            )
        )
        candidate_texts = KeyFilter(
            alignments.rows, ["doc_order"], alignments.totals["count"]
        ).thin_out(texts)
        schema = ", ".join(f"{name} bigint" for name in DOCUMENT_KEY + _OVERLAP_COLUMNS)
        overlaps = candidate_texts.join(candidates, DOCUMENT_KEY).mapInArrow(
            partial(_verify_alignments, design), schema
        )
        overlaps_expr = (
            f"sort_array(collect_set(struct({', '.join(_OVERLAP_COLUMNS)})))"
        )
        return Checkpoint(
            overlaps.groupBy(*DOCUMENT_KEY).agg(
                *to_aliased_columns(overlaps=overlaps_expr)
            )
        ).rows


def _find_candidate_alignments(
    texts: DataFrame, items: DataFrame, design: SpacedSeedConfig
) -> Checkpoint:
    """Find document-item pairs that share a seed, with their ``shifts`` (document position minus item position).

    A Bloom filter built from the item seeds prunes nearly all corpus seeds before the join.
    """
    seeds = items.mapInArrow(
        partial(_generate_seeds, design, None), "item bigint, seed bigint, place bigint"
    )
    with Checkpoint(
        seeds.withColumnRenamed("place", "item_place"), count="count(*)"
    ) as item_seeds:
        bloom_filter = build_bloom_filter(
            item_seeds.rows.select("seed"), item_seeds.totals["count"]
        )
        schema = "doc_order bigint, text_hash bigint, seed bigint, place bigint"
        hits = lookup(
            texts.mapInArrow(partial(_generate_seeds, design, bloom_filter), schema),
            item_seeds.rows,
            ["seed"],
            "inner",
        )
        shifts = hits.groupBy(*DOCUMENT_KEY, "item").agg(
            *to_aliased_columns(shifts="collect_set(place - item_place)")
        )
        return Checkpoint(shifts, count="count(*)")


def _hash_normalized_words(texts: pa.Array) -> HashedSymbols:
    return hash_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), _OTHER_SEPARATORS, r" \1 "),
        _ASCII_SEPARATORS,
    )


def _generate_seeds(
    design: SpacedSeedConfig, known: Broadcast | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Explode ``text`` into one ``seed`` per mask and word position (``place``).

    If the Bloom filter ``known`` is given, emit only the seeds that pass it.
    """
    for batch in split_text_batches(batches):
        words = _hash_normalized_words(batch["text"])
        row_indices, positions = np.repeat(
            np.arange(len(batch)), words.lengths
        ), places(words.lengths)
        remaining_words = words.lengths[row_indices] - positions - 1
        padded = np.concatenate([words.hashes, np.zeros(design.window, np.uint64)])
        hashes_by_offset = [
            mix_hash(padded[offset:][: len(positions)], offset)
            for offset in range(design.window)
        ]
        for offsets in design.offsets:
            seeds = sum(hashes_by_offset[offset] for offset in offsets)
            seed_indices = (
                np.arange(len(seeds))
                if known is None
                else probe_bloom_filter(known.value, seeds)
            )
            seed_indices = seed_indices[remaining_words[seed_indices] >= offsets[-1]]
            rows = batch.drop_columns("text").take(row_indices[seed_indices])
            yield rows.append_column(
                "seed", seeds[seed_indices].view(np.int64)
            ).append_column("place", positions[seed_indices])


def _verify_alignments(
    design: SpacedSeedConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    row_type = pa.struct(dict.fromkeys(DOCUMENT_KEY + _OVERLAP_COLUMNS, pa.int64()))
    for batch in split_text_batches(batches):
        overlap_rows = []
        for doc_key, doc_words, items in zip(
            batch.select(DOCUMENT_KEY).to_pylist(),
            _hash_normalized_words(batch["text"]),
            batch["items"],
        ):
            for item, item_words in zip(
                items.as_py(), _hash_normalized_words(items.values.field("text"))
            ):
                overlaps = (
                    _find_overlap_span(doc_words, item_words, shift, design)
                    for shift in item["shifts"]
                )
                overlap_rows += [
                    (*doc_key.values(), item["item_id"], *overlap)
                    for overlap in overlaps
                    if overlap
                ]
        yield pa.RecordBatch.from_struct_array(pa.array(overlap_rows, row_type))


def _find_overlap_span(
    doc_words: np.ndarray, item_words: np.ndarray, shift: int, design: SpacedSeedConfig
) -> tuple[int, int, int, int] | None:
    """Return ``(doc_start, item_start, n_words, substitutions)`` for one alignment, or None if there is no overlap.

    The span runs from the first to the last matching word covered by a window that meets the match threshold.
    """
    start = max(0, -shift)
    end = min(len(item_words), len(doc_words) - shift)
    is_match = item_words[start:end] == doc_words[start + shift : end + shift]
    window = np.ones(design.window, int)
    meets_threshold = np.convolve(is_match, window) >= min(
        design.min_matches, len(item_words)
    )
    match_indices = np.flatnonzero(
        is_match & (np.convolve(meets_threshold, window, "valid") > 0)
    )
    if not len(match_indices):
        return None
    span = is_match[match_indices[0] : match_indices[-1] + 1]
    return (
        start + match_indices[0] + shift,
        start + match_indices[0],
        len(span),
        np.count_nonzero(~span),
    )
