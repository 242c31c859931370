"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

Exact duplicates are identified by a 128-bit digest. The distinct lines are then joined on the hashed variants in their
deletion neighbourhoods. Each line is compared only with the earliest line for a given variant and gaps, so a template
shared by millions of lines does not cause a quadratic join. A line has about as many variants as symbols, so a cheap
prefilter first excludes lines that cannot have a near duplicate.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starloom.functions.arrow import arrow_row_udf
from starloom.llm.arrays import lengths_to_offsets, mix_hash, places, sum_runs
from starloom.llm.deletions import deletion_variants, segment_keys, within_edit_distance
from starloom.llm.rows import (
    DOCUMENT_KEY,
    join_on_document_key,
    select_with_document_key,
    flatten_row,
)
from starloom.llm.scratch import Checkpoint
from starloom.llm.texts import (
    WHITE_SPACE,
    HashedSymbols,
    hash_characters,
    hash_words,
    split_text_batches,
)
from starloom.operators.frames import with_columns_no_pushdown, to_aliased_columns
from starloom.operators.key_filter import KeyFilter
from starloom.operators.skew import lookup

_LINE_KEY = [*DOCUMENT_KEY, "line_no"]
_DIGEST_COLUMNS = ["digest_high", "digest_low"]


@dataclass(frozen=True)
class EditThreshold:
    """Edit distance threshold: lines match within ``max_edits`` insertions, deletions or substitutions of a ``unit``.

    Word mode splits on runs of ASCII whitespace; character mode ignores leading and trailing whitespace. Lines with
    fewer than ``min_length`` units are too short for fuzzy matching and only match exact duplicates. A line of n units
    has about ``n ** max_edits / max_edits!`` variants.
    """

    max_edits: int = 1
    unit: Literal["word", "character"] = "word"
    min_length: int = 8

    def __post_init__(self):
        if self.unit not in ("word", "character"):
            raise ValueError("unit must be 'word' or 'character'")
        if not 0 <= 2 * self.max_edits < self.min_length:
            raise ValueError(
                "max_edits must be at least 0 and less than half of min_length"
            )

    def hash_lines(self, lines: pa.Array) -> HashedSymbols:
        return hash_words(lines) if self.unit == "word" else hash_characters(lines)

    def units(self, line: str) -> Sequence:
        return line.encode().split() if self.unit == "word" else line.strip(WHITE_SPACE)


def deduplicate_lines(
    documents_df: DataFrame, bound: EditThreshold = EditThreshold()
) -> DataFrame:
    """Remove lines from ``text`` that match an earlier line, even if that earlier line is also removed.

    Lines are split on line feeds and ordered by ``doc_id``, then by line number. Adds ``n_lines``, the line count
    before deduplication, and the zero-based numbers of the removed lines: ``exact_repeats`` for exact duplicates and
    ``near_repeats`` for lines that are only near duplicates.

    Lines are never truncated, and blank lines are always kept. Null text stays null and has no lines; text becomes
    empty if all its lines are removed. Rows with the same ID and text count as one document and get the same result.
    Different texts with the same ID are ordered by hash, and null IDs sort last. All rows are preserved, so empty
    input produces empty output. Existing columns with the same names as the output columns are overwritten.
    """
    duplicates_df = _find_duplicate_lines(
        select_with_document_key(documents_df, "text"), bound
    )
    joined_df = with_columns_no_pushdown(
        join_on_document_key(documents_df, duplicates_df),
        lines=r"coalesce(split(row.text, '\n'), array())",
        exact="coalesce(exact_repeats, array())",
        near="coalesce(near_repeats, array())",
    )
    retained_lines_expr = "transform(array_except(sequence(0, size(lines) - 1), concat(exact, near)), line_no -> lines[line_no])"
    return flatten_row(
        joined_df,
        text=rf"if(exact_repeats IS NULL, row.text, array_join({retained_lines_expr}, '\n'))",
        n_lines="size(lines)",
        exact_repeats="exact",
        near_repeats="near",
    )


def _find_duplicate_lines(texts_df: DataFrame, bound: EditThreshold) -> DataFrame:
    """Return ``exact_repeats`` and ``near_repeats`` for each document that contains duplicate lines."""
    schema = """doc_order bigint, text_hash bigint, line_no int, digest_high bigint, digest_low bigint,
                 segments array<bigint>"""
    line_key_expr = f"struct({', '.join(_LINE_KEY)})"
    with Checkpoint(
        texts_df.mapInArrow(partial(_fingerprint_lines, bound), schema)
    ) as fingerprints:
        grouped_df = fingerprints.rows.groupBy(*_DIGEST_COLUMNS).agg(
            *to_aliased_columns(
                first=f"min({line_key_expr})",
                copies="count(*)",
                segments="any_value(segments)",
            )
        )
        with Checkpoint(grouped_df) as distinct_lines, _find_candidate_lines(
            distinct_lines.rows.select("first.*", "segments"), texts_df
        ) as candidates:
            exact_duplicates_df = lookup(
                fingerprints.rows,
                distinct_lines.rows.filter("copies > 1"),
                _DIGEST_COLUMNS,
                "inner",
            ).filter(f"{line_key_expr} != first")
            duplicates_df = exact_duplicates_df.selectExpr(
                *DOCUMENT_KEY, "line_no AS exact"
            ).unionByName(
                _find_near_duplicate_lines(candidates.rows, bound).selectExpr(
                    *DOCUMENT_KEY, "line_no AS near"
                ),
                allowMissingColumns=True,
            )
            aggregations = to_aliased_columns(
                exact_repeats="sort_array(collect_set(exact))",
                near_repeats="sort_array(collect_set(near))",
            )
            return Checkpoint(
                duplicates_df.groupBy(*DOCUMENT_KEY).agg(*aggregations)
            ).rows


def _find_candidate_lines(
    distinct_lines_df: DataFrame, texts_df: DataFrame
) -> Checkpoint:
    """Return lines that share a segment with another line, with their ``text`` and an order-preserving ``line`` ID."""
    segments_df = distinct_lines_df.selectExpr(
        *_LINE_KEY, "explode(segments) AS segment"
    )
    shared_segments_df = lookup(
        segments_df,
        segments_df.groupBy("segment").count().filter("count > 1"),
        ["segment"],
        "left_semi",
    )
    with Checkpoint(
        shared_segments_df.groupBy(*DOCUMENT_KEY).agg(
            *to_aliased_columns(numbers="collect_set(line_no)")
        ),
        count="count(*)",
    ) as candidate_keys:
        filtered_texts_df = KeyFilter(
            candidate_keys.rows, ["doc_order"], candidate_keys.totals["count"]
        ).thin_out(texts_df)
        split_df = with_columns_no_pushdown(
            filtered_texts_df.join(candidate_keys.rows, DOCUMENT_KEY),
            lines=r"split(text, '\n')",
        )
        candidate_lines_expr = "inline(transform(numbers, number -> struct(number AS line_no, lines[number] AS text)))"
        sorted_df = (
            split_df.selectExpr(*DOCUMENT_KEY, candidate_lines_expr)
            .distinct()
            .orderBy(*_LINE_KEY)
        )
        return Checkpoint(
            sorted_df.selectExpr("*", "monotonically_increasing_id() AS line")
        )


def _find_candidate_matches(lines_df: DataFrame, bound: EditThreshold) -> DataFrame:
    """Pair each ``line`` with the first ``earlier`` lines that share a deletion variant with compatible gaps.

    Two sets of gaps are compatible if they overlap enough to stay within the edit threshold. Each variant is therefore
    indexed by every subset of its gaps. Per join key, it matches one line for each count of remaining gaps, even when
    a line consisting of one repeated word generates the same variant in many ways.
    """
    variants_df = lines_df.select("line", "text").mapInArrow(
        partial(_emit_variants, bound), "line bigint, variant bigint, gaps array<int>"
    )
    shared_variants_df = (
        variants_df.groupBy("variant")
        .agg(*to_aliased_columns(is_shared="min(line) < max(line)"))
        .filter("is_shared")
    )
    indexed_df = (
        Checkpoint(lookup(variants_df, shared_variants_df, ["variant"], "left_semi"))
        .rows.selectExpr(
            "*", "explode(sequence(0, shiftleft(1, size(gaps)) - 1)) AS subset"
        )
        .selectExpr(
            "line",
            "xxhash64(variant, filter(gaps, (gap, place) -> getbit(subset, place) = 1)) AS key",
            "size(gaps) AS deleted",
            "size(gaps) - bit_count(subset) AS further",
        )
    )
    earliest_df = indexed_df.groupBy(
        "key", *to_aliased_columns(earlier_further="further")
    ).agg(*to_aliased_columns(earlier="min(line)"))
    joined_df = lookup(indexed_df, earliest_df, ["key"], "inner")
    compatible_df = joined_df.filter(
        f"earlier < line AND deleted + earlier_further <= {bound.max_edits}"
    )
    return compatible_df.select("line", "earlier").distinct()


def _find_near_duplicate_lines(lines_df: DataFrame, bound: EditThreshold) -> DataFrame:
    """Return the keys of lines within the edit distance threshold of an earlier line."""

    @arrow_row_udf("boolean")
    def is_near_duplicate(text: str, earlier_text: str) -> bool:
        return within_edit_distance(
            bound.units(text), bound.units(earlier_text), bound.max_edits
        )

    earlier_df = lines_df.selectExpr("line AS earlier", "text AS earlier_text")
    pairs_df = lookup(
        _find_candidate_matches(lines_df, bound), earlier_df, ["earlier"], "inner"
    )
    return (
        pairs_df.join(lines_df, "line")
        .filter(is_near_duplicate("text", "earlier_text"))
        .select(*_LINE_KEY)
    )


def _fingerprint_lines(
    bound: EditThreshold, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the line key, digest and segment keys of every non-blank line."""
    for batch in split_text_batches(batches):
        lines = pc.split_pattern(batch["text"].fill_null(""), "\n")
        symbols = bound.hash_lines(lines.flatten())
        lengths = symbols.lengths
        positions = places(symbols.lengths)
        meets_min_length = lengths >= bound.min_length
        keys = segment_keys(
            symbols.hashes,
            symbols.bounds[:-1][meets_min_length],
            lengths[meets_min_length],
            bound.max_edits,
        )
        document_keys = batch.select(DOCUMENT_KEY).take(pc.list_parent_indices(lines))
        columns = {
            **dict(zip(DOCUMENT_KEY, document_keys.columns)),
            "line_no": places(lines.value_lengths().to_numpy()).astype(np.int32),
            "digest_high": sum_runs(mix_hash(symbols.hashes, positions), lengths).view(
                np.int64
            ),
            "digest_low": sum_runs(mix_hash(symbols.hashes, ~positions), lengths).view(
                np.int64
            ),
            "segments": pa.ListArray.from_arrays(
                lengths_to_offsets(meets_min_length * keys.shape[1]),
                keys.ravel().view(np.int64),
            ),
        }
        yield pa.record_batch(columns).filter(lengths > 0)


def _emit_variants(
    bound: EditThreshold, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        for line_idx, variant_hashes, gaps in deletion_variants(
            bound.hash_lines(batch["text"]), bound.max_edits
        ):
            gap_lists = pa.ListArray.from_arrays(
                np.arange(len(gaps) + 1) * gaps.shape[1], gaps.ravel().astype(np.int32)
            )
            yield pa.record_batch(
                {
                    "line": batch["line"].take(line_idx),
                    "variant": variant_hashes.view(np.int64),
                    "gaps": gap_lists,
                }
            )
