"""Test line deduplication against brute-force pairwise edit distances."""

import random
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm import queries
from starloom.llm.deletions import deletion_variants, segment_keys, within_edit_distance
from starloom.llm.line_dedup import EditThreshold, deduplicate_lines
from starloom.llm.texts import hash_characters
from tests.llm.support import EDGE_CASE_DOCUMENTS, random_words, sample_dir, table
from tests.support.compare import assert_rows_equal, read_rows


def _levenshtein(left, right):
    row = list(range(len(right) + 1))
    for i, left_symbol in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_symbol in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_symbol != right_symbol),
                )
            )
    return row[-1]


def _expected_results(rows, bound):
    seen, results = defaultdict(list), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        lines, exact_dups, near_dups = [] if text is None else text.split("\n"), [], []
        for i, units in enumerate(map(bound.units, lines)):
            lengths = range(
                max(bound.min_length, len(units) - bound.max_edits),
                len(units) + bound.max_edits + 1,
            )
            candidates = (
                c
                for n in lengths
                for c in seen[n]
                if len(set(units).difference(c)) <= bound.max_edits
            )
            if units and units in seen[len(units)]:
                exact_dups.append(i)
            elif len(units) >= bound.min_length and any(
                _levenshtein(units, c) <= bound.max_edits for c in candidates
            ):
                near_dups.append(i)
            seen[len(units)].append(units)
        deduped_text = text and "\n".join(
            line for i, line in enumerate(lines) if i not in exact_dups + near_dups
        )
        results[doc_id, text] = (
            doc_id,
            deduped_text,
            len(lines),
            tuple(exact_dups),
            tuple(near_dups),
        )
    return [results[row] for row in rows]


def _collect_results(deduped_df):
    return [
        (r.doc_id, r.text, r.n_lines, tuple(r.exact_repeats), tuple(r.near_repeats))
        for r in deduped_df.collect()
    ]


@settings(deadline=None, max_examples=400)
@given(
    st.text("ab", min_size=7, max_size=10),
    st.text("ab", min_size=7, max_size=10),
    st.integers(0, 3),
)
def test_deletion_variants_with_compatible_gaps_match_iff_within_edit_distance(
    left, right, max_edits
):
    symbols = hash_characters(pa.array([left, right]))
    gaps_by_text = [defaultdict(list), defaultdict(list)]
    for variants in deletion_variants(symbols, max_edits):
        for text_index, key, gaps in zip(*variants):
            gaps_by_text[text_index][key].append(set(gaps))
    has_match = any(
        len(a | b) <= max_edits
        for key in gaps_by_text[0]
        for a in gaps_by_text[0][key]
        for b in gaps_by_text[1][key]
    )
    is_close = _levenshtein(left, right) <= max_edits
    assert has_match == is_close == within_edit_distance(left, right, max_edits)
    keys = segment_keys(symbols.hashes, symbols.bounds[:-1], symbols.lengths, max_edits)
    assert not is_close or set(keys[0]) & set(keys[1])


@pytest.mark.parametrize(
    "bound",
    [EditThreshold(min_length=5), EditThreshold(2, "character", 16), EditThreshold(0)],
    ids=str,
)
def test_removed_lines_match_brute_force(spark, bound):
    rng = random.Random(6)

    def generate_line():
        separator = rng.choice([" ", " ", "  "])
        length = rng.choice([0, 4, 5, 6, 7])
        return separator.join(random_words(rng, length, 4)) + rng.choice(["", "\r"])

    rows = [
        (doc_id, "\n".join(generate_line() for _ in range(6)))
        for doc_id in rng.sample(range(500), 50)
    ] + EDGE_CASE_DOCUMENTS
    deduped_df = deduplicate_lines(
        table(spark, rows, clashing="lines exact near doc_order row n_lines"), bound
    )
    assert_rows_equal(_collect_results(deduped_df), _expected_results(rows, bound))
    assert_rows_equal(
        deduped_df.select("lines", "exact", "row").distinct(), [("extra",) * 3]
    )


def test_keeps_first_occurrence_for_large_clusters_and_long_lines(spark):
    long_line = random_words(random.Random(7), 60_000)
    rows = [
        (n, f"page {n} of the archive was made up for this test\nown text {n}")
        for n in range(2000)
    ]
    rows += [
        (3000, " ".join(long_line)),
        (3001, " ".join(long_line[:59_990] + long_line[59_991:])),
        (3002, " ".join(long_line[2:])),
    ]
    deduped_df = deduplicate_lines(table(spark, rows)).select("doc_id", "text")
    assert_rows_equal(
        deduped_df,
        [
            rows[0],
            *((n, f"own text {n}") for n in range(1, 2000)),
            rows[-3],
            (3001, ""),
            rows[-1],
        ],
    )


def test_deduplicates_repeated_word_lines_without_pairing_deletion_variants(spark):
    texts = [
        "ha " * 100_000,
        "ha " * 100_001,
        "ha " * 50_000 + "ho " + "ha " * 49_999,
        "ha " * 99_998,
    ]
    deduped_df = deduplicate_lines(table(spark, enumerate(texts, 1)))
    assert_rows_equal(
        deduped_df.selectExpr("doc_id", "size(near_repeats)"),
        [(1, 0), (2, 1), (3, 1), (4, 0)],
    )


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert deduplicate_lines(table(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="half of min_length"):
        EditThreshold(max_edits=4)


def test_sample_corpus_deduplication_matches_brute_force(spark):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_rows(sample_dir("sf0.001"), "documents")
    ]
    assert_rows_equal(
        _collect_results(queries.deduplicated_lines(spark, sample_dir("sf0.001"))),
        _expected_results(rows, EditThreshold()),
    )
