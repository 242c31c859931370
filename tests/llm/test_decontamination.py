"""Tests for decontamination against a brute-force reference that checks every window of every alignment."""

import random
import re
from itertools import combinations

from starloom.llm import queries
from starloom.llm.decontamination import (
    SpacedSeedConfig,
    drop_contaminated,
    flag_contaminated,
)
from tests.llm.support import EDGE_CASE_DOCUMENTS, random_words, sample_dir, table
from tests.support.compare import assert_rows_equal, read_rows

ITEMS_SCHEMA = "item_id bigint, text string"


def _tokenize(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def _overlaps(words, item):
    for shift in range(-len(item), len(words)) if len(item) >= 7 else ():
        aligned = range(max(0, -shift), min(len(item), len(words) - shift))
        matches = [pos for pos in aligned if words[pos + shift] == item[pos]]
        windows = (
            [pos for pos in matches if start <= pos < start + 13] for start in matches
        )
        if covered := [
            pos
            for window in windows
            if len(window) >= min(10, len(item))
            for pos in window
        ]:
            span = range(min(covered), max(covered) + 1)
            yield span[0] + shift, span[0], len(span), len(set(span) - set(matches))


def test_default_masks_are_lossless_but_single_contiguous_seed_is_not():
    assert SpacedSeedConfig().is_lossless()
    assert not SpacedSeedConfig(masks=("111111",)).is_lossless()


def test_tolerates_three_substitutions_per_window_but_not_four(spark):
    item = [f"w{pos}" for pos in range(13)]
    substitutions = [*combinations(range(13), 3), *combinations(range(13), 4)]
    texts = [
        " ".join("other" if pos in positions else word for pos, word in enumerate(item))
        for positions in substitutions
    ]
    flagged = flag_contaminated(
        table(spark, enumerate(texts)),
        table(spark, [(1, " ".join(item))], ITEMS_SCHEMA),
    )
    assert_rows_equal(
        flagged.select("doc_id", "contaminated"),
        [(n, len(positions) == 3) for n, positions in enumerate(substitutions)],
    )


def test_overlaps_match_brute_force_reference(spark):
    rng = random.Random(3)
    items = [
        random_words(rng, size, 12) for size in (3, 6, 7, 9, 10, 12, 13, 20, 45)
    ] + [["ha"] * 15]
    rows = [
        (500, "ha " * 40),
        (501, " ".join(random_words(rng, 30_000) + items[7])),
        *EDGE_CASE_DOCUMENTS,
    ]
    for doc_id in [*range(120), None, 5]:
        passage = [
            word if rng.random() < 0.85 else "other"
            for word in rng.choice(items)[rng.choice([0, 0, 4]) :]
        ]
        words = (
            random_words(rng, rng.choice([0, 30]), 12)
            + passage
            + random_words(rng, rng.choice([0, 9]), 12)
        )
        rows.append(
            (
                doc_id,
                "".join(
                    word.upper() + rng.choice([" ", ",\n", "’", " — "])
                    for word in words
                ),
            )
        )
    benchmark = [
        (item_id, " ".join(item))
        for item_id, item in [*enumerate(items), (99, items[7])]
    ]

    documents = table(spark, rows, clashing="doc_order text_hash items row overlaps")
    benchmark = table(
        spark, [*benchmark, (100, None), (None, "")], ITEMS_SCHEMA, clashing="item seed"
    )
    expected = [
        (
            doc_id,
            text,
            tuple(
                sorted(
                    (n, *o)
                    for n, item in enumerate(items)
                    for o in _overlaps(_tokenize(text), item)
                )
            ),
        )
        for doc_id, text in rows
    ]
    flagged = flag_contaminated(documents, benchmark).collect()
    assert_rows_equal(
        [(row.doc_id, row.text, tuple(map(tuple, row.overlaps))) for row in flagged],
        expected,
    )
    assert all(
        row.item_ids == sorted({overlap.item_id for overlap in row.overlaps})
        for row in flagged
    )
    expected_clean = [
        (doc_id, text, *["extra"] * 5)
        for doc_id, text, overlaps in expected
        if not overlaps
    ]
    assert_rows_equal(drop_contaminated(documents, benchmark), expected_clean)


def test_scripts_without_spaces_are_compared_by_character(spark):
    documents = table(
        spark, [(1, "前文。一二三四五六七八九十百千万億、後文"), (2, "一二三四五六七")]
    )
    flagged = flag_contaminated(
        documents, table(spark, [(None, "一二三四五〇七八九十百千万億")], ITEMS_SCHEMA)
    )
    assert_rows_equal(flagged.select("doc_id", "contaminated"), [(1, True), (2, False)])


def test_empty_tables_flag_nothing(spark):
    assert flag_contaminated(
        table(spark, []), table(spark, [(1, "a b c d e f g h")], ITEMS_SCHEMA)
    ).isEmpty()
    assert_rows_equal(
        drop_contaminated(
            table(spark, EDGE_CASE_DOCUMENTS), table(spark, [], ITEMS_SCHEMA)
        ),
        EDGE_CASE_DOCUMENTS,
    )


def test_flags_sample_documents_containing_benchmark_items(spark):
    items = {
        row["item_id"]: " ".join(_tokenize(row["text"]))
        for row in read_rows(sample_dir(), "benchmark")
    }
    texts = {
        row["doc_id"]: " ".join(_tokenize(row["text"]))
        for row in read_rows(sample_dir(), "documents")
    }
    flagged = queries.benchmark_overlaps(spark, sample_dir()).collect()
    assert len(flagged) == len(texts) and any(row.contaminated for row in flagged)
    for row in flagged:
        assert {
            item_id for item_id, item in items.items() if item in texts[row.doc_id]
        } <= set(row.item_ids)
        assert all(
            any(_overlaps(texts[row.doc_id].split(), items[item_id].split()))
            for item_id in row.item_ids
        )
