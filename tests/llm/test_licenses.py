"""Test license scanning against a reference that runs every rule on every text and compares all detection pairs."""

import random
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starloom.llm import queries
from starloom.llm.license_rules import SIGNATURES, LicenseSignature
from starloom.llm.licenses import scan_licenses
from tests.llm.support import EDGE_CASE_DOCUMENTS, ascii_lower, sample_dir, table
from tests.support.compare import assert_rows_equal, read_rows

# These notices are synthetic test data and do not license anything.
NOTICES = {
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "Released under the MIT License.": ["mit"],
    "Licensed under CC BY-NC-SA 4.0, the photos under CC-BY.": [
        "cc-by",
        "cc-by-nc-sa-4.0",
    ],
    "the GNU Lesser General Public License, version 2.1 or (at your option) any later version": [
        "lgpl-2.1-or-later"
    ],
    "GNU Affero General Public License": ["agpl"],
    "Dual-licensed: GPLv3 or the new BSD licence": [
        "bsd-3-clause",
        "dual-license",
        "gpl-3.0",
    ],
    "# SPDX-License-Identifier: MIT-0": ["mit-0"],
    "https://creativecommons.org/licenses/by-nd/3.0/": ["cc-by-nd-3.0"],
    "Creative Commons Namensnennung - Weitergabe unter gleichen Bedingungen": [
        "cc-by-sa"
    ],
    "Copyright (c) 2020 Nobody. All rights reserved.": [
        "all-rights-reserved",
        "copyright",
    ],
    "Distributed under the Teapot Public License": ["unknown-license"],
    "We submit license plates to the apache; permit licenses, acc by. Er kam mit Lizenz.": [],
}


def _tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def _scan(text, signatures):
    normalized = "".join(f" {word}" for word in _tokenize(text)) + " "
    hits = sorted(
        (
            normalized.count(" ", 0, hit.start()),
            normalized.count(" ", 0, hit.end()),
            rule,
        )
        for rule, signature in enumerate(signatures)
        for hit in re.finditer(f" (?:{signature.pattern})(?= )", normalized, re.ASCII)
    )

    def suppresses(hit, other):
        priority_diff = signatures[hit[2]].priority - signatures[other[2]].priority
        contains = (
            hit[0] <= other[0]
            and other[1] <= hit[1]
            and (hit[:2] != other[:2] or hit[2] < other[2])
        )
        return (priority_diff > 0 and hit[0] < other[1] and other[0] < hit[1]) or (
            priority_diff == 0 and contains
        )

    detections = tuple(
        (*hit, signatures[hit[2]].label, any(suppresses(other, hit) for other in hits))
        for hit in hits
    )
    score = max(
        (
            signatures[rule].confidence
            for _, _, rule, _, suppressed in detections
            if not suppressed
        ),
        default=0.0,
    )
    return len(_tokenize(text)), detections, score


def _collect_results(scanned_df):
    return [
        (row.doc_id, row.n_words, tuple(map(tuple, row.detections)), row.score)
        for row in scanned_df.collect()
    ]


@settings(
    deadline=None,
    max_examples=1500,
    suppress_health_check=list(HealthCheck),
    derandomize=True,
)
@given(st.sampled_from(SIGNATURES), st.data())
def test_every_match_contains_a_rule_keyword(signature, data):
    text = data.draw(st.from_regex(signature.pattern, fullmatch=True))
    assert set(signature.keywords) & set(text.split(" "))


def test_assigns_most_specific_labels_without_python_udfs(spark, capsys):
    scanned_df = scan_licenses(table(spark, enumerate(NOTICES)))
    assert {row.doc_id: row.labels for row in scanned_df.collect()} == dict(
        enumerate(NOTICES.values())
    )
    scanned_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_keyword_prefilter_preserves_all_detections(spark):
    rows = [
        *enumerate(NOTICES),
        (100, "\n".join(NOTICES)),
        (101, "CC BY cc by\u00a0 Cc_bY"),
        *EDGE_CASE_DOCUMENTS,
    ]
    scanned_df = scan_licenses(
        table(spark, rows, clashing="words rules rule found label content")
    )
    assert_rows_equal(
        _collect_results(scanned_df),
        [(doc_id, *_scan(text, SIGNATURES)) for doc_id, text in set(rows)],
    )


def test_suppression_matches_brute_force(spark):
    rng = random.Random(8)
    phrases = [rng.choices("abc", k=rng.randint(1, 4)) for _ in range(25)]
    signatures = [
        LicenseSignature(str(n), (p[0],), " ".join(p), rng.randint(1, 3), n / 25)
        for n, p in enumerate(phrases)
    ]
    rows = [(n, " ".join(rng.choices("abcd", k=25))) for n in range(40)]
    scanned_df = scan_licenses(table(spark, rows), signatures)
    assert_rows_equal(
        _collect_results(scanned_df),
        [(doc_id, *_scan(text, signatures)) for doc_id, text in rows],
    )


def test_handles_long_text_with_many_notices_and_empty_input(spark):
    scanned_df = scan_licenses(table(spark, [(1, "CC BY-SA and so on. " * 20_000)]))
    summary_df = scanned_df.selectExpr(
        "n_words", "size(detections)", "array_max(detections.start)", "labels[0]"
    )
    assert_rows_equal(summary_df, [(120_000, 60_000, 119_994, "cc-by-sa")])
    assert scan_licenses(table(spark, [])).isEmpty()


def test_finds_all_literal_phrase_occurrences_in_sample_corpus(spark):
    phrases = {
        "gnu general public license": "gpl",
        "apache license": "apache",
        "cc by": "cc-by",
        "mit license": "mit",
    }
    expected = []
    for row in read_rows(sample_dir(), "documents"):
        words = _tokenize(row["text"])
        ngrams = (
            (pos, " ".join(words[pos : pos + n]))
            for n in (2, 4)
            for pos in range(len(words) - n + 1)
        )
        labels_by_pos = {
            pos: phrases[ngram] for pos, ngram in ngrams if ngram in phrases
        }
        pos_range = min(labels_by_pos, default=None), max(labels_by_pos, default=None)
        expected.append(
            (
                row["doc_id"],
                len(words),
                len(labels_by_pos),
                *pos_range,
                ",".join(sorted(set(labels_by_pos.values()))),
            )
        )
    rows = queries.license_notices(spark, sample_dir()).collect()
    assert_rows_equal([row[:6] for row in rows], expected)
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        and 0 <= row.score <= 1
        for row in rows
    )
