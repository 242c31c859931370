"""Detect license notices with prioritized signature rules, using only Spark built-in functions.

A keyword prefilter selects the few candidate rules for each document, and only their regular expressions are evaluated.
Document text is read once and never shuffled; only a small row per document and per match is shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame

from starloom.functions.expressions import complex_literal, literal
from starloom.llm.license_rules import SIGNATURES, LicenseSignature
from starloom.llm.rows import ascii_lower
from starloom.operators.frames import (
    with_columns_no_pushdown,
    to_aliased_columns,
    with_columns,
)

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_DOCUMENT_KEY = ["doc_id", "text_hash"]
_DOCUMENT_WINDOW = f"PARTITION BY {', '.join(_DOCUMENT_KEY)}"
_PRECEDING_ROWS = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def scan_licenses(
    documents_df: DataFrame, signatures: Sequence[LicenseSignature] = SIGNATURES
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, all ``detections``, unsuppressed ``labels`` and their top ``score`` per document.

    Words are runs of ASCII letters, digits and non-ASCII characters. Each detection has zero-based word offsets
    ``start`` and ``stop`` (exclusive), a ``rule`` index into ``signatures``, a ``label`` and a ``suppressed`` flag.
    A detection is suppressed if it overlaps one of higher priority or is contained in one of equal priority. If both
    span and priority are equal, the earlier rule takes precedence.

    Text is never truncated, and null text is treated as empty. Documents with no detections get empty arrays and a
    score of 0. Rows with the same ID and text produce one result, even if the ID is null. Other columns are ignored,
    and empty input produces empty output.
    """
    matches_df = _add_match_offsets(_match_signatures(documents_df, signatures))
    detections_df = with_columns(
        matches_df,
        label=_lookup_signature_attribute(signatures, "label", "string"),
        priority=_lookup_signature_attribute(signatures, "priority", "int"),
        confidence=_lookup_signature_attribute(signatures, "confidence", "double"),
    )
    detection_expr = (
        "if(rule IS NULL, NULL, struct(start, stop, rule, label, suppressed))"
    )
    return (
        _suppress_overlaps(
            detections_df, sorted({signature.priority for signature in signatures})
        )
        .groupBy(*_DOCUMENT_KEY, "n_words")
        .agg(
            *to_aliased_columns(
                detections=f"sort_array(collect_list({detection_expr}))",
                labels="sort_array(collect_set(if(suppressed, NULL, label)))",
                score="coalesce(max(if(suppressed, NULL, confidence)), 0)",
            )
        )
        .drop("text_hash")
    )


def _lookup_signature_attribute(
    signatures: Sequence[LicenseSignature], attribute: str, data_type: str
) -> str:
    return f"{complex_literal([getattr(signature, attribute) for signature in signatures], f'array<{data_type}>')}[rule]"


def _match_signatures(
    documents_df: DataFrame, signatures: Sequence[LicenseSignature]
) -> DataFrame:
    """Return one row per match, with the number of words ``skipped`` since the same rule's previous match.

    Documents without candidate rules, and candidate rules that do not match, produce a row with a null ``rule``.
    """
    rules_by_keyword = defaultdict(list)
    for rule_idx, signature in enumerate(signatures):
        for keyword in signature.keywords:
            rules_by_keyword[keyword].append(rule_idx)
    keywords_expr = f"array_intersect(words, {complex_literal(list(rules_by_keyword), 'array<string>')})"
    rules_expr = f"transform({keywords_expr}, keyword -> {complex_literal(rules_by_keyword, 'map<string, array<int>>')}[keyword])"

    words_expr = f"regexp_extract_all({ascii_lower('content')}, {literal(_WORD)}, 0)"
    texts_df = documents_df.selectExpr(
        "doc_id", "xxhash64(text) AS text_hash", "coalesce(text, '') AS content"
    )
    with_rules_df = with_columns_no_pushdown(
        with_columns_no_pushdown(texts_df, words=words_expr),
        rules=f"array_distinct(flatten({rules_expr}))",
    )
    normalized_text_expr = (
        "if(size(rules) > 0, concat(' ', array_join(words, ' '), ' '), NULL)"
    )
    candidates_df = with_columns_no_pushdown(
        with_rules_df,
        n_words="CAST(size(words) AS bigint)",
        spaced=normalized_text_expr,
    ).selectExpr(*_DOCUMENT_KEY, "n_words", "spaced", "explode_outer(rules) AS rule")

    # Every word, within or between matches, has exactly one leading space, so counting spaces counts words.
    regex_expr = f"concat(' (?:', {_lookup_signature_attribute(signatures, 'pattern', 'string')}, ')(?= )')"
    matches_df = with_columns_no_pushdown(
        candidates_df, found=f"regexp_extract_all(spaced, {regex_expr}, 0)"
    )
    word_counts_expr = "(gap, hit) -> struct(regexp_count(gap, ' ') AS skipped, regexp_count(hit, ' ') AS length)"
    hits_expr = f"if(size(found) > 0, zip_with(slice(split(spaced, {regex_expr}), 1, size(found)), found, {word_counts_expr}), NULL)"
    return matches_df.selectExpr(
        *_DOCUMENT_KEY,
        "n_words",
        "rule",
        f"posexplode_outer({hits_expr}) AS (hit_no, hit)",
    ).selectExpr(
        *_DOCUMENT_KEY,
        "n_words",
        "if(hit IS NULL, NULL, rule) AS rule",
        "hit_no",
        "hit.*",
    )


def _add_match_offsets(matches_df: DataFrame) -> DataFrame:
    """Add ``start`` and ``stop`` offsets. Later windows and the final aggregation reuse this shuffle's partitioning."""
    deduplicated_df = matches_df.repartition(*_DOCUMENT_KEY).distinct()
    with_stop_df = with_columns(
        deduplicated_df,
        stop=f"sum(skipped + length) OVER ({_DOCUMENT_WINDOW}, rule ORDER BY hit_no)",
    )
    return with_columns(with_stop_df, start="stop - length")


def _suppress_overlaps(
    detections_df: DataFrame, priorities: Sequence[int]
) -> DataFrame:
    """Add the ``suppressed`` flag, using a forward and a backward window to avoid pairwise comparisons."""
    forward_window = (
        f"OVER ({_DOCUMENT_WINDOW} ORDER BY start, stop DESC, rule {_PRECEDING_ROWS})"
    )
    backward_window = f"OVER ({_DOCUMENT_WINDOW} ORDER BY start DESC, stop, rule DESC {_PRECEDING_ROWS})"
    conditions = [
        f"""priority = {priority} AND (max(if(priority = {priority}, stop, NULL)) {forward_window} >= stop
                                       OR max(if(priority > {priority}, stop, NULL)) {forward_window} > start
                                       OR min(if(priority > {priority}, start, NULL)) {backward_window} < stop)"""
        for priority in priorities
    ]
    return with_columns(
        detections_df,
        suppressed=f"coalesce({' OR '.join(['false', *conditions])}, false)",
    )
