"""Tests for language identification against a pure-Python reference implementation and held-out documents."""

import zlib
from collections import Counter, defaultdict

import pytest

from starloom.llm import language_id, queries
from starloom.llm.language_id import (
    identify_languages,
    keep_known_languages,
    fit_language_profiles,
)
from tests.llm.support import sample_dir, table
from tests.support.compare import assert_rows_equal, read_rows

LABELLED_SCHEMA = "lang string, text string"
EXAMPLES = [
    ("en", "The weather in the north is wetter than they thought."),
    ("en", "There, there."),
    ("en", "There, there."),
    ("de", "Über den Dächern der Stadt zieht ein Gewitter auf."),
    ("ru", "Над крышами города собирается гроза."),
    ("twin", "Над крышами города собирается гроза."),
    ("digits", "12345"),
    (None, "no label"),
    ("en", None),
]


def _count_ngrams(text):
    padded = (
        " "
        + " ".join(
            "".join(c if c.isalpha() else " " for c in (text or "").lower()).split()
        )
        + " "
    )
    return Counter(
        filter(
            str.strip,
            (padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)),
        )
    )


def _top_ngrams(counts, size):
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def _predict_language(text, profiles, profile_size, text_profile_size):
    text_profile = _top_ngrams(_count_ngrams(text), text_profile_size)
    distances = {
        lang: sum(
            abs(profile.index(ngram) - rank) if ngram in profile else profile_size
            for rank, ngram in enumerate(text_profile)
        )
        for lang, profile in sorted(profiles.items())
    }
    best_lang = min(distances, key=distances.get)
    return (
        (best_lang, 1 - distances[best_lang] / (profile_size * len(text_profile)))
        if text_profile
        else ("und", 0.0)
    )


def test_predictions_and_scores_match_python_reference(spark):
    counts = defaultdict(Counter)
    for lang, text in EXAMPLES:
        counts[lang] += _count_ngrams(text)
    profiles = {
        lang: _top_ngrams(ngrams, 40)
        for lang, ngrams in counts.items()
        if lang and ngrams
    }
    texts = [
        None,
        "",
        "42 !",
        "a",
        "THE NORTH",
        "der Stadt",
        "гроза",
        "漢字",
        "der Stadt",
    ]
    texts.append("wetter " * 9 + "гроза " * 50_000)

    fitted_profiles = fit_language_profiles(
        table(spark, EXAMPLES, LABELLED_SCHEMA, clashing="gram count"), size=40
    )
    unlabelled = table(spark, zip(texts), "text string", clashing="row found score")
    predictions = identify_languages(unlabelled, fitted_profiles, text_profile_size=15)
    assert predictions.columns == ["text", "row", "found", "score", "lang_pred"]
    assert_rows_equal(
        predictions.select("text", "lang_pred", "score"),
        [(t, *_predict_language(t, profiles, 40, 15)) for t in texts],
    )


def test_drops_texts_in_unknown_languages(spark):
    profiles = fit_language_profiles(table(spark, EXAMPLES, LABELLED_SCHEMA))
    rows = [
        (1, "the weather"),
        (None, "über der Stadt"),
        (3, "漢字"),
        (4, "..."),
        (5, None),
    ]
    assert_rows_equal(
        keep_known_languages(table(spark, rows, clashing="score"), profiles),
        [(*r, "extra") for r in rows[:2]],
    )


def test_empty_training_set_predicts_undetermined(spark):
    profiles = fit_language_profiles(table(spark, [], LABELLED_SCHEMA))
    assert_rows_equal(
        identify_languages(table(spark, [(1, "words")]), profiles),
        [(1, "words", "und", 0.0)],
    )
    assert identify_languages(table(spark, []), profiles).isEmpty()


def test_raises_on_too_many_distinct_labels(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 3)
    with pytest.raises(ValueError, match="more than 3 values"):
        fit_language_profiles(table(spark, EXAMPLES, LABELLED_SCHEMA))


def test_accuracy_on_held_out_documents(spark):
    labels = {
        row["doc_id"]: row["lang"] for row in read_rows(sample_dir(), "documents")
    }
    rows = queries.document_languages(spark, sample_dir()).collect()
    assert_rows_equal(
        [row[:2] for row in rows],
        [(doc_id, zlib.crc32(b"%d" % doc_id) % 4 == 2) for doc_id in labels],
    )
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct)
    assert all(0 <= row.score <= 1 for row in rows)
