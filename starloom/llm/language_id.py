"""Language identification by rank-order profiles (Cavnar and Trenkle, "N-Gram-Based Text Categorization", 1994).

A profile lists the most frequent character n-grams of a text or a language, most frequent first. A text takes the
language in whose profile its own n-grams are least out of place.

N-grams have one to three characters of the lower-cased text, in which every run of non-letters is one space. Each is
held exactly, as the code points side by side in one integer.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import distinct, find, find_run_starts
from starloom.llm.rows import flatten_row
from starloom.llm.texts import split_text_batches
from starloom.operators.frames import to_aliased_columns

UNDETERMINED = "und"

# With the profile size, this bounds what is collected and sent to the executors.
MAX_LANGUAGES = 500

_CODE_POINT_BITS = 21
_SPACE = ord(" ")
_COUNT_BATCH_BYTES = 2 << 20


@dataclass(frozen=True)
class LanguageProfiles:
    """``ranks[i, j]`` is the place of ``grams[i]`` in the profile of ``languages[j]``, or ``size`` if it has none.

    ``ranks`` has one further row, for n-grams that are in no profile.
    """

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    def nearest(self, profile: np.ndarray) -> tuple[str, float]:
        """The language at the least out-of-place distance from a text's profile, and 1 less the relative distance."""
        if not len(profile) or not self.languages:
            return UNDETERMINED, 0.0
        ranks = self.ranks[find(self.grams, profile)]
        displacements = np.minimum(
            np.abs(ranks - np.arange(len(profile))[:, None]), self.size
        )
        distances = np.where(ranks == self.size, self.size, displacements).sum(axis=0)
        return self.languages[distances.argmin()], 1 - distances.min() / (
            self.size * len(profile)
        )


def fit_language_profiles(documents: DataFrame, size: int = 1000) -> LanguageProfiles:
    """The ``size`` most frequent n-grams of each ``lang``, counted over the whole ``text`` of all its documents.

    Rows with a null in either column, or without a letter, teach nothing; repeated rows count each time. Equally
    frequent n-grams are ranked by length, then by code points. More than ``MAX_LANGUAGES`` labels are an error.
    """
    labelled = documents.selectExpr("CAST(lang AS string) AS lang", "text").dropna()
    counts = labelled.mapInArrow(
        _count_by_language, "lang string, gram bigint, count bigint"
    )
    ranked = (
        counts.groupBy("lang", "gram")
        .agg(*to_aliased_columns(count="sum(count)"))
        .selectExpr(
            "lang",
            "gram",
            "row_number() OVER (PARTITION BY lang ORDER BY count DESC, gram) AS rank",
        )
    )
    entries = ranked.filter(f"rank <= {size}").limit(MAX_LANGUAGES * size + 1).toArrow()
    languages, columns = np.unique(entries["lang"].to_numpy(), return_inverse=True)
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {MAX_LANGUAGES} values, so it cannot be a column of languages"
        )
    grams = distinct(entries["gram"].to_numpy())
    ranks = np.full((len(grams) + 1, len(languages)), size, np.min_scalar_type(size))
    ranks[find(grams, entries["gram"].to_numpy()), columns] = (
        entries["rank"].to_numpy() - 1
    )
    return LanguageProfiles(languages.tolist(), grams, ranks, size)


def identify_languages(
    documents: DataFrame, profiles: LanguageProfiles, text_profile_size: int = 300
) -> DataFrame:
    """Add ``lang_pred`` and its ``score``, from 0 (no n-gram in common) to 1 (the same ranks), without a shuffle.

    Only the ``text`` decides, all of it however long. One that is null or has no letter is 'und' with score 0, as is
    every text if no language was learned. Ties go to the first language by name. Every row is kept, repeated or not,
    so an empty table stays empty; columns named like the results are replaced.
    """

    @F.arrow_udf("lang string, score double")
    def nearest_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        alphabet = _build_letter_table()
        for texts in batches:
            counted = (_count_ngrams(text.as_py() or "", alphabet) for text in texts)
            found = [
                profiles.nearest(_top_ngrams(grams, counts, text_profile_size))
                for grams, counts in counted
            ]
            yield pa.array(
                found, pa.struct({"lang": pa.string(), "score": pa.float64()})
            )

    # Unless marked so, the function would run once more for every filter on its result.
    found = nearest_language.asNondeterministic()("text")
    judged = documents.select(F.struct("*").alias("row"), found.alias("found"))
    return flatten_row(judged, lang_pred="found.lang", score="found.score")


def keep_known_languages(
    documents: DataFrame, profiles: LanguageProfiles, min_score: float = 0.25
) -> DataFrame:
    """The rows, unchanged, whose text has a letter and reaches ``min_score`` in some learned language."""
    judged = identify_languages(
        documents.selectExpr("struct(*) AS document", "text"), profiles
    )
    return judged.filter(
        f"lang_pred != '{UNDETERMINED}' AND score >= {min_score}"
    ).select("document.*")


def _build_letter_table() -> np.ndarray:
    """For every code point, itself if it is a letter and otherwise a space."""
    points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    return np.where(np.strings.isalpha(points.view("U1")), points, _SPACE)


def _count_ngrams(text: str, alphabet: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a text, ascending, and how often each occurs. The lone space is left out."""
    points = alphabet.take(
        np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    )
    is_letter = points != _SPACE
    points = np.concatenate(
        [[_SPACE], points[1:][is_letter[1:] | is_letter[:-1]], [0, 0]]
    )

    # Sorting the trigrams also sorts their prefixes, the shorter n-grams. The two zeros give the last ones a trigram.
    grams = np.sort(
        points[:-2] << 2 * _CODE_POINT_BITS
        | points[1:-1] << _CODE_POINT_BITS
        | points[2:]
    )
    counts, levels = np.ones(len(grams), np.int64), []
    for _ in range(3):
        firsts = find_run_starts(grams)
        grams = grams[firsts]
        counts = np.add.reduceat(counts, firsts)
        levels.insert(0, (grams, counts))
        grams = grams >> _CODE_POINT_BITS
    grams, counts = map(np.concatenate, zip(*levels))
    is_real = (grams & (1 << _CODE_POINT_BITS) - 1 != 0) & (grams != _SPACE)
    return grams[is_real], counts[is_real]


def _top_ngrams(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    return grams[np.argsort(-counts, kind="stable")[:size]]


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    alphabet = _build_letter_table()
    for batch in split_text_batches(batches, _COUNT_BATCH_BYTES):
        grams, counts = zip(
            *(_count_ngrams(text, alphabet) for text in batch["text"].to_pylist())
        )
        labels = batch["lang"].dictionary_encode()
        label = np.repeat(labels.indices.to_numpy(), list(map(len, grams)))
        table = pa.table(
            {
                "label": label,
                "gram": np.concatenate(grams),
                "count": np.concatenate(counts),
            }
        )
        for sums in (
            table.group_by(["label", "gram"], use_threads=False)
            .aggregate([("count", "sum")])
            .to_batches()
        ):
            lang = labels.dictionary.take(sums["label"])
            yield pa.record_batch(
                {"lang": lang, "gram": sums["gram"], "count": sums["count_sum"]}
            )
