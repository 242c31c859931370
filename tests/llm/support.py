"""Helpers for building small test corpora. All texts, addresses and notices in these tests are synthetic."""

from __future__ import annotations

import os
import random
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support.compare import create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Covers null, empty and blank text; extreme, null and duplicate IDs; and tokenization and lowercasing edge cases.
EDGE_CASE_DOCUMENTS = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t\r\n"),
    (9004, "\u0130stanbul \u212a \u00a0 \U0001f600\x00nul \u6f22\u5b57 a\x1cb"),
    (-(2**63), "the lowest id there is"),
    (None, "a row that has no id at all"),
    (9005, "a row that comes twice"),
    (9005, "a row that comes twice"),
]


def sample_dir(name: str = "sf0.01") -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def random_words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def table(spark, rows, schema: str = DOCUMENTS_SCHEMA, clashing: str = "") -> DataFrame:
    """Create a three-partition DataFrame with an extra column per name in ``clashing`` to test name collisions."""
    return (
        create_df(spark, rows, schema)
        .withColumns(dict.fromkeys(clashing.split(), F.lit("extra")))
        .repartition(3)
    )
