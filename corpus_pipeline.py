"""Five-stage pipeline that converts raw documents into training sequences.

Each stage receives the previous stage's complete output, including the full text. Every stage but the last preserves
the input columns: extra columns pass through unchanged regardless of name, as do nulls in columns the stage does not
filter on. Empty input produces empty output at every stage.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from starloom.llm.decontamination import drop_contaminated
from starloom.llm.language_id import keep_known_languages, fit_language_profiles
from starloom.llm.line_dedup import deduplicate_lines
from starloom.llm.near_duplicates import drop_near_duplicates
from starloom.llm.packing import pack_documents
from starloom.llm.queries import END_OF_DOCUMENT, read_table, read_tokenizer
from starloom.llm.rows import flatten_row
from starloom.llm.scratch import Checkpoint
from starloom.session import build_session


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language profile fitted from ``lang`` labels.

    Rows are classified by text only, so duplicates get the same result and a null ``lang`` is allowed. If no row has a
    ``lang``, there are no profiles to match, and every document containing a letter is kept.
    """
    profiles = fit_language_profiles(docs)
    return (
        keep_known_languages(docs, profiles)
        if profiles.languages
        else docs.filter(r"text RLIKE '\\p{L}'")
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that differ from an earlier line by at most one word, and update ``n_chars``.

    Documents reduced to whitespace are dropped. Documents with no removed lines are unchanged, even if their text is
    null or blank. Rows with the same ID and text get the same result, and null IDs are ordered last.
    """
    deduplicated_df = deduplicate_lines(
        docs.selectExpr("struct(*) AS row", "doc_id", "text")
    )
    has_removed_lines = "size(exact_repeats) + size(near_repeats) > 0"
    filtered_df = deduplicated_df.filter(
        rf"NOT {has_removed_lines} OR text RLIKE '\\S'"
    )
    return flatten_row(
        filtered_df,
        text="text",
        n_chars=f"if({has_removed_lines}, length(text), row.n_chars)",
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-ID document in each near-duplicate group (five-word shingles, similarity threshold 0.8).

    One row is kept per ID. Null and blank texts never count as duplicates, and all rows with a null ID are kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which 10 of 13 consecutive words match an item in the ``benchmark`` table in ``sf_dir``.

    Rows are filtered by text only. Null and empty texts are kept. If the benchmark is empty, all rows are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and split it into sequences with power-of-two lengths, up to 1024.

    Null or empty text yields only the end-of-document token. Duplicate rows are packed separately, and ``doc_id`` is
    the only input column retained.
    """
    return pack_documents(docs, read_tokenizer(), END_OF_DOCUMENT)


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, checkpointing each as Parquet in the shared directory.

    Each checkpoint is discarded once the next is written, so at most two copies of the corpus exist at a time.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_checkpoint = None
    for _, stage in STAGES:
        checkpoint = Checkpoint(stage(spark, docs, sf_dir))
        if previous_checkpoint:
            previous_checkpoint.discard()
        docs = checkpoint.rows
        previous_checkpoint = checkpoint
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description="Turn raw documents into training sequences.")
    parser.add_argument(
        "--data",
        required=True,
        help="a folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="a new folder, which gets a subfolder per sequence length",
    )
    options = parser.parse_args()
    run(build_session(), options.data).write.parquet(
        options.output, partitionBy="length"
    )
