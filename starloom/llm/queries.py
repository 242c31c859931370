"""Predefined jobs over a directory of ``documents``, ``pages``, ``embeddings`` and ``benchmark`` Parquet tables."""

from __future__ import annotations

import os
import zlib
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.arrow import arrow_row_udf
from starloom.llm.decontamination import flag_contaminated
from starloom.llm.language_id import identify_languages, fit_language_profiles
from starloom.llm.language_model.corpus import encode_corpus
from starloom.llm.language_model.scoring import score_documents
from starloom.llm.language_model.training import fit_model
from starloom.llm.license_rules import PLAIN_PHRASES, SIGNATURES
from starloom.llm.licenses import scan_licenses
from starloom.llm.line_dedup import deduplicate_lines
from starloom.llm.min_max_hash import SimilarityConfig
from starloom.llm.near_duplicates import group_near_duplicates
from starloom.llm.neighbours import nearest_neighbours
from starloom.llm.packing import pack_documents, unpack_token_ids
from starloom.llm.url_filter import (
    ALLOW,
    BLOCK,
    default_rules,
    classify_urls,
    rule_table,
    site_rule,
)
from starloom.llm.web_archive import WebArchive
from starloom.runtime import new_scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 0

SITE_RULES = [
    site_rule(BLOCK, "net"),
    site_rule(ALLOW, "example.net", "/en/"),
    site_rule(BLOCK, "example.com", "/de/"),
    site_rule(ALLOW, "org", "/fr/"),
]

# DuckDB SQL equivalent of ``nearest_embeddings``, assuming all vectors have the same dimension.
NEAREST_EMBEDDINGS_SQL = """
    WITH usable AS (
        SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
        WHERE len(list_filter(embedding, lambda value: isfinite(value))) = len(embedding)
          AND len(list_filter(embedding, lambda value: value != 0)) > 0
    ), distances AS (
        SELECT query.vec_id AS query_id, other.vec_id, list_distance(query.vector, other.vector) AS score
        FROM usable query JOIN usable other ON query.vec_id != other.vec_id
        WHERE query.vec_id % 100 = 0
    )
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id)::INTEGER AS rank, vec_id, score
    FROM distances QUALIFY rank <= 10
"""


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_tokenizer(directory: str | None = None) -> str:
    """Read the tokenizer JSON from ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE).read_text(
        encoding="utf-8"
    )


def _in_fold(fold: int, n_folds: int) -> str:
    """Return a SQL predicate that selects one fold of the documents, deterministically across runs and engines."""
    return f"crc32(CAST(doc_id AS string)) % {n_folds} <=> {fold}"


@arrow_row_udf("bigint")
def _checksum(tokens: bytes, length: int) -> int:
    return zlib.crc32(unpack_token_ids(tokens, length).astype("<u4"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences, one per document chunk, each with the CRC-32 of its token ids as uint32."""
    sequences = pack_documents(
        read_table(spark, data_dir, "documents"), read_tokenizer(), END_OF_DOCUMENT
    )
    return sequences.withColumn("ids_crc32", _checksum("tokens", "length")).selectExpr(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "0L AS offset",
        "bucket_index",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language using profiles fitted on a 75% training split."""
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", F.expr(_in_fold(2, 4))
    )
    profiles = fit_language_profiles(documents.filter("NOT held_out"))
    return identify_languages(
        documents.select("doc_id", "held_out", "text"), profiles
    ).drop("text")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching site ``rule``, falling back to the default patterns."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, rule_table(spark, SITE_RULES + default_rules())).drop(
        "url"
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document contains a benchmark passage."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return flag_contaminated(documents, read_table(spark, data_dir, "benchmark")).drop(
        "text"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and a Jaccard threshold of 0.8."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words=4)
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect license mentions in each document. The base columns cover plain-phrase matches, even suppressed ones."""
    phrases = {phrase for _, _, phrase in PLAIN_PHRASES}
    rule_ids = ", ".join(
        str(rule_id)
        for rule_id, signature in enumerate(SIGNATURES)
        if signature.pattern in phrases
    )
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.withColumn(
        "base", F.expr(f"filter(detections, found -> found.rule IN ({rule_ids}))")
    ).selectExpr(
        "doc_id",
        "n_words",
        "CAST(size(base) AS bigint) AS n_base",
        "array_min(base.start) AS first_word",
        "array_max(base.start) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_union(base.label, labels)), ',') AS labels",
        "score",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, then look up each URL in the capture index and return the matching records' metadata."""
    pages = read_table(spark, data_dir, "pages")
    archive = WebArchive(new_scratch_path(spark, "archive"))
    archive.write(pages, captured_at=datetime.now(UTC))
    return archive.fetch(pages).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that differ from an earlier line by at most one word, and report their line numbers."""
    return deduplicate_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings.filter("vec_id % 100 = 0"), embeddings, k=10)


def document_perplexities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's score and perplexity using a language model fitted on an 80% training split."""
    corpus = encode_corpus(
        read_table(spark, data_dir, "documents"), held_out=_in_fold(1, 5)
    )
    with fit_model(corpus) as model:
        scores = score_documents(corpus, model)
    count_exprs = ["n_tokens", "n_known", f"{corpus.training_tokens}L AS train_tokens"]
    return scores.selectExpr(
        "doc_id", "held_out", *count_exprs, "base_score", "score", "perplexity"
    )
