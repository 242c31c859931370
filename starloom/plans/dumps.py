"""Bulk-load dump files into the streaming landing tables, as upserts ordered before all stream messages."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starloom.model import TableSchema
from starloom.operators.documents.dumps import explode_dump_entries
from starloom.operators.frames import with_columns
from starloom.runtime import Staging, run_concurrently, repartition_small_scan
from starloom.sources.dumps import read_dump_folder
from starloom.sources.lake import Lake
from starloom.sources.messages import MessageSource
from starloom.sources.tables import Table
from starloom.streaming.ingestion import Ingestion

_FILE_KEY = ["file_name", "digest"]
_ORIGIN_COLUMNS = [*_FILE_KEY, "collection", "doc_index", "doc_id"]


def dump_origins(lake: Lake) -> Table:
    """Return the lineage table that records each dumped document's source file and position."""
    return Table(lake.spark, f"{lake.path}/_meta/dump_origins")


def dump_problems(lake: Lake) -> Table:
    """Return the table of unreadable files and skipped entries across all loads."""
    return Table(lake.spark, f"{lake.path}/_meta/dump_problems")


def load_json_dump(
    spark: SparkSession, dump_dir: str, destination: str, schemas: Sequence[TableSchema]
) -> Ingestion:
    """Load a directory of dump files. See ``load_dump_files`` for details."""
    return load_dump_files(read_dump_folder(spark, dump_dir), destination, schemas)


def seed_and_stream(
    spark: SparkSession,
    dump_dir: str,
    source: MessageSource,
    destination: str,
    schemas: Sequence[TableSchema],
) -> Ingestion:
    """Load any new dump files, then apply pending stream messages to the same tables."""
    return load_json_dump(spark, dump_dir, destination, schemas).run(source)


def load_dump_files(
    files_df: DataFrame, destination: str, schemas: Sequence[TableSchema]
) -> Ingestion:
    """Load the collections named in ``schemas`` from a DataFrame of dump files. Declaring columns is optional.

    Undeclared fields become columns and nested objects become child tables. A value that does not fit its declared type
    is set to null, and the document still loads. A previously loaded file is skipped if its content is unchanged, and
    otherwise replaces the documents loaded from it before. Streamed changes take precedence in either case.
    """
    job = Ingestion(files_df.sparkSession, destination, schemas).seed({})
    origins_table = dump_origins(job.lake)
    files_df = with_columns(
        repartition_small_scan(files_df, "file_name"), digest="sha2(content, 256)"
    )
    if origins_table.exists:
        files_df = files_df.join(
            origins_table.read().select(*_FILE_KEY).distinct(), _FILE_KEY, "left_anti"
        )

    with Staging(job.spark) as staging:
        entries_df = staging.keep(
            explode_dump_entries(files_df, [schema.name for schema in schemas])
        )
        documents_df = entries_df.filter("status = 'document'")
        readable_df = entries_df.filter("status != 'unreadable_file'")
        errors_df = entries_df.filter("status NOT IN ('document', 'empty')").drop(
            "digest", "doc_id", "document"
        )
        processed_files_df = entries_df.select("file_name").distinct()
        replaced_files_df = readable_df.select("file_name").distinct()
        changed_df = documents_df.select(*_ORIGIN_COLUMNS, "document")
        if origins_table.exists:
            deleted_df = (
                origins_table.read()
                .join(replaced_files_df, "file_name", "left_semi")
                .join(documents_df, "doc_id", "left_anti")
            )
            changed_df = changed_df.unionByName(deleted_df, allowMissingColumns=True)

        def load_documents() -> None:
            job.apply(
                _as_changes(changed_df, origins_table.version + 1),
                uuid.uuid4().hex,
                staging,
            )
            origins_table.merge(
                documents_df.select(*_ORIGIN_COLUMNS), ["file_name"], replaced_files_df
            )

        run_concurrently(
            job.spark,
            [
                load_documents,
                lambda: dump_problems(job.lake).merge(
                    errors_df, ["file_name"], processed_files_df
                ),
            ],
        )
    return job


def _as_changes(documents_df: DataFrame, load_number: int) -> DataFrame:
    """Convert documents to upserts (deletes if null), with offsets after earlier loads and before stream messages."""
    return documents_df.selectExpr(
        "concat(file_name, '/', collection) AS topic",
        "doc_index AS partition_id",
        f"{load_number - 2**63}L AS msg_offset",
        "CAST(NULL AS timestamp_ntz) AS msg_time",
        "doc_id AS msg_key",
        "document AS msg_value",
        "collection",
        "doc_id",
        "if(document IS NULL, 'delete', 'upsert') AS kind",
        "document AS content",
        "CAST(NULL AS string) AS reason",
    )
