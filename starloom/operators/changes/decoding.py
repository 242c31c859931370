"""Decode raw broker messages into classified changes. Decoding is stateless and works in batch or streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starloom.functions.expressions import is_in, literal
from starloom.functions.values import from_epoch_millis
from starloom.operators.frames import with_columns_no_pushdown, with_columns
from starloom.runtime import repartition_small_scan

MESSAGE_KEY = ["topic", "partition_id", "msg_offset"]
DOCUMENT_KEY = ["collection", "doc_id"]

LOG_ORDER = ["msg_offset", "partition_id", "topic"]
POSITION = f"struct({', '.join(LOG_ORDER)})"
# Sentinel position for snapshot rows, which predate the log.
SNAPSHOT_POSITION = (
    "struct(-9223372036854775808L AS msg_offset, -1 AS partition_id, '' AS topic)"
)

_ENVELOPE_SCHEMA = """payload: struct<op: string, before: string, after: string,
                               updateDescription: struct<updatedFields: string>,
                               source: struct<collection: string, ts_ms: bigint>>"""
# Matches the variant types of strings and integers, including integers wider than 64 bits.
_PLAIN_ID_TYPES = literal(r"^(STRING|BIGINT|DECIMAL\((19|[23]\d),0\))$")


def deduplicate_messages(rows: DataFrame) -> DataFrame:
    """Deduplicate messages by log position. Replays can skip this, as they keep only the latest change anyway."""
    return rows.dropDuplicates(LOG_ORDER)


def prepare_messages(
    messages: DataFrame, collections: Sequence[str] | None = None
) -> DataFrame:
    """Prefilter a batch of messages by ``collections`` without parsing them, and repartition it across all cores.

    A collection name may be Unicode-escaped, so the filter also keeps any message containing a Unicode escape.
    """
    if collections and all(name.isidentifier() for name in collections):
        search_terms = [*(f'"{name}"' for name in collections), "\\u"]
        messages = messages.filter(
            " OR ".join(
                f"contains(msg_value, {literal(term)})" for term in search_terms
            )
        )
    return repartition_small_scan(messages, *LOG_ORDER)


def in_collections(collections: Sequence[str]) -> str:
    return is_in("collection", collections)


def _parse_objects(rows: DataFrame, fields_ddl: str, **texts: str) -> DataFrame:
    """Parse each of ``texts`` into a struct column with schema ``fields_ddl``, null unless it is exactly one JSON object.

    Spark ignores trailing content after a complete value, so a sentinel is appended and must be the next value parsed.
    """
    element_type = f"struct<{fields_ddl}, `end of text`: boolean>"
    parse_exprs = {
        name: f"""try_cast(try_parse_json(concat('[', {text}, ',{{"end of text":true}}]')) AS array<{element_type}>)"""
        for name, text in texts.items()
    }
    validation_exprs = {
        name: f"if(size({name}) = 2 AND get({name}, 1).`end of text`, {name}[0], NULL)"
        for name in texts
    }
    return with_columns(
        with_columns_no_pushdown(rows, **parse_exprs), **validation_exprs
    )


def unwrap_envelope(messages: DataFrame) -> DataFrame:
    """Drop tombstones and add each message's ``payload``, null if the message is malformed or has none."""
    parsed = _parse_objects(
        messages.filter("msg_value IS NOT NULL"), _ENVELOPE_SCHEMA, payload="msg_value"
    )
    return with_columns(parsed, payload="payload.payload")


def decode_change(envelopes: DataFrame) -> DataFrame:
    """Flatten ``payload`` into the operation, collection, source time and the before, after and patch JSON strings."""

    def null_if_empty(expr: str) -> str:
        return f"if({expr} = '', NULL, {expr})"

    decoded = with_columns_no_pushdown(
        envelopes,
        op=null_if_empty("payload.op"),
        collection=null_if_empty("payload.source.collection"),
        source_time="payload.source.ts_ms",
        before_doc=null_if_empty("payload.before"),
        after_doc=null_if_empty("payload.after"),
        patch_doc=null_if_empty("payload.updateDescription.updatedFields"),
        has_payload="payload IS NOT NULL",
    )
    # Convert outside the generator so that Spark can prune the conversion when source_time is unused.
    return with_columns(decoded, source_time=from_epoch_millis("source_time")).drop(
        "payload"
    )


def _extract_id(value: str) -> str:
    """Return SQL that extracts an ID from a variant: an object's ``$oid``, or a string or integer cast to string."""
    scalar_id = f"if(schema_of_variant({value}) RLIKE {_PLAIN_ID_TYPES}, CAST({value} AS string), NULL)"
    return f"coalesce(try_variant_get({value}, '$.$oid', 'string'), {scalar_id})"


def extract_document_id(changes: DataFrame) -> DataFrame:
    """Add ``doc_id`` and a ``readable`` flag that is true if all of the change's documents can be parsed.

    The ID comes from the after image, then the before image, then the message key. It is null without a payload.
    """
    doc_columns = {"after": "after_doc", "before": "before_doc", "patch": "patch_doc"}
    id_sources = [
        "after._id",
        "before._id",
        "try_parse_json(get_json_object(msg_key, '$.payload.id'))",
    ]
    return with_columns_no_pushdown(
        _parse_objects(changes, "_id: variant", **doc_columns),
        doc_id=f"if(has_payload, coalesce({', '.join(map(_extract_id, id_sources))}), NULL)",
        readable=" AND ".join(
            f"({raw} IS NULL OR {parsed} IS NOT NULL)"
            for parsed, raw in doc_columns.items()
        ),
    ).drop(*doc_columns)


def classify_change(changes: DataFrame) -> DataFrame:
    """Add ``kind`` (upsert, patch, delete or reject) and, for rejects, the first ``reason`` that applies.

    ``content`` is the JSON object that an upsert or patch writes.
    """
    kind_expr = """CASE WHEN after_doc IS NOT NULL THEN if(op IN ('c', 'r', 'u'), 'upsert', NULL)
                     WHEN op = 'u' AND patch_doc IS NOT NULL THEN 'patch'
                     WHEN op = 'd' THEN 'delete' END"""
    reason_expr = f"""CASE WHEN NOT has_payload THEN 'bad_envelope'
                      WHEN collection IS NULL THEN 'no_collection'
                      WHEN NOT readable THEN 'bad_document'
                      WHEN {kind_expr} IS NULL THEN 'unsupported'
                      WHEN doc_id IS NULL THEN 'no_key' END"""
    return with_columns(
        with_columns(changes, reason=reason_expr),
        kind=f"if(reason IS NULL, {kind_expr}, 'reject')",
        content="if(reason IS NULL AND op != 'd', coalesce(after_doc, patch_doc), NULL)",
    ).drop("has_payload", "readable")


def read_changes(messages: DataFrame, predicate: str | None = None) -> DataFrame:
    """Decode and classify messages. ``predicate`` filters on the payload's fields before any document is parsed."""
    changes = decode_change(unwrap_envelope(messages))
    return classify_change(
        extract_document_id(changes.filter(predicate) if predicate else changes)
    )


def accepted_changes(
    messages: DataFrame, collections: Sequence[str] | None = None
) -> DataFrame:
    """Decode messages and return the upserts, patches and deletes, optionally filtered to ``collections``."""
    return read_changes(
        messages, in_collections(collections) if collections else None
    ).filter("reason IS NULL")
