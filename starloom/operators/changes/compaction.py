"""Compact a change log to one message per document."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.functions.values import epoch_micros
from starloom.operators.changes.decoding import DOCUMENT_KEY, LOG_ORDER
from starloom.operators.changes.replay import (
    assemble_documents,
    extract_field_writes,
    get_latest_writes,
    get_nested_write_positions,
)
from starloom.operators.frames import to_aliased_columns
from starloom.runtime import materialize

_MESSAGE = [*LOG_ORDER, "msg_time", "source_time"]


def compact_changes(changes: DataFrame) -> DataFrame:
    """Compact each document's deduplicated changes into one message with the same effect on any initial state.

    The result is itself a change log that any job can read. Each message takes the log position of the document's last
    message and also carries its ``net_kind``, the number of ``changes`` compacted and its top-level ``fields``.
    """
    changes = materialize(changes.select(*DOCUMENT_KEY, *_MESSAGE, "kind", "content"))
    change_stats = changes.groupBy("doc_id", "collection").agg(
        *to_aliased_columns(
            changes="count(*)", last=f"max(struct({', '.join(_MESSAGE)}))"
        )
    )
    contents = assemble_documents(
        get_latest_writes(extract_field_writes(changes)),
        get_nested_write_positions(changes),
    )
    # A document with only empty patches has no writes.
    documents = change_stats.join(contents, ["doc_id", "collection"], "left").fillna(
        {"net_kind": "patch", "content": "{}"}
    )

    payload = f"""struct(if(net_kind = 'delete', 'd', 'u') AS op,
                         if(net_kind = 'upsert', content, NULL) AS after,
                         if(net_kind = 'patch', struct(content AS updatedFields), NULL) AS updateDescription,
                         struct(collection, {epoch_micros("last.source_time")} div 1000 AS ts_ms) AS source)"""
    field_names = "array_except(transform(json_object_keys(content), name -> substring_index(name, '.', 1)), array('_id'))"
    return documents.selectExpr(
        "to_json(struct(struct(to_json(CAST(doc_id AS variant)) AS id) AS payload)) AS msg_key",
        f"to_json(struct({payload} AS payload)) AS msg_value",
        "last.topic",
        "last.partition_id",
        "last.msg_offset",
        "last.msg_time",
        *DOCUMENT_KEY,
        "net_kind",
        "changes",
        f"if(net_kind = 'delete', NULL, array_join(sort_array({field_names}), ',')) AS fields",
    )
