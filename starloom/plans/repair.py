"""Widen declared column types and replay the quarantined changes that now fit them."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from starloom.model import TableSchema
from starloom.operators.changes.decoding import DOCUMENT_KEY, MESSAGE_KEY
from starloom.runtime import Staging, materialize
from starloom.streaming.ingestion import Ingestion

_WIDER_TYPES = {"int": {"bigint", "double"}, "bigint": {"double"}}


def repair_quarantined_changes(
    spark: SparkSession, landing_path: str, new_types: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Widen declared columns to ``new_types``, keyed by collection and column, and replay the 'bad_type' messages.

    Repaired changes are applied at their original log position, as if the wider types had always been declared. They
    are removed from quarantine last, so a rerun completes a failed repair and is otherwise a no-op. Returns each
    replayed message with its document key and a ``repaired`` flag.
    """
    job = Ingestion(spark, landing_path)
    job.lake.declare(
        [
            _widen_column_types(job.lake.declared[collection], column_types)
            for collection, column_types in new_types.items()
        ]
    )
    quarantined_df = job.quarantine.read().filter("reason = 'bad_type'")
    changes_df = materialize(
        job.checked_changes(
            quarantined_df.select(*MESSAGE_KEY, "msg_key", "msg_value", "msg_time")
        )
    )
    with Staging(spark) as staging:
        job.apply(changes_df, uuid.uuid4().hex, staging, redeclared=new_types)
    job.quarantine.merge(
        quarantined_df.limit(0),
        MESSAGE_KEY,
        covering=changes_df.filter("reason IS NULL"),
    )
    return changes_df.selectExpr(
        *MESSAGE_KEY, *DOCUMENT_KEY, "reason IS NULL AS repaired"
    )


def _widen_column_types(
    schema: TableSchema, new_types: Mapping[str, str]
) -> TableSchema:
    for column, new_type in new_types.items():
        old_type = schema.types[column]
        if new_type not in {old_type, "string", *_WIDER_TYPES.get(old_type, ())}:
            raise ValueError(
                f"{new_type} does not hold every {old_type} of {schema.name}.{column}"
            )
    return replace(schema, columns={**schema.columns, **new_types})
