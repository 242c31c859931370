"""Streaming CDC ingestion into landing tables and their child tables."""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.expressions import is_in
from starloom.model import TableSchema
from starloom.operators.changes.decoding import (
    DOCUMENT_KEY,
    MESSAGE_KEY,
    in_collections,
    prepare_messages,
    read_changes,
)
from starloom.operators.changes.replay import (
    IS_DOTTED_PATCH,
    assemble_documents,
    extract_field_writes,
    get_latest_writes,
    get_nested_write_positions,
    snapshot_to_writes,
)
from starloom.operators.changes.typed import (
    check_declared_types,
    quarantine_changes,
    clear_accepted_raw_text,
)
from starloom.operators.documents.inference import (
    infer_schema,
    explode_change_cells,
    widen_schema,
    ensure_cells,
)
from starloom.operators.documents.layout import (
    LandingTable,
    declared_table,
    plan_tables,
)
from starloom.operators.documents.naming import sanitize_fields
from starloom.operators.documents.nesting import split_documents
from starloom.operators.frames import conform_to_target, union_all, with_columns
from starloom.operators.key_filter import KeyFilter
from starloom.runtime import Staging, run_concurrently
from starloom.sources.database import Database
from starloom.sources.lake import Lake
from starloom.sources.messages import MessageSource
from starloom.sources.mirror import mirror_table
from starloom.sources.tables import Table
from starloom.streaming.job import StreamJob


class Ingestion(StreamJob):
    """Merges each micro-batch into one typed table per collection and per nested object.

    The job's state stores the latest write for every document and patched field. Each batch is merged into that state,
    and only the affected documents are assembled and upserted, so late and duplicate messages need no special handling.
    New fields are added as columns without a rewrite. If a column's type or name has to change, the collection's tables
    are rebuilt from the state, which retains the raw values.

    * ``schemas`` extend the schemas registered in the lake; changes that violate them are quarantined.
    * ``collections`` restricts the job to these collections, plus malformed messages with no collection.
    * ``text_columns`` are undeclared columns stored as raw text, regardless of their inferred type.
    * Changes with more than ``max_fields`` fields are too wide for a table and are quarantined as 'too_many_fields'.
    * If ``mirror`` is set, every table is also replicated to that database.
    """

    def __init__(
        self,
        spark: SparkSession,
        destination: str,
        schemas: Sequence[TableSchema] = (),
        collections: Sequence[str] | None = None,
        text_columns: Collection[str] = (),
        max_fields: int = 2000,
        mirror: Database | None = None,
    ):
        super().__init__(spark, destination)
        self.collections = collections
        self.text_columns = text_columns
        self.max_fields = max_fields
        self.mirror = mirror
        self.lake = Lake(spark, self.destination)
        self.quarantine = self.table("_meta/quarantine")
        self._writes = self.table("_state/writes", sort_by=DOCUMENT_KEY)
        self._touches = self.table("_state/touches", sort_by=DOCUMENT_KEY)
        existing_schemas = self.lake.declared
        self.lake.declare(
            existing_schemas.get(schema.name, schema).extended(schema)
            for schema in schemas
        )

    @property
    def has_output(self) -> bool:
        return self.lake.fields.exists

    def seed(self, snapshots: Mapping[str, DataFrame]) -> Ingestion:
        """Create the declared tables and load the initial snapshots into those that are still empty.

        Extra snapshot columns are added to the declared schema with their snapshot types.
        """
        schemas = self.lake.declared
        to_load = {
            name: snapshots[name]
            for name in schemas
            if name in snapshots and self.lake.table(name).is_empty
        }
        self.lake.declare(
            schemas[name].extended(TableSchema.of(name, df.schema))
            for name, df in to_load.items()
        )

        def create_table(layout: LandingTable) -> None:
            table = self.lake.ensure(layout)
            if layout.name in to_load:
                table.append(to_load[layout.name])

        layouts = list(map(declared_table, self.lake.declared.values()))
        run_concurrently(
            self.spark, [partial(create_table, layout) for layout in layouts]
        )
        self._update_mirror(layouts)
        return self

    def rows(self, schema: TableSchema) -> DataFrame:
        """Read the declared columns of a collection's table."""
        return self.lake.table(schema.name).read().select(*schema.landing_struct.names)

    def documents(self) -> DataFrame:
        """Return the ``content``, with raw values, of every non-deleted document that has received a change."""
        return (
            assemble_documents(self._writes.read())
            .filter("net_kind = 'upsert'")
            .drop("net_kind")
        )

    def process(self, messages: DataFrame, tag: str, staging: Staging) -> None:
        self.apply(self.checked_changes(messages), tag, staging)

    def checked_changes(self, messages: DataFrame) -> DataFrame:
        """Classify messages for the job's collections, also rejecting changes that violate a declared type."""
        predicate = (
            f"collection IS NULL OR {in_collections(self.collections)}"
            if self.collections
            else None
        )
        changes = read_changes(prepare_messages(messages), predicate)
        schemas = list(self.lake.declared.values())
        return (
            check_declared_types(changes, schemas).drop("texts") if schemas else changes
        )

    def apply(
        self,
        changes: DataFrame,
        tag: str,
        staging: Staging,
        redeclared: Collection[str] = (),
    ) -> None:
        """Merge classified changes from any source and migrate the ``redeclared`` collections to their new types."""
        changes, stats = staging.measure(
            self._storable(changes),
            accepted="count_if(reason IS NULL)",
            collections="to_json(collect_set(if(reason IS NULL, collection, NULL)))",
            has_dotted_patches="bool_or(is_dotted_patch)",
        )
        accepted = changes.filter("reason IS NULL")
        batch_collections = json.loads(stats["collections"])
        id_filter = KeyFilter(accepted, ["doc_id"], stats["accepted"])
        steps = [
            lambda: self._evolve(accepted, [*batch_collections, *redeclared], tag),
            lambda: self._remember(accepted, batch_collections, id_filter, tag),
            lambda: self.quarantine.merge(
                quarantine_changes(changes), MESSAGE_KEY, tag=tag
            ),
        ]
        if stats["has_dotted_patches"]:
            steps.append(
                lambda: self._touches.append(
                    get_nested_write_positions(accepted.filter("is_dotted_patch")), tag
                )
            )
        layouts, latest_writes, *_ = run_concurrently(self.spark, steps)

        if outdated := self.lake.outdated_collections(layouts):
            self._rebuild(
                outdated,
                [layout for layout in layouts if layout.collection in outdated],
                tag,
                staging,
            )
        if to_merge := [
            layout
            for layout in layouts
            if layout.collection in set(batch_collections) - set(outdated)
        ]:
            rows = _build_flat_rows(
                latest_writes,
                (
                    self._touches.read_matching(id_filter)
                    if self._touches.exists
                    else None
                ),
            )
            self.lake.merge(rows, to_merge, latest_writes, staging, tag)
        self._update_mirror(layouts)

    def _storable(self, changes: DataFrame) -> DataFrame:
        """Reject changes that exceed ``max_fields`` before any of their fields are registered."""
        is_too_wide = f"reason IS NULL AND size(cells) > {self.max_fields}"
        validated = with_columns(
            ensure_cells(changes),
            reason=f"if({is_too_wide}, 'too_many_fields', reason)",
        )
        unused_columns = ["before_doc", "after_doc", "patch_doc", "op", "source_time"]
        return with_columns(
            clear_accepted_raw_text(validated).drop(*unused_columns),
            is_dotted_patch=IS_DOTTED_PATCH,
        )

    def _evolve(
        self, accepted: DataFrame, collections: Sequence[str], tag: str
    ) -> list[LandingTable]:
        """Add the batch's fields to the column name mapping and plan the layouts of potentially affected tables.

        This covers the batch's collections and any with the same prefix before the first underscore, as names could collide.
        """
        cells = explode_change_cells(accepted)
        fields_table = self.lake.fields
        fields = sanitize_fields(
            widen_schema(fields_table.read(), cells)
            if fields_table.exists
            else infer_schema(cells)
        )
        prefixes = {name.split("_")[0] for name in collections}
        affected = (
            fields_table.replace(fields, tag)
            .read()
            .filter(is_in("substring_index(collection, '_', 1)", prefixes))
        )
        schemas = [
            schema
            for name, schema in self.lake.declared.items()
            if name.split("_")[0] in prefixes
        ]
        return plan_tables(affected, schemas, collections, self.text_columns)

    def _earlier_writes(
        self, collections: Sequence[str], read_table: Callable[[Table], DataFrame]
    ) -> list[DataFrame]:
        """Return the stored writes, plus declared table rows for documents the stream has not yet replaced."""
        prior_writes = [
            snapshot_to_writes(
                conform_to_target(
                    read_table(self.lake.table(name)), schema.landing_struct
                ),
                schema,
            )
            for name, schema in self.lake.declared.items()
            if name in collections and not self.lake.table(name).is_empty
        ]
        if collections and self._writes.exists:
            prior_writes.append(
                read_table(self._writes).filter(in_collections(collections))
            )
        return prior_writes

    def _remember(
        self,
        accepted: DataFrame,
        collections: Sequence[str],
        id_filter: KeyFilter,
        tag: str,
    ) -> DataFrame:
        """Merge the batch into the state and return all latest writes for documents matching ``id_filter``."""
        prior_writes = self._earlier_writes(
            collections, lambda table: table.read_matching(id_filter)
        )
        latest_writes = get_latest_writes(
            union_all([extract_field_writes(accepted), *prior_writes])
        )
        return self._writes.merge(latest_writes, DOCUMENT_KEY, tag=tag).last_written()

    def _rebuild(
        self,
        collections: Sequence[str],
        layouts: Sequence[LandingTable],
        tag: str,
        staging: Staging,
    ) -> None:
        latest_writes = get_latest_writes(
            union_all(self._earlier_writes(collections, Table.read))
        )
        nested_positions = (
            self._touches.read().filter(in_collections(collections))
            if self._touches.exists
            else None
        )
        self.lake.replace(
            _build_flat_rows(latest_writes, nested_positions), layouts, staging, tag
        )

    def _update_mirror(self, layouts: Sequence[LandingTable]) -> None:
        for layout in layouts if self.mirror else ():
            mirror_table(self.lake.stored(layout), self.mirror, layout.name, "doc_id")


def _build_flat_rows(
    latest_writes: DataFrame, nested_positions: DataFrame | None
) -> DataFrame:
    return split_documents(
        assemble_documents(latest_writes, nested_positions).filter(
            "net_kind = 'upsert'"
        )
    )


def ingest_stream(
    spark: SparkSession,
    source: MessageSource,
    topics: Sequence[str] | None,
    destination: str,
    every: str | None = None,
    **options: object,
) -> Ingestion:
    """Ingest every collection in the topics without declaring schemas. ``options`` are passed to ``Ingestion``."""
    return Ingestion(spark, destination, **options).run(source, topics, every)


def ingest_typed_stream(
    spark: SparkSession,
    source: MessageSource,
    topics: Sequence[str] | None,
    destination: str,
    schemas: Sequence[TableSchema],
    snapshots: Mapping[str, DataFrame] | None = None,
    every: str | None = None,
    **options: object,
) -> Ingestion:
    """Ingest the declared collections, bootstrapping from their ``snapshots`` on the first run."""
    job = Ingestion(
        spark, destination, schemas, [schema.name for schema in schemas], **options
    )
    return job.seed(snapshots or {}).run(source, topics, every)
