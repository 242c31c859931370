"""End-to-end pipelines that load a star schema from change messages in a single run."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from starloom.model import ForeignKey, SourceModel, Star
from starloom.operators.warehouse.calendar import DateRange
from starloom.plans.matching import match_tables
from starloom.plans.warehouse import Warehouse, build_warehouse
from starloom.sources.messages import MessageSource
from starloom.streaming.ingestion import ingest_typed_stream

Tables = Mapping[str, DataFrame]


def sync_landing_tables(
    spark: SparkSession,
    source: MessageSource,
    topics: Sequence[str] | None,
    landing_path: str,
    model: SourceModel,
    star: Star,
    snapshots: Tables | None = None,
) -> tuple[Tables, list[ForeignKey]]:
    """Ingest the stream and return all landing tables (including added columns and child tables) and foreign keys.

    Undeclared fields that feed a string column of the star keep their raw values. The returned tables are mutually
    consistent: the stream stops at a batch boundary before they are read, and each read is pinned to a single commit.
    """
    text_columns = {
        name
        for dimension in star.dimensions
        for name, data_type in dimension.schema.types.items()
        if data_type == "string"
    }
    job = ingest_typed_stream(
        spark,
        source,
        topics,
        landing_path,
        model.tables,
        snapshots,
        text_columns=text_columns,
    )
    tables, child_foreign_keys = job.lake.catalog()
    return tables, [*model.foreign_keys, *child_foreign_keys]


def changes_to_warehouse(
    spark: SparkSession,
    source: MessageSource,
    topics: Sequence[str] | None,
    destination: str,
    model: SourceModel,
    star: Star,
    snapshots: Tables | None = None,
    date_range: DateRange | None = None,
) -> Warehouse:
    """Sync the destination's ``landing`` tables with the stream, then fully rebuild its ``warehouse`` from them."""
    tables, foreign_keys = sync_landing_tables(
        spark, source, topics, f"{destination}/landing", model, star, snapshots
    )
    return build_warehouse(
        tables, foreign_keys, star, f"{destination}/warehouse", date_range
    )


def changes_to_dimensions(
    spark: SparkSession,
    source: MessageSource,
    topics: Sequence[str] | None,
    landing_path: str,
    destination: str,
    model: SourceModel,
    star: Star,
    snapshots: Tables | None = None,
) -> Warehouse:
    """Sync the landing tables with the stream, match them to the star schema, and load only the dimensions."""
    tables, foreign_keys = sync_landing_tables(
        spark, source, topics, landing_path, model, star, snapshots
    )
    warehouse = Warehouse(spark, destination, star)
    warehouse.build_dimensions(
        tables,
        foreign_keys,
        match_tables(tables, foreign_keys, star, warehouse.table("mapping")),
    )
    return warehouse
