"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import json
import re
from argparse import ArgumentParser, Namespace
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from datetime import date
from functools import cached_property
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from starloom.model import ForeignKey, SourceModel, Star, StarMapping
from starloom.operators.frames import create_empty_df
from starloom.operators.matching.catalog import collect_declared_keys
from starloom.operators.warehouse.calendar import get_covering_date_range
from starloom.plans import (
    dumps,
    end_to_end,
    incremental,
    landing,
    matched_stars,
    matching,
    repair,
    warehouse,
)
from starloom.session import build_session
from starloom.shop import streams
from starloom.shop.model import SALES_STAR, SHOP
from starloom.sources.catalogs import InformationSchema
from starloom.sources.database import Database
from starloom.sources.lake import Lake
from starloom.sources.messages import (
    FileSource,
    KafkaSource,
    MessageSource,
    read_change_log,
)
from starloom.sources.tables import Table, scan_table
from starloom.streaming import ingestion
from starloom.streaming.job import StreamJob
from starloom.streaming.log_upkeep import (
    ChangeRatesJob,
    MessageDeduplicationJob,
    CollectionRoutingJob,
)

_LOCATION_HELP = (
    "a lake, a JDBC URL, or a Parquet path with {} in place of the table's name"
)
_STREAM_JOBS: dict[str, Callable[[Run, str], StreamJob]] = {
    "routed": lambda run, path: CollectionRoutingJob(run.spark, path),
    "change-rates": lambda run, path: ChangeRatesJob(run.spark, path),
    "without-resends": lambda run, path: MessageDeduplicationJob(run.spark, path),
    "order-lines": lambda run, path: streams.OrderLines(run.spark, path),
    "product-totals": lambda run, path: streams.product_totals(
        run.snapshot("orderdetails"), path
    ),
    "stock-alerts": lambda run, path: streams.stock_alerts(
        run.snapshot("products"), path, run.options.threshold
    ),
}
_ARGUMENTS = {
    "view": {"choices": list(_STREAM_JOBS)},
    "--threshold": {
        "type": int,
        "default": 10,
        "help": "the stock below which an alert is raised",
    },
    "--source": {
        "required": True,
        "help": "kafka://HOST:PORT[,HOST:PORT], or a folder of Parquet files of messages",
    },
    "--topics": {
        "nargs": "+",
        "help": "the topics to read; a folder is read whole without them",
    },
    "--per-batch": {
        "type": int,
        "help": "the most Kafka messages, or files, in one micro-batch",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, e.g. '1 minute'; otherwise stop once caught up",
    },
    "--collections": {"nargs": "+", "help": "by default all declared collections"},
    "--snapshots": {"help": f"the rows that precede the stream: {_LOCATION_HELP}"},
    "--log": {"required": True, "help": "Parquet files of messages"},
    "--dumps": {"required": True, "help": "a folder of JSON export files"},
    "--destination": {"required": True, "help": "the folder to write to"},
    "--landing": {"required": True, "help": f"the landing tables: {_LOCATION_HELP}"},
    "--warehouse": {"required": True, "help": "the star's folder"},
    "--dimension": {"required": True},
    "--days": {
        "nargs": 2,
        "type": date.fromisoformat,
        "metavar": ("FIRST", "LAST"),
        "required": True,
    },
    "--at-least": {
        "nargs": 2,
        "type": date.fromisoformat,
        "metavar": ("FIRST", "LAST"),
        "help": "days that the calendar has even without facts",
    },
    "--reload": {
        "action": "store_true",
        "help": "replace months that are already loaded",
    },
    "--source-catalog": {
        "required": True,
        "help": "a JDBC URL, or a table of catalog columns",
    },
    "--target-catalog": {
        "required": True,
        "help": "a JDBC URL, or a table of catalog columns",
    },
    "--foreign-keys": {
        "required": True,
        "help": "a JDBC URL, or a table of key columns",
    },
    "--mirror": {
        "help": "the JDBC URL of a database in which to keep all tables current as well"
    },
    "--widen": {"nargs": "*", "default": [], "metavar": "COLLECTION.COLUMN=TYPE"},
    "--keys-from": {
        "help": "a JDBC URL, or a table of key columns, to use in place of the declared foreign keys"
    },
    "--catalog": {
        "required": True,
        "help": "a table of the columns of source and target tables",
    },
    "--rows": {"required": True, "help": "a table of the rows of all source tables"},
    "--database": {"required": True, "help": "a JDBC URL"},
    "name": {"help": "a function of starloom.shop.queries, e.g. reports.sales_rollup"},
    "--data": {"required": True, "help": "a folder of shop data"},
    "--output": {
        "help": "a new folder for the result; otherwise its first rows are shown"
    },
}
_STREAM_ARGUMENTS = ["--source", "--topics", "--per-batch", "--destination"]
_STAR_ARGUMENTS = ["--landing", "--warehouse", "--keys-from"]
_COMMANDS: dict[str, tuple[Callable[[Run], None], Sequence[str]]] = {}


@dataclass
class Run:
    """Parsed command options, with lazy access to the resources they reference."""

    options: Namespace
    model: SourceModel
    star: Star

    @cached_property
    def spark(self) -> SparkSession:
        return SparkSession.getActiveSession() or build_session()

    @cached_property
    def source(self) -> MessageSource:
        location = self.options.source
        max_per_batch = self.options.per_batch
        if not location.startswith("kafka://"):
            return FileSource(location, max_per_batch)
        kafka_options = (
            {"maxOffsetsPerTrigger": str(max_per_batch)} if max_per_batch else {}
        )
        return KafkaSource(location.removeprefix("kafka://"), options=kafka_options)

    @cached_property
    def mirror(self) -> Database | None:
        return self.options.mirror and Database.configured(
            self.spark, self.options.mirror
        )

    @cached_property
    def landing(self) -> dict[str, DataFrame]:
        """Landing tables by name: all tables (including child tables) for a lake, else the declared collections."""
        return self._lake_catalog[0] or self.tables_at(
            self.options.landing, self.model.names
        )

    @cached_property
    def keys(self) -> list[ForeignKey]:
        """The foreign keys between the landing tables."""
        keys = self.model.foreign_keys
        if self.options.keys_from:
            keys = collect_declared_keys(
                self.catalog_at(self.options.keys_from, InformationSchema.foreign_keys),
                self.landing,
            )
        return [*keys, *self._lake_catalog[1]]

    @cached_property
    def _lake_catalog(self) -> tuple[dict[str, DataFrame], list[ForeignKey]]:
        location = self.options.landing
        return (
            ({}, [])
            if location.startswith("jdbc:") or "{}" in location
            else Lake(self.spark, location).catalog()
        )

    @cached_property
    def warehouse(self) -> warehouse.Warehouse:
        return warehouse.Warehouse(self.spark, self.options.warehouse, self.star)

    @cached_property
    def mapping(self) -> StarMapping:
        """The warehouse's stored source-to-target mapping, created by schema matching if it does not exist."""
        mapping_table = self.warehouse.table("mapping")
        if mapping_table.exists:
            return matching.read_mapping(mapping_table.read(), self.star)
        return matching.match_tables(self.landing, self.keys, self.star, mapping_table)

    def tables_at(
        self, location: str | None, names: Sequence[str]
    ) -> dict[str, DataFrame]:
        if location is None:
            return {}
        if location.startswith("jdbc:"):
            return {
                name: Database.configured(self.spark, location).scan(self.spark, name)
                for name in names
            }
        if "{}" in location:
            return {
                name: scan_table(self.spark, location.replace("{}", name))
                for name in names
            }
        return {name: Lake(self.spark, location).table(name).read() for name in names}

    def snapshot(self, collection: str) -> DataFrame:
        """Return a collection's initial snapshot, or an empty DataFrame if ``--snapshots`` is not set."""
        if self.options.snapshots is None:
            return create_empty_df(
                self.spark, self.model.table(collection).landing_struct
            )
        return self.tables_at(self.options.snapshots, [collection])[collection]

    def catalog_at(
        self, location: str, introspect: Callable[[InformationSchema], DataFrame]
    ) -> DataFrame:
        if location.startswith("jdbc:"):
            return introspect(
                InformationSchema(self.spark, Database.configured(self.spark, location))
            )
        return scan_table(self.spark, location)


def _command(*argument_names: str) -> Callable:
    def register(job: Callable[[Run], None]) -> Callable[[Run], None]:
        _COMMANDS[job.__name__.replace("_", "-")] = (job, argument_names)
        return job

    return register


@_command(*_STREAM_ARGUMENTS, "--every", "--mirror")
def ingest(run: Run) -> None:
    """Ingest changes into one table per collection and nested object, inferring the schemas."""
    job = ingestion.Ingestion(run.spark, run.options.destination, mirror=run.mirror)
    job.run(run.source, run.options.topics, run.options.every)


@_command(*_STREAM_ARGUMENTS, "--collections", "--snapshots", "--every", "--mirror")
def ingest_declared(run: Run) -> None:
    """Ingest changes for the declared collections, quarantining those that do not match the schema."""
    options = run.options
    collections = options.collections or run.model.names
    schemas = list(map(run.model.table, collections))
    snapshots = run.tables_at(options.snapshots, collections)
    ingestion.ingest_typed_stream(
        run.spark,
        run.source,
        options.topics,
        options.destination,
        schemas,
        snapshots,
        options.every,
        mirror=run.mirror,
    )


@_command("view", *_STREAM_ARGUMENTS, "--snapshots", "--threshold", "--every")
def follow(run: Run) -> None:
    """Maintain a materialized view of the change stream."""
    _STREAM_JOBS[run.options.view](run, run.options.destination).run(
        run.source, run.options.topics, run.options.every
    )


@_command(*_STREAM_ARGUMENTS, "--landing", "--warehouse", "--every")
def follow_sales(run: Run) -> None:
    """Append the shop's new sales to the fact table between daily runs."""
    job = streams.FactAppendJob(run.warehouse, run.landing, run.options.destination)
    job.run(run.source, run.options.topics, run.options.every)


@_command("--log", "--destination")
def compact_log(run: Run) -> None:
    """Compact a change log to one message per document."""
    landing.compact_change_log(
        read_change_log(run.spark, run.options.log),
        Table(run.spark, run.options.destination),
    )


@_command("--dumps", "--destination")
def load_dumps(run: Run) -> None:
    """Load JSON export files into the landing tables of the declared collections."""
    dumps.load_json_dump(
        run.spark, run.options.dumps, run.options.destination, run.model.tables
    )


@_command("--landing", "--widen")
def repair_quarantine(run: Run) -> None:
    """Widen declared column types in a lake and replay the quarantined changes that now match the schema."""
    new_types = defaultdict(dict)
    for collection, column, data_type in (
        re.split("[.=]", spec) for spec in run.options.widen
    ):
        new_types[collection][column] = data_type
    repair.repair_quarantined_changes(
        run.spark, run.options.landing, new_types
    ).groupBy("repaired").count().show()


@_command("--source-catalog", "--target-catalog", "--foreign-keys", "--destination")
def match(run: Run) -> None:
    """Match source tables to each target star schema and save the mapping."""
    fact = run.star.fact.name
    dimensions = [dimension.name for dimension in run.star.dimensions]
    source_columns_df = run.catalog_at(
        run.options.source_catalog, InformationSchema.source_columns
    )
    target_columns_df = run.catalog_at(
        run.options.target_catalog, lambda schema: schema.star_columns(fact, dimensions)
    )
    foreign_keys_df = run.catalog_at(
        run.options.foreign_keys, InformationSchema.foreign_keys
    )
    matching.match_catalogs(
        source_columns_df, target_columns_df, foreign_keys_df, run.options.destination
    )


@_command("--catalog", "--foreign-keys", "--rows", "--destination")
def load_matched_stars(run: Run) -> None:
    """Match and load every star schema in a catalog table, using the proposed definitions."""
    columns_df = scan_table(run.spark, run.options.catalog)
    rows_df = scan_table(run.spark, run.options.rows)
    foreign_keys_df = run.catalog_at(
        run.options.foreign_keys, InformationSchema.foreign_keys
    )
    matched_stars.load_matched_stars(
        columns_df, foreign_keys_df, rows_df, run.options.destination
    )


@_command(*_STAR_ARGUMENTS, "--at-least")
def build_warehouse(run: Run) -> None:
    """Run the daily load: match schemas, load all dimensions and facts, and validate the warehouse."""
    options = run.options
    warehouse.build_warehouse(
        run.landing, run.keys, run.star, options.warehouse, options.at_least
    )


@_command(*_STAR_ARGUMENTS)
def refresh_warehouse(run: Run) -> None:
    """Run the daily load with stable surrogate keys: merge into the dimensions, then overwrite the facts."""
    incremental.refresh_warehouse(
        run.warehouse, run.landing, run.keys, run.mapping
    ).check()


@_command(*_STREAM_ARGUMENTS, "--snapshots", "--at-least")
def changes_to_warehouse(run: Run) -> None:
    """Apply pending stream changes to the landing tables, then run the daily warehouse load."""
    options = run.options
    snapshots = run.tables_at(options.snapshots, run.model.names)
    end_to_end.changes_to_warehouse(
        run.spark,
        run.source,
        options.topics,
        options.destination,
        run.model,
        run.star,
        snapshots,
        options.at_least,
    )


@_command(*_STAR_ARGUMENTS, "--dimension")
def load_dimension(run: Run) -> None:
    """Rebuild one dimension and reassign its surrogate keys. The facts must be reloaded afterwards."""
    dimension_name = run.options.dimension
    sources = run.mapping.sources[dimension_name]
    run.warehouse.load_dimension(
        run.star.dimension(dimension_name), run.landing, sources, run.keys
    )


@_command("--warehouse", "--days")
def load_calendar(run: Run) -> None:
    """Rebuild the calendar dimension for a date range. The facts must be reloaded afterwards."""
    run.warehouse.load_calendar(run.options.days)


@_command(*_STAR_ARGUMENTS)
def load_facts(run: Run) -> None:
    """Rebuild the fact and rejected-fact tables using the stored dimensions, and publish the star schema."""
    run.warehouse.build_fact(
        run.warehouse.keyed_extract(run.landing, run.keys, run.mapping)
    )


@_command(*_STAR_ARGUMENTS, "--days", "--reload")
def backfill(run: Run) -> None:
    """Backfill facts for the months overlapping the date range, resuming any earlier run."""
    keyed_extract_df = run.warehouse.keyed_extract(run.landing, run.keys, run.mapping)
    incremental.backfill_facts(
        run.warehouse, keyed_extract_df, *run.options.days, reload=run.options.reload
    )


@_command(*_STAR_ARGUMENTS)
def retry_rejects(run: Run) -> None:
    """Add new dimension rows and dates, preserving surrogate keys, then load rejected facts whose keys now resolve."""
    rejected_df = run.warehouse.read("rejected_facts")
    incremental.refresh_dimensions(run.warehouse, run.landing, run.keys, run.mapping)
    incremental.extend_calendar(
        run.warehouse,
        get_covering_date_range(rejected_df, run.star.calendar.extract_column),
    )
    incremental.retry_rejected_facts(run.warehouse)


@_command("--warehouse", "--database")
def export(run: Run) -> None:
    """Export the published star schema tables to a relational database."""
    warehouse.export_star(
        run.warehouse, Database.configured(run.spark, run.options.database)
    )


@_command("name", "--data", "--output")
def query(run: Run) -> None:
    """Run one of the shop's predefined jobs or reports."""
    module, _, function = run.options.name.partition(".")
    result_df = getattr(import_module(f"starloom.shop.queries.{module}"), function)(
        run.spark, run.options.data
    )
    if run.options.output:
        result_df.write.parquet(run.options.output)
    else:
        result_df.show()


@_command()
def show_definition(run: Run) -> None:
    """Print the collections and the star as JSON, in the form that --definition takes."""
    print(json.dumps({"source": asdict(run.model), "star": asdict(run.star)}, indent=2))


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="starloom", description="From a change stream to a star-schema warehouse."
    )
    parser.add_argument(
        "--definition",
        type=Path,
        help="a JSON file of collections and a star; by default the shop's",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (job, argument_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for argument_name in argument_names:
            subparser.add_argument(argument_name, **_ARGUMENTS[argument_name])

    options = parser.parse_args(argv)
    model = SHOP
    star = SALES_STAR
    if options.definition:
        definition = json.loads(options.definition.read_text(encoding="utf-8"))
        model = SourceModel.from_dict(definition["source"])
        star = Star.from_dict(definition["star"])
    options.job(Run(options, model, star))
