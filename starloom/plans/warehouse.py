"""Star schema loading: the full daily build and its individual steps."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.expressions import quoted
from starloom.model import Dimension, ForeignKey, Star, StarMapping
from starloom.operators.frames import conform_to_target, with_columns
from starloom.operators.warehouse.calendar import (
    DateRange,
    build_calendar,
    get_covering_date_range,
)
from starloom.operators.warehouse.constraints import check_constraints
from starloom.operators.warehouse.dimensions import build_dimension, get_current_rows
from starloom.operators.warehouse.facts import extract_fact, get_required_columns
from starloom.operators.warehouse.keys import lookup_surrogate_keys, validate_fact_keys
from starloom.plans.matching import match_tables
from starloom.runtime import run_concurrently
from starloom.sources.commits import CommitLog
from starloom.sources.database import Database
from starloom.sources.tables import Table, write_table

REJECTS_TABLE = "rejected_facts"
IS_REJECTED = "outcome = 'rejected'"

# IDs of a streamed fact's source document and the document it was joined to. Null for non-streamed facts.
STREAMED_COLUMNS = ["streamed_id", "streamed_with"]
IS_STREAMED = "streamed_id IS NOT NULL"


class Warehouse:
    """A star schema stored in one directory, along with its ``mapping`` and ``violations`` tables.

    Each extracted row is stored once in ``facts``, partitioned by ``outcome`` and ``month``. Loaded rows form the fact
    table and the rest form the rejects table, whether written by a daily run, a backfill, a retry or a stream.

    A rebuild reassigns surrogate keys before replacing the facts. Reports therefore read ``star_tables``, which
    returns the last complete snapshot until the next one is published.
    """

    def __init__(self, spark: SparkSession, path: str, star: Star):
        self.spark = spark
        self.path = path.rstrip("/")
        self.star = star
        # Each daily run writes a new snapshot, so incremental writes never need to.
        self.facts = Table(
            spark,
            f"{self.path}/facts",
            partition_by=["outcome", "month"],
            max_batches=math.inf,
        )
        self._tables = {star.fact.name: self.facts, REJECTS_TABLE: self.facts}
        self._published = CommitLog(spark, self.path)

    def table(self, name: str) -> Table:
        if name not in self._tables:
            self._tables[name] = Table(self.spark, f"{self.path}/{name}")
        return self._tables[name]

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """Read a table at ``version``, defaulting to the latest version even if it is unpublished."""
        df = self.table(name).read(version)
        if name == self.star.fact.name:
            return conform_to_target(
                df.filter(f"NOT {IS_REJECTED}"), self.star.fact.struct
            )
        return (
            df.filter(IS_REJECTED).drop("outcome", "month")
            if name == REJECTS_TABLE
            else df
        )

    def dimension_table(self, dimension: Dimension) -> Table:
        """Return the dimension table, creating it from its declared schema if it does not exist."""
        table = self.table(dimension.name)
        table.create(dimension.schema.struct)
        return table

    def load_dimension(
        self,
        dimension: Dimension,
        tables: Mapping[str, DataFrame],
        sources: Sequence[str],
        keys: Sequence[ForeignKey],
    ) -> Table:
        """Overwrite a dimension from its source tables, or leave it unchanged if it has none."""
        table = self.dimension_table(dimension)
        return (
            write_table(
                build_dimension(tables, sources, keys, dimension), table, "replace"
            )
            if sources
            else table
        )

    def load_calendar(self, days: DateRange | None) -> Table:
        calendar = self.star.calendar
        calendar_df = build_calendar(self.spark, days, calendar.surrogate_key)
        return write_table(calendar_df, self.dimension_table(calendar), "replace")

    def source_days(
        self,
        tables: Mapping[str, DataFrame],
        mapping: StarMapping,
        at_least: DateRange | None = None,
    ) -> DateRange | None:
        """Return the smallest date range covering ``at_least`` and every possible fact date in the sources."""
        date_column = self.star.calendar.extract_column
        source_dfs = (tables[name] for name in [mapping.fact_source, *self.star.joins])
        return get_covering_date_range(
            next(df for df in source_dfs if date_column in df.columns),
            date_column,
            at_least,
        )

    def build_dimensions(
        self,
        tables: Mapping[str, DataFrame],
        keys: Sequence[ForeignKey],
        mapping: StarMapping,
        days: DateRange | None = None,
        cover_all_dates: bool = True,
    ) -> None:
        """Load all dimensions concurrently. The calendar spans ``days``, plus all source dates if requested."""

        def load_calendar() -> None:
            self.load_calendar(
                self.source_days(tables, mapping, days) if cover_all_dates else days
            )

        load_tasks = [
            partial(
                self.load_dimension,
                dimension,
                tables,
                mapping.sources.get(dimension.name, ()),
                keys,
            )
            for dimension in self.star.dimensions
        ]
        run_concurrently(self.spark, [*load_tasks, load_calendar])

    def resolve_keys(self, extract_df: DataFrame) -> DataFrame:
        """Add surrogate keys and ``missing_keys`` to the extract, using both current and non-current dimension rows."""
        dimensions = self.star.all_dimensions
        dimension_dfs = {
            dimension.name: self.read(dimension.name) for dimension in dimensions
        }
        return validate_fact_keys(
            lookup_surrogate_keys(extract_df, dimensions, dimension_dfs), dimensions
        )

    def keyed_extract(
        self,
        tables: Mapping[str, DataFrame],
        keys: Sequence[ForeignKey],
        mapping: StarMapping,
    ) -> DataFrame:
        """Return the full fact extract with ``missing_keys`` and surrogate keys from the current dimension rows."""
        dimensions = self.star.all_dimensions
        current_dfs = {
            dimension.name: get_current_rows(self.read(dimension.name))
            for dimension in dimensions
        }
        return validate_fact_keys(
            extract_fact(tables, self.star, mapping, keys, current_dfs), dimensions
        )

    def as_stored(self, keyed_df: DataFrame) -> DataFrame:
        """Add the ``facts`` partition columns and any missing streaming columns to rows with resolved keys."""
        return with_columns(
            keyed_df,
            **{
                name: "CAST(NULL AS string)"
                for name in STREAMED_COLUMNS
                if name not in keyed_df.columns
            },
            outcome="if(missing_keys IS NULL, 'loaded', 'rejected')",
            month=f"trunc({quoted(self.star.calendar.extract_column)}, 'MM')",
        )

    def build_fact(self, keyed_df: DataFrame) -> None:
        """Overwrite the facts and rejects from a keyed extract, then publish. Rows with missing keys are rejected."""
        self.facts.replace(self.as_stored(keyed_df))
        self.publish()

    def load(
        self,
        tables: Mapping[str, DataFrame],
        keys: Sequence[ForeignKey],
        mapping: StarMapping,
        days: DateRange | None = None,
        cover_all_dates: bool = True,
    ) -> Warehouse:
        """Load the dimensions and the calendar, then the facts."""
        # Fail before writing anything if the star definition does not match the source tables.
        get_required_columns(tables, self.star, mapping, keys)
        self.build_dimensions(tables, keys, mapping, days, cover_all_dates)
        self.build_fact(self.keyed_extract(tables, keys, mapping))
        return self

    def check(self) -> Table:
        """Write key and length constraint violations to ``violations`` without modifying the warehouse data."""
        return self.table("violations").replace(
            check_constraints(self.star_tables(), self.star)
        )

    def publish(self) -> None:
        """Atomically publish the latest fact and dimension versions for reports to read."""
        names = [
            self.star.fact.name,
            *(dimension.name for dimension in self.star.all_dimensions),
        ]
        self._published.publish(
            {name: self.table(name).version for name in names},
            self._published.latest()[0],
        )

    def star_tables(self, names: Sequence[str] | None = None) -> dict[str, DataFrame]:
        """Read the named tables (all by default) from the latest published snapshot."""
        versions = self._published.latest()[1]
        if not versions:
            raise FileNotFoundError(f"no star has been loaded into {self.path}")
        return {name: self.read(name, versions[name]) for name in names or versions}

    def facts_with(self, attributes: Mapping[str, Sequence[str]]) -> DataFrame:
        """Return one row per published fact with the requested dimension attributes, followed by the measures."""
        tables = self.star_tables([self.star.fact.name, *attributes])
        df = tables[self.star.fact.name]
        for name, columns in attributes.items():
            dimension = self.star.dimension(name)
            dimension_df = (
                tables[name]
                .select(dimension.surrogate_key, *columns)
                .toDF(dimension.fact_key, *columns)
            )
            df = df.join(dimension_df, dimension.fact_key)
        fact_keys = {dimension.fact_key for dimension in self.star.all_dimensions}
        measures = [
            column for column in self.star.fact.columns if column not in fact_keys
        ]
        return df.select(
            *(column for columns in attributes.values() for column in columns),
            *measures,
        )


def build_warehouse(
    tables: Mapping[str, DataFrame],
    keys: Sequence[ForeignKey],
    star: Star,
    destination: str,
    days: DateRange | None = None,
) -> Warehouse:
    """Run the daily build: match the landing tables to the star schema, load it and check its constraints.

    The output depends only on the landing tables, so the build is idempotent and safe to rerun after any failure.
    """
    warehouse = Warehouse(next(iter(tables.values())).sparkSession, destination, star)
    warehouse.load(
        tables, keys, match_tables(tables, keys, star, warehouse.table("mapping")), days
    ).check()
    return warehouse


def export_star(warehouse: Warehouse, database: Database) -> None:
    """Overwrite the database tables with the published snapshot in one transaction. The export is idempotent."""
    star = warehouse.star
    schemas = [*(dimension.schema for dimension in star.all_dimensions), star.fact]
    for schema in schemas:
        database.create_table(warehouse.spark, schema.name, schema.struct)
    database.replace(warehouse.star_tables([schema.name for schema in schemas]))
