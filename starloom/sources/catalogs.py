"""Read live database catalogs from the standard ``information_schema`` views, in the format used by schema matching."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.expressions import complex_literal, literal
from starloom.operators.warehouse.keys import assign_surrogate_keys
from starloom.sources.database import Database


class InformationSchema:
    """Reads table metadata for one database ``schema`` and labels it with ``catalog_id``."""

    def __init__(
        self,
        spark: SparkSession,
        database: Database,
        schema: str = "public",
        catalog_id: int = 1,
    ):
        self._spark = spark
        self._database = database
        self._schema = literal(schema)
        self._catalog_id = f"{catalog_id}L AS catalog_id"

    def source_columns(self) -> DataFrame:
        """Return column metadata for all tables as sources, numbering the tables alphabetically."""
        columns = self._columns()
        tables = assign_surrogate_keys(
            columns.select("table_name").distinct(), "table_ord", ["table_name"]
        )
        return self._as_catalog(
            columns.join(tables, "table_name"), "landing", "'source'"
        )

    def star_columns(self, fact: str, dimensions: Sequence[str]) -> DataFrame:
        """Return column metadata for the named star schema tables. Dimensions are matched in the given order."""
        ordinal = f"array_position({complex_literal([fact, *dimensions], 'array<string>')}, table_name) AS table_ord"
        columns = self._columns().selectExpr("*", ordinal).filter("table_ord > 0")
        return self._as_catalog(columns, fact, "if(table_ord = 1, 'fact', 'dimension')")

    def foreign_keys(self) -> DataFrame:
        """Return one row per column pair of each declared foreign key. The views identify constraints by name only."""
        schema_filter = f"constraint_schema = {self._schema}"
        key_usage = self._view("key_column_usage").filter(schema_filter)
        references = self._view("referential_constraints").filter(
            f"{schema_filter} AND unique_{schema_filter}"
        )
        parent_keys = key_usage.selectExpr(
            "constraint_name AS unique_constraint_name",
            "ordinal_position AS position_in_unique_constraint",
            "table_name AS parent_table",
            "column_name AS parent_column",
        )
        return (
            key_usage.join(
                references.select(
                    "constraint_name", "unique_constraint_name"
                ).distinct(),
                "constraint_name",
            )
            .join(
                parent_keys, ["unique_constraint_name", "position_in_unique_constraint"]
            )
            .selectExpr(
                self._catalog_id,
                "constraint_name AS fk_name",
                "CAST(ordinal_position AS int) AS key_ord",
                "table_name AS child_table",
                "column_name AS child_column",
                "parent_table",
                "parent_column",
            )
        )

    def _view(self, name: str) -> DataFrame:
        return self._database.scan(self._spark, f"information_schema.{name}")

    def _columns(self) -> DataFrame:
        return self._view("columns").filter(f"table_schema = {self._schema}")

    def _as_catalog(
        self, columns: DataFrame, schema_name: str, role_expr: str
    ) -> DataFrame:
        return columns.selectExpr(
            self._catalog_id,
            f"{literal(schema_name)} AS schema_name",
            f"{role_expr} AS table_role",
            "table_name",
            "CAST(table_ord AS int)",
            "column_name",
            "CAST(ordinal_position AS int) AS column_ord",
            "data_type",
        )
