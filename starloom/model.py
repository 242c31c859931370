"""Declarative job configuration: table schemas, foreign keys, star schemas and their mappings."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_SPARK_TYPES = {
    "bigint": LongType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "double": DoubleType(),
    "int": IntegerType(),
    "string": StringType(),
    "timestamp_ntz": TimestampNTZType(),
}
_VARCHAR = re.compile(r"varchar\((\d+)\)")


@dataclass(frozen=True)
class TableSchema:
    """A table's declared columns and their SQL types.

    ``varchar(n)`` is stored as an unbounded string; the length is validated, but values are never truncated.
    ``spelled`` maps column names to source document field names where the two differ.
    """

    name: str
    columns: Mapping[str, str]
    spelled: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        unsupported = set(self.types.values()) - set(_SPARK_TYPES)
        if unsupported:
            raise ValueError(
                f"{self.name} declares unsupported types: {sorted(unsupported)}"
            )

    @property
    def types(self) -> dict[str, str]:
        """The storage type of each column."""
        return {
            name: "string" if _VARCHAR.fullmatch(dtype) else dtype
            for name, dtype in self.columns.items()
        }

    @property
    def length_limits(self) -> dict[str, int]:
        return {
            name: int(match[1])
            for name, dtype in self.columns.items()
            if (match := _VARCHAR.fullmatch(dtype))
        }

    @property
    def struct(self) -> StructType:
        return StructType(
            [
                StructField(name, _SPARK_TYPES[dtype])
                for name, dtype in self.types.items()
            ]
        )

    @property
    def landing_struct(self) -> StructType:
        """The landing table schema: ``doc_id`` followed by the declared columns."""
        return StructType([StructField("doc_id", StringType()), *self.struct])

    def field_of(self, column: str) -> str:
        return self.spelled.get(column, column)

    def extended(self, other: TableSchema) -> TableSchema:
        """Return a copy of this schema with any new columns from ``other`` appended."""
        new_columns = {
            name: dtype
            for name, dtype in other.columns.items()
            if name not in self.columns
        }
        return TableSchema(
            self.name,
            {**self.columns, **new_columns},
            {**other.spelled, **self.spelled},
        )

    @classmethod
    def of(cls, name: str, landing_schema: StructType) -> TableSchema:
        """Build a schema from a stored landing table's columns. Unsupported types fall back to string."""
        types = {
            column.name: column.dataType.simpleString()
            for column in landing_schema
            if column.name != "doc_id"
        }
        return cls(
            name,
            {
                column: dtype if dtype in _SPARK_TYPES else "string"
                for column, dtype in types.items()
            },
        )


@dataclass(frozen=True)
class ForeignKey:
    """Columns of ``child`` that reference columns of ``parent``, matched by position."""

    child: str
    child_columns: Sequence[str]
    parent: str
    parent_columns: Sequence[str]

    def __post_init__(self) -> None:
        if not self.child_columns or len(self.child_columns) != len(
            self.parent_columns
        ):
            raise ValueError(
                f"the key from {self.child} to {self.parent} must pair its columns one to one"
            )

    def pairs(self, left: str, right: str) -> list[tuple[str, str]]:
        """Return the (left, right) join columns for two tables, or an empty list if this key does not connect them."""
        if (left, right) == (self.child, self.parent):
            return list(zip(self.child_columns, self.parent_columns))
        if (left, right) == (self.parent, self.child):
            return list(zip(self.parent_columns, self.child_columns))
        return []


@dataclass(frozen=True)
class SourceModel:
    """The declared collections of a document database and the foreign keys between them."""

    tables: Sequence[TableSchema]
    foreign_keys: Sequence[ForeignKey] = ()

    @property
    def names(self) -> list[str]:
        return [table.name for table in self.tables]

    def table(self, name: str) -> TableSchema:
        return {table.name: table for table in self.tables}[name]

    @classmethod
    def from_dict(cls, definition: Mapping[str, Any]) -> SourceModel:
        return cls(
            [TableSchema(**table) for table in definition["tables"]],
            [ForeignKey(**key) for key in definition.get("foreign_keys", [])],
        )


@dataclass(frozen=True)
class Dimension:
    """A dimension table. Facts join ``extract_column`` to ``natural_key`` to look up their ``fact_key``."""

    schema: TableSchema
    surrogate_key: str
    natural_key: str
    extract_column: str
    fact_key: str

    @property
    def name(self) -> str:
        return self.schema.name

    @property
    def label(self) -> str:
        """The short name used when reporting missing keys for this dimension."""
        return self.name.removeprefix("dim_")

    @property
    def attributes(self) -> list[str]:
        """All columns except the surrogate key, natural key first. This is the sort order for row numbering."""
        keys = (self.surrogate_key, self.natural_key)
        return [
            self.natural_key,
            *(name for name in self.schema.columns if name not in keys),
        ]

    @classmethod
    def from_dict(cls, definition: Mapping[str, Any]) -> Dimension:
        return cls(**{**definition, "schema": TableSchema(**definition["schema"])})


@dataclass(frozen=True)
class Star:
    """A target star schema, plus the settings that schema matching cannot infer.

    ``joins`` is the join path from the fact source to the tables with the natural keys, as table -> "inner" or "left".
    ``extract_columns`` lists those keys and any other non-measure columns in the fact extract.
    """

    fact: TableSchema
    dimensions: Sequence[Dimension]
    calendar: Dimension
    joins: Mapping[str, str]
    extract_columns: Sequence[str]

    @property
    def all_dimensions(self) -> list[Dimension]:
        return [*self.dimensions, self.calendar]

    def dimension(self, name: str) -> Dimension:
        return {dimension.name: dimension for dimension in self.all_dimensions}[name]

    @classmethod
    def from_dict(cls, definition: Mapping[str, Any]) -> Star:
        return cls(
            fact=TableSchema(**definition["fact"]),
            dimensions=[
                Dimension.from_dict(dimension) for dimension in definition["dimensions"]
            ],
            calendar=Dimension.from_dict(definition["calendar"]),
            joins=definition["joins"],
            extract_columns=definition["extract_columns"],
        )


@dataclass(frozen=True)
class StarMapping:
    """The match result for a star schema: fact source, measures and each dimension's sources, main table first."""

    fact_source: str
    measures: Sequence[str]
    sources: Mapping[str, Sequence[str]]
