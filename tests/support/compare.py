"""Helpers for reading test tables and comparing results as multisets of rows."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def create_df(spark, rows, schema_ddl: str) -> DataFrame:
    """Create a single-partition DataFrame from tuples."""
    schema = StructType.fromDDL(schema_ddl)
    table = create_arrow_table([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table, schema).coalesce(1)


def read_rows(data_dir, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def connect_duckdb(data_dir, **overrides):
    """Connect to DuckDB with a view per table in ``data_dir``. ``overrides`` replaces named tables with Arrow tables."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        if path.stem in overrides:
            connection.register(path.stem, overrides[path.stem])
        else:
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def _count_normalized_rows(rows) -> Counter:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(float(f"{v:.12g}") if isinstance(v, float) else v for v in row)
        for row in rows
    )


def assert_rows_equal(actual, expected) -> None:
    actual, expected = _count_normalized_rows(actual), _count_normalized_rows(expected)
    unexpected, missing = (
        sorted(map(str, diff.elements()))
        for diff in (actual - expected, expected - actual)
    )
    report = [
        f"{len(unexpected)} surplus and {len(missing)} missing of {expected.total()} rows"
    ]
    report += [f"surplus {row[:400]}" for row in unexpected[:4]] + [
        f"missing {row[:400]}" for row in missing[:4]
    ]
    assert not unexpected and not missing, "\n".join(report)


def assert_estimates_within_tolerance(estimates: dict, exact_values: dict) -> None:
    """Assert that all estimates are within 15% and at least 95% are within 5%. Absolute errors up to 2 always pass."""
    assert estimates.keys() == exact_values.keys()
    errors = [
        (abs(estimates[key] - exact), exact) for key, exact in exact_values.items()
    ]
    assert all(error <= max(2, 0.15 * exact) for error, exact in errors)
    assert sum(error <= max(2, 0.05 * exact) for error, exact in errors) >= 0.95 * len(
        errors
    )
