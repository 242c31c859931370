"""Table catalogs and their foreign key graphs."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starloom.functions.expressions import is_in
from starloom.model import ForeignKey, Star
from starloom.operators.frames import create_metadata_df, to_aliased_columns
from starloom.operators.graphs.base import add_reverse_edges
from starloom.operators.graphs.components import connected_components
from starloom.operators.graphs.ordering import compute_dependency_levels
from starloom.operators.skew import lookup
from starloom.runtime import materialize

COLUMNS_SCHEMA = """catalog_id bigint, schema_name string, table_role string, table_name string, table_ord int,
                    column_name string, column_ord int, data_type string"""
FOREIGN_KEYS_SCHEMA = """catalog_id bigint, fk_name string, key_ord int, child_table string, child_column string,
                         parent_table string, parent_column string"""
ROWS_SCHEMA = "row_id bigint, catalog_id bigint, table_name string, cells array<string>"

CATALOG_KEY = ["catalog_id"]
TABLE_KEY = ["catalog_id", "table_name"]
STAR_KEY = ["catalog_id", "schema_name"]
TARGET_KEY = ["catalog_id", "schema_name", "target_table"]


def build_column_catalog(
    spark: SparkSession,
    source_schemas: Mapping[str, StructType],
    star: Star | None = None,
) -> DataFrame:
    """Build one catalog from the source tables, sorted by name, and an optional star's fact and matched dimensions."""
    tables_by_schema = {
        "landing": [
            ("source", name, source_schemas[name]) for name in sorted(source_schemas)
        ]
    }
    if star:
        dimensions = [
            ("dimension", dimension.name, dimension.schema.struct)
            for dimension in star.dimensions
        ]
        tables_by_schema["star"] = [
            ("fact", star.fact.name, star.fact.struct),
            *dimensions,
        ]
    rows = [
        {
            "catalog_id": 1,
            "schema_name": schema_name,
            "table_role": role,
            "table_name": table_name,
            "table_ord": table_ord,
            "column_name": column.name,
            "column_ord": column_ord,
            "data_type": column.dataType.simpleString(),
        }
        for schema_name, tables in tables_by_schema.items()
        for table_ord, (role, table_name, schema) in enumerate(tables, 1)
        for column_ord, column in enumerate(schema, 1)
    ]
    return create_metadata_df(spark, rows, COLUMNS_SCHEMA)


def build_foreign_key_catalog(
    spark: SparkSession, foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Build a catalog of declared foreign keys, using the same ``catalog_id`` as ``build_column_catalog``."""
    rows = [
        {
            "catalog_id": 1,
            "fk_name": f"fk_{fk_number}",
            "key_ord": key_ord,
            "child_table": fk.child,
            "child_column": child_column,
            "parent_table": fk.parent,
            "parent_column": parent_column,
        }
        for fk_number, fk in enumerate(foreign_keys, 1)
        for key_ord, (child_column, parent_column) in enumerate(
            zip(fk.child_columns, fk.parent_columns), 1
        )
    ]
    return create_metadata_df(spark, rows, FOREIGN_KEYS_SCHEMA)


def source_columns(columns_df: DataFrame) -> DataFrame:
    return columns_df.filter("table_role = 'source'")


def get_dependency_edges(foreign_keys_df: DataFrame) -> DataFrame:
    """Return a child-to-parent edge for each foreign key column, excluding self-referencing keys."""
    cross_table_keys_df = foreign_keys_df.filter("child_table != parent_table")
    return cross_table_keys_df.selectExpr(
        "catalog_id", "child_table AS source", "parent_table AS target"
    )


def neighbours(foreign_keys_df: DataFrame) -> DataFrame:
    """Return the edges from ``get_dependency_edges`` in both directions."""
    return add_reverse_edges(get_dependency_edges(foreign_keys_df))


def get_related_tables(foreign_keys_df: DataFrame) -> DataFrame:
    """Return each table's neighbours, with outgoing and incoming foreign key counts for each."""
    cross_table_keys_df = foreign_keys_df.filter("child_table != parent_table")
    keys_df = cross_table_keys_df.select(
        "catalog_id", "fk_name", "child_table", "parent_table"
    )
    both_directions_expr = "stack(2, child_table, parent_table, 1, parent_table, child_table, 0) AS (table_name, neighbour, outward)"
    return (
        keys_df.distinct()
        .selectExpr("catalog_id", both_directions_expr)
        .groupBy(*TABLE_KEY, "neighbour")
        .agg(
            *to_aliased_columns(
                keys_out="CAST(sum(outward) AS int)",
                keys_in="CAST(sum(1 - outward) AS int)",
            )
        )
    )


def get_join_keys(foreign_keys_df: DataFrame) -> DataFrame:
    """Return each foreign key in both join directions, with left and right column arrays aligned by position."""
    column_pairs_expr = (
        "sort_array(collect_set(struct(key_ord, child_column, parent_column)))"
    )
    keys_df = foreign_keys_df.groupBy("catalog_id", "child_table", "fk_name").agg(
        *to_aliased_columns(parent="min(parent_table)", pairs=column_pairs_expr)
    )
    both_directions_expr = """stack(2, true, child_table, parent, pairs.child_column, pairs.parent_column,
                        false, parent, child_table, pairs.parent_column, pairs.child_column)
               AS (from_child, left_table, right_table, left_columns, right_columns)"""
    return keys_df.selectExpr(
        "catalog_id", "child_table", "fk_name", both_directions_expr
    )


def get_first_join_keys(foreign_keys_df: DataFrame) -> DataFrame:
    """Return the join columns of each related table pair's first foreign key, ordered by child table and key name."""
    first_key_expr = "min(struct(child_table, fk_name, left_columns, right_columns))"
    table_pairs_df = (
        get_join_keys(foreign_keys_df)
        .groupBy("catalog_id", "left_table", "right_table")
        .agg(*to_aliased_columns(first=first_key_expr))
    )
    return table_pairs_df.select(
        "catalog_id",
        "left_table",
        "right_table",
        "first.left_columns",
        "first.right_columns",
    )


def collect_declared_keys(
    foreign_keys_df: DataFrame, tables: Collection[str]
) -> list[ForeignKey]:
    """Collect a single catalog's foreign keys between the given tables as ``ForeignKey`` objects for the loaders."""
    filtered_keys_df = foreign_keys_df.filter(
        f"{is_in('child_table', tables)} AND {is_in('parent_table', tables)}"
    )
    join_keys_df = get_join_keys(filtered_keys_df).filter("from_child")
    sorted_keys_df = join_keys_df.orderBy("child_table", "fk_name").select(
        "left_table", "left_columns", "right_table", "right_columns"
    )
    return [ForeignKey(*row) for row in sorted_keys_df.collect()]


def find_catalog_components(
    columns_df: DataFrame, foreign_keys_df: DataFrame
) -> DataFrame:
    """Return the minimum table name and size of each source table's connected component in the foreign key graph."""
    labels_df = (
        connected_components(get_dependency_edges(foreign_keys_df), CATALOG_KEY)
        .drop("size")
        .toDF(*TABLE_KEY, "label")
    )
    tables_df = (
        source_columns(columns_df)
        .select(*TABLE_KEY)
        .distinct()
        .join(labels_df, TABLE_KEY, "left")
    )
    labelled_df = materialize(
        tables_df.selectExpr(*TABLE_KEY, "coalesce(label, table_name) AS label")
    )
    components_df = labelled_df.groupBy("catalog_id", "label").agg(
        *to_aliased_columns(
            component="min(table_name)", component_size="CAST(count(*) AS int)"
        )
    )
    return lookup(labelled_df, components_df, ["catalog_id", "label"]).drop("label")


def compute_table_load_order(
    columns_df: DataFrame, foreign_keys_df: DataFrame
) -> DataFrame:
    """Assign each source table a ``load_level`` so that it loads after every table it references.

    The level is null if the table is part of, or depends on, a foreign key cycle.
    """
    levels_df = compute_dependency_levels(
        get_dependency_edges(foreign_keys_df), CATALOG_KEY
    )
    tables_df = source_columns(columns_df).select(*TABLE_KEY).distinct()
    return tables_df.join(
        levels_df.withColumnRenamed("node", "table_name"), TABLE_KEY, "left"
    ).selectExpr(
        *TABLE_KEY,
        "if(in_cycle IS NULL, 0, level) AS load_level",
        "coalesce(in_cycle, false) AS in_cycle",
    )
