"""Queries that load, validate and refresh the sales star schema."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.expressions import literal, quoted
from starloom.model import Dimension, TableSchema
from starloom.operators.frames import to_aliased_columns, union_all
from starloom.operators.warehouse import facts
from starloom.operators.warehouse.calendar import get_covering_date_range
from starloom.operators.warehouse.dimensions import denormalize
from starloom.operators.warehouse.summary import summarize_star
from starloom.plans import end_to_end, incremental
from starloom.plans import warehouse as daily
from starloom.plans.matching import match_fact_source, read_mapping
from starloom.plans.warehouse import Warehouse
from starloom.runtime import run_concurrently, measure, new_scratch_path
from starloom.shop import sales
from starloom.shop.data import ShopData
from starloom.shop.model import (
    CALENDAR_RANGE,
    DIM_CLIENT,
    DIM_EMPLOYEE,
    DIM_OFFICE,
    DIM_PRODUCT,
    PRODUCTS,
    SALES_MAPPING,
    SALES_STAR,
    SHOP,
)
from starloom.sources.lake import Lake
from starloom.sources.tables import Table

_ORDER_LINE_COLUMNS = [
    "order_id",
    "client_id",
    "order_date",
    "product_id",
    "price_one",
    "quantity",
]

# Schema evolution: fields not declared by any collection, loaded into the dimensions as strings once they arrive.
_EVOLVED_COLUMNS = {
    "dim_client": ["newsletter", "tier", "points"],
    "dim_employee": ["school", "province"],
    "dim_product": ["größe", "width"],
}


def _new_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_scratch_path(spark, "warehouse"), SALES_STAR)


def load_sales_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Load the sales star schema using its predefined source mapping."""
    return _new_warehouse(spark).load(
        ShopData(spark, data_dir), SHOP.foreign_keys, SALES_MAPPING, CALENDAR_RANGE
    )


def _load_dimension(
    warehouse: Warehouse, data_dir: str, dimension: Dimension
) -> DataFrame:
    data = ShopData(warehouse.spark, data_dir)
    return warehouse.load_dimension(
        dimension, data, SALES_MAPPING.sources[dimension.name], SHOP.foreign_keys
    ).read()


def load_dim_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the client dimension, with one row per client and payment check."""
    return _load_dimension(_new_warehouse(spark), data_dir, DIM_CLIENT)


def load_dim_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the employee dimension."""
    return _load_dimension(_new_warehouse(spark), data_dir, DIM_EMPLOYEE)


def load_dim_office(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the office dimension, whose natural key is a string."""
    return _load_dimension(_new_warehouse(spark), data_dir, DIM_OFFICE)


def load_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the product dimension."""
    return _load_dimension(_new_warehouse(spark), data_dir, DIM_PRODUCT)


def load_dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the calendar dimension, extended to cover every order date."""
    date_range = get_covering_date_range(
        ShopData(spark, data_dir)["orders"], "order_date", CALENDAR_RANGE
    )
    return _new_warehouse(spark).load_calendar(date_range).read()


def denormalize_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize clients by joining their payments and sales reps on the foreign keys."""
    return denormalize(
        ShopData(spark, data_dir),
        ["clients", "payments", "employees"],
        SHOP.foreign_keys,
    )


def extract_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the matched fact source's rows with the client, product, sales rep, office and date natural keys."""
    data = ShopData(spark, data_dir)
    tables = {name: data[name] for name in ["orderdetails", *SALES_STAR.joins]}
    extract = facts.extract_fact(
        tables, SALES_STAR, match_fact_source(tables, SALES_STAR), SHOP.foreign_keys
    )
    return extract.select(*_ORDER_LINE_COLUMNS, "employee_id", "office_id")


def load_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the fact table: the extracted order lines with all five dimension keys resolved."""
    return load_sales_warehouse(spark, data_dir).read("fact_table")


def validate_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows rejected by the fact load, each with the dimensions whose key lookup failed."""
    return (
        load_sales_warehouse(spark, data_dir)
        .read("rejected_facts")
        .select(*_ORDER_LINE_COLUMNS, "missing_keys")
    )


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the star schema's primary key, foreign key and string length violations."""
    return load_sales_warehouse(spark, data_dir).check().read()


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily build and return each warehouse table's sources and control totals."""
    data = ShopData(spark, data_dir)
    destination = new_scratch_path(spark, "warehouse")
    warehouse = daily.build_warehouse(
        data.landing(), SHOP.foreign_keys, SALES_STAR, destination, CALENDAR_RANGE
    )
    return summarize_star(
        warehouse.star_tables(), warehouse.read("mapping"), SALES_STAR
    )


def changes_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change stream to all landing tables, rebuild the warehouse, and join the facts to their dimensions."""
    data = ShopData(spark, data_dir)
    warehouse = end_to_end.changes_to_warehouse(
        spark,
        data.stream,
        None,
        new_scratch_path(spark, "lakehouse"),
        SHOP,
        SALES_STAR,
        data.landing(),
        CALENDAR_RANGE,
    )
    attributes = {
        "dim_time": ["date"],
        "dim_client": ["client_id", "client_name"],
        "dim_product": ["product_id", "product_line"],
        "dim_employee": ["employee_id"],
        "dim_office": ["office_id", "country"],
    }
    return warehouse.facts_with(attributes).withColumnRenamed("date", "order_date")


def load_evolved_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load dimensions with columns from the stream's new fields and child tables, and unpivot those columns."""

    def evolve_schema(dimension: Dimension) -> Dimension:
        added_schema = TableSchema(
            dimension.name,
            dict.fromkeys(_EVOLVED_COLUMNS.get(dimension.name, ()), "string"),
        )
        return replace(dimension, schema=dimension.schema.extended(added_schema))

    data = ShopData(spark, data_dir)
    star = replace(
        SALES_STAR, dimensions=list(map(evolve_schema, SALES_STAR.dimensions))
    )
    lake_path = new_scratch_path(spark, "lake")
    destination = new_scratch_path(spark, "warehouse")
    warehouse = end_to_end.changes_to_dimensions(
        spark, data.stream, None, lake_path, destination, SHOP, star, data.landing()
    )
    (tables, _), mapping = Lake(spark, lake_path).catalog(), read_mapping(
        warehouse.read("mapping"), star
    )

    def unpivot(dimension: Dimension, column: str) -> DataFrame:
        sources = (
            literal(name)
            for name in mapping.sources[dimension.name]
            if column in tables[name].columns
        )
        return warehouse.read(dimension.name).selectExpr(
            f"{literal(dimension.name)} AS table_name",
            f"{dimension.surrogate_key} AS row_key",
            f"{literal(column)} AS column_name",
            f"CAST({dimension.natural_key} AS string) AS natural_key",
            f"CAST({next(sources, 'NULL')} AS string) AS source_table",
            f"{quoted(column)} AS text_value",
        )

    return union_all(
        unpivot(star.dimension(name), col)
        for name, cols in _EVOLVED_COLUMNS.items()
        for col in cols
    )


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, apply the stream to the landing tables, and return the facts after the next daily run."""
    data = ShopData(spark, data_dir)
    lake_path = new_scratch_path(spark, "lake")
    destination = new_scratch_path(spark, "warehouse")
    initial_tables = data.landing()
    warehouse = daily.build_warehouse(
        initial_tables, SHOP.foreign_keys, SALES_STAR, destination, CALENDAR_RANGE
    )
    tables, keys = end_to_end.sync_landing_tables(
        spark, data.stream, None, lake_path, SHOP, SALES_STAR, initial_tables
    )
    mapping = read_mapping(warehouse.read("mapping"), SALES_STAR)
    return incremental.refresh_warehouse(warehouse, tables, keys, mapping).read(
        "fact_table"
    )


def refresh_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert changed products into the product dimension and return it, preserving existing surrogate keys."""
    warehouse = _new_warehouse(spark)
    _load_dimension(warehouse, data_dir, DIM_PRODUCT)
    return incremental.merge_into_dimension(
        warehouse, DIM_PRODUCT, ShopData(spark, data_dir).current(PRODUCTS)
    ).read()


def retry_rejected_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load with only the default calendar range, add missing dates and new products, then retry rejected facts."""
    data = ShopData(spark, data_dir)
    warehouse = _new_warehouse(spark)
    # Skip payments: they do not affect whether an order line's client key lookup succeeds.
    mapping = replace(
        SALES_MAPPING, sources={**SALES_MAPPING.sources, "dim_client": ["clients"]}
    )
    warehouse.load(
        data, SHOP.foreign_keys, mapping, CALENDAR_RANGE, cover_all_dates=False
    )
    run_concurrently(
        spark,
        [
            lambda: incremental.extend_calendar(
                warehouse, get_covering_date_range(data["orders"], "order_date")
            ),
            lambda: incremental.merge_into_dimension(
                warehouse, DIM_PRODUCT, data.current(PRODUCTS)
            ),
        ],
    )
    retried = incremental.retry_rejected_facts(warehouse)
    return retried.selectExpr(
        *_ORDER_LINE_COLUMNS, "first_missing", "missing_keys AS still_missing"
    )


def refresh_fact_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact extract, refresh it from the change log, and return the inserted and retracted rows."""
    data = ShopData(spark, data_dir)
    extract = Table(spark, new_scratch_path(spark, "extract")).replace(
        sales.order_lines(data)
    )
    changes = data.usable(
        *map(SHOP.table, [SALES_MAPPING.fact_source, *SALES_STAR.joins]), distinct=False
    )
    deltas = incremental.refresh_fact_extract(
        extract, data, changes, SHOP, SALES_STAR, SALES_MAPPING
    )
    return deltas.select(*_ORDER_LINE_COLUMNS, "employee_id", "office_id", "delta")


def backfill_fact_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all but the last month, resume the backfill, reload the first month, and return monthly totals."""
    data = ShopData(spark, data_dir)
    warehouse = _new_warehouse(spark)
    warehouse.build_dimensions(data, SHOP.foreign_keys, SALES_MAPPING, CALENDAR_RANGE)
    valid_facts = warehouse.keyed_extract(
        data, SHOP.foreign_keys, SALES_MAPPING
    ).filter("missing_keys IS NULL")
    keyed_facts, bounds = measure(
        valid_facts, first="min(order_date)", last="max(order_date)"
    )
    warehouse.facts.create(warehouse.as_stored(keyed_facts).schema)
    if min_date := bounds["first"]:
        incremental.backfill_facts(
            warehouse,
            keyed_facts,
            min_date,
            bounds["last"].replace(day=1) - timedelta(days=1),
        )
        incremental.backfill_facts(warehouse, keyed_facts, min_date, bounds["last"])
        incremental.backfill_facts(
            warehouse, keyed_facts, min_date, min_date, reload=True
        )
    totals = to_aliased_columns(
        fact_rows="count(*)",
        buyers="count(DISTINCT sk_client)",
        units=sales.UNITS,
        revenue=f"CAST({sales.REVENUE} AS double)",
    )
    return (
        warehouse.facts.read()
        .groupBy(*to_aliased_columns(order_month="month"))
        .agg(*totals)
    )
