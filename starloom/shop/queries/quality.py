"""Profiling, key validation and sampling of the landing tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.expressions import complex_literal, literal
from starloom.functions.values import COLUMN_TYPES
from starloom.operators.analytics import profiling
from starloom.operators.analytics.sampling import sample_with_dependants
from starloom.operators.frames import union_all, with_columns
from starloom.runtime import run_concurrently, new_scratch_path
from starloom.shop import clients, sales
from starloom.shop.data import ShopData
from starloom.shop.model import NATURAL_KEYS, SHOP
from starloom.sources.lake import Lake


def column_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact profile statistics for every landing table column."""
    type_name_map = complex_literal(
        {stored: inferred for inferred, stored in COLUMN_TYPES.items()},
        "map<string, string>",
    )
    profiles = profiling.profile_columns(ShopData(spark, data_dir).landing())
    return with_columns(
        profiles, data_type=f"coalesce({type_name_map}[data_type], data_type)"
    )


def discover_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer foreign keys from the values in the landing tables."""
    return profiling.discover_foreign_keys(ShopData(spark, data_dir).landing())


def check_source_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null or duplicate natural keys and orphaned foreign key values."""
    return profiling.check_source_keys(
        ShopData(spark, data_dir), NATURAL_KEYS, SHOP.foreign_keys
    )


def reconcile_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many fact rows each order line produces, or the step at which it is dropped."""
    return sales.reconcile_order_lines(ShopData(spark, data_dir))


def merge_duplicate_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each client document to the master record of its duplicate group."""
    groups = clients.merge_duplicate_clients(ShopData(spark, data_dir)["clients"])
    return groups.select("doc_id", "client_id", "master_doc_id", "group_size")


def sample_landing_tables(
    spark: SparkSession, data_dir: str, fraction: float = 0.1
) -> DataFrame:
    """Write a sample of clients with all their orders, order lines and payments, and list the sampled documents."""
    data = ShopData(spark, data_dir)
    lake = Lake(spark, new_scratch_path(spark, "sample"))
    sampled_tables = sample_with_dependants(
        data.landing(), SHOP.foreign_keys, "clients", "client_id", fraction
    )
    run_concurrently(
        spark,
        [partial(lake.table(name).replace, df) for name, df in sampled_tables.items()],
    )
    return union_all(
        lake.table(name)
        .read()
        .selectExpr(
            f"{literal(name)} AS table_name", "doc_id", "sampled_for AS client_id"
        )
        for name in sampled_tables
    )
