"""Decoding, replaying and auditing the change log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.changes import history, monitoring, replay, typed
from starloom.operators.changes.decoding import (
    DOCUMENT_KEY,
    MESSAGE_KEY,
    deduplicate_messages,
    read_changes,
)
from starloom.operators.frames import union_all
from starloom.operators.skew import lookup
from starloom.operators.warehouse.calendar import get_covering_date_range
from starloom.plans import landing
from starloom.runtime import run_concurrently, materialize, new_scratch_path
from starloom.shop.data import ShopData
from starloom.shop.model import CLIENTS, ORDERDETAILS, ORDERS, PRODUCTS, SHOP
from starloom.sources.messages import read_change_log
from starloom.sources.tables import Table


def decode_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each non-tombstone message into its operation, document ID, and before, after and patch payloads."""
    changes = deduplicate_messages(read_changes(ShopData(spark, data_dir).log()))
    return changes.select(
        *MESSAGE_KEY,
        "op",
        *DOCUMENT_KEY,
        "source_time",
        "before_doc",
        "after_doc",
        "patch_doc",
    )


def classify_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each non-tombstone message as an upsert, patch, delete or reject, with any rejection reason."""
    changes = deduplicate_messages(read_changes(ShopData(spark, data_dir).log()))
    return changes.select(*MESSAGE_KEY, *DOCUMENT_KEY, "kind", "reason")


def apply_declared_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the declared fields of each upsert to their types and flag type mismatches."""
    typed_dfs = landing.type_collections(
        ShopData(spark, data_dir).changes(SHOP.names), SHOP.tables
    )
    return union_all(
        typed.explode_declared_fields(typed_dfs[schema.name], schema)
        for schema in SHOP.tables
    )


def apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full change log and return the leaf values of the remaining documents."""
    return replay.leaf_values(
        replay.apply_changes(ShopData(spark, data_dir).changes(distinct=False))
    )


def documents_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2024, 3, 1)
) -> DataFrame:
    """Return document leaf values just before source time ``as_of``, including late-arriving changes."""
    changes = ShopData(spark, data_dir).changes(distinct=False)
    prior_changes = changes.filter(f"source_time < TIMESTAMP_NTZ '{as_of.isoformat()}'")
    return replay.leaf_values(replay.apply_changes(prior_changes))


def apply_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an append-only ledger of the existing payments and the first version of each new payment."""
    data = ShopData(spark, data_dir)
    payments_schema = SHOP.table("payments")
    return typed.apply_inserts(
        data["payments"], data.usable(payments_schema, distinct=False), payments_schema
    )


def apply_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only patches to the existing products, updating stock and prices without adding or removing rows."""
    data = ShopData(spark, data_dir)
    return typed.apply_updates(
        data["products"], data.usable(PRODUCTS, distinct=False), PRODUCTS
    )


def apply_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out clients that were ever deleted, propagating erasures to an old snapshot."""
    data = ShopData(spark, data_dir)
    return typed.apply_deletes(
        data["clients"], data.changes(["clients"], distinct=False), CLIENTS
    )


def quarantine_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write malformed messages and changes with type mismatches to a quarantine table and return its rows."""
    table = Table(spark, new_scratch_path(spark, "quarantine"))
    return (
        landing.store_quarantine(ShopData(spark, data_dir).log(), table, SHOP.tables)
        .read()
        .drop("msg_time")
    )


def merge_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of merging each valid change into the landing tables."""
    data = ShopData(spark, data_dir)
    return history.merge_outcomes(data, data.usable(*SHOP.tables))


def compact_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a compacted log with one net change per document and return a summary of each."""
    log = landing.compact_change_log(
        ShopData(spark, data_dir).log(),
        Table(spark, new_scratch_path(spark, "compacted-log")),
    )
    return log.read().selectExpr(
        *DOCUMENT_KEY, "net_kind", "changes", "msg_offset AS last_offset", "fields"
    )


def client_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each client's ID, location, sales rep and credit limit."""
    data = ShopData(spark, data_dir)
    tracked_columns = [
        "client_id",
        "city",
        "country",
        "sales_rep_employee_id",
        "credit_limit",
    ]
    return history.build_scd2_history(
        history.track_column_versions(
            data["clients"], data.usable(CLIENTS), CLIENTS, tracked_columns
        )
    )


def facts_with_client_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each current order line to its order and to the client version valid at the end of the order date."""
    data = ShopData(spark, data_dir)
    order_date_expr = "CAST(order_date AS date) AS order_date"
    current_orders = data.current(ORDERS).selectExpr(
        "doc_id AS order_doc_id", "order_id", order_date_expr, "client_id"
    )
    orders, clients = run_concurrently(
        spark,
        [lambda: materialize(current_orders), lambda: client_history(spark, data_dir)],
    )
    enriched_orders = history.join_version_as_of_day(
        orders, clients, "client_id", "order_date"
    )
    return lookup(
        data.current(ORDERDETAILS), enriched_orders, ["order_id"], "inner"
    ).selectExpr(
        "doc_id AS line_doc_id",
        *orders.columns,
        "product_id",
        "quantity",
        "price_one",
        "valid.doc_id AS client_doc_id",
        *(
            f"valid.{column}"
            for column in (
                "version",
                "city",
                "country",
                "sales_rep_employee_id",
                "credit_limit",
            )
        ),
    )


def price_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each new order line to its product's list price as of the line's arrival time."""
    data = ShopData(spark, data_dir)
    price_history = history.track_column_versions(
        data["products"], data.usable(PRODUCTS), PRODUCTS, ["product_id", "price"]
    )
    value_exprs = (
        f"{typed.typed_value(ORDERDETAILS, column)} AS {column}"
        for column in ("product_id", "price_one")
    )
    order_lines = (
        data.usable(ORDERDETAILS)
        .filter("op = 'c'")
        .selectExpr(*MESSAGE_KEY, "doc_id", *value_exprs, "msg_time")
    )
    return history.join_value_as_of(
        order_lines, price_history, "product_id", "price", "list_price"
    ).drop("msg_time")


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of each order status transition and the time spent in the previous status."""
    data = ShopData(spark, data_dir)
    versions = history.track_column_versions(
        data["orders"], data.usable(ORDERS), ORDERS, ["status"]
    )
    return history.status_transitions(versions, "status")


def daily_stock_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products, units in stock and sold-out products per product line for each day in the log's date range."""
    data = ShopData(spark, data_dir)
    versions = history.track_column_versions(
        data["products"], data.usable(PRODUCTS), PRODUCTS, ["product_line", "stock"]
    )
    measures = {"units_in_stock": "stock", "sold_out": "CAST(stock <= 0 AS int)"}
    date_range = get_covering_date_range(
        read_change_log(spark, data.stream.path), "msg_time"
    )
    totals = history.daily_totals(versions, "product_line", measures, date_range)
    return totals.withColumnsRenamed({"day": "stock_date", "rows": "products"})


def approx_capture_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of the lag between a source change and its arrival, per collection."""
    return monitoring.capture_lag(ShopData(spark, data_dir).changes())


def hot_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that account for at least 1% of their collection's changes."""
    hot_docs = monitoring.hot_documents(ShopData(spark, data_dir).changes())
    return hot_docs.selectExpr(
        *DOCUMENT_KEY, "collection_changes", "changes AS changes_estimate"
    )
