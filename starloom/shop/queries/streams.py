"""Streaming queries, each run until it has caught up with the change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.changes.decoding import MESSAGE_KEY
from starloom.operators.changes.monitoring import partition_volumes
from starloom.plans.warehouse import Warehouse
from starloom.runtime import new_scratch_path
from starloom.shop import streams
from starloom.shop.data import ShopData
from starloom.shop.model import SALES_MAPPING, SALES_STAR, SHOP
from starloom.streaming.log_upkeep import (
    ChangeRatesJob,
    MessageDeduplicationJob,
    CollectionRoutingJob,
)


def route_change_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route change events by collection and return the written volumes per topic and partition."""
    job = CollectionRoutingJob(spark, new_scratch_path(spark, "routed")).run(
        ShopData(spark, data_dir).stream
    )
    return partition_volumes(job.changes.read())


def stream_change_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly change volumes and capture latency per collection."""
    return (
        ChangeRatesJob(spark, new_scratch_path(spark, "rates"))
        .run(ShopData(spark, data_dir).stream)
        .hours.read()
    )


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate messages resent by the source, keeping the first occurrence of each."""
    job = MessageDeduplicationJob(spark, new_scratch_path(spark, "resends")).run(
        ShopData(spark, data_dir).stream
    )
    return job.kept.read().select(*MESSAGE_KEY, "msg_time", "copies", "last_offset")


def stream_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join new order lines to the new orders received so far."""
    job = streams.OrderLines(spark, new_scratch_path(spark, "order-lines")).run(
        ShopData(spark, data_dir).stream
    )
    return streams.flatten_order_lines(job.pairs.read())


def stream_new_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales streamed between daily builds, flagged as loaded or rejected."""
    data = ShopData(spark, data_dir)
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"), SALES_STAR)
    warehouse.build_dimensions(
        data, SHOP.foreign_keys, SALES_MAPPING, cover_all_dates=False
    )
    streams.FactAppendJob(warehouse, data, f"{warehouse.path}/intraday").run(
        data.stream
    )
    return warehouse.facts.read().selectExpr(
        "streamed_id AS line_doc_id",
        "streamed_with AS order_doc_id",
        *(
            "sk_client",
            "sk_product",
            "sk_employee",
            "sk_office",
            "order_date",
            "price_one",
            "quantity",
        ),
        "missing_keys IS NULL AS loaded",
    )


def stream_product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain line count, units and revenue per product across order line inserts, updates and deletes."""
    data = ShopData(spark, data_dir)
    job = streams.product_totals(
        data["orderdetails"], new_scratch_path(spark, "totals")
    ).run(data.stream)
    return job.totals.read().selectExpr(
        "product_id",
        "rows AS line_count",
        "units",
        "CAST(revenue AS double) AS revenue",
    )


def stream_stock_alerts(
    spark: SparkSession, data_dir: str, threshold: int = 10
) -> DataFrame:
    """Return the change events that took a product's stock below ``threshold``."""
    data = ShopData(spark, data_dir)
    job = streams.stock_alerts(
        data["products"], new_scratch_path(spark, "alerts"), threshold
    ).run(data.stream)
    return job.alerts.read().selectExpr(
        *MESSAGE_KEY,
        "doc_id",
        "after.product_id",
        "msg_time",
        "before.stock AS old_stock",
        "after.stock AS new_stock",
    )
