"""The shop's streaming views."""

from __future__ import annotations

from datetime import timedelta
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.frames import to_aliased_columns, with_columns
from starloom.operators.skew import lookup
from starloom.operators.warehouse.calendar import get_covering_date_range
from starloom.operators.warehouse.dimensions import get_current_rows
from starloom.operators.warehouse.keys import (
    lookup_surrogate_key,
    lookup_surrogate_keys,
    validate_fact_keys,
)
from starloom.plans.incremental import extend_calendar
from starloom.plans.warehouse import IS_STREAMED, Warehouse
from starloom.runtime import Staging, materialize
from starloom.shop.model import (
    DIM_CLIENT,
    DIM_EMPLOYEE,
    DIM_OFFICE,
    ORDERDETAILS,
    ORDERS,
    PRODUCTS,
)
from starloom.shop.sales import LINE_AMOUNT, Tables
from starloom.streaming.pairing import ParentChildJoinJob
from starloom.streaming.row_views import RowAlertsJob, RunningTotalsJob


class OrderLines(ParentChildJoinJob):
    """Joins new order lines to new orders on ``order_id`` when their creation times differ by at most ``within``."""

    def __init__(
        self,
        spark: SparkSession,
        destination: str,
        within: timedelta = timedelta(hours=1),
    ):
        super().__init__(spark, destination, ORDERDETAILS, ORDERS, "order_id", within)


def flatten_order_lines(joined: DataFrame) -> DataFrame:
    return joined.selectExpr(
        "child_doc_id AS line_doc_id",
        "parent_doc_id AS order_doc_id",
        "child.order_id",
        "parent.client_id",
        "parent.order_date",
        "child.product_id",
        "child.quantity",
        "child.price_one",
    )


class FactAppendJob(OrderLines):
    """Upserts new sales into the fact table between daily runs and publishes the warehouse after each micro-batch.

    Surrogate keys are looked up in the stored dimensions, and the calendar is extended to cover new order dates. Sales
    with a missing key or date are rejected. If a late-arriving message changes a line's join result, its earlier rows
    are replaced. Stop this job during the daily run, which replaces streamed facts with those from the landing tables.
    """

    def __init__(self, warehouse: Warehouse, tables: Tables, destination: str):
        super().__init__(warehouse.spark, destination)
        self.warehouse = warehouse
        self.tables = tables
        self._keys = lru_cache(1)(self._look_up_keys)

    def process(self, messages: DataFrame, tag: str, staging: Staging) -> None:
        super().process(messages, tag, staging)
        warehouse = self.warehouse
        star = self.warehouse.star
        id_renames = {"line_doc_id": "streamed_id", "order_doc_id": "streamed_with"}
        lines = flatten_order_lines(self.pairs.last_written()).withColumnsRenamed(
            id_renames
        )
        sales = with_columns(
            lines.filter("streamed_with IS NOT NULL"),
            order_date="CAST(order_date AS date)",
        )
        calendar = extend_calendar(
            warehouse, get_covering_date_range(sales, "order_date")
        ).read()
        client_keys, product_keys = self._keys(
            *(warehouse.table(dim.name).version for dim in star.dimensions)
        )
        sales = lookup(
            lookup(sales, client_keys, ["client_id"]), product_keys, ["product_id"]
        )
        keyed_facts = validate_fact_keys(
            lookup_surrogate_key(sales, "order_date", star.calendar, calendar),
            star.all_dimensions,
        )
        warehouse.facts.merge(
            warehouse.as_stored(keyed_facts),
            ["streamed_id"],
            lines,
            tag,
            within=IS_STREAMED,
        )
        warehouse.publish()

    def _look_up_keys(self, *dimension_versions: int) -> tuple[DataFrame, DataFrame]:
        """Build surrogate key lookups by client and by product. ``dimension_versions`` serves only as the cache key."""
        clients = self.tables["clients"]
        employees = self.tables["employees"]
        reps = clients.groupBy("client_id").agg(
            *to_aliased_columns(employee_id="min_by(sales_rep_employee_id, doc_id)")
        )
        offices = employees.groupBy("employee_id").agg(
            *to_aliased_columns(office_id="min_by(office_id, doc_id)")
        )
        current_dims = {
            d.name: get_current_rows(self.warehouse.read(d.name))
            for d in self.warehouse.star.dimensions
        }
        natural_keys = lookup(reps, offices, ["employee_id"])
        client_keys = lookup_surrogate_keys(
            natural_keys, [DIM_CLIENT, DIM_EMPLOYEE, DIM_OFFICE], current_dims
        )
        product_keys = (
            current_dims["dim_product"]
            .groupBy("product_id")
            .agg(*to_aliased_columns(sk_product="min(sk_product)"))
        )
        return materialize(client_keys), materialize(product_keys)


def product_totals(orderdetails: DataFrame, destination: str) -> RunningTotalsJob:
    """Create a job that maintains running totals of ordered units and revenue per product."""
    return RunningTotalsJob(
        orderdetails.sparkSession,
        destination,
        ORDERDETAILS,
        orderdetails,
        columns=["product_id", "quantity", "price_one"],
        group="product_id",
        measures={"units": "quantity", "revenue": LINE_AMOUNT},
    )


def stock_alerts(
    products: DataFrame, destination: str, threshold: int = 10
) -> RowAlertsJob:
    """Create a job that emits an alert whenever a product's stock falls from at least ``threshold`` to below it."""
    condition = f"before.stock >= {threshold} AND after.stock < {threshold}"
    return RowAlertsJob(
        products.sparkSession,
        destination,
        PRODUCTS,
        products,
        ["product_id", "stock"],
        condition,
    )
