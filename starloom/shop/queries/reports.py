"""Reporting and ML queries for sales, staff and clients."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.runtime import new_scratch_path
from starloom.shop import clients, sales, shipping, staff
from starloom.shop.data import ShopData
from starloom.shop.queries.warehouse import load_sales_warehouse
from starloom.sources.tables import Table


def sales_by_country_line_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema and aggregate its facts by office country, product line and year."""
    return sales.sales_by_country_line_year(load_sales_warehouse(spark, data_dir))


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and buyer counts with subtotals by territory, country and office."""
    return sales.sales_rollup(ShopData(spark, data_dir))


def top_products_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue per product line and quarter, with their revenue share."""
    return sales.top_products_per_line(ShopData(spark, data_dir))


def rep_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per sales rep, filling missing months with zero."""
    return sales.rep_monthly_trend(ShopData(spark, data_dir))


def approx_buyers_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write HyperLogLog sketches per product line and month, then merge them to estimate distinct buyers per period."""
    sketches = Table(spark, new_scratch_path(spark, "buyer-sketches"))
    return sales.buyers_by_period(
        sketches.replace(sales.monthly_buyer_sketches(ShopData(spark, data_dir))).read()
    )


def client_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each client's outstanding balance with their credit limit."""
    return clients.client_balances(ShopData(spark, data_dir))


def segment_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group buyers into five segments by recency, frequency and monetary value (RFM)."""
    return clients.segment_clients(ShopData(spark, data_dir))


def employee_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's manager, root manager and depth, with a flag for reporting cycles."""
    return staff.build_reporting_hierarchy(
        ShopData(spark, data_dir)["employees"]
    ).selectExpr(
        "node AS employee_id",
        "parent AS manager_id",
        "root AS root_id",
        "depth",
        "cycle IS NOT NULL AS in_cycle",
    )


def team_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's own revenue and team revenue, including direct and indirect reports."""
    return staff.team_sales(ShopData(spark, data_dir))


def predict_late_shipment(
    spark: SparkSession, data_dir: str, cutoff: date = date(2023, 10, 1)
) -> DataFrame:
    """Predict late-shipment probability for orders placed on or after ``cutoff``, training on earlier orders."""
    orders = ShopData(spark, data_dir)["orders"]
    return shipping.predict_late_shipment(
        orders, cutoff, new_scratch_path(spark, "shipping-model")
    )
