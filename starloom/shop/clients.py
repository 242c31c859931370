"""Attributes for the client dimension: balances, duplicates and segments."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.functions.expressions import date_literal
from starloom.functions.money import round_to_cents
from starloom.operators.analytics.duplicates import group_duplicates
from starloom.operators.analytics.models import assign_clusters
from starloom.operators.frames import to_aliased_columns, union_all
from starloom.runtime import measure
from starloom.shop.sales import REVENUE, Tables, sales

MIN_PHONE_DIGITS = 7


def client_balances(tables: Tables) -> DataFrame:
    """Compute each client's balance. Clients, orders and checks are deduplicated, keeping the lowest ``doc_id``."""
    grouped_clients = (
        tables["clients"].filter("client_id IS NOT NULL").groupBy("client_id")
    )
    orders = (
        tables["orders"]
        .groupBy("order_id")
        .agg(*to_aliased_columns(client_id="min_by(client_id, doc_id)"))
    )
    order_totals = (
        tables["orderdetails"]
        .groupBy("order_id")
        .agg(*to_aliased_columns(billed=REVENUE))
        .join(orders, "order_id")
    )
    fallback_key = to_aliased_columns(unnumbered="if(check_id IS NULL, doc_id, NULL)")
    payments_by_check = tables["payments"].groupBy(
        "client_id", "check_id", *fallback_key
    )
    payments = payments_by_check.agg(
        *to_aliased_columns(paid=round_to_cents("min_by(amount, doc_id)"))
    )
    client_totals = (
        union_all(
            [
                order_totals.select("client_id", "billed"),
                payments.select("client_id", "paid"),
            ],
            allow_missing=True,
        )
        .groupBy("client_id")
        .agg(*to_aliased_columns(billed="sum(billed)", paid="sum(paid)"))
    )
    balance_expr = "coalesce(billed, 0) - coalesce(paid, 0)"
    return (
        grouped_clients.agg(
            *to_aliased_columns(credit_limit="min_by(credit_limit, doc_id)")
        )
        .join(client_totals, "client_id", "left")
        .selectExpr(
            "client_id",
            "credit_limit",
            "CAST(coalesce(billed, 0) AS double) AS billed",
            "CAST(coalesce(paid, 0) AS double) AS paid",
            f"CAST({balance_expr} AS double) AS balance",
            f"CAST({balance_expr} AS double) > round(credit_limit, 2) AS over_limit",
        )
    )


def merge_duplicate_clients(clients: DataFrame) -> DataFrame:
    """Group clients that match on ID, on normalized phone number, or on both zip code and normalized name."""
    phone_digits = "regexp_replace(phone, '[^0-9]', '')"
    normalized_name = "nullif(lower(trim(client_name)), '')"
    return group_duplicates(
        clients,
        [
            "CAST(client_id AS string)",
            f"if(length({phone_digits}) >= {MIN_PHONE_DIGITS}, {phone_digits}, NULL)",
            f"concat(length(zip_code), ':', zip_code, {normalized_name})",
        ],
    )


def segment_clients(tables: Tables, num_segments: int = 5) -> DataFrame:
    """Cluster clients with sales by recency, frequency and revenue (RFM), log-scaled so outliers do not dominate."""
    client_sales = sales(tables).groupBy("client_id")
    client_sales = client_sales.agg(
        *to_aliased_columns(
            last_day="max(order_date)",
            order_days="count(DISTINCT order_date)",
            revenue=REVENUE,
        )
    )
    client_sales, metrics = measure(client_sales, day="max(last_day)")
    rfm_df = client_sales.selectExpr(
        "client_id",
        f"datediff({date_literal(metrics['day'])}, last_day) AS recency_days",
        "order_days",
        "CAST(revenue AS double) AS revenue",
    )
    features = [
        "log1p(recency_days)",
        "log1p(order_days)",
        "log1p(greatest(revenue, 0))",
    ]
    return assign_clusters(rfm_df, features, num_segments, "segment")
