"""A synthetic shop dataset with three order lines, small enough to verify its star schema by hand."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq

from starloom.shop.model import SHOP
from tests.support.awkward import write_messages
from tests.support.compare import create_arrow_table


def build_small_shop_rows(products=("b", "c")) -> dict[str, list[dict]]:
    """Build the rows of each table. Products "a" and "b" are sold on 2023-01-02 and "c" on 2022-12-31."""
    return {
        "offices": [{"office_id": 7, "country": "Nowhere"}],
        "employees": [{"employee_id": 5, "office_id": 7}],
        "clients": [{"client_id": 3, "sales_rep_employee_id": 5}],
        "payments": [{"client_id": 3, "check_id": check_id} for check_id in ("x", "y")],
        "orders": [
            {"order_id": 1, "client_id": 3, "order_date": datetime(2023, 1, 2, 23, 30)},
            {"order_id": 2, "client_id": 3, "order_date": datetime(2022, 12, 31)},
        ],
        "orderdetails": [
            {
                "order_id": order_id,
                "product_id": product_id,
                "quantity": n,
                "price_one": float(n),
            }
            for n, (order_id, product_id) in enumerate(
                [(1, "b"), (2, "c"), (1, "a")], 1
            )
        ],
        "products": [{"product_id": product_id} for product_id in products],
        "productlines": [],
    }


def create_small_shop_tables(spark, **options) -> dict:
    tables = {}
    for name, rows in build_small_shop_rows(**options).items():
        schema = SHOP.table(name).landing_struct
        documents = [{"doc_id": str(index), **row} for index, row in enumerate(rows)]
        tables[name] = spark.createDataFrame(
            create_arrow_table(documents, schema), schema
        )
    return tables


def write_small_shop(data_dir: Path, messages=(), **overrides: list[dict]) -> str:
    """Write the shop tables and messages to ``data_dir``. ``overrides`` replaces named tables; doc IDs start at "0"."""
    write_messages(list(messages), data_dir / "change_messages.parquet")
    for name, rows in (build_small_shop_rows() | overrides).items():
        documents = [{"doc_id": str(index), **row} for index, row in enumerate(rows)]
        pq.write_table(
            create_arrow_table(documents, SHOP.table(name).landing_struct),
            data_dir / f"shop_{name}.parquet",
        )
    return str(data_dir)
