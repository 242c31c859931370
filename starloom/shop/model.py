"""Definitions of the shop's eight source collections and its sales star schema."""

from __future__ import annotations

from datetime import date

from starloom.model import (
    Dimension,
    ForeignKey,
    SourceModel,
    Star,
    StarMapping,
    TableSchema,
)
from starloom.operators.warehouse.calendar import calendar_schema

# Declared schemas of the source collections.
OFFICES = TableSchema(
    "offices",
    {
        "office_id": "bigint",
        "city": "string",
        "phone": "string",
        "address_line_1": "string",
        "address_line_2": "string",
        "state": "string",
        "country": "string",
        "zip_code": "string",
        "territory": "string",
    },
)
EMPLOYEES = TableSchema(
    "employees",
    {
        "employee_id": "bigint",
        "last_name": "string",
        "first_name": "string",
        "extension": "bigint",
        "email": "string",
        "office_id": "bigint",
        "reports_to": "string",
        "job_name": "string",
    },
)
CLIENTS = TableSchema(
    "clients",
    {
        "client_id": "bigint",
        "client_name": "string",
        "last_name": "string",
        "first_name": "string",
        "phone": "string",
        "address_line_1": "string",
        "address_line_2": "string",
        "city": "string",
        "state": "string",
        "zip_code": "string",
        "country": "string",
        "sales_rep_employee_id": "bigint",
        "credit_limit": "double",
    },
)
PAYMENTS = TableSchema(
    "payments",
    {
        "client_id": "bigint",
        "check_id": "string",
        "payment_date": "timestamp_ntz",
        "amount": "double",
    },
)
ORDERS = TableSchema(
    "orders",
    {
        "order_id": "bigint",
        "order_date": "timestamp_ntz",
        "required_date": "timestamp_ntz",
        "shipped_date": "timestamp_ntz",
        "status": "string",
        "comments": "string",
        "client_id": "bigint",
    },
)
ORDERDETAILS = TableSchema(
    "orderdetails",
    {
        "order_id": "bigint",
        "product_id": "string",
        "quantity": "bigint",
        "price_one": "double",
        "order_line": "bigint",
    },
)
PRODUCTS = TableSchema(
    "products",
    {
        "product_id": "string",
        "product_name": "string",
        "product_line": "string",
        "product_scale": "string",
        "supplier": "string",
        "description": "string",
        "stock": "bigint",
        "price": "double",
        "msrp": "double",
    },
    spelled={"msrp": "MSRP"},
)
PRODUCTLINES = TableSchema(
    "productlines", {"product_line": "string", "text_description": "string"}
)

SHOP = SourceModel(
    tables=[
        OFFICES,
        EMPLOYEES,
        CLIENTS,
        PAYMENTS,
        ORDERS,
        ORDERDETAILS,
        PRODUCTS,
        PRODUCTLINES,
    ],
    foreign_keys=[
        ForeignKey("employees", ["office_id"], "offices", ["office_id"]),
        ForeignKey("clients", ["sales_rep_employee_id"], "employees", ["employee_id"]),
        ForeignKey("payments", ["client_id"], "clients", ["client_id"]),
        ForeignKey("orders", ["client_id"], "clients", ["client_id"]),
        ForeignKey("orderdetails", ["order_id"], "orders", ["order_id"]),
        ForeignKey("orderdetails", ["product_id"], "products", ["product_id"]),
        ForeignKey("products", ["product_line"], "productlines", ["product_line"]),
    ],
)

# Natural key column per table. The source does not enforce these keys.
NATURAL_KEYS = {
    "offices": "office_id",
    "employees": "employee_id",
    "clients": "client_id",
    "payments": "check_id",
    "orders": "order_id",
    "products": "product_id",
    "productlines": "product_line",
}

# Warehouse table schemas, including declared varchar lengths.
DIM_CLIENT = Dimension(
    TableSchema(
        "dim_client",
        {
            "sk_client": "bigint",
            "client_id": "bigint",
            "client_name": "varchar(50)",
            "first_name": "varchar(50)",
            "last_name": "varchar(50)",
            "phone": "varchar(50)",
            "address_line_1": "varchar(50)",
            "address_line_2": "varchar(50)",
            "city": "varchar(50)",
            "state": "varchar(50)",
            "zip_code": "varchar(15)",
            "country": "varchar(50)",
            "employee_id": "bigint",
            "credit_limit": "double",
            "check_id": "varchar(50)",
        },
    ),
    surrogate_key="sk_client",
    natural_key="client_id",
    extract_column="client_id",
    fact_key="sk_client",
)
DIM_EMPLOYEE = Dimension(
    TableSchema(
        "dim_employee",
        {
            "sk_employee": "bigint",
            "employee_id": "bigint",
            "first_name": "varchar(50)",
            "last_name": "varchar(50)",
            "extension": "varchar(10)",
            "email": "varchar(100)",
            "office_id": "varchar(10)",
            "job_name": "varchar(50)",
            "report_to": "bigint",
        },
    ),
    surrogate_key="sk_employee",
    natural_key="employee_id",
    extract_column="employee_id",
    fact_key="sk_employee",
)
DIM_OFFICE = Dimension(
    TableSchema(
        "dim_office",
        {
            "sk_office": "bigint",
            "office_id": "varchar(10)",
            "phone": "varchar(50)",
            "address_line_1": "varchar(50)",
            "address_line_2": "varchar(50)",
            "city": "varchar(50)",
            "state": "varchar(50)",
            "zip_code": "varchar(15)",
            "country": "varchar(50)",
            "territory": "varchar(10)",
        },
    ),
    surrogate_key="sk_office",
    natural_key="office_id",
    extract_column="office_id",
    fact_key="sk_office",
)
DIM_PRODUCT = Dimension(
    TableSchema(
        "dim_product",
        {
            "sk_product": "bigint",
            "product_id": "varchar(15)",
            "product_name": "varchar(70)",
            "product_line": "varchar(50)",
            "product_scale": "varchar(10)",
            "supplier": "varchar(50)",
        },
    ),
    surrogate_key="sk_product",
    natural_key="product_id",
    extract_column="product_id",
    fact_key="sk_product",
)
DIM_TIME = Dimension(
    calendar_schema("dim_time"),
    surrogate_key="sk_time",
    natural_key="date",
    extract_column="order_date",
    fact_key="sk_order_time",
)
FACT_TABLE = TableSchema(
    "fact_table",
    {
        "sk_client": "bigint",
        "sk_product": "bigint",
        "sk_employee": "bigint",
        "sk_office": "bigint",
        "sk_order_time": "bigint",
        "price_one": "double",
        "quantity": "bigint",
    },
)

SALES_STAR = Star(
    fact=FACT_TABLE,
    dimensions=[DIM_CLIENT, DIM_EMPLOYEE, DIM_OFFICE, DIM_PRODUCT],
    calendar=DIM_TIME,
    # Sales are attributed to the office of the client's sales rep, so order lines missing either are excluded.
    joins={
        "orders": "inner",
        "clients": "inner",
        "employees": "inner",
        "offices": "inner",
    },
    extract_columns=[
        "order_id",
        "client_id",
        "order_date",
        "product_id",
        "employee_id",
        "office_id",
    ],
)

# Precomputed mapping for the sales star schema, so single-table loads do not have to rerun schema matching.
SALES_MAPPING = StarMapping(
    fact_source="orderdetails",
    measures=["price_one", "quantity"],
    sources={
        "dim_client": ["clients", "orders", "payments"],
        "dim_employee": ["employees"],
        "dim_office": ["offices"],
        "dim_product": ["products", "productlines"],
    },
)

# Minimum date range of the calendar dimension, including dates with no orders.
CALENDAR_RANGE = (date(2023, 1, 1), date(2023, 12, 31))
