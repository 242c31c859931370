"""Test loads, reports and catalog analyses on a small synthetic dataset against hand-computed expected results."""

from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from starloom.operators.matching.catalog import COLUMNS_SCHEMA, FOREIGN_KEYS_SCHEMA
from starloom.shop.queries import matching, quality, reports, streams, warehouse
from tests.support.awkward import message
from tests.support.compare import create_arrow_table, assert_rows_equal
from tests.support.small_shop import write_small_shop

NEW_YEAR = date(2023, 1, 2)
EVE = date(2022, 12, 31)
TABLES = {
    "offices": (
        "office_id territory country",
        [(70, "North", "A"), (1032, "North", "A"), (None, "Far Far South", None)],
    ),
    "employees": (
        "employee_id office_id reports_to extension",
        [
            (1, 70, " 2", 10),
            (2, 1032, "1", None),
            (3, 5, "3", None),
            (1, None, "x", None),
        ],
    ),
    "clients": (
        "client_id client_name zip_code phone sales_rep_employee_id credit_limit",
        [
            (7, "Ada Ltd", "1", "123-4567", 1, 5.0),
            (8, " ADA LTD", "1", None, 2, None),
            (9, "B", "2", "(12) 34567", None, 0.0),
        ],
    ),
    "payments": (
        "client_id check_id amount",
        [(7, "x", 1.005), (7, "x", 50.0), (7, "y", -0.5), (6, "z", 1.0)],
    ),
    "orders": (
        "order_id client_id order_date",
        [
            (1, 7, datetime(2023, 1, 2, 23)),
            (2, 8, datetime(2022, 12, 31)),
            (3, 9, None),
            (4, 7, None),
        ],
    ),
    "orderdetails": (
        "order_id product_id quantity price_one",
        [
            (1, "p", 2, 3.0),
            (1, "q", 1, 2.0),
            (2, "p", 5, None),
            (1, "?", 1, 1.0),
            (3, "p", 1, 4.0),
            (4, "p", 1, 0.5),
        ],
    ),
    "products": (
        "product_id product_line stock",
        [("p", "Cars", 1), ("q", "Cars", 1), ("p", "Cars", 2)],
    ),
    "productlines": ("product_line", [("Cars",)]),
}
CATALOG = {
    ("landing", "source"): {
        "b": ["amount", "Citi"],
        "a": ["amount", "units", "name"],
        "c": ["name"],
    },
    ("star", "fact"): {"sales": ["amount", "units"]},
    ("star", "dimension"): {"place": ["sk_place", "name", "city"]},
}
FOREIGN_KEYS = [
    (1, "k", 2, "a", "units", "b", "Citi"),
    (1, "k", 1, "a", "name", "b", "amount"),
    (1, "k", 1, "c", "name", "c", "name"),
]

# Test cases: (query, columns to compare, expected rows).
EXPECTED_RESULTS = [
    (
        warehouse.load_dim_client,
        "sk_client client_id employee_id check_id",
        [(1, 7, None, "x"), (2, 7, None, "y"), (3, 8, None, None), (4, 9, None, None)],
    ),
    (
        warehouse.load_dim_employee,
        "sk_employee employee_id extension office_id report_to",
        [
            (1, 1, "10", "70", None),
            (2, 1, None, None, None),
            (3, 2, None, "1032", None),
            (4, 3, None, "5", None),
        ],
    ),
    (
        warehouse.load_dim_office,
        "sk_office office_id",
        [(1, "1032"), (2, "70"), (3, None)],
    ),
    (warehouse.load_dim_product, "sk_product product_id", [(1, "p"), (2, "q")]),
    (
        warehouse.denormalize_clients,
        "doc_id check_id reports_to",
        [
            *(
                ("0", check_id, reports_to)
                for check_id in "xxy"
                for reports_to in (" 2", "x")
            ),
            ("1", None, "1"),
            ("2", None, None),
        ],
    ),
    (
        warehouse.extract_fact,
        "order_date product_id office_id",
        [
            (NEW_YEAR, "p", 70),
            (NEW_YEAR, "q", 70),
            (EVE, "p", 1032),
            (NEW_YEAR, "?", 70),
            (None, "p", 70),
        ],
    ),
    (
        warehouse.load_fact_table,
        "*",
        [(1, 1, 1, 2, 3, 3.0, 2), (1, 2, 1, 2, 3, 2.0, 1), (3, 1, 3, 1, 1, None, 5)],
    ),
    (
        warehouse.validate_fact_keys,
        "order_id missing_keys",
        [(1, "product"), (4, "time")],
    ),
    (
        warehouse.check_constraints,
        "*",
        [("dim_office", "territory", "too_long", 3, 13, 10)],
    ),
    (
        warehouse.build_warehouse,
        "*",
        [
            ("fact_table", "orderdetails", 3, None, None, None),
            ("dim_client", "clients,orders,payments", 4, 3, 2, 5),
            ("dim_employee", "employees", 4, 3, 2, 5),
            ("dim_office", "offices", 3, 2, 2, 5),
            ("dim_product", "products,productlines", 2, 2, 2, 4),
            ("dim_time", None, 366, 366, 2, 7),
        ],
    ),
    (
        warehouse.backfill_fact_by_month,
        "*",
        [(date(2022, 12, 1), 1, 1, 5, 0.0), (date(2023, 1, 1), 2, 1, 3, 8.0)],
    ),
    (
        reports.sales_by_country_line_year,
        "*",
        [("A", "Cars", 2022, 1, 5, 0.0), ("A", "Cars", 2023, 2, 3, 8.0)],
    ),
    (
        reports.sales_rollup,
        "geo_level office_id year buyers units",
        [
            *(("office", 70, year, 1, 3) for year in (2023, None)),
            *(("office", 1032, year, 1, 5) for year in (2022, None)),
            *((level, None, 2022, 1, 5) for level in ("country", "territory", "all")),
            *((level, None, 2023, 1, 3) for level in ("country", "territory", "all")),
            *((level, None, None, 2, 8) for level in ("country", "territory", "all")),
        ],
    ),
    (
        reports.top_products_per_line,
        "year quarter place product_id revenue share",
        [
            (2022, 4, 1, "p", 0.0, None),
            (2023, 1, 1, "p", 6.0, 0.75),
            (2023, 1, 2, "q", 2.0, 0.25),
        ],
    ),
    (
        reports.rep_monthly_trend,
        "employee_id revenue year_to_date year_before",
        [
            (1, 0.0, 0.0, None),
            (1, 8.0, 8.0, None),
            (2, 0.0, 0.0, None),
            (2, 0.0, 0.0, None),
        ],
    ),
    (
        reports.client_balances,
        "*",
        [
            (7, 5.0, 9.5, 0.51, 8.99, True),
            (8, None, 0.0, 0.0, 0.0, None),
            (9, 0.0, 4.0, 0.0, 4.0, True),
        ],
    ),
    (
        reports.employee_hierarchy,
        "*",
        [(1, None, 1, 0, False), (2, 1, 1, 1, False), (3, 3, None, None, True)],
    ),
    (reports.team_sales, "*", [(1, 2, 8.0, 8.0), (2, 1, 0.0, 0.0), (3, 1, 0.0, 0.0)]),
    (
        quality.check_source_keys,
        "table_name doc_id rule key_value",
        [
            ("offices", "2", "null_key", None),
            *(("employees", doc_id, "repeated_key", "1") for doc_id in "03"),
            *(("payments", doc_id, "repeated_key", "x") for doc_id in "01"),
            *(("products", doc_id, "repeated_key", "p") for doc_id in "02"),
            ("employees", "2", "dangling", "5"),
            ("payments", "3", "dangling", "6"),
            ("orderdetails", "3", "dangling", "?"),
        ],
    ),
    (
        quality.discover_foreign_keys,
        "child_column parent_table parent_column",
        [
            ("client_id", "clients", "client_id"),
            ("product_line", "productlines", "product_line"),
            ("office_id", "employees", "office_id"),
            ("stock", "clients", "sales_rep_employee_id"),
            *(
                (child_column, "orders", "order_id")
                for child_column in (
                    "order_id",
                    "employee_id",
                    "sales_rep_employee_id",
                    "stock",
                )
            ),
        ],
    ),
    (
        quality.reconcile_order_lines,
        "extracted loaded fate",
        [
            *[(1, 1, "loaded")] * 3,
            (1, 0, "no_product"),
            (0, 0, "no_sales_rep"),
            (1, 0, "no_date"),
        ],
    ),
    (
        quality.merge_duplicate_clients,
        "*",
        [("0", 7, "0", 3), ("1", 8, "0", 3), ("2", 9, "0", 3)],
    ),
    (matching.match_fact, "*", [(1, "star", "sales", "b", "amount", 2, "a")]),
    (
        matching.score_dimensions,
        "source_table score shared_columns score_rank",
        [("a", 1, "name", 1), ("c", 1, "name", 1)],
    ),
    (
        matching.match_star,
        "target_table source_table role score",
        [("sales", "b", "fact", 1), ("place", "a", "main", 1)],
    ),
    (
        matching.suggest_column_matches,
        "column_name source_table source_column distance",
        [("city", "b", "Citi", 1)],
    ),
    (
        matching.join_keys,
        "from_child left_table left_columns",
        [
            (True, "a", "name,units"),
            (False, "b", "amount,Citi"),
            (True, "c", "name"),
            (False, "c", "name"),
        ],
    ),
    (matching.related_tables, "*", [(1, "a", "b", 1, 0), (1, "b", "a", 0, 1)]),
    (
        matching.catalog_components,
        "*",
        [(1, "a", "a", 2), (1, "b", "a", 2), (1, "c", "c", 1)],
    ),
    (
        streams.stream_drop_resends,
        "msg_offset copies last_offset",
        [(1, 2, 9), (2, 1, 2)],
    ),
]


def _tuples_to_arrow_table(rows: list[tuple], schema_ddl: str) -> pa.Table:
    schema = StructType.fromDDL(schema_ddl)
    return create_arrow_table([dict(zip(schema.names, row)) for row in rows], schema)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("worked")
    catalog_rows = [
        (1, *catalog_key, table, table_ord, column_name, column_ord, "text")
        for catalog_key, tables in CATALOG.items()
        for table_ord, (table, column_names) in enumerate(tables.items(), 1)
        for column_ord, column_name in enumerate(column_names, 1)
    ]
    pq.write_table(
        _tuples_to_arrow_table(catalog_rows, COLUMNS_SCHEMA),
        path / "catalog_columns.parquet",
    )
    pq.write_table(
        _tuples_to_arrow_table(FOREIGN_KEYS, FOREIGN_KEYS_SCHEMA),
        path / "catalog_foreign_keys.parquet",
    )
    messages = [
        message(offset, "t", "d", key)
        for offset, key in [(1, "1"), (1, "1"), (2, "2"), (9, "1")]
    ]
    tables = {
        name: [dict(zip(columns.split(), row)) for row in rows]
        for name, (columns, rows) in TABLES.items()
    }
    return write_small_shop(path, messages, **tables)


@pytest.mark.parametrize(
    ("query", "columns", "rows"),
    EXPECTED_RESULTS,
    ids=[query.__name__ for query, _, _ in EXPECTED_RESULTS],
)
def test_query_returns_expected_rows(spark, folder, query, columns, rows):
    assert_rows_equal(query(spark, folder).select(*columns.split()), rows)
