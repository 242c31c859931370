"""Tests for star schema loads and refreshes. Full loads are also compared with SQL in ``test_sql_equivalents``."""

from collections import Counter, defaultdict
from dataclasses import replace
from datetime import date, datetime
from itertools import product

import pytest

from starloom.operators.warehouse.calendar import build_calendar
from starloom.operators.warehouse.constraints import check_constraints
from starloom.operators.warehouse.facts import extract_fact
from starloom.operators.warehouse.keys import assign_surrogate_keys
from starloom.plans import incremental
from starloom.plans.warehouse import Warehouse
from starloom.shop import sales
from starloom.shop.data import ShopData
from starloom.shop.model import DIM_PRODUCT, SALES_MAPPING, SALES_STAR, SHOP
from starloom.shop.queries import warehouse as queries
from starloom.shop.queries.sql import build_statement
from starloom.shop.streams import FactAppendJob
from starloom.sources.messages import FileSource
from starloom.sources.tables import Table
from tests.support.awkward import message, write_messages
from tests.support.change_model import to_stored_text, walk_document
from tests.support.compare import (
    create_arrow_table,
    assert_rows_equal,
    connect_duckdb,
    create_df,
)
from tests.support.failures import inject_commit_failure
from tests.support.small_shop import create_small_shop_tables, write_small_shop

SALE_DIMENSION_COLUMNS = {"dim_product": ["product_id"], "dim_time": ["date"]}


@pytest.fixture(scope="module")
def changed(data_dir, log):
    """Return a DuckDB connection to the landing tables with the full change log applied."""
    final_tables = {
        f"shop_{t.name}": create_arrow_table(log.final_rows(t.name), t.landing_struct)
        for t in SHOP.tables
    }
    return connect_duckdb(data_dir, **final_tables)


def _fetch_query_rows(connection, query_name):
    return connection.sql(build_statement(query_name)).fetchall()


def _load_warehouse(spark, path, tables, **options):
    return Warehouse(spark, str(path), SALES_STAR).load(
        tables, SHOP.foreign_keys, SALES_MAPPING, **options
    )


def test_changes_to_warehouse(spark, data_dir, changed):
    expected = changed.sql(f"""
        SELECT t.date, c.client_id, client_name, product_id, product_line, e.employee_id, o.office_id, o.country,
               price_one, quantity
        FROM ({build_statement("fact_table")})
        JOIN ({build_statement("dim_time")}) t ON sk_time = sk_order_time
        JOIN ({build_statement("dim_client")}) c USING (sk_client)
        JOIN ({build_statement("dim_product")}) USING (sk_product)
        JOIN ({build_statement("dim_employee")}) e USING (sk_employee)
        JOIN ({build_statement("dim_office")}) o USING (sk_office)""")
    assert_rows_equal(
        queries.changes_to_warehouse(spark, data_dir), expected.fetchall()
    )


def test_evolved_dimensions_include_new_fields_and_child_tables(spark, data_dir, log):
    initial_documents = {
        (name, row["doc_id"]): {} for name in SHOP.names for row in log.tables[name]
    }
    fields_by_document = {
        key: dict(walk_document(document))
        for key, document in log.usable_only()
        .documents(start=initial_documents)
        .items()
    }
    check_ids_by_client = defaultdict(set)
    for payment in log.final_rows("payments"):
        check_ids_by_client[payment["client_id"]].add(payment["check_id"])
    check_ids_by_client.pop(None, None)

    expected = []
    for name, collection, paths in [
        ("dim_client", "clients", ["newsletter", "loyalty.tier", "loyalty.points"]),
        ("dim_employee", "employees", ["school", "school.province"]),
        ("dim_product", "products", ["größe", "box size.width"]),
    ]:
        rows = {
            (
                *map(
                    {**row, "check_id": check_id}.get,
                    SALES_STAR.dimension(name).attributes,
                ),
                *(
                    to_stored_text(
                        fields_by_document[collection, row["doc_id"]].get(path)
                    )
                    for path in paths
                ),
            )
            for source_row in log.final_rows(collection)
            for row in [
                source_row
                | {
                    c: str(source_row[c])
                    for c in ("extension", "office_id")
                    if source_row.get(c) is not None
                }
            ]
            for check_id in check_ids_by_client.get(row.get("client_id"), [None])
        }
        for key, row in enumerate(
            sorted(rows, key=lambda row: [(value is None, value) for value in row]), 1
        ):
            for (parent, _, column), text in zip(
                (path.rpartition(".") for path in paths), row[-len(paths) :]
            ):
                natural_key = None if row[0] is None else str(row[0])
                expected.append(
                    (
                        name,
                        key,
                        column,
                        natural_key,
                        log.table_name(collection, parent),
                        text,
                    )
                )
    assert_rows_equal(queries.load_evolved_dimensions(spark, data_dir), expected)


def test_incremental_refresh_preserves_surrogate_keys(spark, data_dir, duck, changed):
    def build_key_mapping(name):
        """Map each surrogate key from a full rebuild to the lowest current key in the merged dimension."""
        merged_keys = {row[1:]: row[0] for row in _fetch_query_rows(duck, name)}
        rebuilt_rows = sorted(_fetch_query_rows(changed, name))
        min_keys = {}
        for key, row in sorted(
            (merged_keys.setdefault(row[1:], len(merged_keys) + 1), row)
            for row in rebuilt_rows
        ):
            min_keys.setdefault(row[1], key)
        return {row[0]: min_keys[row[1]] for row in rebuilt_rows}

    key_mappings = [
        build_key_mapping(f"dim_{name}")
        for name in ("client", "product", "employee", "office", "time")
    ]
    expected = [
        (*map(dict.get, key_mappings, fact), *fact[5:])
        for fact in _fetch_query_rows(changed, "fact_table")
    ]
    assert_rows_equal(queries.refresh_warehouse(spark, data_dir), expected)


def test_failed_refresh_leaves_facts_valid_and_retry_is_idempotent(spark, tmp_path):
    warehouse = _load_warehouse(spark, tmp_path, create_small_shop_tables(spark))
    updated_tables = create_small_shop_tables(spark, products=["a", "b"])
    original_facts = warehouse.facts_with(SALE_DIMENSION_COLUMNS).collect()
    with inject_commit_failure("facts"), pytest.raises(OSError):
        incremental.refresh_warehouse(
            warehouse, updated_tables, SHOP.foreign_keys, SALES_MAPPING
        )
    warehouse.publish()
    assert_rows_equal(warehouse.facts_with(SALE_DIMENSION_COLUMNS), original_facts)
    incremental.refresh_warehouse(
        warehouse, updated_tables, SHOP.foreign_keys, SALES_MAPPING
    )
    assert_rows_equal(
        warehouse.read("fact_table").select("sk_product", "quantity"), [(1, 1), (3, 3)]
    )
    assert_rows_equal(
        warehouse.read("rejected_facts").select("product_id", "missing_keys"),
        [("c", "product")],
    )


def test_refresh_dim_product(spark, data_dir, duck, changed):
    existing_keys = {row[1:]: row[0] for row in _fetch_query_rows(duck, "dim_product")}
    incoming_rows = [
        row[1:] for row in sorted(_fetch_query_rows(changed, "dim_product"))
    ]
    inserted_rows = enumerate(
        (row for row in incoming_rows if row not in existing_keys),
        len(existing_keys) + 1,
    )
    expected = [
        (key, *row, row in incoming_rows) for row, key in existing_keys.items()
    ] + [(key, *row, True) for key, row in inserted_rows]
    assert_rows_equal(queries.refresh_dim_product(spark, data_dir), expected)


def test_retry_rejected_facts(spark, data_dir, duck, log):
    initial_product_ids = {row["product_id"] for row in log.tables["products"]} - {None}
    all_product_ids = initial_product_ids | {
        row["product_id"] for row in log.final_rows("products")
    } - {None}

    def format_missing_keys(has_product, has_date):
        return (
            ",".join(
                name
                for name, found in (("product", has_product), ("time", has_date))
                if not found
            )
            or None
        )

    expected = [
        (
            *row[:6],
            initial_missing_keys,
            format_missing_keys(row[3] in all_product_ids, row[2]),
        )
        for row in _fetch_query_rows(duck, "fact_extract")
        if (
            initial_missing_keys := format_missing_keys(
                row[3] in initial_product_ids, row[2] and row[2].year == 2023
            )
        )
    ]
    assert_rows_equal(queries.retry_rejected_facts(spark, data_dir), expected)


def test_refresh_fact_extract(spark, data_dir, duck, changed):
    count_deltas = Counter(_fetch_query_rows(changed, "fact_extract"))
    count_deltas.subtract(_fetch_query_rows(duck, "fact_extract"))
    expected = [(*row, delta) for row, delta in count_deltas.items() if delta]
    assert_rows_equal(queries.refresh_fact_extract(spark, data_dir), expected)


def test_extract_refresh_matches_full_rebuild_and_is_idempotent(
    spark, data_dir, changed, tmp_path
):
    data = ShopData(spark, data_dir)
    extract_table = Table(spark, str(tmp_path)).replace(sales.order_lines(data))
    for _ in range(2):
        usable_changes = data.usable(*SHOP.tables)
        deltas_df = incremental.refresh_fact_extract(
            extract_table, data, usable_changes, SHOP, SALES_STAR, SALES_MAPPING
        )
    expected = changed.sql(build_statement("fact_extract"))
    assert deltas_df.isEmpty()
    assert_rows_equal(
        extract_table.read().select(*expected.columns), expected.fetchall()
    )


@pytest.mark.parametrize(
    "kinds",
    [k for k in product(["left", "inner"], repeat=4) if k.count("inner") < 2],
    ids="-".join,
)
def test_extract_preserves_semantics_of_declared_join_order(
    spark, data_dir, duck, kinds
):
    star = replace(SALES_STAR, joins=dict(zip(SALES_STAR.joins, kinds)))
    expected = duck.sql(f"""
        SELECT l.order_id, o.client_id, order_date::DATE, product_id, e.employee_id, e.office_id, price_one, quantity
        FROM shop_orderdetails l
        {kinds[0]} JOIN shop_orders o ON o.order_id = l.order_id
        {kinds[1]} JOIN shop_clients c ON c.client_id = o.client_id
        {kinds[2]} JOIN shop_employees e ON e.employee_id = c.sales_rep_employee_id
        {kinds[3]} JOIN shop_offices f ON f.office_id = e.office_id""")
    assert_rows_equal(
        extract_fact(ShopData(spark, data_dir), star, SALES_MAPPING, SHOP.foreign_keys),
        expected.fetchall(),
    )


def test_reports_read_previous_snapshot_until_rebuild_completes(spark, tmp_path):
    original_facts = (
        _load_warehouse(spark, tmp_path, create_small_shop_tables(spark))
        .facts_with(SALE_DIMENSION_COLUMNS)
        .collect()
    )
    updated_tables = create_small_shop_tables(spark, products=["a", "b", "c"])
    with inject_commit_failure("facts"), pytest.raises(OSError):
        _load_warehouse(spark, tmp_path, updated_tables)
    assert_rows_equal(
        Warehouse(spark, str(tmp_path), SALES_STAR).facts_with(SALE_DIMENSION_COLUMNS),
        original_facts,
    )

    rebuilt_warehouse = _load_warehouse(spark, tmp_path, updated_tables)
    assert_rows_equal(
        rebuilt_warehouse.facts_with(SALE_DIMENSION_COLUMNS),
        [*original_facts, ("a", date(2023, 1, 2), 3.0, 3)],
    )
    assert rebuilt_warehouse.read("rejected_facts").isEmpty()


def test_interrupted_retry_loads_rejected_facts_exactly_once_and_preserves_keys(
    spark, tmp_path
):
    january = (date(2023, 1, 1), date(2023, 1, 31))
    warehouse = _load_warehouse(
        spark,
        tmp_path,
        create_small_shop_tables(spark),
        days=january,
        cover_all_dates=False,
    )
    for _ in range(2):
        incremental.merge_into_dimension(
            warehouse,
            DIM_PRODUCT,
            create_small_shop_tables(spark, products=["a", "b"])["products"],
        )
    incremental.extend_calendar(warehouse, (date(2022, 12, 31), date(2022, 12, 31)))
    with inject_commit_failure("facts"), pytest.raises(OSError):
        incremental.retry_rejected_facts(warehouse)
    incremental.retry_rejected_facts(warehouse)

    products_df = warehouse.read("dim_product").select(
        "sk_product", "product_id", "is_current"
    )
    assert_rows_equal(products_df, [(1, "b", True), (2, "c", False), (3, "a", True)])
    assert_rows_equal(
        warehouse.read("fact_table").select("sk_product", "sk_order_time"),
        [(1, 2), (2, 32), (3, 2)],
    )
    assert (
        warehouse.facts_with(SALE_DIMENSION_COLUMNS).count() == 3
        and warehouse.read("rejected_facts").isEmpty()
    )


def test_reports_reflect_resumed_backfill_and_single_month_reload(spark, tmp_path):
    tables = create_small_shop_tables(spark)
    warehouse = Warehouse(spark, str(tmp_path), SALES_STAR)
    warehouse.build_dimensions(tables, SHOP.foreign_keys, SALES_MAPPING)
    keyed_df = warehouse.keyed_extract(tables, SHOP.foreign_keys, SALES_MAPPING)
    december = date(2022, 12, 1)
    january = date(2023, 1, 1)
    with inject_commit_failure("facts", after=1), pytest.raises(OSError):
        incremental.backfill_facts(
            warehouse, keyed_df, december, january, months_per_commit=1
        )
    assert incremental.backfill_facts(warehouse, keyed_df, december, january) == [
        january
    ]
    negated_df = keyed_df.withColumn("quantity", -keyed_df.quantity)
    incremental.backfill_facts(warehouse, negated_df, december, december, reload=True)
    expected = [
        ("Nowhere", None, 2022, 1, -2, -4.0),
        ("Nowhere", None, 2023, 1, 1, 1.0),
    ]
    assert_rows_equal(sales.sales_by_country_line_year(warehouse), expected)


def test_streamed_sales_append_to_existing_facts_and_rejects_can_be_retried(
    spark, tmp_path
):
    documents = [
        (
            "orders",
            '{"order_id": 9, "client_id": 3, "order_date": "2024-02-28 10:00:00"}',
        ),
        (
            "orderdetails",
            '{"order_id": 9, "product_id": "b", "quantity": 4, "price_one": 2.5}',
        ),
        (
            "orderdetails",
            '{"order_id": 9, "product_id": "a", "quantity": 5, "price_one": 1}',
        ),
    ]
    messages = [
        message(offset, collection, "c", f'"new{offset}"', document)
        for offset, (collection, document) in enumerate(documents)
    ]
    write_messages(messages, tmp_path / "in" / "0.parquet")
    tables = create_small_shop_tables(spark)
    warehouse = _load_warehouse(spark, tmp_path / "star", tables)
    FactAppendJob(warehouse, tables, str(tmp_path / "stream")).run(
        FileSource(str(tmp_path / "in"))
    )
    assert_rows_equal(
        sales.sales_by_country_line_year(warehouse).select("year", "units"),
        [(2022, 2), (2023, 1), (2024, 4)],
    )

    incremental.merge_into_dimension(
        warehouse,
        DIM_PRODUCT,
        create_small_shop_tables(spark, products=["a"])["products"],
    )
    incremental.retry_rejected_facts(warehouse)
    assert_rows_equal(
        sales.sales_by_country_line_year(warehouse).select("year", "units"),
        [(2022, 2), (2023, 4), (2024, 9)],
    )


def test_extract_refresh_applies_change_and_its_reversal(spark, tmp_path):
    patches = [
        message(offset, "orderdetails", "u", '"0"', patch=f'{{"quantity": {quantity}}}')
        for offset, quantity in enumerate([7, 1])
    ]
    extract_table = Table(spark, str(tmp_path / "extract")).replace(
        sales.order_lines(create_small_shop_tables(spark))
    )
    for patch_count, expected in ((1, [(1, -1), (7, 1)]), (2, [(7, -1), (1, 1)])):
        data = ShopData(
            spark, write_small_shop(tmp_path / str(patch_count), patches[:patch_count])
        )
        usable_changes = data.usable(*SHOP.tables)
        deltas_df = incremental.refresh_fact_extract(
            extract_table, data, usable_changes, SHOP, SALES_STAR, SALES_MAPPING
        )
        assert_rows_equal(deltas_df.select("quantity", "delta"), expected)
    assert_rows_equal(
        extract_table.read(), sales.order_lines(create_small_shop_tables(spark))
    )


def test_constraint_violations_are_reported(spark, tmp_path):
    tables = _load_warehouse(
        spark, tmp_path, create_small_shop_tables(spark)
    ).star_tables()
    products_df = create_df(
        spark,
        [(1, "x" * 16), (1, "y"), (None, "z")],
        "sk_product bigint, product_id string",
    )
    tables["dim_product"] = (
        tables["dim_product"]
        .limit(0)
        .unionByName(products_df, allowMissingColumns=True)
    )
    expected = [
        ("dim_product", "sk_product", "null_key", None, None, None),
        ("dim_product", "sk_product", "repeated_key", 1, None, None),
        ("dim_product", "product_id", "too_long", 1, 16, 15),
        ("fact_table", "sk_product", "missing_parent", 2, None, None),
    ]
    assert_rows_equal(check_constraints(tables, SALES_STAR), expected)


def test_surrogate_keys_are_dense_and_ordered_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(1000).selectExpr(
        "nullif(id % 3, 0) AS a", "CAST(id AS string) AS b"
    )
    sorted_rows = sorted(df.collect(), key=lambda row: (row.a or 3, row.b))
    assert_rows_equal(
        assign_surrogate_keys(df, "sk", ["a", "b"], first=5),
        [(key, *row) for key, row in enumerate(sorted_rows, 5)],
    )


def test_calendar_matches_standard_library_for_leap_years_and_week_53(spark):
    for row in build_calendar(spark, (date(2019, 12, 25), date(2021, 1, 10))).collect():
        day = datetime.fromordinal(date(2019, 12, 24).toordinal() + row.sk_time)
        formatted_values = [
            row.date_text,
            row.month_name,
            row.month_abbr,
            row.week_of_year_text,
            row.day_name,
            row.day_abbr,
        ]
        assert (formatted_values, row.day_of_week) == (
            day.strftime("%Y-%m-%d %B %b %V %A %a").split(),
            day.weekday(),
        )
    with pytest.raises(ValueError, match="before it starts"):
        build_calendar(spark, (date(2020, 1, 2), date(2020, 1, 1)))
