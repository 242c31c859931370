"""End-to-end tests that run CLI commands in sequence, as an operator would."""

import json
from dataclasses import asdict
from datetime import date

import pytest

from starloom.cli import main
from starloom.model import SourceModel
from starloom.plans.warehouse import Warehouse
from starloom.shop.model import SALES_MAPPING, SALES_STAR, SHOP
from starloom.sources.database import create_embedded_database
from starloom.sources.lake import Lake
from starloom.sources.partitioned import PartitionedLog
from starloom.sources.tables import scan_table
from tests.support.awkward import message, write_messages
from tests.support.compare import assert_rows_equal, create_df
from tests.support.small_shop import build_small_shop_rows, write_small_shop

SALES = [("b", date(2023, 1, 2), 1.0, 1), ("c", date(2022, 12, 31), 2.0, 2)]
LATE_ARRIVING_SALE = ("a", date(2023, 1, 2), 3.0, 3)


def _run_cli(command: str) -> None:
    main(command.split())


def _read_sales(spark, path):
    return Warehouse(spark, str(path), SALES_STAR).facts_with(
        {"dim_product": ["product_id"], "dim_time": ["date"]}
    )


@pytest.fixture
def inbox(tmp_path):
    documents = [
        (name, row) for name, rows in build_small_shop_rows().items() for row in rows
    ]
    messages = [
        message(n, name, "c", str(n), json.dumps(row, default=str))
        for n, (name, row) in enumerate(documents)
    ]
    write_messages(messages, tmp_path / "inbox" / "0.parquet")
    return tmp_path / "inbox"


def test_loads_warehouse_from_messages_and_exports_to_database(
    spark, inbox, tmp_path, capsys
):
    _run_cli("show-definition")
    (tmp_path / "star.json").write_text(capsys.readouterr().out)
    _run_cli(
        f"--definition {tmp_path}/star.json changes-to-warehouse --source {inbox} --destination {tmp_path}"
    )
    assert_rows_equal(_read_sales(spark, tmp_path / "warehouse"), SALES)
    database = create_embedded_database(spark, "export")
    _run_cli(f"export --warehouse {tmp_path}/warehouse --database {database.url}")

    write_messages(
        [message(99, "products", "c", "99", '{"product_id": "a"}')], inbox / "1.parquet"
    )
    _run_cli(f"ingest-declared --source {inbox} --destination {tmp_path}/landing")
    _run_cli(
        f"retry-rejects --landing {tmp_path}/landing --warehouse {tmp_path}/warehouse"
    )
    assert_rows_equal(
        _read_sales(spark, tmp_path / "warehouse"), [*SALES, LATE_ARRIVING_SALE]
    )

    _run_cli(f"export --warehouse {tmp_path}/warehouse --database {database.url}")
    for name, df in (
        Warehouse(spark, f"{tmp_path}/warehouse", SALES_STAR).star_tables().items()
    ):
        assert_rows_equal(database.scan(spark, name), df.drop("is_current"))


def test_loads_star_schema_from_dumps_table_by_table(spark, tmp_path):
    (tmp_path / "dumps").mkdir()
    (tmp_path / "dumps" / "shop.json").write_text(
        json.dumps(build_small_shop_rows(), default=str, indent=1)
    )
    _run_cli(f"load-dumps --dumps {tmp_path}/dumps --destination {tmp_path}/lake")
    path_args = f"--landing {tmp_path}/lake --warehouse {tmp_path}/star"
    for dimension in SALES_STAR.dimensions:
        _run_cli(f"load-dimension {path_args} --dimension {dimension.name}")
    _run_cli(f"load-calendar --warehouse {tmp_path}/star --days 2022-12-01 2023-12-31")
    _run_cli(f"load-facts {path_args}")
    assert_rows_equal(_read_sales(spark, tmp_path / "star"), SALES)
    _run_cli(f"backfill {path_args} --days 2023-01-01 2023-03-01 --reload")
    assert_rows_equal(_read_sales(spark, tmp_path / "star"), SALES)
    written_partitions = sorted(
        path.parent.name
        for path in (tmp_path / "star/facts/outcome=loaded").glob("*/*")
    )
    assert written_partitions == [
        "month=2022-12-01",
        "month=2023-01-01",
        "month=2023-01-01",
    ]


def test_log_commands_read_only_specified_topics(spark, inbox, tmp_path):
    write_messages(
        [message(1, "orders", "c", '"other"', "{}", topic="test.other")],
        inbox / "1.parquet",
    )
    _run_cli(
        f"ingest --source {inbox} --topics test.other --destination {tmp_path}/lake"
    )
    assert_rows_equal(
        Lake(spark, f"{tmp_path}/lake").table("orders").read(), [("other",)]
    )
    _run_cli(
        f"follow routed --source {inbox} --topics test.shop.any --destination {tmp_path}/routed"
    )
    assert (
        PartitionedLog(spark, f"{tmp_path}/routed/changes", "collection").read().count()
        == 12
    )
    _run_cli(
        f"follow product-totals --source {inbox} --per-batch 1 --destination {tmp_path}/view"
    )
    assert_rows_equal(
        scan_table(spark, f"{tmp_path}/view/totals"),
        [("b", 1, 1, 1), ("c", 1, 2, 4), ("a", 1, 3, 9)],
    )
    _run_cli(f"compact-log --log {inbox} --destination {tmp_path}/compacted")
    assert scan_table(spark, f"{tmp_path}/compacted").count() == 13


def test_matches_and_builds_star_schemas_from_information_schema(spark, tmp_path):
    """The embedded database has no information_schema views, so stub them with tables of the same schema."""

    def write_stub_table(database, view, data, schema):
        data = create_df(spark, data, schema)
        varchar_columns = ", ".join(
            f"{name} VARCHAR(99)" for name, dtype in data.dtypes if dtype == "string"
        )
        data.write.option("createTableColumnTypes", varchar_columns).jdbc(
            database.url, f"information_schema.{view}"
        )

    source = create_embedded_database(spark, "source")
    target = create_embedded_database(spark, "target")
    target_tables = [
        SALES_STAR.fact,
        *(dimension.schema for dimension in SALES_STAR.all_dimensions),
    ]
    column_ddl = "table_name string, column_name string, ordinal_position int"
    for database, tables in ((source, SHOP.tables), (target, target_tables)):
        rows = [
            ("public", t.name, name, n, "text")
            for t in tables
            for n, name in enumerate(t.columns, 1)
        ]
        rows.append(("private", "archive", "quantity", 1, "text"))
        write_stub_table(
            database,
            "columns",
            rows,
            f"table_schema string, {column_ddl}, data_type string",
        )
    constraint_ddl = "constraint_schema string, constraint_name string"
    foreign_keys = list(enumerate(SHOP.foreign_keys))
    key_usage = {
        ("public", f"fk{n}", key.child, key.child_columns[0], 1, 1)
        for n, key in foreign_keys
    }
    key_usage |= {
        ("public", key.parent, key.parent, key.parent_columns[0], 1, None)
        for _, key in foreign_keys
    }
    write_stub_table(
        source,
        "key_column_usage",
        key_usage,
        f"{constraint_ddl}, {column_ddl}, position_in_unique_constraint int",
    )
    references = [("public", f"fk{n}", "public", key.parent) for n, key in foreign_keys]
    unique_constraint_ddl = (
        "unique_constraint_schema string, unique_constraint_name string"
    )
    write_stub_table(
        source,
        "referential_constraints",
        references,
        f"{constraint_ddl}, {unique_constraint_ddl}",
    )

    catalog_args = f"--source-catalog {source.url} --target-catalog {target.url} --foreign-keys {source.url}"
    _run_cli(f"match {catalog_args} --destination {tmp_path}")
    expected = [
        (name, table)
        for name, tables in SALES_MAPPING.sources.items()
        for table in tables
    ]
    mapping = scan_table(spark, f"{tmp_path}/mapping").select(
        "target_table", "source_table"
    )
    assert_rows_equal(mapping, [("fact_table", "orderdetails"), *expected])

    definition_without_keys = {
        "source": asdict(SourceModel(SHOP.tables)),
        "star": asdict(SALES_STAR),
    }
    (tmp_path / "keyless.json").write_text(json.dumps(definition_without_keys))
    path_args = f"--landing {write_small_shop(tmp_path / 'shop')}/shop_{{}}.parquet --warehouse {tmp_path}/star"
    _run_cli(
        f"--definition {tmp_path}/keyless.json build-warehouse {path_args} --keys-from {source.url}"
    )
    assert_rows_equal(_read_sales(spark, tmp_path / "star"), SALES)


def test_query_command_writes_result(spark, data_dir, tmp_path):
    _run_cli(
        f"query warehouse.load_dim_office --data {data_dir} --output {tmp_path}/result"
    )
    assert spark.read.parquet(f"{tmp_path}/result").columns == list(
        SALES_STAR.dimension("dim_office").schema.columns
    )
