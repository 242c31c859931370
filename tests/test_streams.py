"""Streaming views match the reference model in a single batch and with out-of-order messages, duplicates and a crash."""

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from starloom.operators.changes.monitoring import partition_volumes
from starloom.plans.warehouse import Warehouse
from starloom.shop import streams as jobs
from starloom.shop.data import ShopData
from starloom.shop.model import SALES_MAPPING, SALES_STAR, SHOP
from starloom.shop.queries import streams
from starloom.shop.queries.sql import build_statement
from starloom.sources.messages import FileSource
from starloom.streaming.log_upkeep import (
    ChangeRatesJob,
    MessageDeduplicationJob,
    CollectionRoutingJob,
)
from tests.support.compare import assert_rows_equal
from tests.support.streams import run_shuffled_with_crash


def _group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups.items()


def _count_changes_by_kind(changes):
    return [
        sum(change.kind == kind for change in changes)
        for kind in ("upsert", "patch", "delete")
    ]


def test_routing(spark, data_dir, log, tmp_path):
    expected = [
        (
            *group_key,
            *_count_changes_by_kind(changes),
            len({change.doc_id for change in changes}),
            changes[0].id[2],
            changes[-1].id[2],
        )
        for group_key, changes in _group_by(
            log.accepted, lambda change: (change.collection, *change.id[:2])
        )
    ]
    assert_rows_equal(streams.route_change_stream(spark, data_dir), expected)
    job = run_shuffled_with_crash(
        lambda: CollectionRoutingJob(spark, str(tmp_path)),
        log.messages,
        tmp_path / "in",
        "rejects",
    )
    assert_rows_equal(partition_volumes(job.changes.read()), expected)
    assert job.rejects.read().count() == len(log.changes) - len(log.accepted)
    assert (tmp_path / "changes" / "collection=orders").is_dir()


def test_change_rates(spark, data_dir, log, tmp_path):
    timestamped_changes = [change for change in log.accepted if change.source_time]
    expected = [
        (
            *group_key,
            *_count_changes_by_kind(changes),
            sum(c.lag_ms > 600_000 for c in changes),
            max(c.lag_ms for c in changes),
        )
        for group_key, changes in _group_by(
            timestamped_changes,
            lambda c: (
                c.collection,
                c.source_time.replace(minute=0, second=0, microsecond=0),
            ),
        )
    ]
    assert_rows_equal(streams.stream_change_rates(spark, data_dir), expected)
    job = run_shuffled_with_crash(
        lambda: ChangeRatesJob(spark, str(tmp_path)),
        log.messages,
        tmp_path / "in",
        "seen",
    )
    assert_rows_equal(job.hours.read(), expected)


def test_deduplicates_messages_across_batches(spark, log, duck, tmp_path):
    expected = duck.sql(build_statement("first_copies"))
    job = run_shuffled_with_crash(
        lambda: MessageDeduplicationJob(spark, str(tmp_path)),
        log.messages,
        tmp_path / "in",
        "seen",
    )
    assert_rows_equal(job.kept.read().select(*expected.columns), expected.fetchall())


def test_empty_stream_produces_empty_tables(spark, tmp_path):
    (tmp_path / "in").mkdir()
    assert (
        ChangeRatesJob(spark, str(tmp_path))
        .run(FileSource(str(tmp_path / "in")))
        .hours.read()
        .count()
        == 0
    )


def _iter_order_lines(log):
    for line, order in log.order_line_pairs():
        order_values = (
            (order.typed["client_id"], order.typed["order_date"])
            if order
            else (None, None)
        )
        line_values = [
            line.typed[name] for name in ("product_id", "quantity", "price_one")
        ]
        yield line.doc_id, order and order.doc_id, line.typed[
            "order_id"
        ], *order_values, *line_values


def test_order_lines(spark, data_dir, log):
    assert_rows_equal(
        streams.stream_order_lines(spark, data_dir), _iter_order_lines(log)
    )


def test_new_facts(spark, data_dir, log, duck, tmp_path):
    def build_lookup_by_min_doc_id(table, key_column, value_column):
        rows = sorted(log.tables[table], key=lambda row: row["doc_id"], reverse=True)
        return {
            row[key_column]: row[value_column]
            for row in rows
            if row[key_column] is not None
        }

    def build_surrogate_key_lookup(name):
        dimension_sql = build_statement(f"dim_{name}")
        min_key_sql = f"SELECT {name}_id, min(sk_{name}) FROM ({dimension_sql}) WHERE {name}_id IS NOT NULL GROUP BY 1"
        return dict(duck.sql(min_key_sql).fetchall())

    rep_by_client = build_lookup_by_min_doc_id(
        "clients", "client_id", "sales_rep_employee_id"
    )
    office_by_employee = build_lookup_by_min_doc_id(
        "employees", "employee_id", "office_id"
    )
    lookups = [
        build_surrogate_key_lookup(name)
        for name in ("client", "product", "employee", "office")
    ]
    expected = []
    for (
        line_doc_id,
        order_doc_id,
        _,
        client_id,
        order_time,
        product_id,
        quantity,
        price,
    ) in _iter_order_lines(log):
        if order_doc_id:
            natural_keys = (
                client_id,
                product_id,
                rep_by_client.get(client_id),
                str(office_by_employee.get(rep_by_client.get(client_id))),
            )
            dimension_keys = [
                *(lookup.get(key) for lookup, key in zip(lookups, natural_keys)),
                order_time and order_time.date(),
            ]
            expected.append(
                (
                    line_doc_id,
                    order_doc_id,
                    *dimension_keys,
                    price,
                    quantity,
                    None not in dimension_keys,
                )
            )
    assert_rows_equal(streams.stream_new_facts(spark, data_dir), expected)

    data = ShopData(spark, data_dir)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), SALES_STAR)
    warehouse.build_dimensions(data, SHOP.foreign_keys, SALES_MAPPING)
    job = run_shuffled_with_crash(
        lambda: jobs.FactAppendJob(warehouse, data, str(tmp_path)),
        log.messages,
        tmp_path / "in",
        "facts",
    )
    assert_rows_equal(
        jobs.flatten_order_lines(job.pairs.read()), _iter_order_lines(log)
    )
    joined_df = warehouse.star_tables()["fact_table"].join(
        warehouse.read("dim_time"), F.expr("sk_order_time = sk_time")
    )
    facts_df = joined_df.select(
        "sk_client",
        "sk_product",
        "sk_employee",
        "sk_office",
        "date",
        "price_one",
        "quantity",
    )
    assert_rows_equal(facts_df, [row[2:-1] for row in expected if row[-1]])
    rejected_df = warehouse.read("rejected_facts").select(
        "streamed_id", "streamed_with"
    )
    assert_rows_equal(rejected_df, [row[:2] for row in expected if not row[-1]])


def test_product_totals(spark, data_dir, log, tmp_path):
    def compute_revenue(line):
        return (line["quantity"] or 0) * Decimal(repr(line["price_one"] or 0)).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )

    expected = [
        (
            product_id,
            len(lines),
            sum(line["quantity"] or 0 for line in lines),
            float(sum(map(compute_revenue, lines))),
        )
        for product_id, lines in _group_by(
            log.final_rows("orderdetails"), lambda line: line["product_id"]
        )
    ]
    assert_rows_equal(streams.stream_product_totals(spark, data_dir), expected)
    order_details_df = ShopData(spark, data_dir)["orderdetails"]
    job = run_shuffled_with_crash(
        lambda: jobs.product_totals(order_details_df, str(tmp_path)),
        log.messages,
        tmp_path / "in",
        "net_changes",
    )
    assert_rows_equal(
        job.totals.read().selectExpr(
            "product_id", "rows", "units", "CAST(revenue AS double)"
        ),
        expected,
    )


def test_stock_alerts(spark, data_dir, log, tmp_path):
    expected = [
        (
            *change.id,
            change.doc_id,
            after["product_id"],
            change.time,
            before["stock"],
            after["stock"],
        )
        for change, before, after in log.steps("products")
        if before
        and after
        and None not in (before["stock"], after["stock"])
        and after["stock"] < 10 <= before["stock"]
    ]
    assert_rows_equal(streams.stream_stock_alerts(spark, data_dir), expected)
    products_df = ShopData(spark, data_dir)["products"]
    job = run_shuffled_with_crash(
        lambda: jobs.stock_alerts(products_df, str(tmp_path)),
        log.messages,
        tmp_path / "in",
        "alerts",
    )
    alerts_df = job.alerts.read().select(
        "topic", "partition_id", "msg_offset", "before.stock", "after.stock"
    )
    assert_rows_equal(alerts_df, [row[:3] + row[-2:] for row in expected])
