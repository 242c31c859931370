"""Tests for CDC decoding, replay and history queries against a sequential reference model."""

import bisect
import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from starloom.operators import scans
from starloom.operators.changes.decoding import accepted_changes
from starloom.operators.changes.typed import apply_declared_schema
from starloom.shop.model import PRODUCTS, SHOP
from starloom.shop.queries import changes
from starloom.sources.messages import MESSAGE_SCHEMA
from starloom.sources.tables import Table
from tests.support.awkward import message
from tests.support.change_model import (
    INVALID_VALUE,
    ChangeLogModel,
    compact,
    iter_leaves,
)
from tests.support.compare import assert_rows_equal


@pytest.fixture
def busy_documents_are_hot(monkeypatch):
    """Lower the hot-key threshold so that one run covers both the chunked and regular scan paths."""
    monkeypatch.setattr(scans, "MAX_ROWS_PER_WINDOW", 3)


def test_decode_changes(spark, data_dir, log):
    expected = [(*c.id, c.op, *c.key, c.source_time, *c.texts) for c in log.changes]
    assert_rows_equal(changes.decode_changes(spark, data_dir), expected)


def test_classify_changes(spark, data_dir, log):
    assert_rows_equal(
        changes.classify_changes(spark, data_dir),
        [(*c.id, *c.key, c.kind, c.reason) for c in log.changes],
    )


def test_apply_declared_schema(spark, data_dir, log):
    expected = []
    for change in log.accepted:
        for column, value in change.typed.items() if change.kind == "upsert" else ():
            schema = SHOP.table(change.collection)
            is_valid = value is not INVALID_VALUE
            types = ("bigint", "double", "timestamp_ntz", "string")
            values = [
                value if is_valid and schema.types[column] == dtype else None
                for dtype in types
            ]
            expected.append(
                (*change.id, schema.field_of(column), *change.key, is_valid, *values)
            )
    assert_rows_equal(changes.apply_declared_schema(spark, data_dir), expected)


def test_typed_rows_keep_undeclared_fields(spark):
    after = '{"_id": 1, "MSRP": {"a": {"b": "2.50"}, "c": 1}, "stock": 2.5, "msrp": 1.10, "box": {"w": [1, 2]}}'
    messages = spark.createDataFrame(
        [message(1, "products", "c", after=after)], MESSAGE_SCHEMA
    )
    (row,) = apply_declared_schema(accepted_changes(messages), PRODUCTS).collect()
    assert (row.doc_id, row.msrp, row.stock, row.price, row.bad_fields) == (
        "1",
        2.5,
        None,
        None,
        "stock",
    )
    assert row.undeclared == {"msrp": "1.10", "box": '{"w":[1,2]}'}


def _flatten_documents(documents):
    return [
        (*key, *leaf)
        for key, document in documents.items()
        for leaf in iter_leaves(document)
    ]


def test_apply_changes(spark, data_dir, log):
    assert_rows_equal(
        changes.apply_changes(spark, data_dir), _flatten_documents(log.documents())
    )


def test_documents_as_of(spark, data_dir, log):
    assert_rows_equal(
        changes.documents_as_of(spark, data_dir),
        _flatten_documents(log.documents(before=datetime(2024, 3, 1))),
    )


@pytest.mark.parametrize(
    ("query", "kind", "collection"),
    [
        (changes.apply_updates, "patch", "products"),
        (changes.apply_deletes, "delete", "clients"),
    ],
)
def test_apply_single_change_kind(spark, data_dir, log, query, kind, collection):
    filtered_log = ChangeLogModel(
        [change.message for change in log.accepted if change.kind == kind], log.tables
    )
    assert_rows_equal(
        query(spark, data_dir),
        [row.values() for row in filtered_log.final_rows(collection)],
    )


def test_inserts_do_not_overwrite_existing_rows(spark, data_dir, log):
    rows = {row["doc_id"]: tuple(row.values()) for row in log.tables["payments"]}
    for change in log.usable:
        if (change.collection, change.kind) == ("payments", "upsert"):
            rows.setdefault(change.doc_id, (change.doc_id, *change.typed.values()))
    assert_rows_equal(changes.apply_inserts(spark, data_dir), rows.values())


def test_quarantine(spark, data_dir, log):
    expected = [
        (
            *c.id,
            *c.key,
            c.reason or "bad_type",
            c.bad_fields,
            c.message["msg_key"],
            c.message["msg_value"],
        )
        for c in log.changes
        if c.reason or c.bad_fields
    ]
    assert_rows_equal(changes.quarantine_changes(spark, data_dir), expected)


def test_merge_outcomes(spark, data_dir, log, busy_documents_are_hot):
    outcomes = {
        "upsert": ("inserted", "replaced"),
        "patch": ("patch_missed", "patched"),
        "delete": ("delete_missed", "deleted"),
    }
    expected = [
        (*c.id, *c.key, outcomes[c.kind][bool(row)])
        for name in SHOP.names
        for c, row, _ in log.steps(name)
    ]
    assert_rows_equal(changes.merge_outcomes(spark, data_dir), expected)


def test_compaction_summary(spark, data_dir, log):
    histories = defaultdict(list)
    documents = log.documents()
    expected = []
    for change in log.accepted:
        histories[change.key].append(change)
    for key, history in histories.items():
        kind = next(
            (change.kind for change in reversed(history) if change.kind != "patch"),
            "patch",
        )
        names = (
            documents[key]
            if kind == "upsert"
            else {name.split(".")[0] for c in history for name in c.content}
        )
        fields = None if kind == "delete" else ",".join(sorted(set(names) - {"_id"}))
        expected.append((*key, kind, len(history), history[-1].id[2], fields))
    assert_rows_equal(changes.compact_change_log(spark, data_dir), expected)


def _build_client_versions(log):
    def get_tracked_values(row):
        return row and [
            row[name]
            for name in (
                "client_id",
                "city",
                "country",
                "sales_rep_employee_id",
                "credit_limit",
            )
        ]

    versions = defaultdict(
        list,
        {
            row["doc_id"]: [[*get_tracked_values(row), None, None]]
            for row in log.tables["clients"]
        },
    )
    for change, before, after in log.steps("clients"):
        if get_tracked_values(before) != get_tracked_values(after):
            if before:
                versions[change.doc_id][-1][-1] = change.time
            if after:
                versions[change.doc_id].append(
                    [*get_tracked_values(after), change.time, None]
                )
    return [
        (doc_id, n, *version)
        for doc_id, history in versions.items()
        for n, version in enumerate(history, 1)
    ]


def test_client_history(spark, data_dir, log, busy_documents_are_hot):
    assert_rows_equal(
        changes.client_history(spark, data_dir), _build_client_versions(log)
    )


def test_facts_join_client_version_as_of_order_date(spark, data_dir, log):
    versions = defaultdict(list)
    lines = defaultdict(list)
    expected = []
    for version in sorted(
        _build_client_versions(log), key=lambda version: (version[0], -version[1])
    ):
        versions[version[2]].append(version)
    for line in log.final_rows("orderdetails"):
        lines[line["order_id"]].append(line)
    versions[None] = lines[None] = []
    for order in log.final_rows("orders"):
        day = order["order_date"] and order["order_date"].date()
        valid_versions = (
            (*version[:2], *version[3:])
            for *version, valid_from, valid_to in versions[order["client_id"]]
            if day
            and (valid_from or datetime.min).date()
            <= day
            < (valid_to or datetime.max).date()
        )
        order_values = (order["doc_id"], order["order_id"], day, order["client_id"])
        client_values = next(valid_versions, [None] * 6)
        for line in lines[order["order_id"]]:
            line_values = line["product_id"], line["quantity"], line["price_one"]
            expected.append(
                (line["doc_id"], *order_values, *line_values, *client_values)
            )
    assert_rows_equal(changes.facts_with_client_version(spark, data_dir), expected)


def test_price_at_order_time(spark, data_dir, log, busy_documents_are_hot):
    price_histories = defaultdict(list)
    initial_rows = [
        (datetime.min, row)
        for row in sorted(log.tables["products"], key=lambda row: row["doc_id"])
    ]
    changed_rows = [
        (change.time, row) for change, _, row in log.steps("products") if row
    ]
    for time, row in sorted(initial_rows + changed_rows, key=lambda entry: entry[0]):
        if row["product_id"] is not None:
            price_histories[row["product_id"]].append((time, row["price"]))
    expected = []
    for line in log.usable:
        if line.collection == "orderdetails" and line.op == "c":
            history = price_histories[line.typed["product_id"]]
            index = bisect.bisect_right(history, line.time, key=lambda entry: entry[0])
            price = history[index - 1][1] if index else None
            expected.append(
                (
                    *line.id,
                    line.doc_id,
                    line.typed["product_id"],
                    line.typed["price_one"],
                    price,
                )
            )
    assert_rows_equal(changes.price_at_order_time(spark, data_dir), expected)


def test_order_status_transitions(spark, data_dir, log, busy_documents_are_hot):
    def normalize_status(row):
        return (row["status"] or "").strip(" ").lower() or "unknown"

    entered_at = {}
    durations_by_transition = defaultdict(list)
    for change, before, after in log.steps("orders"):
        if after and (
            not before or normalize_status(before) != normalize_status(after)
        ):
            if before:
                duration = (
                    (change.time - entered_at[change.doc_id])
                    if change.doc_id in entered_at
                    else None
                )
                durations_by_transition[
                    normalize_status(before), normalize_status(after)
                ].append(duration)
            entered_at[change.doc_id] = change.time
    expected = []
    for transition, durations in durations_by_transition.items():
        known_durations = [duration for duration in durations if duration is not None]
        mean_hours = (
            sum(known_durations, timedelta())
            / timedelta(hours=1)
            / len(known_durations)
            if known_durations
            else None
        )
        expected.append((*transition, len(durations), len(known_durations), mean_hours))
    assert_rows_equal(changes.order_status_transitions(spark, data_dir), expected)


def test_daily_stock(spark, data_dir, log):
    days = [m["msg_time"].date() for m in log.messages]
    steps, expected = list(log.steps("products")), []
    for day in (
        min(days) + timedelta(n) for n in range((max(days) - min(days)).days + 1)
    ):
        rows = {row["doc_id"]: row for row in log.tables["products"]}
        rows.update(
            {
                change.doc_id: after
                for change, _, after in steps
                if change.time.date() <= day
            }
        )
        stocks_by_line = defaultdict(list)
        for row in filter(None, rows.values()):
            stocks_by_line[row["product_line"]].append(row["stock"])
        for line, stocks in stocks_by_line.items():
            known_stocks = [stock for stock in stocks if stock is not None]
            expected.append(
                (
                    day,
                    line,
                    len(stocks),
                    sum(known_stocks),
                    sum(stock <= 0 for stock in known_stocks),
                )
            )
    assert_rows_equal(changes.daily_stock_by_line(spark, data_dir), expected)


def test_capture_lag_percentiles_are_within_rank_tolerance(spark, data_dir, log):
    lags_by_group = defaultdict(list)
    for change in log.accepted:
        if change.source_time:
            lags_by_group[change.collection, change.time.date()].append(change.lag_ms)
    rows = changes.approx_capture_lag(spark, data_dir).collect()
    assert_rows_equal(
        [row[:4] for row in rows],
        [(*group, len(lags), max(lags)) for group, lags in lags_by_group.items()],
    )
    for row in rows:
        lags, n = sorted(lags_by_group[row[:2]]), row.changes
        for q, estimate in zip((0.5, 0.95, 0.99), row[4:]):
            low = max(math.floor((q - 0.005) * n), 1)
            high = min(math.ceil((q + 0.005) * n) + 1, n)
            assert lags[low - 1] <= estimate <= lags[high - 1]


def test_hot_documents(spark, data_dir, log):
    totals = Counter(c.collection for c in log.accepted)
    counts = Counter(c.key for c in log.accepted)
    expected = [
        (*key, totals[key[0]], n)
        for key, n in counts.items()
        if 100 * n >= totals[key[0]]
    ]
    assert_rows_equal(changes.hot_documents(spark, data_dir), expected)
