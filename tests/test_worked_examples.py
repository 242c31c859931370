"""Tests on small handwritten inputs, with expected results hard-coded rather than computed by a reference model."""

from datetime import date

import pyarrow.parquet as pq

from starloom.plans.end_to_end import sync_landing_tables
from starloom.shop.data import ShopData
from starloom.shop.model import CLIENTS
from starloom.shop.queries import changes
from starloom.streaming.ingestion import ingest_typed_stream
from tests.support.awkward import message
from tests.support.compare import assert_rows_equal
from tests.support.small_shop import write_small_shop


def test_message_without_payload_has_null_doc_id_despite_valid_key(spark, tmp_path):
    message_values = [
        "cut off {",
        '{"op": "c"}',
        '{"payload": null}',
        '{"payload": {}}',
    ]
    folder = write_small_shop(
        tmp_path,
        [
            message(offset, "t", "c", '"k"', msg_value=value)
            for offset, value in enumerate(message_values)
        ],
    )
    expected = [
        *((offset, None, "bad_envelope") for offset in (0, 1, 2)),
        (3, "k", "no_collection"),
    ]
    for query in (changes.classify_changes, changes.quarantine_changes):
        assert_rows_equal(
            query(spark, folder).select("msg_offset", "doc_id", "reason"), expected
        )


def test_ledger_inserts_new_payments_and_ignores_updates(spark, tmp_path):
    upserts = [
        ('"0"', '{"amount": 5}'),
        ('"new"', '{"amount": 6}'),
        ('"new"', '{"amount": 7}'),
    ]
    folder = write_small_shop(
        tmp_path,
        [
            message(offset, "payments", "u", *upsert)
            for offset, upsert in enumerate(upserts)
        ],
    )
    ledger_df = changes.apply_inserts(spark, folder).select(
        "doc_id", "check_id", "amount"
    )
    assert_rows_equal(
        ledger_df, [("0", "x", None), ("1", "y", None), ("new", None, 6.0)]
    )


def test_changes_with_extreme_timestamps_are_processed(spark, tmp_path):
    template = message(0, "t", "c", "1", '{"n": 1}', made=None)
    timestamps_ms = [
        -9_223_372_022_400_000,
        9_000_000_000_000_000,
        9_300_000_000_000_000,
    ]
    message_values = [
        template["msg_value"].replace('"ts_ms": null', f'"ts_ms": {ts_ms}')
        for ts_ms in timestamps_ms
    ]
    folder = write_small_shop(
        tmp_path,
        [
            template | {"msg_offset": offset, "msg_value": value}
            for offset, value in enumerate(message_values)
        ],
    )
    lag_df = changes.approx_capture_lag(spark, folder).select("changes", "max_ms")
    assert_rows_equal(lag_df, [(2, 1_709_078_400_000 - timestamps_ms[0])])
    assert changes.documents_as_of(spark, folder).count() == 1


def test_nested_patch_writes_sibling_column_and_preserves_declared_field_in_every_replay(
    spark, tmp_path
):
    messages = [
        message(
            1,
            "clients",
            "c",
            '"new"',
            '{"client_id": 8, "city": {"name": "Oslo", "code": "A"}}',
        ),
        message(
            2,
            "clients",
            "u",
            '"new"',
            patch='{"city.code": "B", "client_id.x": "n/a", "state": "city.code"}',
        ),
    ]
    data = ShopData(spark, write_small_shop(tmp_path, messages))
    lake = ingest_typed_stream(
        spark, data.stream, None, str(tmp_path / "lake"), [CLIENTS], data
    ).lake
    for df in (
        lake.table("clients").read(),
        data.current(CLIENTS),
        changes.client_history(spark, data.folder),
    ):
        assert_rows_equal(df.select("client_id", "city"), [(3, None), (8, "Oslo")])
    patched_df = (
        lake.table("clients")
        .read()
        .filter("doc_id = 'new'")
        .select("city_code", "client_id_x", "state")
    )
    assert_rows_equal(patched_df, [("B", "n/a", "city.code")])
