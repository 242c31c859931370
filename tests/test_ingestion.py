"""Tests for landing zone ingestion with streams, dumps and databases."""

import json
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from starloom.plans.dumps import dump_problems, load_json_dump, seed_and_stream
from starloom.plans.repair import repair_quarantined_changes
from starloom.shop.data import ShopData
from starloom.shop.model import EMPLOYEES, OFFICES, ORDERS, SHOP
from starloom.sources.database import create_embedded_database
from starloom.sources.messages import FileSource, KafkaSource, from_kafka_records
from starloom.streaming.ingestion import Ingestion, ingest_stream
from tests.support.awkward import message, write_messages
from tests.support.change_model import ChangeLogModel, compact, parse_object
from tests.support.compare import assert_rows_equal, read_rows
from tests.support.failures import inject_commit_failure
from tests.support.metrics import measure_rows_read_by_stage
from tests.support.small_shop import create_small_shop_tables
from tests.support.streams import run_shuffled_with_crash


def _get_employee_schools(log: ChangeLogModel) -> dict:
    documents = log.usable_only().documents(
        start={("employees", row["doc_id"]): {} for row in log.tables["employees"]}
    )
    return {
        doc_id: document.get("school")
        for (collection, doc_id), document in documents.items()
        if collection == "employees"
    }


def test_schemaless_ingestion_handles_out_of_order_messages_and_crash(
    spark, log, tmp_path
):
    filtered_log = ChangeLogModel(
        [c.message for c in log.changes if c.collection in ("notes", "reviews", None)]
    )
    job = run_shuffled_with_crash(
        lambda: Ingestion(spark, str(tmp_path / "lake")),
        filtered_log.messages,
        tmp_path / "in",
        "reviews",
    )
    assert_rows_equal(job.lake.cells(), filtered_log.stored_cells())
    assert_rows_equal(
        job.quarantine.read().select("msg_offset", "reason"),
        [(c.id[2], c.reason) for c in filtered_log.changes if c.reason],
    )


def test_typed_ingestion_handles_out_of_order_messages_and_crash(
    spark, data_dir, log, tmp_path
):
    def create_job():
        return Ingestion(
            spark, str(tmp_path / "lake"), [EMPLOYEES], ["employees"]
        ).seed(ShopData(spark, data_dir))

    job = run_shuffled_with_crash(
        create_job, log.messages, tmp_path / "in", "employees_school"
    )
    assert_rows_equal(
        job.rows(EMPLOYEES), [row.values() for row in log.final_rows("employees")]
    )
    cities = [
        (doc_id, s.get("city"))
        for doc_id, s in _get_employee_schools(log).items()
        if isinstance(s, dict) and s
    ]
    assert_rows_equal(
        job.lake.table("employees", "employees_school").read().select("doc_id", "city"),
        cities,
    )
    quarantined_ids = [
        c.id
        for c in log.changes
        if c.collection in ("employees", None) and (c.reason or c.bad_fields)
    ]
    assert_rows_equal(
        job.quarantine.read().select("topic", "partition_id", "msg_offset"),
        quarantined_ids,
    )


def test_schema_evolution_adds_widens_and_renames_columns(spark, tmp_path):
    batches = [
        [
            message(1, "t", "c", "1", after='{"n": 1.50, "o k": {"x": 1}}'),
            message(2, "t", "c", "2", after='{"o k": {"x": 2}}'),
        ],
        [
            message(3, "t", "d", "2"),
            message(4, "t", "c", "3", after='{"new": true}'),
            message(5, "t", "d", "1", topic="other"),
        ],
        [message(6, "t", "c", "4", after='{"n": "text", "o_k": 5}')],
    ]
    snapshots = []
    for batch_id, batch in enumerate(batches):
        write_messages(batch, tmp_path / "in" / f"{batch_id}.parquet")
        lake = ingest_stream(
            spark,
            FileSource(str(tmp_path / "in")),
            ["test.shop.any"],
            str(tmp_path / "lake"),
        ).lake
        snapshots.append((lake.table("t").read(), lake.table("t", "t_o_k").read()))

    assert_rows_equal(
        snapshots[1][0].select("doc_id", "n", "new"),
        [("1", 1.5, None), ("3", None, True)],
    )
    assert_rows_equal(snapshots[1][1], [("1", 1)])
    expected = [
        ("1", "1.50", None, "1"),
        ("3", None, None, None),
        ("4", "text", 5, None),
    ]
    assert_rows_equal(snapshots[2][0].select("doc_id", "n", "o_k", "o_k_2"), expected)
    assert_rows_equal(snapshots[2][1], [])
    assert_rows_equal(lake.table("t", "t_o_k_2").read(), [("1", 1)])


def test_renamed_child_table_is_complete_after_crash_recovery(spark, tmp_path):
    source = FileSource(str(tmp_path / "in"))
    write_messages(
        [message(1, "t", "c", "1", after='{"o k": {"x": 1}}')],
        tmp_path / "in" / "0.parquet",
    )
    ingest_stream(spark, source, None, str(tmp_path / "lake"))
    write_messages(
        [message(2, "t", "c", "2", after='{"o_k": 2}')], tmp_path / "in" / "1.parquet"
    )
    with inject_commit_failure("t_o_k_2"), pytest.raises(
        StreamingQueryException, match="disk is gone"
    ):
        ingest_stream(spark, source, None, str(tmp_path / "lake"))
    lake = ingest_stream(spark, source, None, str(tmp_path / "lake")).lake
    assert_rows_equal(lake.table("t", "t_o_k_2").read(), [("1", 1)])


def test_collection_name_collision_renames_child_table_without_data_loss(
    spark, tmp_path
):
    for offset, (collection, after) in enumerate(
        [("t", '{"a": {"x": 1}}'), ("t_a", '{"y": 2}')]
    ):
        write_messages(
            [message(offset, collection, "c", "1", after)],
            tmp_path / "in" / f"{offset}.parquet",
        )
        lake = ingest_stream(
            spark, FileSource(str(tmp_path / "in")), None, str(tmp_path / "lake")
        ).lake
    assert_rows_equal(
        lake.cells().select("path", "table_name"),
        [("a", "t"), ("a.x", "t_a_"), ("y", "t_a")],
    )


def test_message_with_too_many_fields_is_quarantined_without_failing_batch(
    spark, tmp_path
):
    wide_payload = json.dumps({f"f{n}": n for n in range(100_001)})
    messages = [
        message(1, "wide", "c", "1", wide_payload),
        message(2, "t", "c", "2", '{"n": 2}'),
    ]
    write_messages(messages, tmp_path / "in" / "0.parquet")
    job = ingest_stream(
        spark, FileSource(str(tmp_path / "in")), None, str(tmp_path / "lake")
    )
    assert_rows_equal(
        job.lake.cells().select("table_name", "doc_id", "number_value"),
        [("t", "2", 2.0)],
    )
    assert_rows_equal(
        job.quarantine.read().select("reason", "msg_value"),
        [("too_many_fields", messages[0]["msg_value"])],
    )
    assert job.lake.fields.read().count() == 1


def test_single_message_batch_avoids_full_table_scan(spark, tmp_path):
    source = FileSource(str(tmp_path / "in"))
    seed_df = spark.range(60_000).selectExpr("string(id) AS doc_id")
    write_messages(
        [message(n, "orders", "c", str(n), "{}") for n in range(60_000)],
        tmp_path / "in" / "0.parquet",
    )
    job = (
        Ingestion(spark, str(tmp_path / "lake"), [ORDERS])
        .seed({"orders": seed_df})
        .run(source)
    )
    write_messages(
        [message(60_000, "orders", "u", "31337", patch='{"order_id": 7}')],
        tmp_path / "in" / "1.parquet",
    )
    assert (
        0
        < sum(measure_rows_read_by_stage(spark, lambda: job.run(source)))
        < 0.2 * 60_000
    )
    assert_rows_equal(
        job.rows(ORDERS).filter("order_id IS NOT NULL").select("doc_id", "order_id"),
        [("31337", 7)],
    )


def test_database_mirror_stays_in_sync_through_merges_and_schema_changes(
    spark, tmp_path
):
    name = 'odd "name"'
    database = create_embedded_database(spark, "mirror")
    batches = [
        [
            message(1, name, "c", "1", '{"n": 1, "o": {"x": 1}}'),
            message(2, name, "c", "2", '{"n": 2}'),
        ],
        [
            message(3, name, "d", "1"),
            message(4, name, "u", "2", patch='{"new": true}'),
            message(5, name, "c", "3", "{}"),
        ],
        [message(6, name, "u", "3", patch='{"n": "text"}')],
    ]
    for batch_id, batch in enumerate(batches):
        write_messages(batch, tmp_path / "in" / f"{batch_id}.parquet")
        job = ingest_stream(
            spark,
            FileSource(str(tmp_path / "in")),
            None,
            str(tmp_path / "lake"),
            mirror=database,
        )
        for table, df in job.lake.catalog()[0].items():
            assert_rows_equal(
                database.scan(spark, database.quoted(spark, table)).select(*df.columns),
                df,
            )
    assert_rows_equal(
        job.lake.table(name).read().select("doc_id", "n", "new"),
        [("2", "2", True), ("3", "text", None)],
    )


def test_stream_with_new_checkpoint_does_not_skip_batches(spark, tmp_path):
    source = FileSource(str(tmp_path / "in"))
    job = Ingestion(spark, str(tmp_path / "lake"))
    write_messages(
        [message(1, "t", "c", "1", after='{"n": 1}')], tmp_path / "in" / "0.parquet"
    )
    job.run(source)
    write_messages(
        [message(2, "t", "c", "2", after='{"n": 2}')], tmp_path / "in" / "1.parquet"
    )
    job.checkpoint = str(tmp_path / "new-checkpoint")
    assert_rows_equal(job.run(source).lake.table("t").read(), [("1", 1), ("2", 2)])


def test_repaired_message_is_applied_at_original_log_position(spark, tmp_path):
    source = FileSource(str(tmp_path / "in"))
    job = Ingestion(spark, str(tmp_path / "lake"), [ORDERS]).seed({})
    invalid_insert = message(
        1, "orders", "c", "1", after='{"order_id": "n/a", "status": "new"}'
    )
    write_messages(
        [invalid_insert, message(2, "orders", "u", "1", patch='{"status": "sent"}')],
        tmp_path / "in" / "0.parquet",
    )
    assert job.run(source).rows(ORDERS).isEmpty()
    repaired_df = job.quarantine.read().withColumn(
        "msg_value", F.regexp_replace("msg_value", "n/a", "7")
    )
    repaired_df.write.parquet(source.path, mode="append")
    assert_rows_equal(
        job.run(source).rows(ORDERS).select("order_id", "status"), [(7, "sent")]
    )


def test_repair_preserves_other_rows_and_unrepaired_messages_and_persists_across_runs(
    spark, tmp_path
):
    patches = [
        '{"order_id": 1.5}',
        '{"order_id": 2.5, "client_id": "n/a"}',
        '{"order_id": 3.5}',
    ]
    messages = [
        message(n, "orders", "u", '"0"', patch=patch) for n, patch in enumerate(patches)
    ]
    source = FileSource(str(tmp_path / "in"))
    landing = str(tmp_path / "lake")
    write_messages(messages[:2], tmp_path / "in" / "0.parquet")
    job = (
        Ingestion(spark, landing, [ORDERS])
        .seed(create_small_shop_tables(spark))
        .run(source)
    )
    with pytest.raises(ValueError, match="does not hold every"):
        repair_quarantined_changes(spark, landing, {"orders": {"order_id": "int"}})
    for _ in range(2):
        repair_quarantined_changes(spark, landing, {"orders": {"order_id": "double"}})
        assert_rows_equal(
            job.rows(ORDERS).select("doc_id", "order_id"), [("0", 1.5), ("1", 2.0)]
        )
        assert_rows_equal(
            job.quarantine.read().select("msg_offset", "bad_fields"), [(1, "client_id")]
        )
    write_messages(messages[2:], tmp_path / "in" / "1.parquet")
    assert_rows_equal(
        Ingestion(spark, landing, [ORDERS]).run(source).rows(ORDERS).select("order_id"),
        [(3.5,), (2.0,)],
    )


def test_kafka_source_reads_from_earliest_offset(spark):
    assert KafkaSource("broker:9092").reader_options(["a", "b"]) == {
        "kafka.bootstrap.servers": "broker:9092",
        "startingOffsets": "earliest",
        "subscribe": "a,b",
    }
    assert (
        KafkaSource("broker:9092", topic_pattern="shop.*").reader_options(None)[
            "subscribePattern"
        ]
        == "shop.*"
    )
    records = spark.sql(
        """SELECT encode('é', 'utf-8') AS key, CAST(NULL AS binary) AS value, 't' AS topic,
                  2 AS partition, 7L AS offset,
                  timestamp_micros(1710037800000001) AS timestamp"""
    )
    assert_rows_equal(
        from_kafka_records(records),
        [("é", None, "t", 2, 7, datetime(2024, 3, 10, 2, 30, 0, 1))],
    )


def _extract_collections(content):
    return {
        name: entries
        for name, entries in (content or {}).items()
        if name in SHOP.names and isinstance(entries, list)
    }


def _iter_exported_documents(data_dir):
    """Return ((file, collection, index), document) for every document in the dump files."""
    return [
        (
            (file["file_name"], name, index),
            {field: value for field, value in entry.items() if field != "_id"},
        )
        for file in read_rows(data_dir, "dump_files")
        for name, entries in _extract_collections(parse_object(file["content"])).items()
        for index, entry in enumerate(entries)
        if isinstance(entry, dict)
    ]


def test_reloading_dump_after_streaming_does_not_lose_or_duplicate_rows(
    spark, tmp_path
):
    dump_dir = tmp_path / "dumps"
    source = FileSource(str(tmp_path / "in"))
    destination = str(tmp_path / "lake")
    first_office = {"office_id": "n/a", "floor": 2, "hours": {"open": 9}}
    dump_dir.mkdir()
    (dump_dir / "a.json").write_text(
        json.dumps({"offices": [first_office, {"office_id": 8}]})
    )
    stream_message = message(
        1, "offices", "c", '"new"', '{"office_id": 9, "floor": 1.5}'
    )
    write_messages([stream_message], tmp_path / "in" / "0.parquet")
    for _ in range(2):
        lake = seed_and_stream(
            spark, str(dump_dir), source, destination, [OFFICES]
        ).lake
        offices = lake.table("offices").read().select("office_id", "floor", "hours")
        assert_rows_equal(offices, [(None, 2.0, "9"), (8, None, None), (9, 1.5, None)])
        assert_rows_equal(
            lake.table("offices", "offices_hours").read().select("open"), [(9,)]
        )

    (dump_dir / "a.json").write_text(json.dumps({"offices": [{"office_id": 7}]}))
    lake = load_json_dump(spark, str(dump_dir), destination, [OFFICES]).lake
    assert_rows_equal(lake.table("offices").read().select("office_id"), [(7,), (9,)])
    assert lake.table("offices", "offices_hours").read().isEmpty()


def test_dump_load_is_idempotent_and_reports_problems(spark, tmp_path):
    files = {
        "a + 100% é.json": json.dumps(
            {"offices": [{"_id": 1, "office_id": 7, "floor": 2}, 5]}, indent=2
        ),
        "cut.json": '{"offices": [',
        "empty.json": "",
    }
    (tmp_path / "in").mkdir()
    for name, content in files.items():
        (tmp_path / "in" / name).write_text(content)
    load_results = []
    for _ in range(2):
        lake = load_json_dump(
            spark, str(tmp_path / "in"), str(tmp_path / "lake"), [OFFICES, ORDERS]
        ).lake
        load_results.append(
            lake.table("offices")
            .read()
            .select("doc_id", "office_id", "floor")
            .collect()
        )
    assert load_results[0] == load_results[1]
    assert [row[1:] for row in load_results[1]] == [(7, 2)]
    assert lake.table("orders").read().count() == 0
    problems = zip(
        files, (1, None, None), ("not_an_object", "unreadable_file", "unreadable_file")
    )
    assert_rows_equal(
        dump_problems(lake).read().select("file_name", "doc_index", "status"), problems
    )


def test_database_table_is_created_once_and_appends_match_columns_by_name(spark):
    database = create_embedded_database(spark, "appends")
    rows = [(2**63 - 1, ""), (None, None), (-(2**63), "x" * 40_000), (0, "é\n'")]
    df = spark.createDataFrame(rows, "n bigint, text string")
    for batch_df in (df.select("text", "n"), df.limit(0)):
        database.create_table(spark, "numbers", df.schema)
        database.append(batch_df, "numbers")
    assert_rows_equal(database.scan(spark, "numbers", split_by='"n"'), rows)


def test_database_append_does_not_duplicate_rows_on_task_retry(spark, monkeypatch):
    database = create_embedded_database(spark, "repeats")
    df = spark.range(20)
    database.create_table(spark, "numbers", df.schema)
    original_jdbc = DataFrameWriter.jdbc
    write_counts = iter([2, 1])

    def duplicate_first_append(writer, url, table, mode, properties):
        for _ in range(next(write_counts) if mode == "append" else 1):
            original_jdbc(writer, url, table, mode, properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", duplicate_first_append)
    database.append(df, "numbers")
    assert_rows_equal(database.scan(spark, "numbers"), df)
