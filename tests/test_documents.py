"""Tests for JSON edge cases, using synthetic documents."""

import json
import tracemalloc

from starloom.functions import documents as opening
from starloom.functions.arrow import arrow_row_udf
from starloom.operators.changes.decoding import accepted_changes
from starloom.operators.changes.replay import (
    apply_changes,
    assemble_documents,
    leaf_values,
)
from starloom.operators.documents.nesting import (
    extract_child_rows,
    link_parent_to_child,
)
from starloom.runtime import materialize
from starloom.sources.messages import read_change_log
from tests.support.awkward import message, generate_change_log, write_messages
from tests.support.change_model import ChangeLogModel, compact, parse_json
from tests.support.compare import assert_rows_equal
from tests.support.metrics import measure_rows_shuffled_by_stage


def _build_documents(spark, tmp_path, messages):
    write_messages(messages, tmp_path / "log.parquet")
    changes = materialize(
        accepted_changes(read_change_log(spark, str(tmp_path / "log.parquet")))
    )
    return apply_changes(changes, keep_field_order=True)


def test_replay_handles_valid_json_edge_cases(spark, tmp_path):
    payloads = {
        "half": r'{"v": "a\ud83d \\ud83d 😀"}',
        "deep": '{"v":' * 900 + "true" + "}" * 900,
        "long": json.dumps({"v": "\\x" * 500_000}),
        "dots": '{"v": {"a.b": "x"}, "": {"": "y"}}',
    }
    messages = [
        message(n, "notes", "c", json.dumps(name), text)
        for n, (name, text) in enumerate(payloads.items())
    ]
    expected = [
        ("half", "v", "a� \\ud83d 😀"),
        ("deep", ".".join("v" * 900), "true"),
        ("long", "v", "\\x" * 500_000),
        ("dots", "v.a.b", "x"),
        ("dots", ".", "y"),
    ]
    assert_rows_equal(
        leaf_values(_build_documents(spark, tmp_path, messages)).select(
            "doc_id", "path", "text_value"
        ),
        expected,
    )


def test_nested_object_link_uses_first_value_verbatim(spark, tmp_path):
    after = '{"school": {"z": {"fee": 1.50}, "a": "x"}, "none": {}}'
    documents = _build_documents(
        spark, tmp_path, [message(1, "staff", "c", "1", after)]
    )
    assert link_parent_to_child(documents).first().texts == {
        "school": "1.50",
        "none": None,
    }
    children = {row.path: row.texts for row in extract_child_rows(documents).collect()}
    assert children == {"school": {"z": "1.50", "a": "x"}, "school.z": {"fee": "1.50"}}


def test_nested_field_order_matches_sequential_replay(spark, tmp_path):
    messages = generate_change_log(8, 30_000, {"notes": [str(n) for n in range(1500)]})
    expected = [
        (doc_id, compact(document["a"]))
        for (_, doc_id), document in ChangeLogModel(messages).documents().items()
    ]
    documents = _build_documents(spark, tmp_path, messages).collect()
    assert_rows_equal(
        [(row.doc_id, compact(parse_json(row.content)["a"])) for row in documents],
        expected,
    )


def test_flat_documents_and_patches_are_not_parsed_in_python(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(opening, "_parse", None)
    after = """ { "_id": {"$oid": "0a"}, "price" :1.50,"note": "{a: 'b', [c]}", "": "", "stock": 3, "sold": true}\n"""
    patches = ['{"stock": 2}', '{"new": -0, "stock": null, "_id": 5}', "{}"]
    messages = [
        message(n, "products", "u", '"0a"', patch=patch)
        for n, patch in enumerate(patches, 1)
    ]
    documents = _build_documents(
        spark, tmp_path, [message(0, "products", "c", after=after), *messages]
    )
    expected = {
        "price": "1.50",
        "note": "{a: 'b', [c]}",
        "": "",
        "stock": None,
        "sold": "true",
        "new": "-0",
    }
    assert link_parent_to_child(documents).selectExpr("map_entries(texts)").first()[
        0
    ] == list(expected.items())
    numeric_leaves = (
        leaf_values(documents)
        .filter("text_value IS NULL")
        .select("path", "number_value")
    )
    assert_rows_equal(numeric_leaves, [("price", 1.5), ("new", 0.0)])


def test_arrow_row_udf_bounds_python_memory_for_long_strings(spark):
    @arrow_row_udf("struct<text: string, held: bigint>")
    def uppercase_and_trace_memory(text, row_id):
        # Delay tracing because the worker is still importing modules during the first rows.
        if row_id == 100:
            tracemalloc.start()
        traced_bytes = tracemalloc.get_traced_memory()[0]
        if row_id == 999:
            tracemalloc.stop()
        return text.upper(), traced_bytes

    text_expr = "if(id % 7 = 3, NULL, concat(id, repeat('x', if(id = 500, 300000, 20000)))) AS text"
    input_df = spark.range(1000, numPartitions=1).selectExpr("id", text_expr)
    result_df = input_df.withColumn("echo", uppercase_and_trace_memory("text", "id"))
    match_count, max_traced_bytes = result_df.selectExpr(
        "count_if(echo.text <=> upper(text))", "max(echo.held)"
    ).first()
    assert match_count == 1000
    assert max_traced_bytes < 2_000_000


def test_single_dotted_path_patch_does_not_shuffle_all_documents_twice(spark):
    def build_writes(num_documents, target, position, value):
        ids = spark.range(num_documents).selectExpr(
            "'c' AS collection", "string(id) AS doc_id"
        )
        return ids.selectExpr(
            "*",
            f"string({target}) AS target",
            f"{position} AS position",
            f"'{value}' AS value",
        )

    latest_writes = materialize(
        build_writes(5000, "NULL", 0, "{}").union(build_writes(1, "'a.b'", 2, "1"))
    )
    content_counts = (
        assemble_documents(latest_writes, build_writes(1, "'a.b'", 1, "").drop("value"))
        .groupBy("content")
        .count()
    )
    expected = [("{}", 4999), ('{"a":{"b":1}}', 1)]
    assert (
        sum(
            measure_rows_shuffled_by_stage(
                spark, lambda: assert_rows_equal(content_counts, expected)
            )
        )
        < 6000
    )
