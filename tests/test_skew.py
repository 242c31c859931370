"""Data skew tests: with auto-broadcast disabled, a hot key holding a third of the rows is still split across tasks."""

import pytest
from pyspark.sql import functions as F

from starloom.model import ForeignKey
from starloom.operators import key_filter, scans
from starloom.operators.changes.replay import get_latest_writes
from starloom.operators.scans import NearestNonNull, ExclusivePrefixSum, ordered_scan
from starloom.operators.skew import lookup
from starloom.operators.warehouse.dimensions import denormalize
from starloom.operators.warehouse.facts import extract_fact_with_counts, extract_fact
from starloom.shop.model import SALES_MAPPING, SALES_STAR, SHOP
from starloom.sources.tables import Table
from tests.support.compare import assert_rows_equal

ROWS = 90_000
SKEWED_KEY_EXPR = "if(id % 3 = 0, 1, id % 5000)"


@pytest.fixture(autouse=True)
def as_if_large(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )


def _generate_df(spark, *exprs, rows=ROWS):
    return spark.range(rows, numPartitions=8).selectExpr(*exprs)


def _get_max_partition_share(rows) -> float:
    partition_ids = rows.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


def _capture_final_plan(rows, capsys) -> str:
    rows.toArrow()
    rows.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def test_lookup_against_aggregate_splits_hot_key(spark):
    df = _generate_df(spark, f"{SKEWED_KEY_EXPR} AS key", "xxhash64(id) AS value")
    assert (
        _get_max_partition_share(lookup(df, df.groupBy("key").count(), ["key"])) < 0.1
    )


def test_denormalize_splits_hot_key_in_related_table(spark):
    tables = {
        "main": _generate_df(spark, "id AS key", rows=6000),
        "related": _generate_df(
            spark, f"{SKEWED_KEY_EXPR} AS owner", "xxhash64(id) AS value"
        ),
    }
    foreign_keys = [ForeignKey("related", ["owner"], "main", ["key"])]
    joined_df = denormalize(tables, ["main", "related"], foreign_keys)
    assert joined_df.count() == ROWS + 1000
    assert _get_max_partition_share(joined_df) < 0.1
    assert (
        _get_max_partition_share(
            denormalize(
                tables, ["main", "related"], foreign_keys, ["key", "value"]
            ).distinct()
        )
        < 0.1
    )


def test_fact_extract_shuffles_source_twice_and_splits_hot_product_and_client_keys(
    spark, capsys
):
    date_expr = "date_add(DATE '2000-01-01', CAST(id % 5000 AS int))"
    tables = {
        "orderdetails": _generate_df(
            spark,
            "id AS order_id",
            f"string({SKEWED_KEY_EXPR}) AS product_id",
            "1D AS price_one",
            "xxhash64(id) AS quantity",
        ),
        "orders": _generate_df(
            spark,
            "id AS order_id",
            f"{SKEWED_KEY_EXPR} AS client_id",
            f"{date_expr} AS order_date",
        ),
        "clients": _generate_df(
            spark, "id AS client_id", "id AS sales_rep_employee_id", rows=5000
        ),
        "employees": _generate_df(
            spark, "id AS employee_id", "id AS office_id", rows=5000
        ),
        "offices": _generate_df(spark, "id AS office_id", rows=5000),
    }
    natural_key_exprs = {"date": date_expr, "bigint": "id", "string": "string(id)"}
    dimensions = {
        d.name: _generate_df(
            spark, "id", natural_key_exprs[d.schema.types[d.natural_key]], rows=5000
        ).toDF(d.surrogate_key, d.natural_key)
        for d in SALES_STAR.all_dimensions
    }
    plan = _capture_final_plan(
        extract_fact(tables, SALES_STAR, SALES_MAPPING, SHOP.foreign_keys, dimensions),
        capsys,
    )
    assert plan.count("skew=true") == 2
    assert plan[: plan.index("Range (")].count("Exchange hashpartitioning") == 2


def test_many_to_many_hot_key_is_salted_or_aggregated(spark):
    order_id_expr = "if(id % 3 = 0, 1, id) AS order_id"
    tables = {
        "orderdetails": _generate_df(
            spark,
            "id",
            order_id_expr,
            "'p' AS product_id",
            "1D AS price_one",
            "1L AS quantity",
            rows=900,
        ),
        "orders": _generate_df(
            spark,
            order_id_expr,
            "0L AS client_id",
            "DATE '2000-01-01' AS order_date",
            rows=900,
        ),
        "clients": _generate_df(
            spark, "id AS client_id", "id AS sales_rep_employee_id", rows=1
        ),
        "employees": _generate_df(
            spark, "id AS employee_id", "id AS office_id", rows=1
        ),
        "offices": _generate_df(spark, "id AS office_id", rows=1),
    }
    extract_df = extract_fact(tables, SALES_STAR, SALES_MAPPING, SHOP.foreign_keys)
    assert (
        extract_df.count() == 301 * 301 + 599
        and _get_max_partition_share(extract_df) < 0.15
    )
    counts_df = extract_fact_with_counts(
        tables, SALES_STAR, SALES_MAPPING, SHOP.foreign_keys
    )
    assert_rows_equal(
        counts_df.selectExpr("count(*)", "sum(copies)"), [(600, 301 * 301 + 599)]
    )


def test_ordered_scan_matches_window_functions_and_splits_hot_key(spark, monkeypatch):
    monkeypatch.setattr(scans, "MAX_ROWS_PER_WINDOW", 1000)
    df = _generate_df(
        spark, "id", f"{SKEWED_KEY_EXPR} AS key", "if(id % 4001 < 3, id, NULL) AS value"
    )
    scan_specs = {
        "a": NearestNonNull("value"),
        "b": NearestNonNull("value", later=True),
        "c": ExclusivePrefixSum("value"),
    }
    scanned_df = ordered_scan(df, ["key"], "id", "id div 1000", **scan_specs).select(
        "id", "a", "b", "c"
    )
    window_template = "OVER (PARTITION BY key ORDER BY {} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    asc_window = window_template.format("id")
    desc_window = window_template.format("id DESC")
    window_exprs = [
        f"last(value, true) {asc_window}",
        f"last(value, true) {desc_window}",
        f"coalesce(sum(value) {asc_window}, 0)",
    ]
    assert_rows_equal(scanned_df, df.selectExpr("id", *window_exprs))
    assert _get_max_partition_share(scanned_df) < 0.1


@pytest.mark.parametrize("limit", [10, 2])
def test_key_filter_matches_rows_with_and_without_broadcast(
    spark, tmp_path, monkeypatch, capsys, limit
):
    monkeypatch.setattr(key_filter, "MAX_BROADCAST_KEYS", limit)
    table = Table(spark, str(tmp_path)).append(
        _generate_df(spark, "nullif(id, 0) AS key", "'old' AS value")
    )
    table.merge(
        _generate_df(spark, "1L AS key", "'new' AS value", rows=1),
        ["key"],
        _generate_df(spark, "2L AS key", rows=1),
    )
    matched_df = table.read_matching(
        key_filter.KeyFilter(
            _generate_df(spark, "nullif(id % 4, 0) AS key", rows=8), ["key"]
        )
    )
    assert_rows_equal(matched_df, [(None, "old"), (1, "new"), (3, "old")])
    scan_stage_plan = (
        _capture_final_plan(matched_df, capsys)
        .split("FileScan")[0]
        .split("Exchange")[-1]
    )
    assert ("BroadcastHashJoin" in scan_stage_plan) == (limit == 10)


def test_key_filter_matches_rows_when_key_types_differ(spark):
    int_key_filter = key_filter.KeyFilter(
        _generate_df(spark, "CAST(id AS int) AS key", rows=2), ["key"]
    )
    assert_rows_equal(int_key_filter(_generate_df(spark, "id AS key")), [(0,), (1,)])


def test_hot_document_writes_are_partially_aggregated_before_shuffle(spark, capsys):
    exprs = [
        "'c' AS collection",
        f"string({SKEWED_KEY_EXPR}) AS doc_id",
        "'stock' AS target",
        "id AS position",
        "id AS value",
    ]
    plan = _capture_final_plan(get_latest_writes(_generate_df(spark, *exprs)), capsys)
    assert plan.count("Exchange") == 1 and plan.index("Exchange") < plan.index(
        "partial_max"
    )
