"""Tests for estimates, sampling, ML models and graph algorithms, whose results have no plain SQL equivalent."""

import math
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np

from starloom.operators.analytics.duplicates import group_duplicates
from starloom.operators.analytics.models import (
    assign_clusters,
    predict_probability,
    train_classifier,
)
from starloom.operators.graphs.hierarchy import flatten_hierarchy, roll_up
from starloom.operators.matching.catalog import COLUMNS_SCHEMA, FOREIGN_KEYS_SCHEMA
from starloom.operators.matching.key_prediction import key_candidates
from starloom.shop.queries import matching, quality, reports
from starloom.shop.queries.sql import build_statement
from tests.support.compare import (
    assert_estimates_within_tolerance,
    assert_rows_equal,
    connect_duckdb,
    create_df,
    read_rows,
)
from tests.support.metrics import measure_rows_shuffled_by_stage


def test_approx_buyer_counts_are_within_tolerance(spark, data_dir, duck):
    exact_counts = {
        row[:3]: row[3]
        for row in duck.sql(build_statement("buyers_by_period")).fetchall()
    }
    assert_estimates_within_tolerance(
        {
            row[:3]: row[3]
            for row in reports.approx_buyers_rollup(spark, data_dir).collect()
        },
        exact_counts,
    )


def test_sample_contains_ten_percent_of_clients_with_all_related_rows(
    spark, data_dir, log
):
    sample = quality.sample_landing_tables(spark, data_dir).collect()
    sampled_client_ids = {
        row.client_id for row in sample if row.table_name == "clients"
    }
    client_count = len({row["client_id"] for row in log.tables["clients"]} - {None})
    assert (
        abs(len(sampled_client_ids) - client_count / 10)
        <= 1.2 * math.sqrt(client_count) + 1
    )

    expected, clients_by_order = [], defaultdict(list)
    for name in ("clients", "orders", "payments"):
        for row in log.tables[name]:
            if row["client_id"] in sampled_client_ids:
                expected.append((name, row["doc_id"], row["client_id"]))
                clients_by_order[row.get("order_id")].append(row["client_id"])
    order_lines = [
        row
        for row in log.tables["orderdetails"]
        if row["order_id"] in clients_by_order.keys() - {None}
    ]
    assert_rows_equal(
        sample,
        expected
        + [
            ("orderdetails", row["doc_id"], min(clients_by_order[row["order_id"]]))
            for row in order_lines
        ],
    )


def test_client_segments_have_low_within_cluster_variance(spark, data_dir, duck):
    rows = reports.segment_clients(spark, data_dir).collect()
    assert_rows_equal(
        [row[:4] for row in rows], duck.sql(build_statement("buying_habits")).fetchall()
    )

    features = np.log1p(np.maximum([row[1:4] for row in rows], 0))
    features, segments = (features - features.mean(0)) / features.std(0), np.array(
        [row.segment for row in rows]
    )
    assert set(segments) == set(range(5))
    distances = np.array(
        [((features - features[segments == n].mean(0)) ** 2).sum(1) for n in range(5)]
    )
    assert (distances.argmin(0) == segments).mean() >= 0.9
    assert np.choose(segments, distances).sum() <= 0.45 * (features**2).sum()


def test_late_shipment_model_outperforms_base_rate(spark, large_data_dir):
    training_labels = [
        row["shipped_date"] > row["required_date"]
        for row in read_rows(large_data_dir, "shop_orders")
        if row["shipped_date"]
        and row["required_date"]
        and (row["order_date"] or datetime.max) < datetime(2023, 10, 1)
    ]
    rows = (
        reports.predict_late_shipment(spark, large_data_dir)
        .filter("was_late IS NOT NULL")
        .collect()
    )
    labels, predictions = np.array([(row.was_late, row.probability) for row in rows]).T
    assert ((labels - predictions) ** 2).mean() <= 0.9 * (
        (labels - np.mean(training_labels)) ** 2
    ).mean()


def test_predicts_foreign_keys_for_held_out_catalogs(spark, large_data_dir):
    predictions = matching.predict_foreign_keys(spark, large_data_dir).toArrow()
    connection = connect_duckdb(large_data_dir)
    connection.register("predictions", predictions)
    expected = connection.sql(build_statement("key_candidates"))
    assert_rows_equal(
        connection.sql("SELECT * EXCLUDE probability FROM predictions").fetchall(),
        expected.fetchall(),
    )
    [(f1,)] = connection.sql(
        """
        SELECT 2 * count_if(declared AND probability >= 0.5) / (count_if(declared) + count_if(probability >= 0.5))
        FROM predictions WHERE catalog_id IN (SELECT catalog_id FROM catalog_foreign_keys)"""
    ).fetchall()
    assert f1 >= 0.6


def test_key_candidates_are_not_shuffled_and_small_catalogs_are_not_replicated(
    spark, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    table_counts = {0: 150} | dict.fromkeys(range(1, 101), 5)
    column_rows = [
        (catalog, "landing", "source", f"t{n}", n + 1, name, column_ord, "bigint")
        for catalog, table_count in table_counts.items()
        for n in range(table_count)
        for column_ord, name in enumerate(["id", "ref"], 1)
    ]
    declared_keys = [
        ("a", 1, "t1"),
        ("b", 1, "t1"),
        ("c", 1, "t2"),
        ("d", 2, "t3"),
        ("e", 1, None),
    ]
    fk_rows = [
        (0, name, key_ord, "t0", "ref", parent, "id")
        for name, key_ord, parent in declared_keys
    ]

    def assert_label_counts():
        candidates_df = key_candidates(
            create_df(spark, column_rows, COLUMNS_SCHEMA),
            create_df(spark, fk_rows, FOREIGN_KEYS_SCHEMA),
        )
        assert_rows_equal(
            candidates_df.groupBy("declared").count(),
            [(True, 2), (False, 150 * 149 + 100 * 5 * 4 - 2)],
        )

    assert max(measure_rows_shuffled_by_stage(spark, assert_label_counts)) < 5000


def test_models_handle_constant_training_data(spark, tmp_path):
    df = create_df(spark, [(1.0, True)] * 3, "x double, label boolean")
    model = train_classifier(df, ["x"], "label", str(tmp_path))
    assert_rows_equal(
        predict_probability(df, ["x"], model).select("probability"), [(0.5,)] * 3
    )
    assert_rows_equal(
        assign_clusters(df, ["x"], 5, "segment").select("segment"), [(0,)] * 3
    )


def test_groups_long_duplicate_chains_by_graph_contraction(spark):
    chained_rows = [(f"d{n:03}", str(n // 2), str((n + 1) // 2)) for n in range(200)]
    same_key_rows = [(f"e{n:03}", "crowd", None) for n in range(100)]
    df = create_df(
        spark,
        [*chained_rows, *same_key_rows, ("alone", None, None)],
        "doc_id string, a string, b string",
    )
    groups_df = group_duplicates(df, ["a", "b"]).select("master_doc_id", "group_size")
    assert Counter(groups_df.collect()) == {
        ("d000", 200): 200,
        ("e000", 100): 100,
        ("alone", 1): 1,
    }


def test_flatten_and_roll_up_handle_deep_hierarchies_and_long_cycles(spark):
    chain = [(n, n - 1 if n else None) for n in range(300)]
    cycle = [(1000 + n, 1000 + (n + 1) % 50) for n in range(50)]
    cycle_descendants = [(2000 + n, 1999 + n if n else 1007) for n in range(20)]
    hierarchy_df = flatten_hierarchy(
        create_df(
            spark, chain + cycle + cycle_descendants, "node bigint, parent bigint"
        )
    )
    expected = [(n, 0, n, None) for n, _ in chain] + [
        (n, None, None, 1000) for n, _ in cycle
    ]
    assert_rows_equal(
        hierarchy_df.drop("parent"),
        expected + [(n, None, None, None) for n, _ in cycle_descendants],
    )
    expected_sizes = (
        [(n, 300 - n) for n, _ in chain]
        + [(n, 70) for n, _ in cycle]
        + [(n, 2020 - n) for n, _ in cycle_descendants]
    )
    assert_rows_equal(
        roll_up(hierarchy_df, {"size": "1L"}).select("node", "size"), expected_sizes
    )
