"""Tests for schema matching and foreign key analysis against the set-based reference model."""

import json
import math
from collections import defaultdict

import pytest

from starloom.model import Dimension, ForeignKey, Star, TableSchema
from starloom.operators.matching import catalog
from starloom.operators.matching.loading import load_matched_dimensions
from starloom.operators.matching.proposals import propose_star_definition
from starloom.operators.matching.similarity import find_similar_tables
from starloom.operators.matching.stars import StarMatch, match_star
from starloom.plans.matching import match_catalogs, match_tables
from starloom.shop.data import ShopData
from starloom.shop.model import DIM_TIME, SALES_MAPPING, SALES_STAR, SHOP
from starloom.shop.queries import matching
from starloom.sources.tables import Table
from tests.support.compare import assert_rows_equal, create_df, read_rows
from tests.support.matching_model import MatchingModel
from tests.support.metrics import (
    measure_rows_read_by_stage,
    measure_rows_shuffled_by_stage,
)


@pytest.fixture(scope="module")
def model(data_dir):
    return MatchingModel(
        read_rows(data_dir, "catalog_columns"),
        read_rows(data_dir, "catalog_foreign_keys"),
    )


def test_match_star(spark, data_dir, model):
    assert_rows_equal(matching.match_star(spark, data_dir), model.mapping())


def test_reachable_tables(spark, data_dir, model):
    expected = [
        (*star, table, len(path) - 1)
        for star in model.stars
        for table, path in model.paths(star).items()
    ]
    assert_rows_equal(matching.reachable_tables(spark, data_dir), expected)


def test_assign_dimensions(spark, data_dir, model):
    expected = []
    for star in model.stars:
        paths = model.paths(star)
        for table, (dimension, role) in model.owners(star).items():
            if role == "main":
                ranking = sorted(
                    paths,
                    key=lambda t: (-model.score(star, dimension, t), len(paths[t]), t),
                )
                expected.append((*star, dimension, table, ranking.index(table) + 1))
    assert_rows_equal(matching.assign_dimensions(spark, data_dir), expected)


def _get_join_paths(model):
    return [
        (row[:4], model.paths(row[:2])[row[3]])
        for row in model.mapping()
        if row[4] == "main"
    ]


def test_fact_join_paths(spark, data_dir, model):
    expected = [
        (*row, len(path) - 1, ">".join(path)) for row, path in _get_join_paths(model)
    ]
    assert_rows_equal(matching.fact_join_paths(spark, data_dir), expected)


def test_map_target_columns(spark, data_dir, model):
    sources, expected = defaultdict(list), []
    for *target, table, role, _ in model.mapping():
        if table is not None:
            sources[tuple(target)].append((role, table))
    for star in model.stars:
        for dimension, columns in list(model.schemas[star].items())[1:]:
            for name, target_type in columns.items():
                candidates = [
                    (t, model.sources[star[0]][t].get(name))
                    for _, t in sorted(sources[(*star, dimension)])
                ]
                table, source_type = next(
                    (candidate for candidate in candidates if candidate[1]),
                    (None, None),
                )
                unmapped_status = "surrogate" if name.startswith("sk_") else "unfilled"
                status = (
                    unmapped_status
                    if table is None
                    else "mapped" if source_type == target_type else "converted"
                )
                expected.append(
                    (*star, dimension, name, target_type, table, source_type, status)
                )
    assert_rows_equal(matching.map_target_columns(spark, data_dir), expected)


def test_table_load_order(spark, data_dir, model):
    assert_rows_equal(matching.table_load_order(spark, data_dir), model.load_order())


def test_large_catalog_with_long_foreign_key_chain_uses_few_stages(spark):
    tables_df = spark.range(12_000)
    catalog_id_expr = "1L AS catalog_id"
    foreign_keys_df = tables_df.filter("id > 0").selectExpr(
        catalog_id_expr, "string(id) AS child_table", "string(id - 1) AS parent_table"
    )
    sources_df = tables_df.selectExpr(
        "1L",
        "'landing'",
        "'source'",
        "string(id)",
        "int(id)",
        "string(id)",
        "1",
        "'text'",
    )
    target_rows = [
        (1, "star", "fact", "fact", 1, "0", 1, "text"),
        (1, "star", "dimension", "far", 2, "11999", 1, "text"),
    ]
    columns_df = create_df(spark, target_rows, catalog.COLUMNS_SCHEMA).union(sources_df)

    expected = [
        ("fact", "0", "fact"),
        ("far", "11999", "main"),
        ("far", "11998", "related"),
    ]
    mapping_df = match_star(columns_df, foreign_keys_df).select(
        "target_table", "source_table", "role"
    )
    assert (
        len(
            measure_rows_read_by_stage(
                spark, lambda: assert_rows_equal(mapping_df, expected)
            )
        )
        <= 4
    )
    assert_rows_equal(
        StarMatch(columns_df, foreign_keys_df).join_paths.select("depth"), [(11_999,)]
    )
    assert (
        catalog.compute_table_load_order(columns_df, foreign_keys_df)
        .filter("table_name = string(load_level)")
        .count()
        == 12_000
    )


def test_similar_tables_have_no_false_positives_and_high_recall(spark, data_dir, model):
    column_sets = {
        (c, t): frozenset(map(str.lower, names))
        for c, tables in model.sources.items()
        for t, names in tables.items()
    }

    def jaccard_similarity(left, right):
        return (
            len(column_sets[left] & column_sets[right])
            / len(column_sets[left] | column_sets[right])
            if left[0] != right[0]
            else 0
        )

    rows = matching.similar_source_tables(spark, data_dir).collect()
    assert len({row[:2] for row in rows}) == len(rows)
    assert all(
        0.7 <= row.similarity == jaccard_similarity(row[:2], row[2:4]) for row in rows
    )
    expected_count = sum(
        any(jaccard_similarity(left, right) >= 0.7 for right in column_sets)
        for left in column_sets
    )
    assert expected_count - len(rows) <= math.ceil(0.01 * expected_count)


def test_table_pairs_sharing_only_common_columns_are_not_shuffled(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    common_columns = [f"common_{n}" for n in range(6)]
    tables = {n: [*common_columns, f"a_{n}", f"b_{n}"] for n in range(1000)}
    # Add one pair exactly at the similarity threshold and one with more columns than the sketch has bits.
    tables |= {1000: list("abcdefg"), 1001: list("abcdefghij")}
    tables |= {
        1002: [f"w_{n}" for n in range(800)],
        1003: [f"w_{n}" for n in range(1000)],
    }
    rows = [
        (c, "landing", "source", "t", 1, name, 1, "int")
        for c, names in tables.items()
        for name in names
    ]
    columns_df = create_df(spark, rows, catalog.COLUMNS_SCHEMA)
    similar_pairs = [
        (1000, 1001, 0.7),
        (1001, 1000, 0.7),
        (1002, 1003, 0.8),
        (1003, 1002, 0.8),
    ]
    expected = [
        (left, "t", right, "t", similarity) for left, right, similarity in similar_pairs
    ]
    assert (
        max(
            measure_rows_shuffled_by_stage(
                spark,
                lambda: assert_rows_equal(find_similar_tables(columns_df), expected),
            )
        )
        < 300_000
    )


def test_shop_tables_match_expected_mapping(spark, data_dir, tmp_path):
    data = ShopData(spark, data_dir)
    mapping_table = Table(spark, str(tmp_path))
    assert (
        match_tables(data, SHOP.foreign_keys, SALES_STAR, mapping_table)
        == SALES_MAPPING
    )
    with pytest.raises(
        ValueError, match="no source table shares a column with fact_table"
    ):
        match_tables({"offices": data["offices"]}, [], SALES_STAR, mapping_table)


def _build_shop_catalog(spark, table_names=SHOP.names):
    source_schemas = {name: SHOP.table(name).struct for name in table_names}
    return catalog.build_column_catalog(
        spark, source_schemas, SALES_STAR
    ), catalog.build_foreign_key_catalog(spark, SHOP.foreign_keys)


def test_rerun_overwrites_mapping_and_reports_unmatched_fact_tables(spark, tmp_path):
    for columns_df, foreign_keys_df in (
        _build_shop_catalog(spark),
        _build_shop_catalog(spark, ["clients"]),
    ):
        mapping_df = match_catalogs(
            columns_df, columns_df, foreign_keys_df, str(tmp_path)
        )
    assert_rows_equal(
        mapping_df.select("target_table", "role"), [("fact_table", "unmatched")]
    )
    assert_rows_equal(
        Table(spark, str(tmp_path / "stars_without_fact")).read(),
        [(1, "star", "fact_table")],
    )


def test_proposed_shop_star_matches_handwritten_definition(spark):
    proposal_df = propose_star_definition(StarMatch(*_build_shop_catalog(spark)))
    expected = [
        (d.name, d.natural_key, True, "inner", "orders", "order_date")
        for d in SALES_STAR.dimensions
    ]
    assert_rows_equal(
        proposal_df.drop(*catalog.STAR_KEY, "source_table", "join_path"), expected
    )


def test_proposes_left_join_for_paths_with_parent_to_child_step(spark, data_dir, model):
    expected = [
        (
            *row,
            (
                "inner"
                if all(b in model.parents[row[0], a] for a, b in zip(path, path[1:]))
                else "left"
            ),
        )
        for row, path in _get_join_paths(model)
    ]
    assert_rows_equal(
        matching.propose_star_definition(spark, data_dir).select(
            *catalog.TARGET_KEY, "source_table", "join_type"
        ),
        expected,
    )


def test_loads_dimensions_using_only_the_mapping(spark):
    tables = {
        "sale": (["amount", "shop"], [("5", "1")]),
        "shop": (
            ["shop", "floors", "zone", "year"],
            [("1", "2", "n", "1"), ("1", "02", "n", "1"), ("2", "many", None, "1")],
        ),
        "zone": (
            ["zone", "year", "climate"],
            [("n", "1", "cold"), ("n", "2", "mild"), (None, "1", "none")],
        ),
        "phone": (["owner", "number"], [("1", "a"), ("1", "b"), ("1", "b")]),
    }
    foreign_keys = [
        ForeignKey("sale", ["shop"], "shop", ["shop"]),
        ForeignKey("shop", ["zone", "year"], "zone", ["zone", "year"]),
        ForeignKey("phone", ["owner"], "shop", ["shop"]),
    ]
    target_schema = TableSchema(
        "dim_shop",
        {
            "sk": "int",
            "shop": "bigint",
            "floors": "bigint",
            "climate": "string",
            "number": "string",
        },
    )
    star = Star(
        TableSchema("fact", {"amount": "double"}),
        [Dimension(target_schema, "sk", "shop", "shop", "sk")],
        DIM_TIME,
        {},
        [],
    )
    source_schemas = {
        name: TableSchema(name, dict.fromkeys(columns, "string")).struct
        for name, (columns, _) in tables.items()
    }
    rows = [
        (1, name, dict(zip(columns, row)))
        for name, (columns, table_rows) in tables.items()
        for row in table_rows
    ]
    dimensions_df = load_matched_dimensions(
        spark.createDataFrame(
            rows, "catalog_id bigint, table_name string, row map<string, string>"
        ),
        StarMatch(
            catalog.build_column_catalog(spark, source_schemas, star),
            catalog.build_foreign_key_catalog(spark, foreign_keys),
        ),
    )
    assert {
        row.surrogate_key: json.loads(row.attributes) for row in dimensions_df.collect()
    } == {
        1: {"shop": "1", "floors": "2", "climate": "cold", "number": "a"},
        2: {"shop": "1", "floors": "2", "climate": "cold", "number": "b"},
        3: {"shop": "2"},
    }
