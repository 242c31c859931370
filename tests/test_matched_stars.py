"""Tests for the dimensions and facts of all matched star schemas against a nested-loop reference model."""

import json
import os
from collections import defaultdict

import pytest

from starloom.plans.matched_stars import load_matched_stars
from starloom.shop.data import ShopData
from starloom.shop.queries import matching
from starloom.sources.tables import scan_table
from tests.support.compare import assert_rows_equal, read_rows
from tests.support.matching_model import MatchingModel

TEXT_TYPES = ("varchar", "text")


class SourceTables(MatchingModel):
    def __init__(self, folder):
        self.folder = folder
        self.keys = read_rows(folder, "catalog_foreign_keys")
        self.rows = defaultdict(list)
        super().__init__(read_rows(folder, "catalog_columns"), self.keys)
        for row in read_rows(folder, "catalog_rows"):
            column_names = self.sources.get(row["catalog_id"], {}).get(
                row["table_name"], ()
            )
            cells = dict(zip(column_names, row["cells"]))
            self.rows[row["catalog_id"], row["table_name"]].append(
                {**cells, None: row["row_id"]}
            )

    def join(self, catalog, left, right):
        """Return a function mapping a ``left`` row to its matching rows in ``right``.

        Joins on the first foreign key between the tables. Returns None if there is no such key.
        """
        pairs_by_key = defaultdict(list)
        for key in self.keys:
            if key["catalog_id"] == catalog and {
                key["child_table"],
                key["parent_table"],
            } == {left, right}:
                pair = key["child_column"], key["parent_column"]
                pairs_by_key[key["child_table"], key["fk_name"]].append(
                    pair if key["child_table"] == left else pair[::-1]
                )
        if not pairs_by_key:
            return None
        (left_columns, right_columns), right_rows_by_key = zip(
            *pairs_by_key[min(pairs_by_key)]
        ), defaultdict(list)
        for row in self.rows[catalog, right]:
            if None not in map(row.get, right_columns):
                right_rows_by_key[*map(row.get, right_columns)].append(row)
        return lambda row: right_rows_by_key[*map(row.get, left_columns)]


@pytest.fixture(scope="module")
def sources():
    return SourceTables(f"{os.environ['TEST_DATA_DIR']}/sf0.01")


def test_dimensions_have_joined_text_attributes_and_sequential_surrogate_keys(
    spark, sources
):
    sources_by_target = defaultdict(list)
    expected = set()
    for *target, table, role, _ in sources.mapping():
        if role in ("main", "related"):
            sources_by_target[*target].append((role, table))
    for (catalog, star, name), tables in sources_by_target.items():
        base_table, *related_tables = ordered_tables = [
            table for _, table in sorted(tables)
        ]
        columns = sources.schemas[catalog, star][name]
        table_by_column = {
            c: table
            for table in reversed(ordered_tables)
            for c in sources.sources[catalog][table]
            if c in columns
        }
        joined_rows = [{base_table: row} for row in sources.rows[catalog, base_table]]
        for table in related_tables:
            if table in table_by_column.values() and (
                find_matches := sources.join(catalog, base_table, table)
            ):
                joined_rows = [
                    {**joined, table: row}
                    for joined in joined_rows
                    for row in find_matches(joined[base_table]) or [{}]
                ]
        for joined in joined_rows:
            cells = {
                c: joined.get(table, {}).get(c)
                for c, table in table_by_column.items()
                if columns[c] in TEXT_TYPES
            }
            if joined.keys() & set(table_by_column.values()):
                expected.add(
                    (
                        catalog,
                        star,
                        name,
                        frozenset(
                            cell for cell in cells.items() if cell[1] is not None
                        ),
                    )
                )

    actual, surrogate_keys = set(), defaultdict(list)
    rows = matching.build_matched_stars(spark, sources.folder).collect()
    for catalog, star, name, surrogate_key, attributes in rows:
        types = sources.schemas[catalog, star][name]
        text_cells = (
            cell
            for cell in json.loads(attributes).items()
            if types[cell[0]] in TEXT_TYPES
        )
        actual.add((catalog, star, name, frozenset(text_cells)))
        surrogate_keys[catalog, star, name].append(surrogate_key)
    assert_rows_equal(actual, expected)
    assert len({(*row[:3], row.attributes) for row in rows}) == len(rows)
    assert all(
        sorted(keys) == list(range(1, len(keys) + 1))
        for keys in surrogate_keys.values()
    )


def test_facts_use_minimum_keys_and_date_from_joined_rows(spark, sources):
    def iter_min_joined_values(star, table, columns):
        path = sources.paths(star)[table]
        joins = [sources.join(star[0], *hop) for hop in zip(path, path[1:])]
        for row in sources.rows[star[0], path[0]]:
            matched_rows = [row]
            for find_matches in joins:
                matched_rows = {
                    match[None]: match
                    for left_row in matched_rows
                    for match in find_matches(left_row)
                }.values()
            cells = [list(map(match.get, columns.split(","))) for match in matched_rows]
            yield min(
                (",".join(values) for values in cells if None not in values),
                default=None,
            )

    proposals, expected = defaultdict(list), []
    for proposal in matching.propose_star_definition(spark, sources.folder).collect():
        proposals[proposal[:2]].append(proposal)
    for star, dimensions in proposals.items():
        source = next(iter(sources.paths(star)))
        fact_schema = next(iter(sources.schemas[star].values()))
        date_spec = dimensions[0]
        rows, measures = sources.rows[star[0], source], sorted(
            fact_schema.keys() & sources.sources[star[0]][source].keys()
        )
        times = (
            iter_min_joined_values(star, date_spec.date_table, date_spec.date_column)
            if date_spec.date_column
            else [None] * len(rows)
        )
        min_keys = (
            iter_min_joined_values(star, d.source_table, d.natural_key)
            for d in dimensions
        )
        for row, time, *keys in zip(rows, times, *min_keys):
            values = ",".join(row.get(name) or "" for name in measures)
            is_loaded = None not in keys and (
                time is not None or not date_spec.date_column
            )
            for dimension, key in zip(dimensions, keys):
                expected.append(
                    (
                        *star,
                        row[None],
                        dimension.target_table,
                        key,
                        time,
                        values,
                        is_loaded,
                    )
                )
    assert_rows_equal(matching.load_matched_facts(spark, sources.folder), expected)


def test_stored_facts_reference_dimension_rows_with_matching_natural_keys(
    spark, tmp_path
):
    data = ShopData(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001")
    catalogs = data.catalog_columns(), data.catalog_foreign_keys()
    extract_df = load_matched_stars(*catalogs, data.catalog_rows(), str(tmp_path))
    dimensions = {
        row[:4]: json.loads(row.attributes)
        for row in scan_table(spark, f"{tmp_path}/dimensions").collect()
    }
    facts = {row[:3]: row for row in scan_table(spark, f"{tmp_path}/facts").collect()}
    key_matches = []
    for row in extract_df.collect():
        fact = facts[row[:3]]
        assert (fact.outcome == "loaded") == (fact.missing_keys is None) == row.loaded
        if row.key_value is not None:
            dimension_row = dimensions[
                *row[:2], row.target_table, fact["keys"][row.target_table]
            ]
            key_matches.append(row.key_value in dimension_row.values())
    # A dimension's columns do not always include the natural key of its main source table.
    assert sum(key_matches) > 0.7 * len(key_matches)
