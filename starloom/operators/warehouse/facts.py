"""Build the fact extract: source rows joined with the natural keys of all their dimensions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.expressions import quoted_list, literal, quoted
from starloom.model import ForeignKey, Star, StarMapping
from starloom.operators.frames import to_aliased_columns, union_all
from starloom.operators.skew import forget_partitioning, salt_repeated_keys
from starloom.operators.warehouse.keys import lookup_surrogate_key

# Salt a join key when at least this many rows of the joined table share it.
MIN_SALTED_COPIES = 16


@dataclass(frozen=True)
class JoinStep:
    """A join of ``table`` to the earlier table ``to``, on (``to`` column, ``table`` column) pairs."""

    table: str
    how: str
    to: str
    pairs: Sequence[tuple[str, str]]


def plan_join_steps(
    star: Star, fact_source: str, foreign_keys: Sequence[ForeignKey]
) -> list[JoinStep]:
    """Plan the star's joins, using the first declared foreign key between each table and an already joined one.

    An inner join to a left-joined table drops the unmatched rows that the left join kept, so that left join is
    converted to an inner join too.
    """
    steps: dict[str, JoinStep] = {}
    for table, how in star.joins.items():
        joined_tables = [fact_source, *steps]
        candidates = [
            (left_table, pairs)
            for left_table in joined_tables
            for fk in foreign_keys
            if (pairs := fk.pairs(left_table, table))
        ]
        if not candidates:
            raise ValueError(
                f"no foreign key connects {table} to any of {joined_tables}"
            )
        steps[table] = JoinStep(table, how, *candidates[0])
    for table in reversed(star.joins):
        if steps[table].how == "inner" and (upstream_table := steps[table].to) in steps:
            steps[upstream_table] = replace(steps[upstream_table], how="inner")
    return list(steps.values())


def _resolve_column_sources(
    tables: Mapping[str, DataFrame], star: Star, mapping: StarMapping
) -> dict[str, str]:
    """Map each extract column to the first table in join order that contains it."""
    column_sources = {}
    for column in [*star.extract_columns, *mapping.measures]:
        candidates = [
            name
            for name in [mapping.fact_source, *star.joins]
            if column in tables[name].columns
        ]
        if not candidates:
            raise ValueError(f"none of the joined tables has the column {column}")
        column_sources[column] = candidates[0]
    return column_sources


def get_required_columns(
    tables: Mapping[str, DataFrame],
    star: Star,
    mapping: StarMapping,
    foreign_keys: Sequence[ForeignKey],
) -> dict[str, list[str]]:
    """Return the join keys and output columns that the extract needs from each table."""
    required = {
        (table, column)
        for column, table in _resolve_column_sources(tables, star, mapping).items()
    }
    for step in plan_join_steps(star, mapping.fact_source, foreign_keys):
        required |= {(step.to, left_key) for left_key, _ in step.pairs} | {
            (step.table, right_key) for _, right_key in step.pairs
        }
    return {
        name: sorted(c for table, c in required if table == name)
        for name in [mapping.fact_source, *star.joins]
    }


def _find_furthest_equivalent_column(
    tables: Mapping[str, DataFrame], steps: Sequence[JoinStep], table: str, column: str
) -> tuple[str, str]:
    """Follow inner join keys of the same type to the equivalent (table, column) furthest from the fact source."""
    for step in steps:
        right_key = (
            dict(step.pairs).get(column)
            if (step.to, step.how) == (table, "inner")
            else None
        )
        if (
            right_key
            and tables[step.table].schema[right_key].dataType
            == tables[table].schema[column].dataType
        ):
            table, column = step.table, right_key
    return table, column


def _find_skewed_steps(
    tables: Mapping[str, DataFrame], steps: Sequence[JoinStep]
) -> list[JoinStep]:
    """Return the steps whose table has a skewed join key, checking all tables' key columns in a single pass."""

    def hash_join_keys(step: JoinStep) -> DataFrame:
        right_keys = [column for _, column in step.pairs]
        non_null_df = tables[step.table].dropna(subset=right_keys)
        return non_null_df.selectExpr(
            f"{literal(step.table)} AS name",
            f"xxhash64({quoted_list(right_keys)}) AS key",
        )

    if not steps:
        return []
    key_counts_df = union_all(map(hash_join_keys, steps)).groupBy("name", "key").count()
    (skewed_tables,) = (
        key_counts_df.filter(f"count >= {MIN_SALTED_COPIES}")
        .selectExpr("collect_set(name)")
        .first()
    )
    return [step for step in steps if step.table in skewed_tables]


def extract_fact(
    tables: Mapping[str, DataFrame],
    star: Star,
    mapping: StarMapping,
    foreign_keys: Sequence[ForeignKey],
    dimensions: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Join the source tables and select the star's extract columns and the matched measures.

    The calendar column is cast to a date. As in any join, duplicate keys fan out and null keys never match.
    If the stored ``dimensions`` are provided, their surrogate keys are added as fact keys.

    Joins run in reverse order, and each key is looked up in the furthest table that contains it. The fact source,
    by far the largest table, is then shuffled once for each of its own join keys instead of once per join.
    Keys duplicated on both sides of a join are salted to spread the fan-out across tasks.
    """
    steps = plan_join_steps(star, mapping.fact_source, foreign_keys)
    column_sources = _resolve_column_sources(tables, star, mapping)
    source_dfs = {name: tables[name] for name in [mapping.fact_source, *star.joins]}
    for dimension in star.all_dimensions if dimensions else ():
        table, column = _find_furthest_equivalent_column(
            tables,
            steps,
            column_sources[dimension.extract_column],
            dimension.extract_column,
        )
        keyed_df = lookup_surrogate_key(
            source_dfs[table], column, dimension, dimensions[dimension.name]
        )
        source_dfs[table], column_sources[dimension.fact_key] = (
            forget_partitioning(keyed_df, [column]),
            table,
        )

    join_keys = {step.table: list(step.pairs) for step in steps}
    for step in _find_skewed_steps(tables, steps):
        salt_column = f"salt-{step.table}"
        salted_dfs = salt_repeated_keys(
            source_dfs[step.to],
            source_dfs[step.table],
            step.pairs,
            salt_column,
            MIN_SALTED_COPIES,
        )
        source_dfs[step.to], source_dfs[step.table] = salted_dfs
        join_keys[step.table].append((salt_column, salt_column))

    joined_dfs = {name: df.alias(name) for name, df in source_dfs.items()}
    for step in reversed(steps):
        conditions = (
            f"{quoted(step.to)}.{quoted(left)} = {quoted(step.table)}.{quoted(right)}"
            for left, right in join_keys[step.table]
        )
        joined_dfs[step.to] = joined_dfs[step.to].join(
            joined_dfs[step.table], F.expr(" AND ".join(conditions)), step.how
        )

    def build_column_expr(column: str) -> str:
        qualified_name = f"{quoted(column_sources[column])}.{quoted(column)}"
        return (
            f"CAST({qualified_name} AS date)"
            if column == star.calendar.extract_column
            else qualified_name
        )

    return joined_dfs[mapping.fact_source].selectExpr(
        *(
            f"{build_column_expr(column)} AS {quoted(column)}"
            for column in column_sources
        )
    )


def extract_fact_with_counts(
    tables: Mapping[str, DataFrame],
    star: Star,
    mapping: StarMapping,
    foreign_keys: Sequence[ForeignKey],
) -> DataFrame:
    """Build the extract with a ``copies`` count per row. Duplicate source rows multiply it instead of fanning out."""
    counted_dfs = {
        name: tables[name]
        .groupBy(*map(quoted, columns))
        .agg(*to_aliased_columns(**{f"copies-{name}": "count(*)"}))
        for name, columns in get_required_columns(
            tables, star, mapping, foreign_keys
        ).items()
    }
    count_columns = [f"copies-{name}" for name in counted_dfs]
    extract_df = extract_fact(
        counted_dfs,
        replace(star, extract_columns=[*star.extract_columns, *count_columns]),
        mapping,
        foreign_keys,
    )
    return extract_df.selectExpr(
        "*", f"{' * '.join(map(quoted, count_columns))} AS copies"
    ).drop(*count_columns)


def diff_row_counts(
    old_df: DataFrame, new_df: DataFrame, count_expr: str = "1L"
) -> DataFrame:
    """Return the distinct rows whose count changed, with the new count (``copies``) and the ``delta``.

    Each row of ``new_df`` is weighted by the SQL expression ``count_expr``.
    """
    columns = list(map(quoted, old_df.columns))
    signed_df = old_df.selectExpr("*", "-1L AS sign").unionByName(
        new_df.selectExpr(*columns, f"{count_expr} AS sign")
    )
    return (
        signed_df.groupBy(*columns)
        .agg(*to_aliased_columns(copies="sum(greatest(sign, 0))", delta="sum(sign)"))
        .filter("delta != 0")
    )


def find_affected_keys(
    tables: Mapping[str, DataFrame],
    changed_dfs: Mapping[str, DataFrame],
    star: Star,
    fact_source: str,
    foreign_keys: Sequence[ForeignKey],
) -> DataFrame:
    """Return the values of the fact source's first join key whose extract rows may have changed.

    ``changed_dfs`` holds the before and after images of each table's changed rows; ``tables`` is the state after the
    changes. The changed rows are traced back through the joins to the fact source.
    """
    steps = plan_join_steps(star, fact_source, foreign_keys)
    affected_dfs = {name: [df] for name, df in changed_dfs.items()}

    def select_affected_keys(
        table: str, columns: Sequence[str], aliases: Sequence[str]
    ) -> DataFrame:
        return union_all(
            df.select(*columns).toDF(*aliases) for df in affected_dfs[table]
        ).distinct()

    for step in reversed(steps):
        left_keys, right_keys = map(list, zip(*step.pairs))
        affected_dfs[step.to].append(
            tables[step.to].join(
                select_affected_keys(step.table, right_keys, left_keys),
                left_keys,
                "left_semi",
            )
        )
    key_columns = [column for column, _ in steps[0].pairs]
    return select_affected_keys(fact_source, key_columns, key_columns)
