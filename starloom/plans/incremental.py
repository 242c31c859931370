"""Incremental star schema updates between full builds, preserving the surrogate keys that facts reference."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame

from starloom.functions.expressions import date_literal, quoted
from starloom.model import Dimension, ForeignKey, SourceModel, Star, StarMapping
from starloom.operators.changes.decoding import MESSAGE_KEY, in_collections
from starloom.operators.changes.typed import merge_changes
from starloom.operators.key_filter import KeyFilter
from starloom.operators.skew import get_shuffle_partitions
from starloom.operators.warehouse.calendar import (
    DateRange,
    build_calendar,
    get_covering_date_range,
)
from starloom.operators.warehouse.dimensions import denormalize, refresh_dimension
from starloom.operators.warehouse.facts import (
    find_affected_keys,
    diff_row_counts,
    extract_fact_with_counts,
    get_required_columns,
)
from starloom.plans.warehouse import IS_REJECTED, IS_STREAMED, REJECTS_TABLE, Warehouse
from starloom.runtime import run_concurrently, materialize
from starloom.sources.tables import Table

_COPIES_PER_CHUNK = 100_000


def merge_into_dimension(
    warehouse: Warehouse, dimension: Dimension, incoming: DataFrame
) -> Table:
    """Insert new rows into the dimension and update its ``is_current`` flags."""
    table = warehouse.dimension_table(dimension)
    return table.replace(refresh_dimension(table.read(), incoming, dimension))


def refresh_dimensions(
    warehouse: Warehouse,
    tables: Mapping[str, DataFrame],
    foreign_keys: Sequence[ForeignKey],
    mapping: StarMapping,
) -> None:
    """Run ``merge_into_dimension`` concurrently for every dimension that has source tables."""
    merge_tasks = [
        partial(
            merge_into_dimension,
            warehouse,
            dimension,
            denormalize(tables, sources, foreign_keys, dimension.attributes),
        )
        for dimension in warehouse.star.dimensions
        if (sources := mapping.sources.get(dimension.name))
    ]
    run_concurrently(warehouse.spark, merge_tasks)


def extend_calendar(warehouse: Warehouse, date_range: DateRange | None) -> Table:
    """Extend the calendar to cover ``date_range``. New dates get the next keys, even if they precede existing dates."""
    calendar = warehouse.star.calendar
    table = warehouse.dimension_table(calendar)
    existing_range = get_covering_date_range(table.read(), calendar.natural_key)
    bounds = [*(existing_range or ()), *(date_range or ())]
    if not bounds or (min(bounds), max(bounds)) == existing_range:
        return table
    calendar_df = build_calendar(warehouse.spark, (min(bounds), max(bounds)))
    return table.replace(
        refresh_dimension(table.read(), calendar_df, calendar).drop("is_current")
    )


def refresh_warehouse(
    warehouse: Warehouse,
    tables: Mapping[str, DataFrame],
    foreign_keys: Sequence[ForeignKey],
    mapping: StarMapping,
) -> Warehouse:
    """Run the daily refresh: merge into the dimensions and calendar, then overwrite the facts and rejected rows.

    Dimension rows are never deleted or rekeyed, so the existing facts stay valid until they are replaced.
    """
    merge_tasks = [
        lambda: refresh_dimensions(warehouse, tables, foreign_keys, mapping),
        lambda: extend_calendar(warehouse, warehouse.source_days(tables, mapping)),
    ]
    run_concurrently(warehouse.spark, merge_tasks)
    warehouse.build_fact(warehouse.keyed_extract(tables, foreign_keys, mapping))
    return warehouse


def retry_rejected_facts(warehouse: Warehouse) -> DataFrame:
    """Atomically move rejected rows whose dimension keys now resolve into the fact table, and return all retried rows.

    ``first_missing`` lists the keys missing before the retry, and ``missing_keys`` lists those still missing.
    """
    rejected_df = warehouse.read(REJECTS_TABLE).drop(
        *(dimension.fact_key for dimension in warehouse.star.all_dimensions)
    )
    retried_df = materialize(
        warehouse.resolve_keys(
            rejected_df.withColumnRenamed("missing_keys", "first_missing")
        )
    )
    warehouse.facts.replace_where(warehouse.as_stored(retried_df), IS_REJECTED)
    warehouse.publish()
    return retried_df


def refresh_fact_extract(
    extract_table: Table,
    tables: Mapping[str, DataFrame],
    valid_changes_df: DataFrame,
    model: SourceModel,
    star: Star,
    mapping: StarMapping,
) -> DataFrame:
    """Incrementally update the stored extract of ``tables`` with their changes, and return the applied diff.

    Only rows with affected keys are re-extracted. The diff is computed against the stored extract, so it is empty on a
    rerun. The previous run's keys are also persisted and rechecked, because a later change may have reverted a row to
    its state in ``tables``.
    """
    required_columns = get_required_columns(tables, star, mapping, model.foreign_keys)
    valid_changes_df = materialize(
        valid_changes_df.select(*MESSAGE_KEY, "collection", "doc_id", "kind", "texts"),
        partition_by="collection",
    )

    def apply_table_changes(name: str) -> tuple[DataFrame, DataFrame]:
        existing_df = tables[name].select("doc_id", *required_columns[name])
        changed_doc_filter = KeyFilter(
            valid_changes_df.filter(in_collections([name])), ["doc_id"]
        )
        before_df = materialize(changed_doc_filter(existing_df))
        changed_df = materialize(
            diff_row_counts(
                before_df,
                merge_changes(
                    before_df,
                    valid_changes_df,
                    model.table(name),
                    required_columns[name],
                ),
            )
        )
        upserts_df = changed_df.filter("delta > 0").select(*existing_df.columns)
        return (
            existing_df.join(changed_df, "doc_id", "left_anti").unionByName(upserts_df),
            changed_df,
        )

    current_dfs, changed_dfs = zip(
        *run_concurrently(
            extract_table.spark,
            [partial(apply_table_changes, name) for name in required_columns],
        )
    )
    current_dfs = dict(zip(required_columns, current_dfs))
    changed_dfs = dict(zip(required_columns, changed_dfs))
    affected_keys_df = materialize(
        find_affected_keys(
            current_dfs, changed_dfs, star, mapping.fact_source, model.foreign_keys
        )
    )
    refreshed_keys_table = Table(
        extract_table.spark, f"{extract_table.path}/refreshed_keys"
    )
    key_filter = KeyFilter(
        refreshed_keys_table.append(affected_keys_df).read(), affected_keys_df.columns
    )
    filtered_dfs = {
        **current_dfs,
        mapping.fact_source: key_filter(current_dfs[mapping.fact_source]),
    }
    new_extract_df = extract_fact_with_counts(
        filtered_dfs, star, mapping, model.foreign_keys
    )
    diff_df = materialize(
        diff_row_counts(key_filter(extract_table.read()), new_extract_df, "copies")
    )
    extract_table.merge(
        _explode_copies(diff_df), extract_table.schema.names, covering=diff_df
    )
    refreshed_keys_table.replace(affected_keys_df)
    return diff_df.drop("copies")


def _explode_copies(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, splitting large counts into chunks to spread the work across tasks."""
    chunks_df = df.filter("copies > 0").selectExpr(
        "*", f"explode(sequence(1, copies, {_COPIES_PER_CHUNK}L)) AS first_copy"
    )
    sequence_expr = (
        f"sequence(first_copy, least(first_copy + {_COPIES_PER_CHUNK - 1}, copies))"
    )
    return chunks_df.repartition(get_shuffle_partitions(chunks_df)).selectExpr(
        "*", f"explode({sequence_expr}) AS copy"
    )


def backfill_facts(
    warehouse: Warehouse,
    keyed_df: DataFrame,
    start_date: date,
    end_date: date,
    reload: bool = False,
    months_per_commit: int = 24,
) -> list[date]:
    """Backfill facts for each whole month from ``start_date`` to ``end_date`` inclusive, and return the loaded months.

    ``keyed_df`` is the output of ``Warehouse.keyed_extract``. Previously loaded months are skipped, or overwritten if
    ``reload`` is set. Partitions for other months are left untouched.
    """
    loaded_months = set()
    if warehouse.facts.exists and not reload:
        loaded_months = set(
            warehouse.facts.read()
            .filter(f"NOT {IS_STREAMED}")
            .selectExpr("collect_set(month)")
            .first()[0]
        )
    month_indices = range(
        start_date.year * 12 + start_date.month - 1, end_date.year * 12 + end_date.month
    )
    months_to_load = [
        month
        for n in month_indices
        if (month := date(n // 12, n % 12 + 1, 1)) not in loaded_months
    ]
    date_column = quoted(warehouse.star.calendar.extract_column)
    for batch in batched(map(date_literal, months_to_load), months_per_commit):
        partition_filter = f"month IN ({', '.join(batch)})"
        batch_df = warehouse.as_stored(
            keyed_df.filter(
                f"{date_column} BETWEEN {batch[0]} AND last_day({batch[-1]})"
            )
        )
        warehouse.facts.replace_where(
            batch_df.filter(partition_filter), partition_filter
        )
        warehouse.publish()
    return months_to_load
