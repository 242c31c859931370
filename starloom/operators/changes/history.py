"""Derive merge outcomes, row versions and history tables from a change log.

These operators need the row state before each change. A plain window partitioned by document would send all changes
for a hot key to one task, so skewed documents are scanned in chunks of offsets instead.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from starloom.functions.expressions import date_literal, quoted_list, literal, quoted
from starloom.functions.values import epoch_micros, micros_between
from starloom.model import TableSchema
from starloom.operators.changes.decoding import (
    SNAPSHOT_POSITION,
    DOCUMENT_KEY,
    MESSAGE_KEY,
    POSITION,
)
from starloom.operators.changes.typed import build_column_changes
from starloom.operators.frames import to_aliased_columns, union_all, with_columns
from starloom.operators.scans import NearestNonNull, ExclusivePrefixSum, ordered_scan
from starloom.operators.skew import lookup
from starloom.runtime import materialize

OFFSETS_PER_CHUNK = 4096
MESSAGE_COLUMNS = [f"position.{column} AS {column}" for column in MESSAGE_KEY]

CHUNK = f"position.msg_offset div {OFFSETS_PER_CHUNK}"
_EXISTS_AFTER_CHANGE = "if(kind = 'patch', NULL, kind != 'delete')"
_MICROS_PER_HOUR = 3_600_000_000


def merge_outcomes(
    snapshots: Mapping[str, DataFrame], valid_changes: DataFrame
) -> DataFrame:
    """Label each deduplicated change by whether it inserted, replaced, patched or deleted a row, or matched none."""
    initial_rows = (
        df.selectExpr(
            f"{literal(name)} AS collection",
            "doc_id",
            f"{SNAPSHOT_POSITION} AS position",
            "'stored' AS kind",
        )
        for name, df in snapshots.items()
    )
    changes = materialize(
        valid_changes.selectExpr(*DOCUMENT_KEY, f"{POSITION} AS position", "kind")
    )
    matched_rows = union_all(initial_rows).join(
        changes.select(*DOCUMENT_KEY).distinct(), DOCUMENT_KEY, "left_semi"
    )
    events = changes.unionByName(matched_rows)
    scanned = ordered_scan(
        events,
        DOCUMENT_KEY,
        "position",
        CHUNK,
        existed=NearestNonNull(_EXISTS_AFTER_CHANGE),
    )
    outcome = """CASE kind WHEN 'upsert' THEN if(existed, 'replaced', 'inserted')
                           WHEN 'patch' THEN if(existed, 'patched', 'patch_missed')
                           ELSE if(existed, 'deleted', 'delete_missed') END"""
    return scanned.filter("kind != 'stored'").selectExpr(
        *MESSAGE_COLUMNS, *DOCUMENT_KEY, f"{outcome} AS outcome"
    )


def row_versions(
    snapshot: DataFrame, changes: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ``before``/``after`` images and ``existed``/``exists`` flags to deduplicated ``build_column_changes`` output.

    Snapshot rows come first, as changes of kind 'stored'. ``changes`` should be materialized.
    """
    initial_rows = snapshot.selectExpr(
        "doc_id",
        f"{SNAPSHOT_POSITION} AS position",
        "'stored' AS kind",
        *(f"struct({column} AS value) AS {column}" for column in map(quoted, columns)),
    )
    previous_columns = {
        f"earlier_{i}": quoted(column) for i, column in enumerate(columns)
    }
    scanned = ordered_scan(
        changes.unionByName(initial_rows, allowMissingColumns=True),
        ["doc_id"],
        "position",
        CHUNK,
        existed=NearestNonNull(_EXISTS_AFTER_CHANGE),
        **{name: NearestNonNull(column) for name, column in previous_columns.items()},
    )
    return with_columns(
        scanned,
        existed="coalesce(existed, false)",
        exists=f"coalesce({_EXISTS_AFTER_CHANGE}, existed, false)",
        before=f"struct({', '.join(f'{prev}.value AS {column}' for prev, column in previous_columns.items())})",
        after=f"struct({', '.join(f'coalesce({column}, {prev}).value AS {column}' for prev, column in previous_columns.items())})",
    ).drop(*previous_columns, *columns)


def track_column_versions(
    snapshot: DataFrame,
    valid_changes: DataFrame,
    schema: TableSchema,
    columns: Sequence[str],
) -> DataFrame:
    """Return ``row_versions`` for the given columns of a landing table, including each version's ``msg_time``."""
    return row_versions(
        snapshot,
        materialize(
            build_column_changes(valid_changes, schema, columns, keep=["msg_time"])
        ),
        columns,
    )


def build_scd2_history(versions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one numbered version per interval in which the tracked columns are unchanged."""
    flagged = with_columns(
        versions, begins="exists AND NOT (existed AND before <=> after)"
    )
    boundaries = flagged.filter("begins OR (existed AND NOT exists)")
    scanned = ordered_scan(
        materialize(
            boundaries.select("doc_id", "position", "msg_time", "begins", "after")
        ),
        ["doc_id"],
        "position",
        CHUNK,
        valid_to=NearestNonNull("msg_time", later=True),
        earlier_versions=ExclusivePrefixSum("CAST(begins AS int)"),
    )
    return scanned.filter("begins").selectExpr(
        "doc_id",
        "CAST(earlier_versions + 1 AS int) AS version",
        "after.*",
        "msg_time AS valid_from",
        "valid_to",
    )


def join_version_as_of_day(
    events: DataFrame, history: DataFrame, join_key: str, date_column: str
) -> DataFrame:
    """Join each event to the ``build_scd2_history`` row valid at the end of its day, added as the struct ``valid``.

    Ties are broken by lowest ``doc_id``, then highest version; the struct is null if nothing matches. Intraday versions
    are dropped and events deduplicated by key and day first, so a hot key joins at most days-squared row pairs.
    """
    start_date = "CAST(valid_from AS date)"
    end_date = "CAST(valid_to AS date)"
    end_of_day_versions = history.filter(f"({start_date} >= {end_date}) IS NOT TRUE")
    event_dates = events.select(join_key, date_column).dropna().distinct()
    matches = event_dates.join(end_of_day_versions, join_key).filter(
        f"({start_date} > {quoted(date_column)} OR {end_date} <= {quoted(date_column)}) IS NOT TRUE"
    )
    best_match = (
        f"min_by(struct({quoted_list(history.columns)}), struct(doc_id, -version))"
    )
    return lookup(
        events,
        matches.groupBy(join_key, date_column).agg(
            *to_aliased_columns(valid=best_match)
        ),
        [join_key, date_column],
    )


def status_transitions(versions: DataFrame, status_column: str) -> DataFrame:
    """Count the transitions between each pair of statuses and compute the mean hours spent in the previous status.

    Statuses are trimmed and lowercased before comparison. A snapshot row's first transition has no known duration.
    """

    def normalize_status(row: str) -> str:
        return f"coalesce(nullif(lower(trim({row}.{quoted(status_column)})), ''), 'unknown')"

    statuses = versions.filter("exists").selectExpr(
        "doc_id",
        "position",
        "msg_time",
        f"if(existed, {normalize_status('before')}, NULL) AS from_status",
        f"{normalize_status('after')} AS to_status",
    )
    transitions = materialize(
        statuses.filter("msg_time IS NOT NULL AND NOT from_status <=> to_status")
    )
    duration_micros = f"CAST({micros_between('since', 'msg_time')} AS decimal(28, 0))"
    return (
        ordered_scan(
            transitions, ["doc_id"], "position", CHUNK, since=NearestNonNull("msg_time")
        )
        .filter("from_status IS NOT NULL")
        .groupBy("from_status", "to_status")
        .agg(
            *to_aliased_columns(
                transitions="count(*)",
                timed="count(since)",
                mean_hours=f"try_divide(CAST(sum({duration_micros}) AS double), count(since)) / {_MICROS_PER_HOUR}",
            )
        )
    )


def join_value_as_of(
    events: DataFrame,
    versions: DataFrame,
    join_key: str,
    value_column: str,
    output_column: str,
) -> DataFrame:
    """Add ``value_column`` from the latest matching version as of each event's ``msg_time``, named ``output_column``.

    Events and versions are unioned into one timeline per key and scanned in one-minute chunks to avoid a range join.
    """
    time_micros = epoch_micros("msg_time")

    def build_timeline_columns(
        key_value: str, position: str, is_event: str
    ) -> list[str]:
        return [
            f"struct({key_value} AS value) AS timeline",
            f"struct(coalesce({time_micros}, -9223372036854775808L) AS moment, {is_event} AS is_event,"
            f" {position} AS position, doc_id) AS place",
        ]

    version_key = f"after.{quoted(join_key)}"
    version_value = f"after.{quoted(value_column)}"
    # When versions share a key and timestamp, as all snapshot rows for a key do, only the last one can match.
    version_rows = (
        versions.filter(f"exists AND {version_key} IS NOT NULL")
        .selectExpr(
            *build_timeline_columns(version_key, "position", "false"),
            f"struct({version_value} AS value) AS point",
        )
        .groupBy("timeline", "place.moment")
        .agg(*to_aliased_columns(last="max(struct(place, point))"))
        .select("timeline", "last.*")
    )
    event_struct = f"struct({quoted_list(events.columns)}) AS event"
    event_rows = events.selectExpr(
        *build_timeline_columns(quoted(join_key), POSITION, "true"), event_struct
    )
    timeline = materialize(
        version_rows.unionByName(event_rows, allowMissingColumns=True)
    )
    chunk = f"place.moment div {_MICROS_PER_HOUR // 60}"
    scanned = ordered_scan(
        timeline, ["timeline"], "place", chunk, latest=NearestNonNull("point")
    )
    return scanned.filter("place.is_event").selectExpr(
        "event.*", f"latest.value AS {quoted(output_column)}"
    )


def daily_totals(
    versions: DataFrame,
    group_column: str,
    measures: Mapping[str, str],
    date_range: tuple[date, date] | None,
) -> DataFrame:
    """Count active ``rows`` and sum ``measures`` per ``day`` and group, forward-filling days without changes.

    Measures are expressions over the tracked columns. Each document emits deltas only on the days it changes,
    retracting its old state and adding its new one, so cost scales with the changes rather than with rows times days.
    """
    start_date, end_date = map(date_literal, date_range or (None, None))
    daily_latest = versions.groupBy(
        "doc_id",
        *to_aliased_columns(day=f"coalesce(CAST(msg_time AS date), {start_date})"),
    ).agg(
        *to_aliased_columns(
            latest="max(struct(position, if(exists, after, NULL) AS row))"
        )
    )
    window_template = "OVER (PARTITION BY doc_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND {})"
    states = with_columns(
        daily_latest,
        old=f"max(latest) {window_template.format('1 PRECEDING')}",
        new=f"max(latest) {window_template.format('CURRENT ROW')}",
    )
    signed_rows = states.selectExpr(
        "day", "stack(2, -1, old.row, 1, new.row) AS (sign, row)"
    ).filter("row IS NOT NULL")
    measures = {"rows": "1", **measures}
    deltas = (
        signed_rows.select("day", "sign", "row.*")
        .groupBy(group_column, "day")
        .agg(
            *to_aliased_columns(
                **{
                    name: f"coalesce(sum(sign * {expr}), 0)"
                    for name, expr in measures.items()
                }
            )
        )
    )
    group_window = f"OVER (PARTITION BY {quoted(group_column)} ORDER BY day)"
    totals = with_columns(
        deltas,
        last_day=f"coalesce(date_sub(lead(day) {group_window}, 1), {end_date})",
        **{name: f"sum({quoted(name)}) {group_window}" for name in measures},
    )
    return totals.filter("rows > 0").selectExpr(
        "explode(sequence(day, last_day)) AS day",
        quoted(group_column),
        *map(quoted, measures),
    )
