"""Incrementally maintained views of one declared collection that avoid materializing its full table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.expressions import quoted
from starloom.model import TableSchema
from starloom.operators.changes.decoding import MESSAGE_KEY, prepare_messages
from starloom.operators.changes.history import CHUNK, MESSAGE_COLUMNS, row_versions
from starloom.operators.changes.typed import (
    apply_net_changes,
    combine_net_changes,
    net_changes,
    build_column_changes,
    read_valid_changes,
)
from starloom.operators.frames import to_aliased_columns, with_columns
from starloom.operators.key_filter import KeyFilter
from starloom.operators.skew import lookup
from starloom.runtime import Staging
from starloom.streaming.job import StreamJob


class _RowViewJob(StreamJob):
    """Tracks changes to ``columns`` on top of ``snapshot``, the collection's table before the stream started."""

    def __init__(
        self,
        spark: SparkSession,
        destination: str,
        schema: TableSchema,
        snapshot: DataFrame,
        columns: Sequence[str],
    ):
        super().__init__(spark, destination)
        self.schema = schema
        self.columns = list(columns)
        self.snapshot = snapshot.select("doc_id", *map(quoted, columns))

    def _row_changes(self, messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        valid_changes = read_valid_changes(
            prepare_messages(messages, [self.schema.name]), [self.schema]
        )
        return build_column_changes(valid_changes, self.schema, self.columns, keep)


class RunningTotalsJob(_RowViewJob):
    """Maintains ``totals``: the row count (``rows``) and the sums of ``measures`` for each value of ``group``.

    Each batch retracts the previous contributions of the affected documents and adds their new ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        destination: str,
        schema: TableSchema,
        snapshot: DataFrame,
        columns: Sequence[str],
        group: str,
        measures: Mapping[str, str],
    ):
        super().__init__(spark, destination, schema, snapshot, columns)
        self.group = group
        self.measures = {"rows": "1L", **measures}
        self.totals = self.table("totals", sort_by=[group])
        self._net = self.table("_state/net_changes", sort_by=["doc_id"])

    @property
    def has_output(self) -> bool:
        return self.totals.exists

    def _contributions(self, df: DataFrame, sign: str) -> DataFrame:
        signed_measures = (
            f"{sign}({expr}) AS {quoted(name)}" for name, expr in self.measures.items()
        )
        return df.selectExpr(quoted(self.group), *signed_measures)

    def _added_up(self, contributions: DataFrame) -> DataFrame:
        sums = {name: f"coalesce(sum({quoted(name)}), 0)" for name in self.measures}
        return contributions.groupBy(quoted(self.group)).agg(
            *to_aliased_columns(**sums)
        )

    def process(self, messages: DataFrame, tag: str, staging: Staging) -> None:
        changes = staging.keep(self._row_changes(messages))
        id_filter = KeyFilter(changes, ["doc_id"])
        prior_net = (
            staging.keep(self._net.read_matching(id_filter))
            if self._net.exists
            else None
        )
        updated_net = staging.keep(net_changes(changes, self.columns, prior_net))

        # Commit the totals before overwriting the state they were computed from.
        if not self.totals.exists:
            self.totals.replace(
                self._added_up(
                    self._contributions(
                        apply_net_changes(self.snapshot, updated_net), "+"
                    )
                ),
                tag,
            )
        elif not self.totals.has(tag):
            base_rows = staging.keep(id_filter(id_filter.prune(self.snapshot)))
            retractions = self._contributions(
                (
                    base_rows
                    if prior_net is None
                    else apply_net_changes(base_rows, prior_net)
                ),
                "-",
            )
            additions = self._contributions(
                apply_net_changes(base_rows, updated_net), "+"
            )
            deltas = staging.keep(self._added_up(retractions.unionByName(additions)))
            current = self.totals.read_matching(KeyFilter(deltas, [self.group]))
            self.totals.merge(
                self._added_up(current.unionByName(deltas)).filter("rows > 0"),
                [self.group],
                deltas,
                tag,
            )
        self._net.merge(updated_net, ["doc_id"], tag=tag)


class RowAlertsJob(_RowViewJob):
    """Writes to ``alerts`` every update to an existing row whose ``before`` and ``after`` values satisfy a condition.

    Alerts follow log order, not arrival order. When a message arrives late, its document is replayed starting at that
    message's offset chunk, which can raise new alerts and retract invalidated ones. Prior state is restored from one
    row of net changes per chunk, so older journal entries are not reread, even for a hot document.
    """

    def __init__(
        self,
        spark: SparkSession,
        destination: str,
        schema: TableSchema,
        snapshot: DataFrame,
        columns: Sequence[str],
        condition: str,
    ):
        super().__init__(spark, destination, schema, snapshot, columns)
        self.condition = condition
        self.alerts = self.table("alerts")
        self._journal = self.table("_state/journal", sort_by=["doc_id", "chunk"])
        self._chunks = self.table("_state/net_changes_by_chunk", sort_by=["doc_id"])

    @property
    def has_output(self) -> bool:
        return self.alerts.exists

    def process(self, messages: DataFrame, tag: str, staging: Staging) -> None:
        changes = with_columns(
            self._row_changes(messages, keep=["msg_time"]).distinct(), chunk=CHUNK
        )
        new_changes = self._journal.append(changes, tag).last_written()
        id_filter = KeyFilter(new_changes, ["doc_id"])
        base_rows = id_filter(self.snapshot)
        to_replay = new_changes
        if self._chunks.exists:
            start_chunks = new_changes.groupBy("doc_id").agg(
                *to_aliased_columns(start="min(chunk)")
            )
            start_chunks, stats = staging.measure(
                start_chunks, first="coalesce(min(start), 0)"
            )
            recent_changes = self._journal.read_matching(id_filter).filter(
                f"chunk >= {stats['first']}"
            )
            to_replay = (
                lookup(recent_changes, start_chunks, ["doc_id"], "inner")
                .filter("chunk >= start")
                .drop("start")
                .distinct()
            )
            prior_net = lookup(
                self._chunks.read_matching(id_filter), start_chunks, ["doc_id"], "inner"
            ).filter("chunk < start")
            base_rows = apply_net_changes(
                id_filter.prune(base_rows), combine_net_changes(prior_net, self.columns)
            )
            base_rows, to_replay = map(staging.keep, (base_rows, to_replay))
        triggered = row_versions(base_rows, to_replay, self.columns).filter(
            f"existed AND exists AND ({self.condition})"
        )
        alerts = triggered.selectExpr(
            *MESSAGE_COLUMNS, "doc_id", "msg_time", "before", "after"
        )
        self.alerts.merge(
            alerts, MESSAGE_KEY, to_replay.selectExpr(*MESSAGE_COLUMNS), tag
        )
        self._chunks.merge(
            net_changes(to_replay, self.columns, by=["doc_id", "chunk"]),
            ["doc_id", "chunk"],
            tag=tag,
        )
