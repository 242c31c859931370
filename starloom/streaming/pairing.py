"""Streaming join of newly created documents from two collections, independent of arrival order."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.expressions import quoted
from starloom.functions.values import epoch_micros
from starloom.model import TableSchema
from starloom.operators.changes.decoding import (
    POSITION,
    in_collections,
    prepare_messages,
)
from starloom.operators.changes.typed import typed_value, read_valid_changes
from starloom.operators.frames import to_aliased_columns, union_all
from starloom.operators.key_filter import KeyFilter
from starloom.runtime import Staging
from starloom.streaming.job import StreamJob


class ParentChildJoinJob(StreamJob):
    """Joins new ``child`` and ``parent`` documents on ``key`` where their creation times differ by at most ``within``.

    ``pairs`` has ``child_doc_id``, ``parent_doc_id`` and both rows as structs; an unmatched child has one row with a
    null parent until a match arrives. Only a document's first create event in log order is used. Each batch recomputes
    the join only for children in the batch and children that share a join key with a parent in the batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        destination: str,
        child: TableSchema,
        parent: TableSchema,
        key: str,
        within: timedelta,
    ):
        super().__init__(spark, destination)
        self.sides = {"child": child, "parent": parent}
        self.key = quoted(key)
        self.within_micros = within // timedelta(microseconds=1)
        self.pairs = self.table("pairs")
        self._creations = self.table("_state/creations", sort_by=["key"])

    @property
    def has_output(self) -> bool:
        return self.pairs.exists

    def process(self, messages: DataFrame, tag: str, staging: Staging) -> None:
        create_events = self._creations.append(
            self._decode(messages), tag
        ).last_written()
        children = create_events.filter("child IS NOT NULL")
        parents = create_events.filter("parent IS NOT NULL")
        if self.pairs.exists:
            children, parents = self._affected(children, parents, staging)
        pairs = self._pair(
            self._first(children, "child"), self._first(parents, "parent"), staging
        )
        self.pairs.merge(pairs, ["child_doc_id"], tag=tag)

    def _decode(self, messages: DataFrame) -> DataFrame:
        schemas = list(self.sides.values())
        valid_changes = read_valid_changes(
            prepare_messages(messages, [schema.name for schema in schemas]), schemas
        )

        def build_struct_expr(schema: TableSchema) -> str:
            values = ", ".join(
                f"{typed_value(schema, column)} AS {quoted(column)}"
                for column in schema.columns
            )
            return f"if({in_collections([schema.name])}, struct({values}), NULL)"

        created_micros = epoch_micros("source_time")
        create_events = valid_changes.filter("op = 'c'").selectExpr(
            "doc_id",
            f"{POSITION} AS position",
            f"{created_micros} AS made",
            *(
                f"{build_struct_expr(schema)} AS {side}"
                for side, schema in self.sides.items()
            ),
        )
        return create_events.selectExpr(
            "*", f"coalesce(child.{self.key}, parent.{self.key}) AS key"
        )

    def _affected(
        self, children: DataFrame, parents: DataFrame, staging: Staging
    ) -> tuple[DataFrame, DataFrame]:
        """Return all stored create events for children whose matches may change and for their candidate parents."""

        def read_events(side: str, column: str, matching: DataFrame) -> DataFrame:
            key_filter = KeyFilter(matching.filter(f"{column} IS NOT NULL"), [column])
            return staging.keep(
                self._creations.read_matching(key_filter).filter(f"{side} IS NOT NULL")
            )

        # A parent's earlier create event can supersede a later one with a different join key, so check all its keys.
        stored_children = read_events(
            "child", "key", matching=read_events("parent", "doc_id", matching=parents)
        )
        affected = read_events(
            "child", "doc_id", matching=union_all([children, stored_children])
        )
        return affected, read_events(
            "parent", "doc_id", matching=read_events("parent", "key", matching=affected)
        )

    @staticmethod
    def _first(create_events: DataFrame, side: str) -> DataFrame:
        earliest = create_events.groupBy("doc_id").agg(
            *to_aliased_columns(first=f"min(struct(position, key, made, {side}))")
        )
        return earliest.selectExpr(
            f"doc_id AS {side}_doc_id",
            f"first.key AS {side}_key",
            f"first.made AS {side}_made",
            f"first.{side}",
        )

    def _pair(
        self, children: DataFrame, parents: DataFrame, staging: Staging
    ) -> DataFrame:
        """Join on the key and a time bucket, so rows with a hot key are only compared with rows close in time.

        An inner join is used so that adaptive query execution can split skewed partitions on either side.
        """
        bucket_micros = max(self.within_micros, 1)
        buckets_expr = f"sequence(parent_made div {bucket_micros} - 1, parent_made div {bucket_micros} + 1)"
        bucketed_parents = parents.selectExpr("*", f"explode({buckets_expr}) AS slot")
        join_condition = f"""child_key = parent_key AND child_made div {bucket_micros} = slot
                   AND abs(child_made - parent_made) <= {self.within_micros}"""
        joined = children.join(bucketed_parents, F.expr(join_condition))
        pairs = staging.keep(
            joined.select("child_doc_id", "parent_doc_id", "child", "parent")
        )
        unmatched = children.join(
            pairs.select("child_doc_id").distinct(), "child_doc_id", "left_anti"
        )
        return pairs.unionByName(
            unmatched.select("child_doc_id", "child"), allowMissingColumns=True
        )
