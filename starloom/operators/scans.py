"""Skew-resistant window functions that avoid sending all rows of a hot key to a single task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from starloom.functions.expressions import quoted_list
from starloom.operators.frames import to_aliased_columns, with_columns
from starloom.operators.skew import split_by_group_size

MAX_ROWS_PER_WINDOW = 200_000


def _preceding_rows_window(partition_by: Sequence[str], order_by: str) -> str:
    return f"OVER (PARTITION BY {quoted_list(partition_by)} ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


@dataclass(frozen=True)
class NearestNonNull:
    """The nearest non-null ``value`` in preceding rows, or in following rows if ``later`` is true."""

    value: str
    later: bool = False

    def over(self, value: str, partition_by: Sequence[str], order_by: str) -> str:
        return f"last({value}, true) {_preceding_rows_window(partition_by, f'{order_by} DESC' if self.later else order_by)}"

    def summary(self, order_by: str) -> str:
        return f"{'min_by' if self.later else 'max_by'}({self.value}, if({self.value} IS NULL, NULL, {order_by}))"

    def combined(self, current_chunk: str, other_chunks: str) -> str:
        return f"coalesce({current_chunk}, {other_chunks})"


@dataclass(frozen=True)
class ExclusivePrefixSum:
    """The sum of ``value`` over preceding rows, or 0 if there are none."""

    value: str

    def over(self, value: str, partition_by: Sequence[str], order_by: str) -> str:
        return f"coalesce(sum({value}) {_preceding_rows_window(partition_by, order_by)}, 0)"

    def summary(self, order_by: str) -> str:
        return f"sum({self.value})"

    def combined(self, current_chunk: str, other_chunks: str) -> str:
        return f"{current_chunk} + {other_chunks}"


def ordered_scan(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: str,
    chunk: str,
    /,
    **columns: NearestNonNull | ExclusivePrefixSum,
) -> DataFrame:
    """Add window ``columns`` partitioned by ``keys``. ``rows`` is read several times, so it should be materialized.

    ``order_by`` must be a column that is unique within a key, and ``chunk`` an expression that is non-decreasing in
    that order. Keys and chunks must not be null. Most keys use a regular window. Hot keys use one window per chunk,
    and values from other chunks are carried over through one summary row per chunk.
    """
    regular_rows, hot_rows = split_by_group_size(rows, keys, MAX_ROWS_PER_WINDOW)
    regular_result = with_columns(
        regular_rows,
        **{
            name: scan.over(scan.value, keys, order_by)
            for name, scan in columns.items()
        },
    )
    if hot_rows is None:
        return regular_result

    chunk_keys = [*keys, "scan_chunk"]
    summary_exprs = {}
    carry_exprs = {}
    result_exprs = {}
    for name, scan in columns.items():
        summary_exprs[name] = scan.summary(order_by)
        carry_exprs[name] = scan.over(name, keys, "scan_chunk")
        result_exprs[name] = scan.combined(
            scan.over(scan.value, chunk_keys, order_by), name
        )
    chunked = with_columns(hot_rows, scan_chunk=chunk)
    carry_values = with_columns(
        chunked.groupBy(*chunk_keys).agg(*to_aliased_columns(**summary_exprs)),
        **carry_exprs,
    )
    return regular_result.unionByName(
        with_columns(chunked.join(carry_values, chunk_keys), **result_exprs).drop(
            "scan_chunk"
        )
    )
