"""Filter a table by a batch's keys when the table is too large to shuffle for every batch."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.expressions import quoted_list, quoted
from starloom.operators.skew import null_safe_join

# At eight bytes per hash, this limits the broadcast to a few hundred megabytes.
MAX_BROADCAST_KEYS = 10_000_000

_KEY_RANGES = 32
_PRUNABLE_TYPES = {"bigint", "binary", "int", "string"}


class KeyFilter:
    """Null-safe filter for rows whose ``keys`` occur in ``batch_df``, which should be materialized.

    If ``batch_df`` is small enough, its key hashes are broadcast to prefilter the table during the scan, so only
    candidate rows reach the exact semi join. Otherwise that join does all the filtering. ``batch_df`` is counted
    unless ``row_count`` is given.
    """

    def __init__(
        self, batch_df: DataFrame, keys: Sequence[str], row_count: int | None = None
    ):
        self.keys = list(keys)
        self.wanted = batch_df.select(*map(quoted, keys))
        self._row_count = row_count

    def __call__(self, rows: DataFrame) -> DataFrame:
        return self.confirm(self.thin_out(rows))

    def prune(self, rows: DataFrame) -> DataFrame:
        """Apply a range filter on the first key column so Parquet can skip pages. May return false positives."""
        first_key_dtype = self.wanted.dtypes[0]
        return (
            rows.filter(self._in_ranges)
            if first_key_dtype[1] in _PRUNABLE_TYPES and first_key_dtype in rows.dtypes
            else rows
        )

    def thin_out(self, rows: DataFrame) -> DataFrame:
        """Prefilter rows against the broadcast key hashes without a shuffle. May return false positives."""
        # Equal values of different types have different hashes.
        if not self._is_small or not set(self.wanted.dtypes) <= set(rows.dtypes):
            return rows
        hash_expr = f"xxhash64({quoted_list(self.keys)})"
        hashes_df = F.broadcast(self.wanted.selectExpr(f"{hash_expr} AS `wanted-hash`"))
        return rows.join(hashes_df, F.expr(f"{hash_expr} = `wanted-hash`"), "left_semi")

    def confirm(self, rows: DataFrame) -> DataFrame:
        """Return only the rows whose keys match exactly, using a null-safe semi join."""
        return null_safe_join(rows, self.wanted.distinct(), self.keys, "left_semi")

    @cached_property
    def _is_small(self) -> bool:
        return (
            self.wanted.count() if self._row_count is None else self._row_count
        ) <= MAX_BROADCAST_KEYS

    @cached_property
    def _in_ranges(self) -> Column:
        """A predicate covering all batch keys with a fixed number of ranges of roughly equal key count.

        With few keys, each range is a single value.
        """
        key_col = F.col(quoted(self.keys[0]))
        partitioned_df = self.wanted.select(key_col).repartitionByRange(
            _KEY_RANGES, key_col
        )
        ranges = (
            partitioned_df.groupBy(F.spark_partition_id())
            .agg(F.min(key_col), F.max(key_col))
            .collect()
        )
        return reduce(
            or_,
            (key_col.between(low, high) for _, low, high in ranges),
            key_col.isNull(),
        )
