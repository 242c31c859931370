"""Shuffle small fixed-width records as packed *messages*, with one row per (sender, shard) pair.

With one row per record, per-row overhead would be several times the payload size and dominate the job's runtime. Shards
are ranges of a 64-bit hash. Replies list their values in request order, so they do not need to repeat the keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from starloom.llm.arrays import find_run_starts
from starloom.llm.texts import binary_column, get_utf8_buffers
from starloom.operators.skew import get_shuffle_partitions

MESSAGE_SCHEMA = "shard bigint, sender bigint, records binary"


class ShardRouter:
    """Routes one sender's records to shards by key and matches the replies back to those records."""

    def __init__(self, keys: np.ndarray, num_shards: int):
        shard_ids = ((keys >> 32) * num_shards >> 32).astype(
            np.min_scalar_type(num_shards)
        )
        self._order = np.argsort(shard_ids, kind="stable")
        self._firsts = find_run_starts(shard_ids[self._order])
        self._shards = shard_ids[self._order[self._firsts]].astype(np.int64)

    def send(self, sender: int, records: np.ndarray) -> pa.RecordBatch:
        payloads = binary_column(
            records.take(self._order), np.append(self._firsts, len(records))
        )
        return pa.record_batch(
            {
                "shard": self._shards,
                "sender": np.full(len(payloads), sender),
                "records": payloads,
            }
        )

    def receive(self, replies: pa.Table, dtype: np.dtype) -> np.ndarray:
        """Return one reply value per sent record, in the original record order."""
        values = np.empty(len(self._order), dtype)
        values[self._order] = unpack_records(replies.sort_by("shard")["records"], dtype)
        return values


def make_records(dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Build a structured array from the given fields, zero-filling the rest."""
    records = np.zeros(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def unpack_records(payloads: pa.Array | pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Concatenate binary payloads into a read-only array of records."""
    return get_utf8_buffers(pa.chunked_array(payloads).combine_chunks())[0].view(dtype)


def build_replies(
    requests: pa.Table, request_dtype: np.dtype, values: np.ndarray
) -> pa.Table:
    """Build reply messages with one value for each record in ``requests``."""
    _, byte_offsets = get_utf8_buffers(requests["records"].combine_chunks())
    payloads = binary_column(values, byte_offsets // request_dtype.itemsize)
    return requests.select(["shard", "sender"]).append_column("records", payloads)


def single_row_table(**columns: int | np.ndarray) -> pa.Table:
    """Build a single-row table, serializing array values to bytes."""
    return pa.table(
        {
            name: [value.tobytes() if np.ndim(value) else value]
            for name, value in columns.items()
        }
    )


def flat_map_messages(
    df: DataFrame, build_messages: Callable[[pa.RecordBatch], pa.RecordBatch]
) -> DataFrame:
    """Call ``build_messages`` on each row, passed as a single-row batch, and return all resulting messages."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            build_messages(batch.slice(i, 1))
            for batch in batches
            for i in range(len(batch))
        )

    return df.mapInArrow(map_partition, MESSAGE_SCHEMA)


def group_by_key(df: DataFrame, key: str, num_keys: int) -> GroupedData:
    """Repartition and group by ``key``, using ``num_keys`` partitions capped at the session's shuffle partition count."""
    return df.repartition(
        max(1, min(num_keys, get_shuffle_partitions(df))), key
    ).groupBy(key)


def cogroup_apply(
    left: DataFrame,
    right: DataFrame,
    key: str,
    num_keys: int,
    combine: Callable[..., pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames by ``key``, which has ``num_keys`` distinct values, and apply ``combine`` to each cogroup."""
    left = group_by_key(left, key, num_keys)
    right = group_by_key(right, key, num_keys)
    return left.cogroup(right).applyInArrow(
        lambda left_group, right_group: combine(left_group, right_group), schema
    )
