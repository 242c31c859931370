"""A two-level index from URLs to captures, modelled on the ZipNum indexes used by web archives.

Captures are sorted by a key that starts with the reversed host, so a site and its subdomains are stored together. The
sorted lines are compressed into gzip *blocks*. A sparse *block index* records the first key, last key and byte range of
each block, so a lookup is a binary search followed by one range read.

No process has to load the whole block index. The data is range-partitioned by key into shard files, each ending with
its own block index, and a manifest with one row per shard records where those block indexes are stored.
"""

from __future__ import annotations

import json
import math
import sys
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from itertools import batched
from operator import itemgetter
from typing import Literal

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from starloom.functions.expressions import literal
from starloom.llm.members import MemberReader, MemberWriter
from starloom.llm.warc import CAPTURE_SCHEMA, CAPTURE_COLUMNS
from starloom.operators.skew import get_shuffle_partitions

Scope = Literal["exact", "prefix", "domain"]

# Caps the size of the shard manifest, which is broadcast. Beyond this limit, shards grow larger instead.
MAX_SHARDS = 100_000

# A key range and the location of its gzip member: either a block or a shard's block index.
_SPAN_COLUMNS = "first string, last string, file string, offset bigint, length bigint"
_BLOCK_LOOKUP = pa.struct(
    {
        "low": pa.string(),
        "high": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_ROWS_PER_BATCH = 10_000


def build_index(
    captures: DataFrame,
    folder: str,
    block_lines: int = 1000,
    shard_lines: int = 1_000_000,
) -> None:
    """Write an index of the captures to ``folder``, which must not already contain one.

    Rows are range-partitioned by key, file and offset, so the captures of one host or even one URL can span many shards.
    """
    num_shards = max(
        math.ceil(captures.count() / shard_lines),
        captures.sparkSession.sparkContext.defaultParallelism,
    )
    keyed_df = captures.selectExpr(f"{url_key('url')} AS key", *CAPTURE_SCHEMA.names)
    sort_columns = ["key", "file", "offset"]
    sorted_df = keyed_df.repartitionByRange(
        min(num_shards, MAX_SHARDS), *sort_columns
    ).sortWithinPartitions(*sort_columns)
    sorted_df.mapInArrow(
        partial(_write_shard, folder, block_lines), _SPAN_COLUMNS
    ).write.parquet(f"{folder}/shards")


def find_captures(urls: DataFrame, folder: str, scope: Scope = "exact") -> DataFrame:
    """Look up the captures for each ``url`` by exact match, URL prefix, or domain (including subdomains).

    URLs are deduplicated by key, and unknown URLs return no rows. A null URL matches captures that have no URL.
    """
    spark = urls.sparkSession
    spans = spark.read.schema(_SPAN_COLUMNS).parquet(f"{folder}/shards").collect()
    shards = spark.sparkContext.broadcast(sorted(map(tuple, spans)))
    key_ranges = _key_ranges(urls, scope).distinct().orderBy("low")
    block_lookups = key_ranges.mapInArrow(
        partial(_find_blocks, folder, shards),
        "low string, high string, file string, offset bigint, length bigint",
    )
    sorted_lookups = block_lookups.repartition(
        get_shuffle_partitions(block_lookups), "file", "offset"
    ).sortWithinPartitions("file", "offset")
    return sorted_lookups.mapInArrow(partial(_search_blocks, folder), CAPTURE_COLUMNS)


def url_key(url: str) -> str:
    """An expression for the sort key: ``https://www.Example.com/A?b=1&a=2#c`` gives ``com,example)/a?a=2&b=1``.

    Scheme, user, a leading 'www', the default ports and the fragment are dropped, and parameters are sorted.
    """
    port, path, query = (_extract_url_part(url, group) for group in (2, 3, 4))
    sorted_query = f"array_join(sort_array(split(nullif({query}, ''), '&')), '&')"
    key = f"""concat({_reversed_host(url)}, if({port} IN (':', ':80', ':443'), '', {port}), ')',
                     concat_ws('?', coalesce(nullif({path}, ''), '/'), {sorted_query}))"""
    return _escape_spaces(key)


def _extract_url_part(url: str, group: int) -> str:
    pattern = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(?:www\d*\.)?([^/?#:]*)([^/?#]*)([^?#]*)\??([^#]*)"
    return f"regexp_extract(lower(coalesce({url}, '')), {literal(pattern)}, {group})"


def _reversed_host(url: str) -> str:
    return f"array_join(reverse(split({_extract_url_part(url, 1)}, '[.]')), ',')"


def _escape_spaces(key: str) -> str:
    """Replace spaces and control characters with ``%20``, because a space delimits the key in an index line."""
    return f"regexp_replace({key}, {literal(r'[\x00-\x20]')}, '%20')"


def _key_ranges(urls: DataFrame, scope: Scope) -> DataFrame:
    """Return the key ranges to scan, with inclusive ``low`` and ``high`` bounds."""
    host = _escape_spaces(_reversed_host("url"))
    lower_bound_exprs = {
        "exact": url_key("url"),
        "prefix": url_key("url"),
        "domain": f"explode(transform(array(')', ',', ':'), mark -> concat({host}, mark)))",
    }
    upper_bound_suffix = "" if scope == "exact" else chr(sys.maxunicode)
    return urls.selectExpr(f"{lower_bound_exprs[scope]} AS low").selectExpr(
        "low", f"concat(low, {literal(upper_bound_suffix)}) AS high"
    )


def _find_overlapping_spans(
    spans: Sequence[Sequence], low: str, high: str
) -> Sequence[Sequence]:
    """Binary-search sorted ``(first_key, last_key, ...)`` spans for those that overlap ``[low, high]``."""
    return spans[
        bisect_left(spans, low, key=itemgetter(1)) : bisect_right(
            spans, high, key=itemgetter(0)
        )
    ]


def _write_shard(
    folder: str, block_lines: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    writer, block_index = None, []
    for block in batched(
        (capture for batch in batches for capture in batch.to_pylist()), block_lines
    ):
        writer = writer or MemberWriter(folder, ".cdxj.gz")
        keys = [capture.pop("key") for capture in block]
        lines = "".join(
            f"{key} {json.dumps(capture)}\n" for key, capture in zip(keys, block)
        )
        block_index.append((keys[0], keys[-1], *writer.append(lines.encode())))
    if writer:
        offset, length = writer.append(json.dumps(block_index).encode())
        span = {
            "first": block_index[0][0],
            "last": block_index[-1][1],
            "file": writer.publish(),
        }
        yield pa.RecordBatch.from_pylist([span | {"offset": offset, "length": length}])


def _find_blocks(
    folder: str, shards: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    reader = MemberReader(folder)
    read_block_index = lru_cache(4)(
        lambda *location: json.loads(reader.read(*location))
    )
    block_lookups = (
        (low, high, file, offset, length)
        for batch in batches
        for low, high in zip(batch["low"].to_pylist(), batch["high"].to_pylist())
        for _, _, file, *byte_range in _find_overlapping_spans(shards.value, low, high)
        for _, _, offset, length in _find_overlapping_spans(
            read_block_index(file, *byte_range), low, high
        )
    )
    for rows in batched(block_lookups, _ROWS_PER_BATCH):
        yield pa.RecordBatch.from_struct_array(pa.array(rows, _BLOCK_LOOKUP))


def _search_blocks(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    reader = MemberReader(folder)

    @lru_cache(1)
    def read_block(*location: str | int) -> list[tuple[str, str, str]]:
        lines = (
            line.split(" ", 1)
            for line in reader.read(*location).decode().split("\n")[:-1]
        )
        return [(key, key, capture) for key, capture in lines]

    captures = (
        json.loads(capture)
        for batch in batches
        for low, high, *location in zip(*batch.to_pydict().values())
        for _, _, capture in _find_overlapping_spans(read_block(*location), low, high)
    )
    for rows in batched(captures, _ROWS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(rows, CAPTURE_SCHEMA)
