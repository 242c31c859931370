"""Write pages to WARC 1.1 files (ISO 28500), one gzip member per record, and read records back by byte range.

A *capture* is a row that locates a page's record: ``page_id``, ``url``, ``file``, ``offset`` and ``length``.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import chunk_by_size
from starloom.llm.members import MemberReader, MemberWriter
from starloom.llm.scratch import Checkpoint
from starloom.operators.frames import to_aliased_columns
from starloom.operators.skew import lookup, get_shuffle_partitions

CAPTURE_COLUMNS = (
    "page_id bigint, url string, file string, offset bigint, length bigint"
)
CAPTURE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "target_uri": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_READ_BYTES = 4 << 20


def write_records(
    pages: DataFrame, folder: str, captured_at: datetime, file_bytes: int = 256 << 20
) -> DataFrame:
    """Write one record per row to files of up to about ``file_bytes``, and return the captures.

    The payload is the full ``html`` in UTF-8, or empty if it is null. Payloads are deduplicated: the page with the
    lowest ``page_id`` is written as a response and the others as revisits of it. Null ids sort last; rows that tie for
    the lowest id are all responses. A null ``url`` is written as 'about:blank'. Other columns are ignored, and empty
    input produces no files.

    The captures define which files belong to the archive. A retried task can leave orphan files alongside them.
    """
    df = pages.selectExpr(
        "CAST(page_id AS bigint) AS page_id",
        "url",
        "binary(coalesce(html, '')) AS payload",
    )
    df = df.selectExpr(
        "*",
        "unhex(sha1(payload)) AS digest",
        f"coalesce(page_id, {2**63 - 1}L) AS page_order",
    )
    digests = df.drop("payload")
    digest_groups = digests.groupBy("digest").agg(
        *to_aliased_columns(
            original="min(struct(page_order, page_id, url))", pages="count(*)"
        )
    )
    revisits = lookup(
        digests, digest_groups.filter("pages > 1"), ["digest"], "inner"
    ).filter("page_order > original.page_order")

    # Join on page as well as digest to avoid skew: otherwise all duplicates of a payload would go to one task.
    with Checkpoint(
        revisits.select("page_order", "digest", "original").distinct()
    ) as revisits:
        date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        records = df.join(revisits.rows, ["page_order", "digest"], "left")
        return Checkpoint(
            records.mapInArrow(
                partial(_write_warc_files, folder, date, file_bytes), CAPTURE_COLUMNS
            )
        ).rows


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """Read each capture's record: ``page_id``, ``target_uri``, ``record_type`` and the payload size and digest.

    A response includes its ``payload``, which is verified against the digest. A revisit has the ``page_id`` of the
    response in ``refers_to`` instead. The digest is Base32-encoded SHA-1.
    """
    partitioned = captures.repartition(
        get_shuffle_partitions(captures), "file", F.expr(f"offset div {_READ_BYTES}")
    )
    schema = """page_id bigint, target_uri string, record_type string, refers_to bigint, payload_bytes bigint,
                 payload_digest string, payload binary"""
    ordered = partitioned.select("file", "offset", "length").sortWithinPartitions(
        "file", "offset"
    )
    return ordered.mapInArrow(partial(_read, folder), schema)


def _build_message(
    first_line: str, headers: Mapping[str, object], body: bytes = b""
) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
        "",
        "",
    ]
    return "\r\n".join(lines).encode() + body


def _parse_message(message: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = message.partition(b"\r\n\r\n")
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:]), body


def _build_record(headers: Mapping[str, object], block: bytes) -> bytes:
    return (
        _build_message("WARC/1.1", {**headers, "Content-Length": len(block)}, block)
        + b"\r\n\r\n"
    )


def _record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts)).urn}>"


def _target_uri(url: str | None) -> str:
    return quote(url, safe=_URI_PUNCTUATION) if url else "about:blank"


def _build_warcinfo_record(first_page: dict, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(
            date, "warcinfo", first_page["page_id"], first_page["digest"]
        ),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _build_record(
        headers, b"software: starloom\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(page: dict, date: str) -> bytes:
    original = page["original"]
    payload = page["payload"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(
            date, page["page_id"], page["url"], page["digest"]
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(page['digest']).decode()}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                date, original["page_id"], original["url"], page["digest"]
            ),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    return _build_record(
        headers,
        _build_message("HTTP/1.1 200 OK", http_headers, b"" if original else payload),
    )


def _parse_record(record: bytes) -> dict:
    headers, body = _parse_message(record)
    http_headers, payload = _parse_message(body[: int(headers["Content-Length"])])
    is_response = headers["WARC-Type"] == "response"
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    if (
        is_response
        and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest
    ):
        raise ValueError(
            f"the payload of {headers['WARC-Record-ID']} does not match its digest"
        )
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "page_id": page_id,
        "target_uri": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "refers_to": refers_to,
        "payload_bytes": int(http_headers["Content-Length"]),
        "payload_digest": digest,
        "payload": payload if is_response else None,
    }


def _write_warc_files(
    folder: str, date: str, file_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = (page for batch in batches for page in batch.to_pylist())
    for first_page in pages:
        writer = MemberWriter(folder, ".warc.gz")
        captures = []
        writer.append(_build_warcinfo_record(first_page, date))
        for page in chain([first_page], pages):
            captures.append(
                (
                    page["page_id"],
                    page["url"],
                    *writer.append(_build_page_record(page, date)),
                )
            )
            if writer.size >= file_bytes:
                break
        page_ids, urls, offsets, lengths = zip(*captures)
        yield pa.record_batch(
            [page_ids, urls, [writer.publish()] * len(captures), offsets, lengths],
            schema=CAPTURE_SCHEMA,
        )


def _read(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    reader = MemberReader(folder)
    for batch in batches:
        for chunk in chunk_by_size(batch["length"].to_numpy(), _READ_BYTES):
            records = [
                _parse_record(reader.read(*capture.values()))
                for capture in batch[chunk].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
