"""Test that WARC files round-trip exactly and that index lookups match a full scan of the captures."""

import base64
import gzip
import hashlib
import io
from datetime import UTC, datetime
from email.parser import BytesHeaderParser

import pytest
from pyspark.errors import PythonException

from starloom.llm import queries
from starloom.llm.capture_index import build_index, find_captures, url_key
from starloom.llm.members import MemberReader, MemberWriter
from starloom.llm.warc import CAPTURE_COLUMNS, read_records, write_records
from starloom.llm.web_archive import WebArchive
from tests.llm.support import sample_dir, table
from tests.support.compare import assert_rows_equal, create_df, read_rows

PAGE_SCHEMA = "page_id bigint, url string, html string"
FIXED_TIMESTAMP = datetime(2024, 5, 1, 12, tzinfo=UTC)
EDGE_CASE_PAGES = [
    (5, "http://a.example/", "<p>same</p>"),
    (3, "https://www.a.example/#top", "<p>same</p>"),
    (None, "http://b.example/é ?\r\nWARC-Type: forged", "<p>same</p>"),
    (7, None, None),
    (8, "", ""),
    (9, "no scheme", "\r\n\r\nWARC/1.1\r\n\r\n\x00😀"),
    (9, "no scheme", "\r\n\r\nWARC/1.1\r\n\r\n\x00😀"),
    (10, "http://a.example/" + "x" * 100_000, "long " * 1_000_000),
    (None, "http://c.example", "alone"),
]


def _build_expected_records(pages):
    for page_id, _, html in pages:
        payload = (html or "").encode()
        canonical_id = min(
            (
                i
                for i, _, other_html in pages
                if (other_html or "") == (html or "") and i is not None
            ),
            default=None,
        )
        record_fields = (
            ("response", None, payload)
            if page_id == canonical_id
            else ("revisit", canonical_id, None)
        )
        yield page_id, len(payload), base64.b32encode(
            hashlib.sha1(payload).digest()
        ).decode(), *record_fields


def _read_warc_records(path):
    """Yield each record's headers by reading the file sequentially, as a standard WARC reader would."""
    stream = io.BytesIO(gzip.decompress(path.read_bytes()))
    while version := stream.readline():
        assert version == b"WARC/1.1\r\n"
        headers = BytesHeaderParser().parsebytes(
            b"".join(iter(stream.readline, b"\r\n"))
        )
        stream.read(int(headers["Content-Length"]))
        assert stream.read(4) == b"\r\n\r\n"
        yield headers


def _create_url_df(spark, *urls):
    return create_df(spark, zip(urls), "url string")


def test_all_pages_round_trip_through_index(spark, tmp_path):
    pages_df = table(
        spark, EDGE_CASE_PAGES, PAGE_SCHEMA, clashing="payload digest file key low"
    )
    archive = WebArchive(str(tmp_path))
    archive.write(pages_df, FIXED_TIMESTAMP)
    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    ]
    assert_rows_equal(
        archive.fetch(pages_df).select(*columns),
        _build_expected_records(EDGE_CASE_PAGES),
    )
    assert_rows_equal(
        archive.fetch(
            _create_url_df(spark, "A.example", "http://unknown.example")
        ).select("page_id"),
        [(3,), (5,)],
    )


def test_warc_files_are_valid_and_revisits_reference_their_response(spark, tmp_path):
    write_records(
        table(spark, EDGE_CASE_PAGES, PAGE_SCHEMA),
        str(tmp_path),
        FIXED_TIMESTAMP,
        file_bytes=900,
    )
    files = [list(_read_warc_records(path)) for path in tmp_path.iterdir()]
    assert len(files) > 3 and all(
        records[0]["WARC-Type"] == "warcinfo" for records in files
    )
    records_by_id = {
        record["WARC-Record-ID"]: record for records in files for record in records
    }
    revisits = [
        record
        for record in records_by_id.values()
        if record.get_all("WARC-Type") == ["revisit"]
    ]
    assert len(revisits) == 3
    for revisit in revisits:
        response = records_by_id[revisit["WARC-Refers-To"]]
        assert (response["WARC-Type"], response["WARC-Date"]) == (
            "response",
            "2024-05-01T12:00:00Z",
        )
        assert response["WARC-Payload-Digest"] == revisit["WARC-Payload-Digest"]


def test_writes_are_idempotent_on_task_retry(tmp_path):
    for _ in range(2):
        writer = MemberWriter(f"file:{tmp_path}", ".gz")
        members = [writer.append(content) for content in (b"one", b"two")]
        filename = writer.publish()
    assert [path.name for path in tmp_path.iterdir()] == [filename]
    assert MemberReader(str(tmp_path)).read(filename, *members[1]) == b"two"


def test_corrupted_payload_fails_digest_check(spark, tmp_path):
    [capture] = write_records(
        table(spark, EDGE_CASE_PAGES[:1], PAGE_SCHEMA), str(tmp_path), FIXED_TIMESTAMP
    ).collect()
    writer = MemberWriter(str(tmp_path), ".warc.gz")
    # Deliberately corrupt the record.
    member = writer.append(
        MemberReader(str(tmp_path)).read(*capture[2:]).replace(b"same", b"else")
    )
    with pytest.raises(PythonException, match="does not match its digest"):
        read_records(
            create_df(spark, [(5, "", writer.publish(), *member)], CAPTURE_COLUMNS),
            str(tmp_path),
        ).collect()


def test_url_keys_start_with_reversed_host(spark):
    expected_keys = {
        "https://www.Example.com/A?b=1&a=2#c": "com,example)/a?a=2&b=1",
        "http://user@blog.example.com:8080": "com,example,blog:8080)/",
        "example.org:80/a b?": "org,example)/a%20b",
        None: ")/",
    }
    assert_rows_equal(
        _create_url_df(spark, *expected_keys).selectExpr("url", url_key("url")),
        expected_keys.items(),
    )


def test_lookups_span_blocks_and_shards_and_prune_unrelated_shards(spark, tmp_path):
    urls = ["http://hot.example/"] * 100 + [
        f"http://{n % 3}.site{n % 11}.example/{n}" for n in range(200)
    ]
    captures = [(n, url, "file", n, 1) for n, url in enumerate(urls)]
    build_index(
        table(spark, captures, CAPTURE_COLUMNS),
        str(tmp_path),
        block_lines=7,
        shard_lines=30,
    )

    def assert_lookup_matches(url, scope, substring):
        assert_rows_equal(
            find_captures(_create_url_df(spark, url), str(tmp_path), scope),
            [c for c in captures if substring in c[1]],
        )

    assert_rows_equal(
        find_captures(_create_url_df(spark, *urls, "a", "zz"), str(tmp_path)), captures
    )
    assert_lookup_matches("http://site1.example/any", "domain", ".site1.")
    assert_lookup_matches("http://1.site1.example/1", "prefix", "//1.site1.example/1")
    unrelated_shards = [
        path
        for path in tmp_path.glob("*.cdxj.gz")
        if b"hot" not in gzip.decompress(path.read_bytes())
    ]
    assert 3 < len(unrelated_shards) < len(list(tmp_path.glob("*.cdxj.gz"))) - 1
    for path in unrelated_shards:
        path.write_bytes(b"")
    assert_lookup_matches("http://hot.example/", "exact", "hot")


def test_empty_archive_returns_no_records(spark, tmp_path):
    archive = WebArchive(str(tmp_path))
    archive.write(table(spark, [], PAGE_SCHEMA), FIXED_TIMESTAMP)
    assert archive.fetch(_create_url_df(spark, "http://a.example/")).isEmpty()


def test_sample_pages_round_trip(spark):
    pages = [tuple(row.values()) for row in read_rows(sample_dir(), "pages")]
    assert_rows_equal(
        queries.archived_pages(spark, sample_dir()),
        [row[:-1] for row in _build_expected_records(pages)],
    )
