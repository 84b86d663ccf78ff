"""Tests for WARC round trips and for reading handcrafted or deliberately corrupted archives."""

import base64
import gzip
import hashlib
import io
import random

import pytest
from pyspark.sql import functions as F

from tests.building import make_df, collect_sorted
from tests.llm.corpus import EDGE_CASE_TEXTS, PAGES_SCHEMA, with_conflicting_columns
from tillroll.llm import warc_records
from tillroll.llm.warc import read_warc, resolve_revisits, write_warc
from tillroll.llm.warc_records import (
    CorruptRecordError,
    iter_gzip_members,
    parse_record,
)

HTTP_HEADERS = b"HTTP/1.1 200 OK\r\nServer: test\r\n\r\n"


def make_legacy_record(
    payload: bytes, length_error: int = 0, digest_of: bytes | None = None
) -> bytes:
    """Build a record in the format of older crawlers: WARC 1.0, a folded header and a base32 SHA-1 digest."""
    digest = base64.b32encode(hashlib.sha1(digest_of or payload).digest()).decode()
    header = (
        "WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI:\r\n http://a.example/\r\n"
        f"Content-Type: application/http; msgtype=response\r\nWARC-Payload-Digest: sha1:{digest}\r\n"
        f"Content-Length: {len(HTTP_HEADERS + payload) + length_error}\r\n\r\n"
    )
    return header.encode() + HTTP_HEADERS + payload + b"\r\n\r\n"


@pytest.mark.parametrize("read_bytes", [1, 7, 2**16])
def test_reads_gzip_members_across_buffer_boundaries(monkeypatch, read_bytes):
    monkeypatch.setattr(warc_records, "READ_BYTES", read_bytes)
    contents = [b"", b"short", random.Random(0).randbytes(3000), b"a" * 100_000]
    members = [gzip.compress(content) for content in contents]
    offsets = [sum(map(len, members[:i])) for i in range(4)]
    assert list(iter_gzip_members(io.BytesIO(b"".join(members)))) == list(
        zip(offsets, contents)
    )
    corrupt_archive = (
        members[1]
        + members[2][:900]
        + members[3]
        + b"junk"
        + members[1]
        + members[3][:-3]
    )
    actual = [content for _, content in iter_gzip_members(io.BytesIO(corrupt_archive))]
    assert actual == [b"short", None, contents[3], None, b"short", None]


@pytest.mark.parametrize("unit", [make_legacy_record(b"text"), b"no record at all "])
def test_member_buffering_is_bounded_by_declared_record_length(monkeypatch, unit):
    monkeypatch.setattr(warc_records, "READ_BYTES", 64)
    large_record = make_legacy_record(b"a" * 3 * warc_records.HEAD_BYTES)
    archive = gzip.compress(unit * (2**24 // len(unit))) + gzip.compress(large_record)
    (_, oversized_member), (_, valid_member) = iter_gzip_members(io.BytesIO(archive))
    assert (
        len(oversized_member) < 2 * warc_records.HEAD_BYTES
        and valid_member == large_record
    )
    with pytest.raises(CorruptRecordError):
        parse_record(oversized_member)


def test_parses_payload_containing_embedded_record():
    payload = b"\r\n\r\n" + make_legacy_record(b"inner")
    record = parse_record(make_legacy_record(payload))
    assert record.headers["warc-target-uri"] == "http://a.example/"
    assert (record.http_head, record.payload) == (HTTP_HEADERS, payload)


@pytest.mark.parametrize(
    ("member", "reason"),
    [
        (b"GET / HTTP/1.1\r\n\r\n", "no WARC header"),
        (make_legacy_record(b"text", length_error=1), "content length"),
        (make_legacy_record(b"text", length_error=-1), "content length"),
        (make_legacy_record(b"text", digest_of=b"other"), "payload digest"),
        (
            gzip.decompress(warc_records.compress_record({}, b"text", 1)).replace(
                b"text", b"tent"
            ),
            "block digest",
        ),
    ],
    ids=["foreign", "too long", "too short", "payload", "block"],
)
def test_corrupt_record_error_includes_reason(member, reason):
    with pytest.raises(CorruptRecordError, match=reason):
        parse_record(member)


def test_corrupt_records_raise_in_strict_mode_and_are_reported_otherwise(
    spark, tmp_path
):
    members = [
        make_legacy_record(b"first"),
        make_legacy_record(b"second", digest_of=b"other"),
        make_legacy_record(b"third"),
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, members)))
    rows = collect_sorted(
        read_warc(spark, tmp_path, strict=False), "offset", "payload", "damage"
    )
    assert [row[1:] for row in rows] == [
        (b"first", None),
        (None, "wrong payload digest"),
        (b"third", None),
    ]
    with pytest.raises(Exception, match=f"wrong payload digest at byte {rows[1][0]}"):
        read_warc(spark, tmp_path).collect()


def test_round_trip_preserves_payloads_and_deduplicates_large_ones(
    spark, split_up, tmp_path
):
    htmls = [*EDGE_CASE_TEXTS, *["é" * 50] * 40, *["é" * 49 + "e"] * 2]
    pages = make_df(
        spark,
        [
            (page_id, "http://a.example/é\r\nX: y", html)
            for page_id, html in enumerate(htmls)
        ],
        PAGES_SCHEMA,
    )
    output_dir = tmp_path / "a crawl 100%"
    files = write_warc(with_conflicting_columns(pages), output_dir, file_bytes=2000)
    assert files.count() == len(list(output_dir.glob("*.warc.gz"))) > 3
    assert files.agg(F.sum("records")).first()[0] == len(htmls)

    records = read_warc(spark, output_dir).withColumn(
        "page_id", F.col("headers")["warc-page-id"].cast("int")
    )
    resolved = resolve_revisits(records, "page_id", "payload")
    assert collect_sorted(resolved, "page_id", "original.payload") == list(
        enumerate((html or "").encode() for html in htmls)
    )
    revisits = collect_sorted(
        resolved.filter("record_type = 'revisit'"),
        "page_id",
        "original.page_id",
        "payload",
    )
    assert revisits == [
        (12, 11, b""),
        *((page_id, 13, b"") for page_id in range(14, 53)),
    ]
    assert collect_sorted(records.select("url").distinct()) == [
        ("http://a.example/é%0D%0AX:%20y",)
    ]


def test_ignores_failed_attempt_files_and_refuses_to_overwrite(spark, tmp_path):
    (tmp_path / "_failed.warc.gz.open").write_bytes(
        gzip.compress(make_legacy_record(b"stale"))
    )
    pages = make_df(spark, [(None, None, None)], PAGES_SCHEMA)
    write_warc(pages, tmp_path)
    assert collect_sorted(read_warc(spark, tmp_path), "url", "payload") == [
        ("about:blank", b"")
    ]
    with pytest.raises(FileExistsError):
        write_warc(pages, tmp_path)
