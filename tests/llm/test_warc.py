"""Tests for derived WARC records and file I/O. Sites are fictional; some records are deliberately corrupt."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
from collections import Counter

import pyarrow as pa
import pytest

from auditloom.llm import corpus, warc_records
from auditloom.llm.html_text import parse_page
from auditloom.llm.warc import derive_records
from auditloom.llm.warc_files import read_archives, write_archives
from auditloom.operators.relational import create_local_df
from tests.llm.corpora import LONG_TEXT

HTML = (
    '<!DOCTYPE html><title>Caf&eacute;</title><script>var t="</p>";</script><!-- <p>no -->'
    "<p>One <b>bo</b>ld\n line<br>2 < 3 "
    "<a title='a>b' HREF=\"/x?a=1&amp;b=2\">link</a><img src=i.png>"
)
EXPECTED_TEXT = "Café\nOne bold line\n2 < 3 link"


def sha1(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def response(
    number: int, payload: bytes, *http_headers: str, kind: str = "response"
) -> bytes:
    http_headers = http_headers or ("Content-Type: text/html",)
    block = "\r\n".join(["HTTP/1.1 200 OK", *http_headers, "", ""]).encode() + payload
    warc_header = (
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:test:{number}>\r\n"
        f"WARC-Date: 2026-01-01T00:00:00Z\r\nWARC-Target-URI: https://example.org/{number}\r\n"
        f"WARC-Block-Digest: {sha1(block)}\r\nWARC-Payload-Digest: {sha1(payload)}\r\n"
        f"X-Note: folded\r\n over two lines\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return warc_header.encode() + block


def make_warc_df(spark, records):
    return create_local_df(
        spark, [(record, "x") for record in records], "record binary, problem string"
    )


def split(record: bytes) -> tuple[dict[str, str], bytes]:
    warc_header, _, block = bytes(record).partition(b"\r\n\r\n")
    fields = dict(
        line.split(": ", 1) for line in warc_header.decode().split("\r\n")[1:]
    )
    assert (fields["Content-Length"], fields["WARC-Block-Digest"]) == (
        str(len(block)),
        sha1(block),
    )
    return fields, block


def test_parse_page_extracts_visible_text_title_and_links():
    assert parse_page(HTML) == (
        EXPECTED_TEXT,
        "Café",
        [("a", "/x?a=1&b=2"), ("img", "i.png")],
    )
    assert (
        parse_page("<style>never closed<p>text").text
        == parse_page("<a " * 50_000).text
        == ""
    )


def test_derived_records_are_linked_and_preserve_source_headers_and_digests(spark):
    source = response(1, HTML.encode(), "Content-Type: text/html", "Vary: a", "Vary: b")
    derived = derive_records(make_warc_df(spark, [source])).collect()
    metadata, conversion = (split(row.record) for row in derived)
    assert (metadata[0]["WARC-Type"], conversion[0]["WARC-Type"]) == (
        "metadata",
        "conversion",
    )
    assert metadata[0]["WARC-Concurrent-To"] == conversion[0]["WARC-Record-ID"]
    assert metadata[0]["WARC-Record-ID"] != conversion[0]["WARC-Record-ID"]
    for fields, _ in (metadata, conversion):
        assert fields["WARC-Refers-To"] == "<urn:test:1>"
        assert fields["WARC-Target-URI"] == "https://example.org/1"
        assert fields["WARC-Source-Payload-Digest"] == sha1(HTML.encode())
        assert fields["WARC-Source-Block-Digest"] == sha1(
            source.partition(b"\r\n\r\n")[2]
        )
    assert conversion[1].decode() == EXPECTED_TEXT
    metadata_json = json.loads(metadata[1])
    assert len(metadata_json["warc_headers"]) == 8
    assert ["X-Note", "folded over two lines"] in metadata_json["warc_headers"]
    assert metadata_json["http_headers"][1:] == [["Vary", "a"], ["Vary", "b"]]
    assert (metadata_json["title"], metadata_json["problem"]) == ("Café", None)


def test_derive_records_handles_edge_cases_and_malformed_records(spark):
    compressed = gzip.compress("<p>Grüße".encode("latin-1"))
    chunked = b"5\r\n%s\r\n%x\r\n%s\r\n0\r\n\r\n" % (
        compressed[:5],
        len(compressed) - 5,
        compressed[5:],
    )
    encodings = ("Transfer-Encoding: chunked", "Content-Encoding: gzip")
    records = [
        response(1, chunked, "Content-Type: text/html; charset=ISO-8859-1", *encodings),
        response(2, b"<as is> \xff", "Content-Type: text/plain; charset=unknown"),
        response(3, b"\x89PNG", "Content-Type: image/png"),
        *[response(4, b"")] * 2,
        response(5, b"<p>original").replace(b"original", b"tampered"),
        response(6, b"not packed", "Content-Type: text/html", "Content-Encoding: br"),
        response(7, LONG_TEXT.encode()),
        response(8, b"", kind="request"),
        response(9, b"<p>cut off")[:-3],
        *(b"WARC/1.0\r\n\r\n", b"rubbish", b"", None),
    ]
    rows = derive_records(make_warc_df(spark, records)).collect()
    conversions = (row for row in rows if row.record_type == "conversion")
    texts = {row.refers_to: split(row.record)[1].decode() for row in conversions}
    expected = {1: "Grüße", 2: "<as is> \ufffd", 4: "", 5: "tampered", 7: LONG_TEXT}
    assert texts == {f"<urn:test:{number}>": text for number, text in expected.items()}
    assert sum(row.record_type == "metadata" for row in rows) == 8
    assert (
        len({bytes(row.record) for row in rows if row.refers_to == "<urn:test:4>"}) == 2
    )
    assert Counter((row.refers_to, row.problem) for row in rows if row.problem) == {
        ("<urn:test:5>", "digest mismatch"): 2,
        ("<urn:test:6>", "can't unpack the br payload"): 1,
        (None, "cut off"): 1,
        (None, "no valid Content-Length"): 1,
        (None, "not a WARC record"): 3,
    }
    assert derive_records(make_warc_df(spark, [])).count() == 0


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_archives_round_trip_byte_for_byte(spark, tmp_path, configure, compression):
    configure({"spark.sql.files.maxPartitionBytes": "1500"})
    payloads = [
        bytes(range(256)),
        response(0, b"an archive in a page") + b"\r\n\r\n",
        b"WARC/",
    ]
    records = [response(number, payloads[number % 3]) for number in range(20)]
    write_archives(
        make_warc_df(spark, [*records, None]).coalesce(2),
        str(tmp_path / "out"),
        compression,
    )
    rows = read_archives(spark, str(tmp_path / "out")).collect()
    assert sorted(bytes(row.record) for row in rows) == sorted(records)


def test_multi_member_gzip_read_continues_after_invalid_bytes(spark, tmp_path):
    parts = [
        response(1, b"one") + b"\r\n\r\n",
        b"stray",
        response(2, b"two") + b"\r\n\r\n",
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, parts)))
    actual = [
        bytes(row.record).strip()
        for row in read_archives(spark, str(tmp_path)).collect()
    ]
    assert actual == [part.strip() for part in parts]


def test_uncompressed_file_is_read_in_parallel_without_shuffle(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "4000"})
    records = [response(number, HTML.encode()) for number in range(40)]
    (tmp_path / "crawl.warc").write_bytes(b"\r\n\r\n".join([*records, b""]))
    df = read_archives(spark, str(tmp_path)).selectExpr(
        "record", "spark_partition_id() AS task"
    )
    assert "Exchange" not in df._jdf.queryExecution().executedPlan().toString()
    rows = df.collect()
    assert sorted(bytes(row.record) for row in rows) == sorted(records)
    assert len({row.task for row in rows}) > 4


@pytest.mark.parametrize("lookup_bytes", [2**25, -1])
def test_nested_archive_can_span_multiple_splits(
    spark, tmp_path, configure, monkeypatch, lookup_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    monkeypatch.setattr(corpus, "MAX_LOOKUP_BYTES", lookup_bytes)
    records = [response(number, b"page") for number in range(18)]
    records[3] = response(99, b"\r\n\r\n".join(records))
    (tmp_path / "crawl.warc").write_bytes(b"\r\n\r\n".join([*records, b""]))
    (tmp_path / "small.warc").write_bytes(records[0])
    (tmp_path / "packed.warc.gz").write_bytes(gzip.compress(records[3]))
    archives_df = read_archives(spark, str(tmp_path))
    configure({"spark.sql.files.maxPartitionBytes": "700"})
    actual = [bytes(row.record) for row in archives_df.collect()]
    assert sorted(actual) == sorted([*records, records[0], records[3]])


@pytest.mark.parametrize("split_bytes", ["1500", "1m"])
def test_truncated_record_does_not_consume_following_records(
    spark, tmp_path, configure, split_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    records = [response(number, b"page") for number in range(12)]
    for number, missing_bytes in [(2, 900), (8, 50_000)]:
        records[number] = response(number, b"x" * missing_bytes)[:-missing_bytes]
    (tmp_path / "crawl.warc").write_bytes(b"\r\n\r\n".join([*records, b""]))
    rows = derive_records(read_archives(spark, str(tmp_path))).collect()
    converted_ids = {row.refers_to for row in rows if row.record_type == "conversion"}
    assert converted_ids == {
        f"<urn:test:{number}>" for number in set(range(12)) - {2, 8}
    }
    assert [row.problem for row in rows if row.problem] == ["cut off"] * 2


@pytest.mark.parametrize("codings", ["br", "zstd", "gzip", "gzip, br"])
def test_payloads_are_decompressed_up_to_size_limit(monkeypatch, codings):
    body = LONG_TEXT.encode()
    for coding in codings.split(", "):
        body = pa.compress(body, coding.replace("br", "brotli"), asbytes=True)
    message = warc_records.Message(
        "HTTP/1.1 200 OK", [("Content-Encoding", codings)], body
    )
    assert warc_records.decode_body(message) == LONG_TEXT
    monkeypatch.setattr(warc_records, "MAX_UNPACKED_BYTES", len(LONG_TEXT) - 1)
    with pytest.raises(warc_records.CorruptRecordError):
        warc_records.decode_body(message)
