"""All pages and records are synthetic test data, and some are intentionally malformed."""

import gzip
import hashlib
import json
import time
import zlib

import pyarrow as pa
import pytest

from fitloom.llm import responses, warc
from fitloom.llm.derivatives import derive_records
from fitloom.llm.jobs import archive_derivatives
from fitloom.llm.responses import parse_response

RECORDS_SCHEMA = f"headers {warc.HEADERS_SCHEMA}, block binary"
PAGE = """<!DOCTYPE html><html><head><title>Caf&eacute;
  news</title><meta name="description" content="A &amp; B"><style>p{margin:0}</style>
<script>var a = "</p><a href='/no'>";</script></head><body><!-- <p>hidden</p> --><h1>Café</h1><p>1 < 2 &lt;b&gt;,
<A title="a>b" HREF='/x?a=1&amp;b=2'>so</a> <b>it</b> goes<br>on<img src=pic.png></p><table><tr><td>a</td><td>b</td>"""
TEXT = "Café\n1 < 2 <b>,\nso it goes\non\na b"
COMPRESSORS = [
    ("gzip", gzip.compress),
    (
        "gzip",
        lambda body: gzip.compress(body[:50]) + gzip.compress(body[50:]) + b"\r\n",
    ),
    ("deflate", zlib.compress),
    ("deflate", lambda body: zlib.compress(body, wbits=-zlib.MAX_WBITS)),
    ("br", lambda body: pa.compress(body, "brotli", asbytes=True)),
    ("zstd", lambda body: pa.compress(body, "zstd", asbytes=True)),
]


def http(body, *headers):
    return (
        "\r\n".join(
            ["HTTP/1.1 200 OK", *(headers or ["Content-Type: text/html"]), "", ""]
        ).encode()
        + body
    )


def record(warc_type, name, block, *extra_headers):
    lines = [
        "WARC/1.0",
        f"WARC-Type: {warc_type}",
        f"warc-record-id: <urn:test:{name}>",
        "WARC-Date: 2024-01-02T03:04:05Z",
    ]
    lines += [
        f"WARC-Target-URI: https://example.org/{name}",
        *extra_headers,
        f"Content-Length: {len(block)}",
        "",
        "",
    ]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def make_compressed_response(content_encoding, compressed_body):
    return http(
        compressed_body,
        "Content-Type: text/html",
        f"Content-Encoding: {content_encoding}",
    )


def chunked(body):
    return b"".join(
        b"%x\r\n%s\r\n" % (len(chunk), chunk) for chunk in (body[:20], body[20:], b"")
    )


@pytest.mark.parametrize(
    "block",
    [
        http(PAGE.encode()),
        http(PAGE.encode("latin-1"), "content-type: Text/HTML; charset=ISO-8859-1"),
        http(b'<meta charset="latin-1">' + PAGE.encode("latin-1")),
        http(PAGE.encode(), "Content-Type: text/html; charset=nonsense"),
        http(PAGE.encode(), "Content-Type: text/html", "Transfer-Encoding: chunked"),
        http(
            chunked(gzip.compress(PAGE.encode())),
            *(
                "Content-Type: text/html",
                "Transfer-Encoding: chunked",
                "Content-Encoding: gzip",
            ),
        ),
    ],
    ids=[
        "plain",
        "header charset",
        "meta charset",
        "unknown charset",
        "already unchunked",
        "chunked gzip",
    ],
)
def test_page_parses_identically_across_encodings(block):
    page = parse_response(block)
    assert (page["status"], page["title"], page["text"]) == (200, "Café news", TEXT)
    assert page["links"] == [("a", "/x?a=1&b=2"), ("img", "pic.png")] and page[
        "metas"
    ] == [("description", "A & B")]


@pytest.mark.parametrize("coding, pack", COMPRESSORS)
def test_decompresses_pages_up_to_size_limit(monkeypatch, coding, pack):
    assert (
        parse_response(make_compressed_response(coding, pack(PAGE.encode())))["text"]
        == TEXT
    )
    assert "problem" in parse_response(make_compressed_response(coding, b"\xff" * 40))
    monkeypatch.setattr(responses, "MAX_INFLATED_BYTES", 1 << 20)
    assert (
        "inflates"
        in parse_response(make_compressed_response(coding, pack(b" " * (5 << 20))))[
            "problem"
        ]
    )


@pytest.mark.parametrize(
    "text",
    ["Dear reader,\r\nhello", "2024\r\nwas long", "a\r\nlist of more than ten letters"],
)
def test_already_dechunked_body_keeps_first_line(text):
    assert (
        parse_response(
            http(
                text.encode(), "Content-Type: text/plain", "Transfer-Encoding: chunked"
            )
        )["text"]
        == text
    )


def test_parses_chunk_extensions_and_truncated_chunks():
    block = http(
        b"4;name=value\r\none \r\nff\r\ntwo",
        "Content-Type: text/plain",
        "Transfer-Encoding: chunked",
    )
    assert parse_response(block)["text"] == "one two"


@pytest.mark.parametrize(
    "sent, declared",
    [("cp1252", "ISO-8859-1"), ("utf-16", "utf-8"), ("utf-8-sig", "latin1")],
)
def test_charset_detection_matches_browser_behavior(sent, declared):
    block = http(
        "“Café” – 5 €".encode(sent), f"Content-Type: text/plain; charset={declared}"
    )
    assert parse_response(block)["text"] == "“Café” – 5 €"


def test_derivatives_of_truncated_response_are_marked_truncated(documents):
    block = http(PAGE.encode())
    extra_headers = [
        ("WARC-Truncated", "length"),
        ("Content-Length", "99999"),
        ("Content-Length", str(len(block))),
    ]
    rows = [
        ([("WARC-Type", "response"), ("WARC-Record-ID", str(i)), header], block)
        for i, header in enumerate(extra_headers)
    ]
    derived = (
        derive_records(documents(rows, RECORDS_SCHEMA))
        .orderBy("warc_type", "refers_to")
        .collect()
    )
    assert [dict(row.headers).get("WARC-Truncated") for row in derived] == [
        "length",
        "unspecified",
        None,
    ] * 2


@pytest.mark.parametrize(
    "piece", ["<", "<a ", '<a "', "<!--", "<script", "<script>", "<a x='>", "&"]
)
def test_malformed_html_parses_in_linear_time(piece):
    start = time.process_time()
    assert parse_response(http(piece.encode() * 200_000))["text"] is not None
    assert time.process_time() - start < 5


def test_archive_derivatives_writes_linked_wat_and_wet_records(spark, tmp_path):
    nested = http(b"<p>" + record("response", "inner", b"") + b"long " * 1_000_000)
    records = [
        record("warcinfo", "info", b"software: none"),
        record(
            "response",
            "page",
            http(PAGE.encode()),
            "WARC-Payload-Digest: sha1:AAAA",
            "X-Note: one",
            "\ttwo",
        ),
        record("request", "asked", b"GET / HTTP/1.1\r\n\r\n"),
        record(
            "response",
            "image",
            http(b"\x89PNG", "Content-Type: image/png"),
            "WARC-Block-Digest: sha1:BBBB",
        ),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "in/b.warc").write_bytes(
        record("response", "nested", nested) + record("response", "blank", http(b""))
    )
    counts_df = archive_derivatives(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert dict(counts_df.collect()) == {"wat": 4, "wet": 3}

    derived = {}
    for row in warc.read_warc(spark, str(tmp_path / "out")).collect():
        headers = dict(row.headers)
        name = headers["WARC-Target-URI"].rpartition("/")[2]
        assert (
            headers["WARC-Refers-To"] == f"<urn:test:{name}>"
            and headers["WARC-Date"] == "2024-01-02T03:04:05Z"
        )
        assert (
            headers["WARC-Block-Digest"]
            == f"sha256:{hashlib.sha256(row.block).hexdigest()}"
            and not row.error
        )
        derived[name, headers["WARC-Type"]] = headers, bytes(row.block)
    assert len({headers["WARC-Record-ID"] for headers, _ in derived.values()}) == 7
    (wat_headers, wat), (wet_headers, wet) = (
        derived["page", "metadata"],
        derived["page", "conversion"],
    )
    assert (
        wet.decode() == TEXT
        and wat_headers["WARC-Concurrent-To"] == wet_headers["WARC-Record-ID"]
    )
    wat = json.loads(wat)
    assert {"name": "X-Note", "value": "one two"} in wat["warc_headers"] and wat[
        "payload_digest"
    ] == "sha1:AAAA"
    assert (
        wat["http_headers"] == [{"name": "Content-Type", "value": "text/html"}]
        and len(wat["page"]["links"]) == 2
    )
    assert json.loads(derived["image", "metadata"][1])["block_digest"] == "sha1:BBBB"
    assert (
        derived["blank", "conversion"][1] == b""
        and derived["nested", "conversion"][1].count(b"long") == 1_000_000
    )
    wet_bytes = b"".join(
        gzip.decompress(path.read_bytes()) for path in (tmp_path / "out/wet").iterdir()
    )
    assert (
        wet_bytes.startswith(b"WARC/1.1\r\n")
        and f"{len(wet)}\r\n\r\n{TEXT}\r\n\r\n".encode() in wet_bytes
    )


def test_read_warc_reports_corruption_and_keeps_valid_records(spark, tmp_path):
    valid_record = record("response", "sound", b"12345")
    bad_length_record = valid_record.replace(b"Length: 5", b"Length: five")
    (tmp_path / "a.warc").write_bytes(
        valid_record
        + b"junk\nmore junk\n"
        + valid_record
        + bad_length_record
        + valid_record
        + valid_record[:-6]
    )
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(valid_record) + gzip.compress(valid_record)[:20]
    )
    rows = warc.read_warc(spark, str(tmp_path)).collect()
    assert [bytes(row.block) for row in rows if not row.error] == [b"12345"] * 4
    errors = sorted(row.error[:9] for row in rows if row.error)
    assert errors == ["bytes out", "no usable", "the block", "the rest "]


def test_handles_null_malformed_duplicate_and_empty_input(documents, tmp_path):
    headers = [("WARC-Type", "response")]
    invalid_gzip = http(
        b"not packed", "Content-Type: text/html", "Content-Encoding: gzip"
    )
    plain = http(b"a  b", "Content-Type: text/plain")
    rows = [
        (None, None),
        ([(None, None)], b""),
        *((headers, block) for block in (None, invalid_gzip, plain, plain)),
    ]
    derived = derive_records(documents(rows, RECORDS_SCHEMA)).collect()
    assert [bytes(row.block) for row in derived if row.warc_type == "conversion"] == [
        b"a  b"
    ] * 2
    assert [
        ("problem" in json.loads(row.block))
        for row in derived
        if row.warc_type == "metadata"
    ] == [1, 1, 0, 0]
    assert len({row.record_id for row in derived}) == 4 and all(
        row.refers_to is None for row in derived
    )
    assert warc.write_warc(
        documents(rows, RECORDS_SCHEMA), str(tmp_path / "odd")
    ) == len(rows)
    assert (
        warc.write_warc(
            derive_records(documents([], RECORDS_SCHEMA)), str(tmp_path / "empty")
        )
        == 0
    )
