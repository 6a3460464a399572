"""All pages and archives in these tests are synthetic, and some are deliberately corrupted."""

import base64
import gzip
import hashlib
import json

import pytest

from rillstat.llm.derivatives import build_derivatives, derive_records
from rillstat.llm.markup import parse_html
from rillstat.llm.warc import parse_record, read_warc, split_files
from tests.llm.corpus import with_conflicting_columns

HTML_PAGE = (
    "<!DOCTYPE html><html><head><meta name=robots content='a>b'><title>Caf&eacute;</title>"
    '<script>var t="</p>";</script></head><body><!-- <p>ad --><h1>Crème  brûlée</h1>'
    '<p>1 < 2 &amp; <b>bo</b>ld <a HREF="/x?a=1&amp;b=2">a <i>link</i></a><br>end'
)
EXPECTED_TEXT = "Crème brûlée\n1 < 2 & bold a link\nend"
RECORDS_SCHEMA = "source string, record binary"


def sha1(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def response(
    name, body, headers="Content-Type: text/html", payload=None, kind="response"
):
    block = (
        f"HTTP/1.1 200 OK\r\nSet-Cookie: a\r\nSet-Cookie: b\r\n{headers}\r\n\r\n".encode()
        + body
    )
    warc_header = (
        f"WARC/1.0\r\nwarc-type: {kind}\r\nWARC-Record-ID: <urn:test:{name}>\r\nWARC-Date: 2024-05-06T07:08:09Z\r\n"
        f"WARC-Target-URI: https://example.org/{name}\r\nX-Note: folded\r\n  line\r\n"
        f"WARC-Block-Digest: {sha1(block)}\r\n"
        f"WARC-Payload-Digest: {sha1(body if payload is None else payload)}\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return warc_header.encode() + block + b"\r\n\r\n"


@pytest.fixture(scope="module")
def derived(spark):
    gzipped = gzip.compress(HTML_PAGE.encode("latin-1"))
    chunked = b"5\r\n%s\r\n%x;note\r\n%s\r\n0\r\n\r\n" % (
        gzipped[:5],
        len(gzipped) - 5,
        gzipped[5:],
    )
    headers = "Content-Type: text/html; charset=ISO-8859-1\r\nContent-Encoding: gzip\r\nTransfer-Encoding: chunked"
    records = {
        "plain": response("plain", HTML_PAGE.encode()),
        "coded": response("coded", chunked, headers, gzipped),
        "long": response("long", b"<p>word" * 50_000),
        "empty": response("empty", b""),
        "image": response("image", b"\x89PNG", "Content-Type: image/png"),
        "altered": response(
            "altered", b"new", "Content-Type: text/plain; charset=nonsense", b"old"
        ),
        "garbled": response(
            "garbled", b"\xff\xff", "Content-Type: text/html\r\nContent-Encoding: gzip"
        ),
        "request": response("request", b"", kind="request"),
        "cut": response("cut", HTML_PAGE.encode())[:-50],
        "foreign": b"not an archive",
        "null": None,
    }
    df = spark.createDataFrame(
        [*records.items(), (None, records["plain"])], RECORDS_SCHEMA
    )
    return {
        (row.source, row.warc_type): row
        for row in derive_records(with_conflicting_columns(df)).collect()
    }


def test_derived_records_include_source_record_id_and_digest(derived):
    for warc_type in ("metadata", "conversion"):
        row = derived["plain", warc_type]
        record = parse_record(row.record)
        assert (record.get("WARC-Type"), record.get("WARC-Record-ID")) == (
            warc_type,
            row.record_id,
        )
        assert record.get("WARC-Refers-To") == row.refers_to == "<urn:test:plain>"
        assert (record.get("WARC-Target-URI"), record.get("WARC-Date")) == (
            "https://example.org/plain",
            "2024-05-06T07:08:09Z",
        )
        assert record.get("WARC-Source-Payload-Digest") == sha1(HTML_PAGE.encode())
        assert record.get("WARC-Block-Digest") == row.block_digest == sha1(record.body)
        assert row.record == derived[None, warc_type].record


def test_metadata_preserves_headers_and_references_conversion_record(derived):
    metadata = json.loads(parse_record(derived["plain", "metadata"].record).body)
    assert ["X-Note", "folded line"] in metadata["warc"]["headers"] and len(
        metadata["warc"]["headers"]
    ) == 8
    assert metadata["http"]["headers"] == [
        ["Set-Cookie", "a"],
        ["Set-Cookie", "b"],
        ["Content-Type", "text/html"],
    ]
    assert metadata["page"] == {
        "conversion": derived["plain", "conversion"].record_id,
        "title": "Café",
        "metas": [{"name": "robots", "content": "a>b"}],
        "links": [{"url": "/x?a=1&b=2", "text": "a link"}],
    }


def test_converts_only_text_responses_and_does_not_truncate(derived):
    texts = {
        source: parse_record(row.record).body.decode()
        for (source, warc_type), row in derived.items()
        if warc_type == "conversion"
    }
    assert texts == {
        "plain": EXPECTED_TEXT,
        None: EXPECTED_TEXT,
        "coded": EXPECTED_TEXT,
        "long": "\n".join(["word"] * 50_000),
        "empty": "",
        "altered": "new",
    }


def test_reports_corrupt_records(derived):
    assert {key: row.problem for key, row in derived.items() if row.problem} == {
        ("garbled", "metadata"): "payload cannot be unpacked",
        ("cut", None): "block is cut short",
        ("foreign", None): "not a WARC record",
        ("null", None): "not a WARC record",
    }
    assert {
        source
        for (source, _), row in derived.items()
        if row.record and not row.digests_hold
    } == {"altered"}
    assert "request" not in {source for source, _ in derived}


@pytest.mark.parametrize(
    "junk", ["<a b='", "<!--", "<script ", "<a href=x>", "<", "<meta aaaa"]
)
def test_parses_unclosed_markup_in_single_pass(junk):
    assert parse_html("start" + junk * 30_000).text.startswith("start")


def test_files_round_trip_and_rerun_overwrites_output(spark, tmp_path):
    nested = response(
        "nested", response("inner", b"\r\n\r\n"), "Content-Type: text/plain"
    )
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.warc.gz").write_bytes(
        gzip.compress(response("a", HTML_PAGE.encode())) + gzip.compress(nested)
    )
    (tmp_path / "in/b.warc").write_bytes(response("b", b"<p>b") + b"junk\r\n\r\n")
    for _ in range(2):
        rows = build_derivatives(spark, f"{tmp_path}/in", f"{tmp_path}/out").collect()
    assert sorted(row.refers_to for row in rows if row.record) == [
        f"<urn:test:{n}>" for n in ("a", "a", "b", "b", "nested", "nested")
    ]
    assert [row.source.rpartition("/")[2] for row in rows if row.problem] == [
        "b.warc#1"
    ]
    written = read_warc(spark, f"{tmp_path}/out/warc").collect()
    assert sorted(row.record for row in written) == sorted(
        row.record for row in rows if row.record
    )


def test_streaming_read_matches_whole_file_read(spark, tmp_path):
    first = response("a", HTML_PAGE.encode())
    second = response("b", b"<p>word" * 5000)
    (tmp_path / "a b%20+é.warc").write_bytes(first + second)
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(first) + gzip.compress(second)[:-30]
    )
    streamed = sorted(read_warc(spark, str(tmp_path)).collect())
    assert [row.record for row in streamed] == [first, second, first, None]
    assert streamed == sorted(
        split_files(spark.read.format("binaryFile").load(str(tmp_path)), None).collect()
    )


def test_streams_file_exceeding_binary_value_size_limit(spark, tmp_path):
    record = response("a", HTML_PAGE.encode())
    with open(tmp_path / "sparse.warc", "wb") as file:
        file.write(record)
        file.truncate(3 * 2**30)
    assert [row.record for row in read_warc(spark, str(tmp_path)).collect()] == [
        record,
        None,
    ]


def test_empty_input_returns_no_records(spark):
    assert derive_records(spark.createDataFrame([], RECORDS_SCHEMA)).collect() == []
