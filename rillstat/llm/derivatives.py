"""Metadata and plain-text records derived from the responses in a web archive.

Each response produces a JSON ``metadata`` record with all its WARC and HTTP headers, digests and
links. Text responses also produce a ``conversion`` record with the extracted text. Both reference the
response in ``WARC-Refers-To``. Their ids are hashes of the response, so a retried task writes the same bytes.
"""

import codecs
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from rillstat.llm.markup import Page, parse_html
from rillstat.llm.warc import (
    Message,
    Opener,
    batch_records,
    digest,
    verify_digest,
    format_record,
    parse_record,
    read_warc,
    write_warc,
)
from rillstat.session import register_pickle_by_value
from rillstat.sources.tables import write_table

register_pickle_by_value(__name__)

# A payload that expands beyond this limit is treated as a decompression bomb and reported.
MAX_DECOMPRESSED_BYTES = 2**28
HTML_TYPES = ("text/html", "application/xhtml+xml")
_DERIVED_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            (
                "source",
                "warc_type",
                "record_id",
                "refers_to",
                "target_uri",
                "warc_date",
            ),
            pa.string(),
        ),
        **dict.fromkeys(
            ("source_payload_digest", "block_digest", "problem"), pa.string()
        ),
        "digests_hold": pa.bool_(),
        "record": pa.binary(),
    }
)
_CHUNK_HEADER_PATTERN = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]{1,8})[^\n]*\n")
_CHARSET_PATTERN = re.compile(
    r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE | re.ASCII
)
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}


def _dechunk_body(http: Message) -> bytes:
    """Decode chunked transfer encoding. A body that the crawler already dechunked is returned unchanged."""
    if "chunked" not in http.get("Transfer-Encoding", "").lower():
        return http.body
    chunks, position = [], 0
    while header := _CHUNK_HEADER_PATTERN.match(http.body, position):
        position = header.end() + int(header[1], 16)
        chunks.append(http.body[header.end() : position])
        if position == header.end():
            break
    return b"".join(chunks) if chunks else http.body


def _decompress_payload(payload: bytes, content_encoding: str) -> bytes:
    if content_encoding in ("", "identity"):
        return payload
    if content_encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"unknown content encoding {content_encoding}")
    # Auto-detect a gzip or zlib header first, then fall back to raw deflate.
    for wbits in (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS):
        try:
            content = zlib.decompressobj(wbits).decompress(
                payload, MAX_DECOMPRESSED_BYTES + 1
            )
        except zlib.error:
            continue
        if len(content) > MAX_DECOMPRESSED_BYTES:
            raise ValueError("payload unpacks to too much")
        return content
    raise ValueError("payload cannot be unpacked")


def _decode_content(content: bytes, content_type: str) -> str:
    """Decode with the first supported charset from the byte order mark, header or page, falling back to UTF-8."""
    bom_charsets = [
        name for bom, name in _BYTE_ORDER_MARKS.items() if content.startswith(bom)
    ]
    for charset in [
        *bom_charsets,
        *_CHARSET_PATTERN.findall(f"{content_type} {content[:1024].decode('latin-1')}"),
    ]:
        try:
            return content.decode(charset, "replace")
        except (LookupError, UnicodeError):
            continue
    return content.decode("utf-8", "replace")


def _extract_page(http: Message, payload: bytes) -> Page | None:
    """Parse the payload into a ``Page``, or return None if it is not text."""
    content_type = http.get("Content-Type", "")
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in HTML_TYPES and not media_type.startswith("text/"):
        return None
    text = _decode_content(
        _decompress_payload(payload, http.get("Content-Encoding", "").lower()),
        content_type,
    )
    return parse_html(text) if media_type in HTML_TYPES else Page(text)


def _derive_from_record(data: bytes | None) -> Iterator[dict]:
    try:
        response = parse_record(data or b"")
    except ValueError as error:
        yield {"problem": str(error)}
        return
    if response.get("WARC-Type", "").lower() != "response":
        return
    # A non-HTTP response has only its WARC headers.
    is_http = response.body.startswith(b"HTTP/")
    http = Message.parse(response.body) if is_http else response
    payload = _dechunk_body(http)
    try:
        page, problem = _extract_page(http, payload), None
    except ValueError as error:
        page, problem = None, str(error)

    declared_digest = response.get("WARC-Payload-Digest")
    checks = {
        verify_digest(response.get("WARC-Block-Digest"), response.body),
        verify_digest(declared_digest, payload, http.body),
    }
    common_columns = {
        "refers_to": response.get("WARC-Record-ID"),
        "target_uri": response.get("WARC-Target-URI"),
        "warc_date": response.get("WARC-Date"),
        "source_payload_digest": declared_digest or digest(payload),
        "digests_hold": min(checks - {None}, default=None),
    }
    common_columns["problem"] = problem or (
        None if common_columns["refers_to"] else "response has no id"
    )
    response_digest = digest(data)
    ids = {
        warc_type: f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{warc_type}:{response_digest}').urn}>"
        for warc_type in ("metadata", "conversion")
    }

    def build_record(warc_type: str, content_type: str, content: str) -> dict:
        block = content.encode(errors="replace")
        record_columns = {
            "warc_type": warc_type,
            "record_id": ids[warc_type],
            "block_digest": digest(block),
        }
        fields = {
            "WARC-Type": warc_type,
            "WARC-Record-ID": ids[warc_type],
            "WARC-Date": common_columns["warc_date"],
            "WARC-Target-URI": common_columns["target_uri"],
            "WARC-Refers-To": common_columns["refers_to"],
            "WARC-Source-Payload-Digest": common_columns["source_payload_digest"],
            "WARC-Block-Digest": record_columns["block_digest"],
            "WARC-Truncated": (
                response.get("WARC-Truncated") if warc_type == "conversion" else None
            ),
            "Content-Type": content_type,
        }
        return {
            **common_columns,
            **record_columns,
            "record": format_record(fields, block),
        }

    metadata = {
        "warc": {
            "version": response.first_line,
            "headers": response.fields,
            "digests_hold": common_columns["digests_hold"],
        },
        "http": (
            {"status_line": http.first_line, "headers": http.fields}
            if is_http
            else None
        ),
        "payload": {
            "length": len(payload),
            "digest": common_columns["source_payload_digest"],
            "problem": problem,
        },
        "page": page
        and {
            "conversion": ids["conversion"],
            "title": page.title,
            "metas": page.metas,
            "links": page.links,
        },
    }
    yield build_record(
        "metadata", "application/json", json.dumps(metadata, ensure_ascii=False)
    )
    if page:
        yield build_record("conversion", "text/plain; charset=utf-8", page.text)


def derive_records(records: DataFrame) -> DataFrame:
    """Map rows of ``source, record`` to one row per derived ``record`` with its main fields, without a shuffle.

    Non-response records are skipped. A null, non-WARC or truncated record produces one row with only
    ``source`` and ``problem`` set. A payload that cannot be decompressed produces metadata with a
    problem and no text. ``digests_hold`` indicates whether the response's declared digests are valid,
    and is null if there are none. Empty pages produce empty text, and long pages are not truncated.
    Duplicate responses produce identical records, and empty input returns an empty result.
    """

    def derive_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (
            pair
            for batch in batches
            for pair in zip(batch["source"].to_pylist(), batch["record"])
        )
        return batch_records(
            (
                {"source": source, **row}
                for source, data in pairs
                for row in _derive_from_record(data.as_py())
            ),
            _DERIVED_SCHEMA,
        )

    input_df = records.select(
        col("source").cast("string"), col("record").cast("binary")
    )
    return input_df.mapInArrow(derive_partition, from_arrow_schema(_DERIVED_SCHEMA))


def build_derivatives(
    spark: SparkSession, archive: str, output_dir: str, opener: Opener | None = None
) -> DataFrame:
    """Derive records from the files under ``archive``, write ``derived.parquet`` and ``warc/``, and return the table."""
    derived_df = write_table(
        derive_records(read_warc(spark, archive, opener)), output_dir, "derived"
    )
    write_warc(derived_df, f"{output_dir}/warc")
    return derived_df
