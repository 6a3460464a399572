"""Parse, read and write Web ARChive (WARC, ISO 28500) records and files."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema

from rillstat.filesystem import claim_output
from rillstat.llm.batches import BATCH_BYTES
from rillstat.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Opens a file on an executor, given its path as listed by Spark.
Opener = Callable[[str], BinaryIO]

_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")
_RECORDS_SCHEMA = pa.schema({"source": pa.string(), "record": pa.binary()})


@dataclass(frozen=True)
class Message:
    """A WARC record or HTTP response, consisting of a start line, ordered header fields and a body."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, data: bytes) -> "Message":
        header, *body = _BLANK_LINE_PATTERN.split(data, maxsplit=1)
        try:
            text = header.decode()
        except UnicodeDecodeError:
            text = header.decode("latin-1")
        first_line, *lines = re.sub(r"\r?\n[ \t]+", " ", text).split("\n")
        fields = [
            (name.strip(), value.strip())
            for name, _, value in (line.partition(":") for line in lines)
        ]
        return cls(first_line.strip(), fields, b"".join(body))

    def get(self, name: str, default: str | None = None) -> str | None:
        """Return the value of the first header field with this name (case-insensitive)."""
        name = name.lower()
        return next(
            (value for field_name, value in self.fields if field_name.lower() == name),
            default,
        )


def _get_content_length(record: Message) -> int:
    length = record.get("Content-Length", "")
    if not record.first_line.startswith("WARC/") or not re.fullmatch(
        "[0-9]{1,15}", length
    ):
        raise ValueError("not a WARC record")
    return int(length)


def parse_record(data: bytes) -> Message:
    """Parse a WARC record with its content block as the body. Raise ValueError if it is invalid or truncated."""
    record = Message.parse(data)
    length = _get_content_length(record)
    if len(record.body) < length:
        raise ValueError("block is cut short")
    return Message(record.first_line, record.fields, record.body[:length])


def format_record(fields: dict[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, omitting fields set to None and adding ``Content-Length``."""
    lines = [
        f"{name}: {value}".replace("\r", " ")
        for name, value in fields.items()
        if value is not None
    ]
    return (
        "\r\n".join(
            ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )


def digest(data: bytes) -> str:
    """Return the labelled base32 SHA-1 digest that crawlers use."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def verify_digest(expected: str | None, *candidates: bytes) -> bool | None:
    """Check if a labelled base32 or hex digest matches any candidate. Return None if it is missing or unsupported."""
    algorithm, _, value = (expected or "").lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    digests = (hashlib.new(algorithm, data).digest() for data in candidates)
    return any(
        value == actual.hex()
        or value.rstrip("=") == base64.b32encode(actual).decode().lower().rstrip("=")
        for actual in digests
    )


def batch_records(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow batches, bounded by the total size of their ``record`` values."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row.get("record") or b"") + 256
        if buffered_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _split_file(file: BinaryIO) -> Iterator[bytes | None]:
    """Stream records from a plain or gzipped file by ``Content-Length``. Yield None for an unparseable remainder."""
    stream = io.BufferedReader(file)
    stream = (
        gzip.GzipFile(fileobj=stream)
        if stream.peek(2).startswith(b"\x1f\x8b")
        else stream
    )
    try:
        while line := stream.readline(BATCH_BYTES):
            if not line.strip():
                continue
            record = bytearray(line)
            while line.strip() and len(record) < BATCH_BYTES:
                record += (line := stream.readline(BATCH_BYTES))
            end = len(record) + _get_content_length(Message.parse(bytes(record)))
            while chunk := stream.read(min(end - len(record), BATCH_BYTES)):
                record += chunk
            yield bytes(record + b"\r\n\r\n" if len(record) == end else record)
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error):
        yield None


def open_mounted(name: str) -> BinaryIO:
    """Open a ``file:`` path, which must be mounted on every executor."""
    return io.FileIO(name.removeprefix("file:"))


def split_files(files: DataFrame, opener: Opener | None) -> DataFrame:
    """Split files into ``source, record`` rows, streaming ``path`` with ``opener`` if given, else using ``content``."""

    def extract_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, path in enumerate(batch["path"].to_pylist()):
                with (
                    opener(path)
                    if opener
                    else pa.BufferReader(batch["content"][index].as_buffer())
                ) as file:
                    rows = (
                        {"source": f"{path}#{n}", "record": record}
                        for n, record in enumerate(_split_file(file))
                    )
                    yield from batch_records(rows, _RECORDS_SCHEMA)

    input_df = files.select("path") if opener else files.select("path", "content")
    return input_df.mapInArrow(extract_records, from_arrow_schema(_RECORDS_SCHEMA))


def read_warc(
    spark: SparkSession, path: str, opener: Opener | None = None
) -> DataFrame:
    """Read each ``record`` from the plain or gzipped files under a path, with its file and index as ``source``.

    Files are streamed if they are mounted or an ``opener`` is given: they can be any size, and each task
    holds one batch of records in memory. Otherwise, Spark loads each file whole, up to a 2 GB limit.
    Both modes return the same records. The unreadable remainder of a corrupt file becomes a null record.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    is_mounted = all(
        row.path.startswith("file:") for row in files.select("path").take(1)
    )
    return split_files(files, opener or (open_mounted if is_mounted else None))


def write_warc(records: DataFrame, path: str) -> None:
    """Write each non-null ``record`` to gzipped files partitioned by ``warc_type``, overwriting previous output.

    Spark's text writer passes bytes through unchanged and commits only complete files, on any file
    system. It appends a line feed to each row, so each record's final line feed is stripped first.
    """
    claim_output(records.sparkSession, path)
    trimmed_record = expr("CAST(substring(record, 1, length(record) - 1) AS STRING)")
    output_df = records.where("record IS NOT NULL").select(
        "warc_type", trimmed_record.alias("value")
    )
    output_df.write.mode("overwrite").partitionBy("warc_type").text(
        path, compression="gzip", lineSep="\n"
    )
