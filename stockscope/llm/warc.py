"""Parse web archives (WARC, ISO 28500) into a DataFrame of records."""

from __future__ import annotations

import gzip
import io
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockscope.llm.batches import map_rows, batch_by_size

# Maps each output column to the WARC header field it is read from.
_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "fetched_at": "warc-date",
    "profile": "warc-profile",
    "refers_to_uri": "warc-refers-to-target-uri",
    "truncated": "warc-truncated",
}
_RECORD_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["path", "error", *_FIELDS], pa.string()),
        "status": pa.int32(),
        "headers": pa.list_(pa.struct({"name": pa.string(), "value": pa.string()})),
        "payload": pa.binary(),
    }
)
_READ_BYTES = 2**20

GZIP_MAGIC = b"\x1f\x8b"
VERSION_PREFIX = b"WARC/"


def parse_records(files_df: DataFrame) -> DataFrame:
    """Parse plain or gzipped WARC files (``path``, ``content``) into one row per record.

    The input matches ``spark.read.format("binaryFile")``. Each file is loaded fully into memory,
    so use ``warc_files.read_archives`` for files over a few tens of megabytes. HTTP response
    records have a ``status``, ``headers`` with lowercase names, and the raw body in ``payload``.
    For other records, ``payload`` is the entire content block.

    A corrupt file yields the records before the corruption, followed by one row with ``error``
    set. Null and empty files yield no rows.
    """

    def open_streams(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (path, io.BufferedReader(io.BytesIO(content or b"")))
            for path, content in rows
        )

    return parse_streams(files_df.select("path", "content"), open_streams)


def parse_streams(
    sources_df: DataFrame, open_streams: Callable[[Iterator[tuple]], Iterator[tuple]]
) -> DataFrame:
    """Parse the (path, buffered stream) pairs that ``open_streams`` yields for each partition."""

    def parse_partition(rows: Iterator[tuple]) -> Iterator:
        records = (
            record for source in open_streams(rows) for record in _iter_records(*source)
        )
        for batch in batch_by_size(records, size=lambda record: len(record[-1] or b"")):
            yield zip(*batch)

    records_df = map_rows(sources_df, _RECORD_SCHEMA, parse_partition)
    return records_df.withColumn(
        "fetched_at", F.col("fetched_at").try_cast("timestamp")
    )


def _iter_records(path: str | None, stream: io.BufferedReader) -> Iterator[tuple]:
    if stream.peek(len(GZIP_MAGIC)).startswith(GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        while (fields := read_record_header(stream)) is not None:
            block = _read_exactly(stream, block_length(fields))
            yield path, None, *map(fields.get, _FIELDS.values()), *_parse_http_response(
                block
            )
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
        yield path, f"{type(exc).__name__}: {exc}", *[None] * (len(_RECORD_SCHEMA) - 2)


def read_record_header(stream: BinaryIO) -> dict[str, str] | None:
    """Read the next record's header fields, or return None at the end of the stream."""
    while (line := stream.readline(_READ_BYTES)).isspace():
        pass
    if line and not line.startswith(VERSION_PREFIX):
        raise ValueError("a record doesn't begin with its version")
    return dict(_read_header_fields(stream)) if line else None


def block_length(fields: dict[str, str]) -> int:
    """Return the length in bytes of a record's content block."""
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("a record has no valid length")
    return int(fields["content-length"])


def _read_header_fields(stream: BinaryIO) -> list[tuple[str, str]]:
    """Read (name, value) pairs up to the next blank line, unfolding indented continuation lines."""
    fields = []
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if line[0] in " \t" and fields:
            name, value = fields.pop()
            fields.append((name, f"{value} {line.strip()}"))
        elif ":" in line:
            name, value = line.split(":", 1)
            fields.append((name.strip().lower(), value.strip()))
    return fields


def _read_exactly(stream: BinaryIO, length: int) -> bytes:
    """Read ``length`` bytes in chunks so that a corrupt length can't trigger a huge allocation."""
    chunks, remaining = [], length
    while remaining and (chunk := stream.read(min(remaining, _READ_BYTES))):
        chunks.append(chunk)
        remaining -= len(chunk)
    if remaining:
        raise EOFError("the file ends inside a record")
    return b"".join(chunks)


def _parse_http_response(
    block: bytes,
) -> tuple[int | None, list[tuple[str, str]], bytes]:
    if not block.startswith(b"HTTP/"):
        return None, [], block
    stream = io.BytesIO(block)
    code = b"".join(stream.readline().split()[1:2])
    status = int(code) if len(code) == 3 and code.isdigit() else None
    return status, _read_header_fields(stream), stream.read()
