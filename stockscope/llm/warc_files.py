"""Read directories of large WARC files, splitting each file across multiple tasks.

Crawlers gzip each record separately, so a task can start at any gzip member, or at any record of
an uncompressed file. However, a payload may itself be an archive, so an apparent record boundary
can be a false positive. Each split therefore picks a candidate first record and scans to the first
boundary at or past the split's end. The candidate is accepted if the previous split's scan stopped
there; otherwise the split is rescanned from the correct offset. The resulting byte ranges cover
the file without gaps or overlaps and are parsed as streams.
"""

from __future__ import annotations

import io
import zlib
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockscope.llm.batches import map_rows
from stockscope.llm.tables import stage, stage_and_count
from stockscope.llm.warc import (
    GZIP_MAGIC,
    VERSION_PREFIX,
    block_length,
    parse_streams,
    read_record_header,
)
from stockscope.sources.direct import DirectFileClient
from stockscope.sources.listing import list_files

SPLIT_BYTES = 64 * 2**20

_BUFFER_BYTES = 2**20
_READ_BYTES = 2**16
# Large enough for a gzip member's header and its first deflate tables.
_HEAD_BYTES = 2**12
_RANGE_SCHEMA = pa.schema(
    {"path": pa.string(), "first": pa.int64(), "stop": pa.int64()}
)
_SCANNED_RANGE_SCHEMA = pa.schema(
    {"path": pa.string(), **dict.fromkeys(["end", "first", "stop"], pa.int64())}
)


def read_archives(
    spark: SparkSession,
    directories: str | Sequence[str],
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read ``.warc`` and ``.warc.gz`` files into the same rows as ``warc.parse_records``.

    The output is independent of ``split_bytes``, even for corrupt files. Each task holds one record
    at a time, which must be under 2 GB. A file gzipped as a single member is streamed by one task.
    Tasks open files through Arrow, so it must have a driver for their filesystem.
    """
    is_archive = F.lower("path").rlike(r"\.warc(\.gz)?\z") & (F.col("size") > 0)
    files_df = list_files(spark, directories).filter(is_archive)
    (total_bytes,) = files_df.select(F.sum("size")).first()
    start = F.explode(
        F.sequence(F.lit(0), F.col("size") - 1, F.lit(split_bytes))
    ).alias("start")
    splits_df, num_splits = stage_and_count(files_df.select("path", start))
    parallelism = spark.sparkContext.defaultParallelism
    num_partitions = max(
        1, min(num_splits, parallelism), (total_bytes or 0) // SPLIT_BYTES
    )

    def scan_splits(rows: Iterator[tuple]) -> Iterator:
        client = DirectFileClient()
        for path, start in rows:
            with _Archive(client.open(path)) as archive:
                end = start + split_bytes
                first = archive.guess(start, end) if start else 0
                yield [path], [end], [first], [archive.walk(first, end)]

    def reconcile_ranges(rows: Iterator[tuple]) -> Iterator:
        client = DirectFileClient()
        for path, scans in groupby(rows, itemgetter(0)):
            boundaries = [0]
            for _, end, first, stop in scans:
                if boundaries[-1] < end and first != boundaries[-1]:
                    with _Archive(client.open(path)) as archive:
                        stop = archive.walk(boundaries[-1], end)
                if boundaries[-1] < min(end, stop):
                    boundaries.append(stop)
            yield [path] * len(boundaries[1:]), boundaries[:-1], boundaries[1:]

    def open_streams(rows: Iterator[tuple]) -> Iterator[tuple]:
        client = DirectFileClient()
        for path, first, stop in rows:
            with client.open(path) as file:
                yield path, io.BufferedReader(
                    file.get_stream(first, stop - first), _BUFFER_BYTES
                )

    scanned_df = map_rows(
        splits_df.repartition(num_partitions), _SCANNED_RANGE_SCHEMA, scan_splits
    )
    sorted_df = scanned_df.repartition(num_partitions, "path").sortWithinPartitions(
        "path", "end"
    )
    return parse_streams(
        stage(map_rows(sorted_df, _RANGE_SCHEMA, reconcile_ranges)).repartition(
            num_partitions
        ),
        open_streams,
    )


class _Archive(io.BufferedReader):
    """Buffered reader that locates record boundaries in a WARC file."""

    def __init__(self, file: pa.NativeFile):
        super().__init__(file, _BUFFER_BYTES)
        self._size = file.size()
        self._is_zipped = self.read(len(GZIP_MAGIC)) == GZIP_MAGIC

    def guess(self, start: int, end: int) -> int:
        """Return the first candidate record boundary in ``[start, end)``, or ``end`` if none."""
        marker = GZIP_MAGIC if self._is_zipped else VERSION_PREFIX
        for chunk_start in range(start, min(end, self._size), _READ_BYTES):
            chunk = self._at(chunk_start, _READ_BYTES + len(marker) - 1)
            match_index = -1
            while (match_index := chunk.find(marker, match_index + 1)) >= 0:
                if self._begins_record(chunk_start + match_index):
                    return min(chunk_start + match_index, end)
        return end

    def walk(self, offset: int, end: int) -> int:
        """Scan from the record boundary ``offset`` and return the first one at or after ``end``.

        Return the file size if the scan hits corrupt data.
        """
        if end >= self._size:
            return self._size
        if offset >= end:
            return offset
        try:
            while offset < end or not self._begins_record(offset):
                self.seek(offset)
                offset = self._skip_member() if self._is_zipped else self._skip_record()
        except (ValueError, EOFError, zlib.error):
            return self._size
        return offset

    def _at(self, offset: int, num_bytes: int) -> bytes:
        self.seek(offset)
        return self.read(num_bytes)

    def _begins_record(self, offset: int) -> bool:
        head = self._at(offset, _HEAD_BYTES)
        if not self._is_zipped:
            return head.startswith(VERSION_PREFIX)
        try:
            return (
                zlib.decompressobj(16 + zlib.MAX_WBITS).decompress(
                    head, len(VERSION_PREFIX)
                )
                == VERSION_PREFIX
            )
        except zlib.error:
            return False

    def _skip_member(self) -> int:
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        while not decompressor.eof:
            compressed = decompressor.unconsumed_tail or self.read(_HEAD_BYTES)
            if not decompressor.decompress(compressed, _READ_BYTES) and not compressed:
                raise EOFError
        return self.tell() - len(decompressor.unused_data)

    def _skip_record(self) -> int:
        length = block_length(read_record_header(self) or {})
        end = min(self.tell() + length, self._size)
        lookahead = self._at(end, _HEAD_BYTES)
        return end + len(lookahead) - len(lookahead.lstrip(b"\r\n"))
