"""Exact token counts, with very large documents encoded in parallel as overlapping chunks.

A chunk's tokens are wrong near its ends, where it splits a word. A stable boundary is an offset that
no match of the tokenizer's split pattern can cross in any context: between two stable boundaries,
the chunk's tokens equal those of the full text. Adjacent chunks are spliced at the first stable
boundary in their overlap that is a token boundary in both encodings. If there is none, the segment
between the nearest successful splices is retried with larger overlaps.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import reduce
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockscope.llm.arrays import WHITE_SPACE, offsets
from stockscope.llm.batches import map_rows, batch_by_size, with_text_columns
from stockscope.llm.tables import stage_with_row_ids, stage_and_count, to_utf8
from stockscope.llm.word_encoder import WordEncoder
from stockscope.operators.skew import task_count

CHUNK_BYTES = 32 * 2**10
OVERLAP_BYTES = 256

_OVERLAP_GROWTH_FACTOR = 16
_ENCODE_BATCH_BYTES = 4 * 2**20
# One boundary is enough for a splice, and adjacent chunks find the same candidates first.
_MAX_BOUNDARY_CANDIDATES = 4
# Pairs of Unicode categories that no match spans: letters, numbers and punctuation.
_STABLE_PAIRS = {"LN", "NL", "LP", "NP"}
_POSITION_FIELDS = dict.fromkeys(["row", "stretch", "start"], pa.int64())
_CHUNK_SCHEMA = pa.schema(
    {**_POSITION_FIELDS, "head": pa.int64(), "tail": pa.int64(), "content": pa.binary()}
)
_TOKEN_OFFSETS_TYPE = pa.map_(pa.int64(), pa.int64())
_ENCODED_SCHEMA = pa.schema(
    {**_POSITION_FIELDS, "head": _TOKEN_OFFSETS_TYPE, "tail": _TOKEN_OFFSETS_TYPE}
)


def count_tokens(
    documents: DataFrame,
    tokenizer_file: str,
    chunk_bytes: int = CHUNK_BYTES,
    overlap_bytes: int = OVERLAP_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``n_splices`` for every row.

    ``n_tokens`` is a byte-level tokenizer's count for the full text, without added special
    tokens; a special token's string inside a text counts as that token. A text of up to
    ``chunk_bytes`` is encoded as a single chunk and isn't shuffled. Null and empty texts count 0.
    """
    if min(chunk_bytes, overlap_bytes) < 8:
        raise ValueError("chunks and overlaps must hold two characters of four bytes")
    encoder = WordEncoder(documents.sparkSession, tokenizer_file)
    splits_special_token = any(
        any(find_stable_boundaries(text.encode())) for text in encoder.special_strings
    )
    if splits_special_token or not encoder.keeps_all_bytes:
        raise ValueError(f"no boundaries are proven stable for {tokenizer_file}")

    texts = documents.select(
        "doc_id", "text", F.length(to_utf8()).cast("long").alias("n_bytes")
    )
    short_counts = with_text_columns(
        texts.filter(F.col("n_bytes") <= chunk_bytes),
        pa.schema({"n_tokens": pa.int64()}),
        lambda batch: [[len(ids) for ids in encoder.encode(batch)]],
        portion_bytes=_ENCODE_BATCH_BYTES,
    )
    long_texts = (
        texts.filter(F.col("n_bytes") > chunk_bytes)
        .withColumn("content", to_utf8())
        .drop("text")
    )
    long_texts = stage_with_row_ids(long_texts, "row")

    segments = long_texts.select("row", F.lit(0).alias("start"), "content")
    partial_counts = []
    while True:
        chunks = _split_into_chunks(
            segments, max(chunk_bytes, 2 * overlap_bytes), overlap_bytes
        )
        is_unaligned = F.col("n_tokens").isNull()
        spliced, n_unaligned = stage_and_count(
            _splice_chunks(_encode_chunks(chunks, encoder)), is_unaligned
        )
        partial_counts.append(spliced.filter(~is_unaligned))
        if not n_unaligned:
            break
        segments = _extract_unaligned_segments(spliced.filter(is_unaligned), long_texts)
        overlap_bytes *= _OVERLAP_GROWTH_FACTOR

    totals = (
        reduce(DataFrame.union, partial_counts)
        .groupBy("row")
        .agg(F.sum("n_tokens").alias("n_tokens"), (F.count("*") - 1).alias("n_splices"))
    )
    long_counts = long_texts.join(totals, "row").select(
        "doc_id", "n_bytes", "n_tokens", "n_splices"
    )
    return long_counts.union(
        short_counts.select("doc_id", "n_bytes", "n_tokens", F.lit(0))
    )


def find_stable_boundaries(content: bytes) -> Iterator[int]:
    """Yield the byte offsets that are token boundaries regardless of the surrounding text.

    A match of the byte-level split pattern is a run of letters, numbers, other symbols or
    whitespace, or an apostrophe with letters; only a space may precede it. A match therefore ends
    where whitespace begins, and where a letter or number is followed by another category.
    """
    offset = 0
    for char, next_char in pairwise(content.decode()):
        offset += len(char.encode())
        if char == next_char or char.isspace():
            continue
        if (
            next_char.encode() in WHITE_SPACE
            or _unicode_category(char) + _unicode_category(next_char) in _STABLE_PAIRS
        ):
            yield offset


def _unicode_category(character: str) -> str:
    """Return the major category, or "?" if it varies by Unicode version (the tokenizer has its own)."""
    category = unicodedata.category(character)[0]
    return category if unicodedata.ucd_3_2_0.category(character)[0] == category else "?"


def _split_into_chunks(segments: DataFrame, stride: int, overlap: int) -> DataFrame:
    """Split segments at character boundaries. ``head`` and ``tail`` are the overlap sizes."""

    def split_segment(
        row_id: int, segment_start: int, content: bytes
    ) -> Iterator[tuple]:
        def align_to_char(offset: int) -> int:
            while offset < len(content) and content[offset] & 0xC0 == 0x80:
                offset += 1
            return offset

        starts = [
            align_to_char(start)
            for start in range(0, max(len(content) - overlap, 1), stride)
        ]
        ends = [
            min(align_to_char(start + overlap), len(content)) for start in starts[1:]
        ]
        overlap_sizes = [0, *(end - start for start, end in zip(starts[1:], ends)), 0]
        for start, end, (head, tail) in zip(
            starts, [*ends, len(content)], pairwise(overlap_sizes)
        ):
            yield row_id, segment_start, segment_start + start, head, tail, content[
                start:end
            ]

    def split_partition(rows: Iterator[tuple]) -> Iterator:
        chunks = (chunk for row in rows for chunk in split_segment(*row))
        return (
            zip(*batch)
            for batch in batch_by_size(chunks, size=lambda chunk: len(chunk[-1]))
        )

    return map_rows(segments, _CHUNK_SCHEMA, split_partition).repartition(
        task_count(segments), "row", "start"
    )


def _encode_chunks(chunks: DataFrame, encoder: WordEncoder) -> DataFrame:
    """Encode each chunk and map stable boundaries in its overlaps to their token offsets."""

    def find_candidates(
        content: bytes, token_starts: np.ndarray, start: int, size: int
    ) -> Iterator[tuple]:
        boundaries = (
            find_stable_boundaries(content[start : start + size]) if size else [0]
        )
        for offset in islice(boundaries, _MAX_BOUNDARY_CANDIDATES):
            token_index = np.searchsorted(token_starts, start + offset)
            if token_starts[token_index] == start + offset:
                yield start + offset, token_index

    def build_row(chunk: tuple, token_starts: np.ndarray) -> tuple:
        row_id, segment_start, start, head, tail, content = chunk
        overlaps = (0, head), (len(content) - tail, tail)
        candidates = (
            [
                (start + pos, n)
                for pos, n in find_candidates(content, token_starts, *span)
            ]
            for span in overlaps
        )
        return row_id, segment_start, start, *candidates

    def encode_partition(rows: Iterator[tuple]) -> Iterator:
        for batch in batch_by_size(
            rows, _ENCODE_BATCH_BYTES, lambda chunk: len(chunk[-1])
        ):
            encoded = encoder.encode([chunk[-1] for chunk in batch])
            yield zip(
                *map(
                    build_row,
                    batch,
                    (offsets(encoder.token_bytes[ids]) for ids in encoded),
                )
            )

    return map_rows(chunks, _ENCODED_SCHEMA, encode_partition)


def _splice_chunks(encoded: DataFrame) -> DataFrame:
    """Return the segments between splices. ``n_tokens`` is null unless one chunk covers a segment."""
    chunk_window = Window.partitionBy("row", "stretch").orderBy("start")

    def first_common_boundary(overlap_col: str, adjacent_overlap: Column) -> Column:
        adjacent_boundaries = F.map_keys(
            F.coalesce(adjacent_overlap.over(chunk_window), overlap_col)
        )
        return F.array_min(
            F.array_intersect(F.map_keys(overlap_col), adjacent_boundaries)
        )

    token_count = F.try_element_at("tail", "right") - F.try_element_at("head", "left")
    return (
        encoded.withColumn("left", first_common_boundary("head", F.lag("tail")))
        .withColumn("right", first_common_boundary("tail", F.lead("head")))
        .withColumn("since", F.last("left", ignorenulls=True).over(chunk_window))
        .groupBy("row", "stretch", "since")
        .agg(F.max("right").alias("end"), F.max(token_count).alias("n_tokens"))
        .select("row", F.col("since").alias("start"), "end", "n_tokens")
    )


def _extract_unaligned_segments(unaligned: DataFrame, texts: DataFrame) -> DataFrame:
    """Extract the bytes of the segments that must be re-encoded."""
    spans = unaligned.groupBy("row").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    content = F.substring("content", F.col("start") + 1, F.col("end") - F.col("start"))
    segments = texts.join(spans, "row").select("row", "content", F.inline("spans"))
    return segments.select("row", "start", content.alias("content"))
