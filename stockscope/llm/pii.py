"""Detect PII, using patterns for fixed formats and a trained tagger for everything else."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from stockscope.llm.batches import batch_by_size, broadcast_with_code, with_text_columns
from stockscope.llm.pii_examples import SPAN_TYPE
from stockscope.llm.pii_patterns import Span, to_code_point_spans, pattern_spans
from stockscope.llm.pii_tagger import PiiTagger
from stockscope.llm.tables import stage, to_utf8

MAX_EXAMPLE_BYTES = 4 * 2**20

_SPAN_BYTES = 24
_SECTION_BYTES = 2**19
_DETECTION_SCHEMA = pa.schema(
    {"spans": pa.list_(pa.struct([*SPAN_TYPE, ("by_pattern", pa.bool_())]))}
)


def train_tagger(examples: DataFrame, max_bytes: int = MAX_EXAMPLE_BYTES) -> PiiTagger:
    """Train a tagger on a DataFrame of ``text`` and ``spans`` (``kind``, ``start``, ``end``).

    Span offsets are in code points, and any kind is allowed, such as names or postcodes. The input
    size is checked before collecting, and ``ValueError`` is raised if it exceeds ``max_bytes``.

    Null texts are treated as empty. Spans that are null, have a null field or are out of bounds are
    ignored. Empty input produces a tagger that detects nothing.
    """

    def is_valid_span(span: Column) -> Column:
        start, end = span["start"], span["end"]
        return (
            span["kind"].isNotNull()
            & (start >= 0)
            & (start < end)
            & (end <= F.length("text"))
        )

    valid_spans = F.coalesce(F.filter("spans", is_valid_span), F.array()).alias("spans")
    examples = stage(examples.select(to_utf8().alias("content"), valid_spans))
    row_bytes = F.length("content") + 1 + _SPAN_BYTES * F.size("spans")
    (size,) = examples.select(F.sum(row_bytes)).first()
    if (size or 0) > max_bytes:
        raise ValueError(
            f"the examples have {size} bytes, more than {max_bytes}; pass a sample"
        )
    labelled = sorted(
        (bytes(row.content), _byte_spans(row)) for row in examples.collect()
    )
    return PiiTagger([text for text, _ in labelled], [spans for _, spans in labelled])


def with_pii_spans(documents: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start`` and exclusive ``end`` of each detection.

    Offsets are in code points. Spans flagged ``by_pattern`` cover all e-mail addresses, IPv4
    addresses, Luhn-valid card numbers and international phone numbers. The tagger also runs over
    the full text and adds spans that overlap no pattern match, such as national phone and id
    numbers, obfuscated e-mail addresses, IPv6 addresses and secrets. Spans are sorted by kind, in
    the order of the tagger's ``kinds``, then by start.

    Rows are processed independently with no shuffle, and long texts are split into sections at line
    boundaries. Null and empty texts have no spans.
    """
    broadcast_tagger = broadcast_with_code(documents.sparkSession, tagger)

    def detect_spans(texts: list[bytes]) -> list:
        detections = [([], []) for _ in texts]
        for sections in batch_by_size(
            _split_sections(texts), _SECTION_BYTES, lambda section: len(section[2])
        ):
            text_indices, offsets, contents = zip(*sections)
            matched = list(map(pattern_spans, contents))
            tagged = broadcast_tagger.value.tag(contents, matched)
            for text_idx, offset, *section_spans in zip(
                text_indices, offsets, matched, tagged
            ):
                for acc, spans in zip(detections[text_idx], section_spans):
                    acc += (
                        Span(kind, offset + start, offset + end)
                        for kind, start, end in spans
                    )
        return [
            [
                _merge_spans(text, *spans, broadcast_tagger.value.kinds)
                for text, spans in zip(texts, detections)
            ]
        ]

    return with_text_columns(documents, _DETECTION_SCHEMA, detect_spans)


def _split_sections(texts: Sequence[bytes]) -> Iterator[tuple[int, int, bytes]]:
    """Split texts into sections of whole lines, yielding (text index, byte offset, section)."""
    for text_idx, text in enumerate(texts):
        start = 0
        while start < len(text):
            end = text.find(b"\n", start + _SECTION_BYTES) + 1 or len(text)
            yield text_idx, start, text[start:end]
            start = end


def _byte_spans(example: Row) -> list[Span]:
    text = example.content.decode()
    return [
        Span(
            span.kind, len(text[: span.start].encode()), len(text[: span.end].encode())
        )
        for span in example.spans
    ]


def _merge_spans(
    content: bytes, matched: list[Span], tagged: list[Span], kinds: Sequence[str]
) -> list[tuple]:
    match_mask = bytearray(len(content) if tagged else 0)
    for _, start, end in matched if tagged else ():
        match_mask[start:end] = b"\1" * (end - start)
    non_overlapping = [
        span for span in tagged if not any(match_mask[span.start : span.end])
    ]
    spans = enumerate(to_code_point_spans(content, matched + non_overlapping))
    detections = [(*span, index < len(matched)) for index, span in spans]
    return sorted(detections, key=lambda span: (kinds.index(span[0]), span[1]))
