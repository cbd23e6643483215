"""Rule-based PII detection using regular expressions and check digits."""

from __future__ import annotations

import re
from collections.abc import Iterable
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")

_DIGITS = b"0123456789"
_NOT_DIGITS = bytes(range(256)).translate(None, _DIGITS)
# _EMAIL and _IP consume a whole run of characters and make the suffix optional. If the suffix fails
# to match from the start of a run, it fails from every offset, and retrying each would be quadratic.
_EMAIL = re.compile(rb"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP = re.compile(rb"[0-9]++((?:\.[0-9]++){3})?")
_CARD = re.compile(rb"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(rb"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def pattern_spans(content: bytes) -> list[Span]:
    """Return byte spans of each kind's leftmost, non-overlapping matches that pass validation."""
    spans, offset = [], 0
    for line in content.split(b"\n"):
        matches = []
        if b"@" in line:
            matches += [("email", match) for match in _EMAIL.finditer(line) if match[1]]
        if _extract_digits(line):
            matches += [
                ("ip", m) for m in _IP.finditer(line) if m[1] and _is_ipv4_address(m[0])
            ]
            matches += [
                ("card", m)
                for m in _CARD.finditer(line)
                if _is_card_number(_extract_digits(m[0]))
            ]
            matches += [
                ("phone", m)
                for m in _PHONE.finditer(line)
                if 8 <= len(_extract_digits(m[0])) <= 15
            ]
        spans += [
            Span(kind, offset + match.start(), offset + match.end())
            for kind, match in matches
        ]
        offset += len(line) + 1
    return spans


def to_code_point_spans(content: bytes, spans: Iterable[Span]) -> list[Span]:
    """Convert spans from UTF-8 byte offsets to code point offsets."""
    spans, char_offsets, prev_offset = list(spans), {0: 0}, 0
    for offset in sorted({offset for _, *bounds in spans for offset in bounds}):
        char_offsets[offset] = char_offsets[prev_offset] + len(
            content[prev_offset:offset].decode()
        )
        prev_offset = offset
    return [
        Span(kind, char_offsets[start], char_offsets[end]) for kind, start, end in spans
    ]


def luhn_remainder(digits: bytes) -> int:
    """Return the Luhn sum modulo 10, which is 0 for a valid card number."""
    values = [digit - ord("0") for digit in reversed(digits)]
    return (
        sum(values[::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])
    ) % 10


def _extract_digits(text: bytes) -> bytes:
    return text.translate(None, _NOT_DIGITS)


def _is_ipv4_address(text: bytes) -> bool:
    octets = (octet.lstrip(b"0") for octet in text.split(b"."))
    return all((len(octet), octet) <= (3, b"255") for octet in octets)


def _is_card_number(digits: bytes) -> bool:
    return 16 <= len(digits) <= 19 and luhn_remainder(digits) == 0
