"""Per-document text metrics and the rules that use them to reject low-quality text."""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Callable
from functools import cached_property
from typing import NamedTuple

import numpy as np

from stockscope.llm.arrays import WHITE_SPACE, window_hashes

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
CONTROL_BYTES = bytes(range(0x20)).translate(None, WHITE_SPACE)


class TextMetrics:
    """Lazily computed quality metrics for a UTF-8 text.

    Words are split on ASCII whitespace, and lines on line feeds.
    """

    def __init__(self, content: bytes):
        self.content = content

    def count(self, characters: bytes) -> int:
        """Count the bytes of the text that appear in ``characters``."""
        return len(self.content) - len(self.content.translate(None, characters))

    @cached_property
    def words(self) -> list[bytes]:
        return self.content.split()

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Number of code points, excluding ASCII whitespace."""
        return len(self.content) - self.count(WHITE_SPACE + _CONTINUATION_BYTES)

    @cached_property
    def n_symbols(self) -> int:
        return self.count(SYMBOLS)

    @cached_property
    def repeated_lines(self) -> list[bytes]:
        """Non-blank lines that duplicate an earlier line."""
        line_counts = Counter(
            line for line in self.content.split(b"\n") if line and not line.isspace()
        )
        return [line for line, count in line_counts.items() for _ in range(count - 1)]

    @property
    def n_dup_lines(self) -> int:
        return len(self.repeated_lines)

    @cached_property
    def n_repeat_words(self) -> int:
        """Number of words covered by repeated 5-grams, including their first occurrences."""
        word_hashes = np.fromiter(map(hash, self.words), np.int64, self.n_words).view(
            np.uint64
        )
        ngram_hashes = window_hashes(word_hashes, REPEAT_WINDOW)
        sorted_hashes = np.sort(ngram_hashes)
        duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
        if not len(duplicate_hashes):
            return 0

        def get_ngram(start: int) -> tuple[bytes, ...]:
            return tuple(self.words[start : start + REPEAT_WINDOW])

        candidate_starts = np.flatnonzero(
            np.isin(ngram_hashes, duplicate_hashes)
        ).tolist()
        counts = Counter(map(get_ngram, candidate_starts))
        starts = [start for start in candidate_starts if counts[get_ngram(start)] > 1]
        return int(
            np.minimum(np.diff(starts, append=self.n_words), REPEAT_WINDOW).sum()
        )


class Rule(NamedTuple):
    """A named predicate that is true for texts to reject. Rules must not depend on each other."""

    name: str
    rejects: Callable[[TextMetrics], bool]


def _has_too_few_words(text: TextMetrics) -> bool:
    return len(text.content.split(None, 9)) < 10


def _has_repeated_phrases(text: TextMetrics) -> bool:
    return 100 * text.n_repeat_words > 20 * text.n_words


def _has_repeated_lines(text: TextMetrics) -> bool:
    return 100 * sum(map(len, text.repeated_lines)) > 30 * len(text.content)


def _has_too_many_symbols(text: TextMetrics) -> bool:
    return text.n_symbols > 3 and 100 * text.n_symbols > 4 * text.word_chars


def _is_mostly_uppercase(text: TextMetrics) -> bool:
    return 2 * text.count(string.ascii_uppercase.encode()) > text.word_chars


def _is_mostly_digits(text: TextMetrics) -> bool:
    return text.count(string.digits.encode()) > max(100, text.word_chars // 2)


def _is_garbled(text: TextMetrics) -> bool:
    n_invalid_chars = text.count(CONTROL_BYTES) + text.content.count("�".encode())
    return 100 * n_invalid_chars > 5 * text.word_chars


def _has_abnormal_word_length(text: TextMetrics) -> bool:
    return not 2 * text.n_words <= text.word_chars <= 20 * text.n_words


DEFAULT_RULES = (
    Rule("too_few_words", _has_too_few_words),
    Rule("repeated_phrases", _has_repeated_phrases),
    Rule("repeated_lines", _has_repeated_lines),
    Rule("many_symbols", _has_too_many_symbols),
    Rule("shouting", _is_mostly_uppercase),
    Rule("mostly_digits", _is_mostly_digits),
    Rule("garbled", _is_garbled),
    Rule("odd_word_length", _has_abnormal_word_length),
)
