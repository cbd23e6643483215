"""The default quality rules as one column expression, for steps that run without Python."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockscope.llm.quality_rules import CONTROL_BYTES

_WORD = r"[^\x20\x09-\x0D]+"
_INVALID_CHAR_PATTERN = (
    "[" + "".join(rf"\x{byte:02X}" for byte in CONTROL_BYTES) + r"�]"
)
_PHRASE_WORDS = 5


def passes_default_rules(text: Column) -> Column:
    """Whether none of ``quality_rules.DEFAULT_RULES`` rejects the text. Null is an empty text."""

    def judge(text: Column) -> Column:
        return _evaluate_once(
            F.regexp_extract_all(text, F.lit(_WORD), 0),
            lambda words: rules(text, words),
        )

    def rules(text: Column, words: Column) -> Column:
        n_words = F.size(words)

        def count(pattern: str) -> Column:
            return F.regexp_count(text, F.lit(pattern)).cast("long")

        def odd_characters(word_chars: Column) -> Column:
            return (
                ~word_chars.between(2 * n_words, 20 * n_words.cast("long"))
                | (100 * count("[#*$%&|<>]") > F.greatest(F.lit(300), 4 * word_chars))
                | (2 * count("[A-Z]") > word_chars)
                | (count("[0-9]") > F.greatest(F.lit(100), F.floor(word_chars / 2)))
                | (100 * count(_INVALID_CHAR_PATTERN) > 5 * word_chars)
            )

        return ~(
            (n_words < 10)
            | _evaluate_once(
                F.length(F.array_join(words, "")).cast("long"), odd_characters
            )
            | (10 * _repeated_line_bytes(text) > 3 * F.octet_length(text).cast("long"))
            | _has_repeated_phrases(words)
        )

    return _evaluate_once(F.make_valid_utf8(F.coalesce(text, F.lit(""))), judge)


def _evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """Work a value out once, however often it is used."""
    return F.transform(F.array(value), lambda known: use(known))[0]


def _repeated_line_bytes(text: Column) -> Column:
    def size(lines: Column) -> Column:
        return F.octet_length(F.array_join(lines, "")).cast("long")

    worded = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))
    return _evaluate_once(
        worded, lambda lines: size(lines) - size(F.array_distinct(lines))
    )


def _has_repeated_phrases(words: Column) -> Column:
    """Whether over a fifth of the words lie in phrases that occur twice."""

    def exceeds(phrases: Column) -> Column:
        placed = F.transform(
            phrases, lambda key, at: F.struct(key.alias("k"), at.alias("at"))
        )
        # A further occurrence covers its own words, and at most those of the first as well.
        at_most = (
            2 * _PHRASE_WORDS * (F.size(phrases) - F.size(F.array_distinct(phrases)))
        )
        fifth = F.size(words) / 5
        return (at_most > fifth) & (
            _evaluate_once(F.sort_array(placed), covered) > fifth
        )

    def covered(ordered: Column) -> Column:
        def recurs(phrase: Column, index: Column) -> Column:
            return phrase["k"].isin(
                F.get(ordered, index - 1)["k"], F.get(ordered, index + 1)["k"]
            )

        starts = F.filter(ordered, recurs)["at"]
        places = F.transform(
            starts, lambda start: F.sequence(start, start + _PHRASE_WORDS - 1)
        )
        return F.size(F.array_distinct(F.flatten(places)))

    def phrase_at(start: Column) -> Column:
        return F.xxhash64(
            *(F.get(words, start + shift) for shift in range(_PHRASE_WORDS))
        )

    starts = F.sequence(F.lit(0), F.size(words) - _PHRASE_WORDS)
    return _evaluate_once(F.transform(starts, phrase_at), exceeds)
