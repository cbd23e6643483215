"""Tokenisation and feature extraction for the PII tagger.

A token is an alphanumeric sequence or a single symbol, except that a random-looking key stays one
token, including its separators. A token's shape uses ``9`` for each digit and ``a`` or ``A`` for
each sequence of letters. Values such as phone numbers span several tokens, so each token also gets
features of its enclosing regex match (a "run"): the digit and group counts, and whether it could be
a date or an amount. These features generalise to formats not seen in training.
"""

from __future__ import annotations

import re
import string
from bisect import bisect
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from itertools import product

import numpy as np

from stockscope.llm.arrays import (
    WHITE_SPACE,
    to_binary_array,
    run_start_mask,
    uint64_windows,
    mask_leading_bytes,
    offsets,
)
from stockscope.llm.pii_patterns import luhn_remainder

# Dictionary-encoded features: one code per token, and one feature list per code.
Attribute = tuple[np.ndarray, list[list]]

_CONTEXT_RADIUS = 2
_CUE_COUNT = 8
_LEAD_BYTES = 20
_LENGTHS = (16, 24, 130)
_DIGIT_COUNTS = (5, 7, 9, 10, 12, 13, 14, 16, 20)

_SPACE, _SIGN, _LETTER, _DIGIT, _FOREIGN = range(5)
_NON_ASCII = bytes(range(128, 256))
_SHAPES = bytes.maketrans(
    (string.digits + string.ascii_uppercase + string.ascii_lowercase).encode()
    + _NON_ASCII,
    b"9" * 10 + b"A" * 26 + b"a" * (26 + 128),
)
# Normalise brackets, quotes and connectors to the most common symbol of each type.
_SYMBOL_FAMILIES = bytes.maketrans(b"[{<]}>'`_", b'((()))""-')
_CHAR_CLASS_MEMBERS = {
    _SPACE: WHITE_SPACE,
    _LETTER: string.ascii_letters.encode(),
    _DIGIT: string.digits.encode(),
    _FOREIGN: _NON_ASCII,
}
_CHAR_CLASS_TABLE = bytes(
    next((c for c in _CHAR_CLASS_MEMBERS if byte in _CHAR_CLASS_MEMBERS[c]), _SIGN)
    for byte in range(256)
)
# Whether two adjacent bytes belong to the same token, indexed by their character classes.
_SAME_TOKEN_TABLE = bytes(
    min(pair) >= _LETTER and set(pair) != {_DIGIT, _FOREIGN}
    for pair in product(range(16), repeat=2)
)

_AREA_CODE = rb"\((?=\+?[0-9]{1,5}\))"
_NUMBER = rb"(?<![A-Za-z0-9])(?:%s)?\+?[0-9]++(?:(?:%s)[0-9]++(?![A-Za-z]|:[0-9]))*+"
_UNSPACED_NUMBER = re.compile(
    _NUMBER % (_AREA_CODE, rb"\)[./-]?|[./-]?%s|[./-]" % _AREA_CODE)
)
_SPACED_NUMBER = re.compile(
    _NUMBER % (_AREA_CODE, rb"\)? [/-] |\)[ ./-]?|[ ./-]?%s|[ ./-]" % _AREA_CODE)
)
_CODE = re.compile(
    rb"(?<![\w:])[0-9a-fA-F]{0,4}+(?::[0-9a-fA-F]{0,4}+){2,8}+(?!\w)|(?<![\w+-])[\w+-]{16,}+={0,2}"
)
_OBFUSCATED_EMAIL = re.compile(
    rb"(?i)(?<![\w.])\w++(?:\.\w++)*+(?: ?[\[({<]at[\])}>] ?| at )\w++"
    rb"(?:(?: ?[\[({<]dot[\])}>] ?| dot |[.-])\w++)++"
)
_DAY = rb"(?:[012]?[0-9]|3[01])"
_YEAR = rb"(?:19|20)[0-9]{2}"
_FORMAT_PATTERNS = {
    "date": re.compile(
        rb"(?:%s\D%s\D%s|%s\D%s\D%s)\b" % (_YEAR, _DAY, _DAY, _DAY, _DAY, _YEAR)
    ),
    "years": re.compile(rb"\(?%s(?:\D+%s)*$" % (_YEAR, _YEAR)),
    "amount": re.compile(
        rb"\+?[1-9][0-9]{0,2}([ .])[0-9]{3}(?:\1[0-9]{3})*(?:\.[0-9]{1,2})?$"
    ),
    "fraction": re.compile(rb"(?:.* )?\+?(?:0|[1-9][0-9]*+)\.[0-9]++(?: |$)"),
    "quad": re.compile(rb"[0-9]{1,3}(?:\.[0-9]{1,3}){3}$"),
    "book": re.compile(rb"97[89](?:\D?[0-9]){10}$"),
}


class Tokens:
    """Tokens for a batch of texts, concatenated with a newline after each text."""

    def __init__(self, texts: Sequence[bytes]):
        self.content = b"\n".join([*texts, b""])
        self.text_starts = offsets([len(text) + 1 for text in texts])
        self._classes = classes = np.frombuffer(
            self.content.translate(_CHAR_CLASS_TABLE), np.uint8
        )
        class_pairs = (np.roll(classes, 1) << 4 | classes).tobytes()
        self._joins = np.frombuffer(
            bytearray(class_pairs).translate(_SAME_TOKEN_TABLE), bool
        )
        self._feeds = np.flatnonzero(np.frombuffer(self.content, np.uint8) == ord("\n"))
        self._numeric_lines = np.searchsorted(
            self._feeds, np.flatnonzero(classes == _DIGIT)
        )
        for _, match in self._matches(_CODE, self._numeric_lines):
            if ("random", True) in _code_features(match[0]) and match[0][:1].isalnum():
                self._joins[match.start() + 1 : match.end()] = True
        bounds = np.flatnonzero(~self._joins)
        non_space_idx = np.flatnonzero(classes[bounds] != _SPACE)
        self.starts = bounds[non_space_idx]
        self.ends = bounds[non_space_idx + 1]
        tokens_per_line = np.diff(np.searchsorted(self.starts, self._feeds), prepend=0)
        self.lines = np.repeat(np.arange(len(tokens_per_line)), tokens_per_line)
        self._is_word = classes[self.starts] != _SIGN

    def touched(self, start: int, end: int) -> slice:
        """Return the slice of tokens that overlap the byte range ``[start, end)``."""
        return slice(
            self.ends.searchsorted(start, "right"), self.starts.searchsorted(end)
        )

    def cues_of(self, start_tokens: np.ndarray) -> np.ndarray:
        """Return a zero sentinel, then the keys of words that often precede ``start_tokens``."""
        words_before = np.cumsum(self._is_word) - self._is_word
        starts_with_letter = self._classes[self.starts[self._is_word]] != _DIGIT
        keys = np.append(np.uint64(0), self._word_keys * starts_with_letter)[
            words_before[start_tokens]
        ]
        keys, counts = np.unique(keys[keys > 0], return_counts=True)
        return np.append(np.uint64(0), keys[counts >= _CUE_COUNT])

    def describe(self, cues: np.ndarray) -> list[Attribute]:
        """Extract token features: length, context shapes, preceding cue word and enclosing runs."""
        length_bins = np.searchsorted(_LENGTHS, np.arange(_LENGTHS[-1] + 1), "right")
        length_codes = length_bins.take(self.ends - self.starts, mode="clip")
        run_attributes = self._runs()
        is_in_run = np.any([codes for codes, _ in run_attributes], axis=0).astype(
            np.int8
        )
        return [
            (is_in_run, [["alone"], ["in a run"]]),
            (
                length_codes,
                [[], *([("length", min_length)] for min_length in _LENGTHS)],
            ),
            *self._shapes_around(),
            self._word_before(cues),
            *run_attributes,
        ]

    @cached_property
    def _word_keys(self) -> np.ndarray:
        """The first eight bytes of each lowercased word, as a uint64 key."""
        starts = self.starts[self._is_word]
        ends = self.ends[self._is_word]
        blocks = uint64_windows(np.frombuffer(self.content.lower(), np.uint8))
        return mask_leading_bytes(blocks[starts], ends - starts)

    def _shapes_around(self) -> list[Attribute]:
        """Return token shape features for each offset in the context window.

        A shape ends with a space if the token is followed by whitespace.
        """
        shape_bytes = np.frombuffer(self.content.translate(_SHAPES), np.uint8)
        is_space = self._classes == _SPACE
        shape_bytes = np.where(is_space, np.uint8(ord(" ")), shape_bytes)
        is_token_start = ~self._joins & ~is_space
        keep_mask = (
            is_token_start | run_start_mask(shape_bytes) | (self._classes == _DIGIT)
        )
        bounds = np.append(
            np.flatnonzero(is_token_start[keep_mask]), np.count_nonzero(keep_mask)
        )
        encoded = to_binary_array(shape_bytes[keep_mask], bounds).dictionary_encode()
        features = [*map(_shape_features, encoded.dictionary.to_pylist()), ["line end"]]
        codes_by_shift = _context_codes(
            encoded.indices.to_numpy(), self.lines, len(features) - 1
        )
        return [
            (
                codes,
                [
                    [(shift, feature) for feature in feature_list]
                    for feature_list in features
                ],
            )
            for shift, codes in codes_by_shift.items()
        ]

    def _word_before(self, cues: np.ndarray) -> Attribute:
        """Return the preceding cue word feature for each token.

        Symbols are skipped, so ``tel`` still counts as preceding the number in ``tel: (1)``.
        """
        codes = np.minimum(np.searchsorted(cues, self._word_keys), len(cues) - 1)
        codes = np.append(0, codes * (cues[codes] == self._word_keys))
        lines = np.append(-1, self.lines[self._is_word])
        prev_word_idx = np.cumsum(self._is_word) - self._is_word
        features = [[], *([("after", cue)] for cue in cues[1:].tolist())]
        return codes[prev_word_idx] * (lines[prev_word_idx] == self.lines), features

    def _runs(self) -> list[Attribute]:
        """Extract run features, scanning only lines with a digit or a spelled-out "at" or "dot"."""
        numeric_lines = self._numeric_lines
        at_key, dot_key = Tokens([b"at dot"])._word_keys
        precedes_symbol = self._classes[self.ends[self._is_word]] == _SIGN
        is_obfuscated = (self._word_keys == dot_key) | (
            self._word_keys == at_key
        ) & precedes_symbol
        email_lines = self.lines[self._is_word][is_obfuscated]
        return [
            self._runs_of("glued", _UNSPACED_NUMBER, _number_features, numeric_lines)[
                0
            ],
            *self._runs_of("spaced", _SPACED_NUMBER, _number_features, numeric_lines),
            *self._runs_of("code", _CODE, _code_features, numeric_lines),
            self._runs_of(
                "spelled", _OBFUSCATED_EMAIL, _obfuscated_email_features, email_lines
            )[0],
        ]

    def _matches(
        self, pattern: re.Pattern, lines: np.ndarray
    ) -> Iterator[tuple[int, re.Match]]:
        """Yield (line start offset, match) pairs for the given sorted line numbers."""
        lines = lines[run_start_mask(lines)]
        for start, end in zip(np.append(0, self._feeds + 1)[lines], self._feeds[lines]):
            yield from (
                (start, match) for match in pattern.finditer(self.content, start, end)
            )

    def _runs_of(
        self,
        name: str,
        pattern: re.Pattern,
        feature_fn: Callable[[bytes], tuple],
        lines: np.ndarray,
    ) -> tuple[Attribute, Attribute]:
        """Return each token's match features, and the word preceding each match's first token."""
        (codes, cue_codes), feature_ids, cue_ids = (
            np.zeros((2, len(self.starts)), np.int32),
            {(): 0},
            {(): 0},
        )
        for line_start, match in self._matches(pattern, lines):
            token_slice = self.touched(*match.span())
            codes[token_slice] = (
                2 * feature_ids.setdefault(feature_fn(match[0]), len(feature_ids)) + 1
            )
            codes[token_slice.start] -= 1
            prefix = self.content[
                max(line_start, match.start() - _LEAD_BYTES) : match.start()
            ]
            prev_word = tuple(re.findall(rb"[a-z0-9\x80-\xff]+", prefix.lower())[-1:])
            cue_codes[token_slice.start] = cue_ids.setdefault(prev_word, len(cue_ids))
        combinations = product(feature_ids, ("first", "later"))
        features = [
            [(name, position, value) for value in values]
            for values, position in combinations
        ]
        return (codes, features), (
            cue_codes,
            [[(name, "after", word) for word in cue] for cue in cue_ids],
        )


def _context_codes(
    codes: np.ndarray, lines: np.ndarray, pad_code: int
) -> dict[int, np.ndarray]:
    """Return the codes at each context offset, padded with ``pad_code`` at line boundaries."""
    indices = np.arange(len(codes)) + _CONTEXT_RADIUS * (lines + 1)
    padded = np.full(indices.max(initial=0) + _CONTEXT_RADIUS + 1, pad_code, np.int32)
    padded[indices] = codes
    return {
        shift: padded[indices + shift]
        for shift in range(-_CONTEXT_RADIUS, _CONTEXT_RADIUS + 1)
    }


def _shape_features(shape: bytes) -> list:
    stripped = shape.rstrip(b" ")
    charset = bytes(sorted(set(stripped.translate(_SYMBOL_FAMILIES))))
    # Long shapes rarely repeat, so using them as features would overfit.
    if len(stripped) > 8:
        return [("long", stripped.isdigit())]
    return [
        ("shape", stripped),
        ("makeup", charset),
        ("makeup", charset, stripped == shape),
    ]


def _number_features(run: bytes) -> tuple:
    groups = re.findall(rb"[0-9]+", run)
    digits = b"".join(groups)
    group_sizes = tuple(map(len, groups))
    if len(digits) >= 2 * _DIGIT_COUNTS[-1]:
        return ("series",)
    length_bin = bisect(_DIGIT_COUNTS, len(digits))
    group_count_bin = min(len(groups), 3)
    prefix = re.match(rb"\(?\+|\(?0{0,2}", run)[0]
    formats = tuple(
        name for name, pattern in _FORMAT_PATTERNS.items() if pattern.match(run)
    )
    if 13 <= len(digits) <= 19 and digits[:1] in b"3456" and not luhn_remainder(digits):
        return ("checked", ("checked", group_count_bin), ("checked", formats))
    return (
        ("digits", len(digits), group_count_bin > 1),
        ("groups", len(groups), min(group_sizes[1:], default=0) == 1),
        ("sizes", group_sizes),
        ("opening", prefix),
        ("looks", formats),
        ("outline", length_bin, group_count_bin, formats),
        ("dialled", 9 <= len(digits) <= 15, bool(prefix), group_count_bin > 1, formats),
    )


def _code_features(run: bytes) -> tuple:
    if b":" in run:
        is_full_ipv6 = b"::" in run or run.count(b":") == 7
        return ("colons", is_full_ipv6), (
            "colons",
            is_full_ipv6,
            run.islower() or run.isupper(),
        )
    longest_segment = max(re.split(rb"[_+=-]", run), key=len)
    charset = bytes(sorted(set(longest_segment.translate(_SHAPES))))
    is_hexadecimal = re.fullmatch(rb"[0-9a-f]+|[0-9A-F]+", longest_segment) is not None
    is_random = len(longest_segment) >= 16 and len(charset) > 1
    return (
        ("makeup", charset),
        ("random", is_random, is_hexadecimal),
        ("random", is_random),
    )


def _obfuscated_email_features(run: bytes) -> tuple:
    has_bare_at = b" at " in run.lower()
    has_dot = b"dot" in run.lower()
    return (
        ("ordinary", has_bare_at and not has_dot),
        ("bare", has_bare_at),
        ("dot", has_dot),
    )
