"""Tokenize text with a per-word cache, producing the same ids as the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import string
from array import array
from collections.abc import Sequence
from functools import cached_property
from itertools import repeat

import numpy as np
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from stockscope.llm.arrays import WHITE_SPACE, to_binary_array, offsets, concat_ranges
from stockscope.llm.batches import batch_by_size

MAX_DEFINITION_BYTES = 64 * 2**20

_CACHE_BYTES = 128 * 2**20
_CACHE_ENTRY_BYTES = 160
_WORDS_AT_ONCE = 2**19
_JOINED_BYTES = 16 * 2**10
# Pre-tokenizer regex for vocabularies that use end-of-word markers and drop whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_OTHER, _ALPHANUMERIC, _MARK, _SPACE = range(4)
_KIND_OF_BYTE = {
    **dict.fromkeys((string.ascii_letters + string.digits).encode(), _ALPHANUMERIC),
    **dict.fromkeys(b".,;:!?", _MARK),
    **dict.fromkeys(WHITE_SPACE, _SPACE),
}
_KINDS = bytes(_KIND_OF_BYTE.get(byte, _OTHER) for byte in range(256))
# The last two UTF-8 bytes of each non-ASCII whitespace character.
_WIDE_SPACE_ENDS = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(128, 0x3001)
    if chr(code).isspace()
]


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def word_starts(content: bytes) -> np.ndarray:
    """Return the byte offsets where text can be split without changing its tokenization.

    A split is safe where whitespace follows non-whitespace, or sentence punctuation follows a
    letter or digit. The supported split patterns never match across or look behind these offsets.
    """
    data = np.frombuffer(content, np.uint8)
    byte_kinds = np.frombuffer(content.translate(_KINDS), np.uint8)
    before, after = byte_kinds[:-1], byte_kinds[1:]
    is_space_start = (after == _SPACE) & (before != _SPACE)
    starts = (
        np.flatnonzero(is_space_start | ((after == _MARK) & (before == _ALPHANUMERIC)))
        + 1
    )
    non_ascii = np.flatnonzero(data[starts - 1] >= 128)
    suffixes = (
        data[starts[non_ascii] - 2].astype(np.int32) << 8 | data[starts[non_ascii] - 1]
    )
    return np.delete(starts, non_ascii[np.isin(suffixes, _WIDE_SPACE_ENDS)])


class WordEncoder:
    """Encodes text using a ``tokenizers`` JSON file, without truncating or adding special tokens.

    The file is read once and broadcast, so executors don't need access to it. Each task keeps a
    size-limited cache of token ids per word.
    """

    def __init__(self, spark: SparkSession, path: str):
        if os.path.getsize(path) > MAX_DEFINITION_BYTES:
            raise ValueError(f"{path} is too large to be a tokenizer")
        with open(path, encoding="utf-8") as file:
            definition = file.read()
        settings = json.loads(definition)
        self.special_strings = [token["content"] for token in settings["added_tokens"]]
        self.keeps_all_bytes = _is_byte_level(settings)
        if not _can_split_safely(settings):
            raise ValueError(
                f"{path} doesn't split its input into words in a known way"
            )
        self._definition = spark.sparkContext.broadcast(definition)
        self._forget()

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def token_bytes(self) -> np.ndarray:
        """Byte length of each token, indexed by id. Only valid if ``keeps_all_bytes`` is true."""
        vocabulary = self.tokenizer.get_vocab()
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
        lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        for special_token in self.special_strings:
            lengths[vocabulary[special_token]] = len(special_token.encode())
        return lengths

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return a uint32 array of token ids for each UTF-8 text."""
        content = b"".join(texts)
        text_bounds = offsets([len(text) for text in texts])
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[word_starts(content)] = is_boundary[text_bounds] = True
        bounds = np.flatnonzero(is_boundary)
        data = np.frombuffer(content, np.uint8)

        ids = [np.empty(0, np.uint32)]
        token_counts = [np.empty(0, np.int64)]
        for start in range(0, len(bounds) - 1, _WORDS_AT_ONCE):
            words = to_binary_array(
                data, bounds[start : start + _WORDS_AT_ONCE + 1]
            ).dictionary_encode()
            distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
            cache_offsets, lengths = self._look_up(distinct_words)[
                :, words.indices.to_numpy()
            ]
            ids.append(
                np.frombuffer(self._ids, np.uint32)[
                    concat_ranges(cache_offsets, lengths)
                ]
            )
            token_counts.append(lengths)
        token_bounds = offsets(np.concatenate(token_counts))[
            np.searchsorted(bounds, text_bounds)
        ]
        return np.split(np.concatenate(ids), token_bounds[1:])[:-1]

    def _forget(self) -> None:
        self._entries: dict[bytes, int] = {}
        self._ids, self._bounds, self._cached_bytes = array("I"), array("q", [0]), 0

    def _look_up(self, words: np.ndarray) -> np.ndarray:
        """Return each distinct word's cache offset and token count, encoding any cache misses."""
        if self._cached_bytes > _CACHE_BYTES:
            self._forget()
        entries = np.fromiter(
            map(self._entries.get, words, repeat(-1)), np.int64, len(words)
        )
        cache_misses = words[entries < 0]
        batchable_words = []
        for word in map(bytes.decode, cache_misses):
            if word[0] in " \n" and not word[-1].isspace():
                batchable_words.append(word)
            else:
                self._learn([word])
        for batch in batch_by_size(batchable_words, _JOINED_BYTES):
            self._learn(batch)
        entries[entries < 0] = [self._entries[word] for word in cache_misses]
        bounds = np.frombuffer(self._bounds, np.int64)
        return np.stack([bounds[entries], bounds[entries + 1] - bounds[entries]])

    def _learn(self, words: list[str]) -> None:
        """Encode and cache words whose tokens don't merge when the words are concatenated.

        One batched tokenizer call takes half the time of one call per word.
        """
        encoding = self.tokenizer.encode("".join(words), add_special_tokens=False)
        token_starts = [start for start, _ in encoding.offsets]
        ends = np.searchsorted(
            token_starts, offsets([len(word) for word in words])[1:-1]
        )
        self._bounds.extend((ends + len(self._ids)).tolist())
        self._ids.extend(encoding.ids)
        self._bounds.append(len(self._ids))
        for word in words:
            self._entries[word.encode()] = len(self._entries)
            self._cached_bytes += _CACHE_ENTRY_BYTES + len(word)
        self._cached_bytes += self._ids.itemsize * len(encoding)


def _steps(settings: dict, part: str, sequence_key: str) -> list[dict]:
    step = settings[part]
    return [] if step is None else step.get(sequence_key, [step])


def _is_byte_level(settings: dict) -> bool:
    """Return whether the tokenizer splits on the standard byte-level regex without altering text."""
    match settings["normalizer"], _steps(settings, "pre_tokenizer", "pretokenizers"):
        case None, [{"type": "ByteLevel", "add_prefix_space": False} as step]:
            return step.get("use_regex", True)
    return False


def _is_word_level(settings: dict) -> bool:
    """Return whether whitespace is only a delimiter and words are normalized independently."""
    collapse_whitespace = {
        "type": "Replace",
        "pattern": {"Regex": r"\s+"},
        "content": " ",
    }
    per_word_normalizers = ({"type": "NFC"}, {"type": "Lowercase"}, collapse_whitespace)
    match _steps(settings, "pre_tokenizer", "pretokenizers"):
        case [{"behavior": "Removed", "invert": True} as split, {"type": "ByteLevel"}]:
            normalizers = _steps(settings, "normalizer", "normalizers")
            is_supported_split = split["pattern"] == {"Regex": _WORD_PATTERN}
            return is_supported_split and all(
                step in per_word_normalizers for step in normalizers
            )
    return False


def _can_split_safely(settings: dict) -> bool:
    has_cross_word_tokens = any(
        len(word_starts(token["content"].encode()))
        or any(token[option] for option in ("lstrip", "rstrip", "single_word"))
        for token in settings["added_tokens"]
    )
    is_supported = _is_byte_level(settings) or _is_word_level(settings)
    return (
        is_supported
        and not has_cross_word_tokens
        and not settings["model"].get("dropout")
    )
