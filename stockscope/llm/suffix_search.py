"""Binary search for the suffixes of benchmark items in the suffix array of one shard of texts.

Both sides encode their words with the benchmark's vocabulary, so a block of items is encoded and
sorted once for all shards, and the leading words of any suffix pack into one integer key. The search
compares keys first, and compares further words only within the range of suffixes with an equal key.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stockscope.llm.arrays import ALNUM_WORD_TABLE, offsets, concat_ranges, split_words
from stockscope.llm.suffixes import PrefixComparer, suffix_array

_OCCURRENCES_PER_BATCH = 2**20


def locate(bounds: np.ndarray, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Map each global position to its text index and its offset within that text."""
    text_indices = np.searchsorted(bounds, positions, "right") - 1
    return text_indices, positions - bounds[text_indices]


class Vocabulary:
    """Maps benchmark words to integer ids. A key packs ``depth`` ids of ``bits`` bits each."""

    def __init__(self, blocks: Iterable[Sequence[bytes]], window: int | None):
        distinct_words = [
            split_words(texts, ALNUM_WORD_TABLE).strings().unique() for texts in blocks
        ]
        self._words = pa.concat_arrays(distinct_words).unique()
        self.bits = max(len(self._words).bit_length(), 1)
        self.depth = min(63 // self.bits, window or 63)

    def code(self, texts: Sequence[bytes], end: int) -> tuple[np.ndarray, np.ndarray]:
        """Return word ids with ``end`` after each text, and text bounds. Unknown words map to 0."""
        words = split_words(texts, ALNUM_WORD_TABLE)
        word_ids = (
            pc.index_in(words.strings(), self._words).fill_null(-1).to_numpy() + 1
        )
        bounds = words.bounds + np.arange(len(words.bounds))
        return np.insert(word_ids, words.bounds[1:], end), bounds

    def keys(self, symbols: np.ndarray) -> np.ndarray:
        """Return each suffix's key, zero-padded from its first unknown word or its terminator."""
        padded = np.append(symbols, np.zeros(self.depth, symbols.dtype))
        keys = np.zeros(len(symbols), np.int64)
        active = np.ones(len(symbols), bool)
        for shift in range(self.depth):
            next_symbols = padded[shift : shift + len(symbols)]
            active &= next_symbols > 0
            keys <<= self.bits
            keys |= next_symbols * active
        return keys


class BenchmarkBlock:
    """Encoded benchmark items, with their ``suffixes`` sorted by ``keys``."""

    def __init__(self, ids: pa.Array, texts: Sequence[bytes], vocabulary: Vocabulary):
        self.ids = ids
        # Terminate items with the sentinel -1, which never matches a document symbol.
        self.symbols, self.bounds = vocabulary.code(texts, end=-1)
        keys = vocabulary.keys(self.symbols)
        self.suffixes = np.argsort(keys)[len(texts) :].astype(np.int32)
        self.keys = keys[self.suffixes]
        sizes = np.diff(self.bounds) - 1
        self.short_items = np.isin(
            self.suffixes, self.bounds[:-1][sizes < vocabulary.depth]
        )


class Shard:
    """Encoded documents, their suffix array ``order``, and the suffix ``keys`` in that order."""

    def __init__(self, texts: Sequence[bytes], vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.symbols, self.bounds = vocabulary.code(texts, end=0)
        self.order = suffix_array(self.symbols)
        self.keys = vocabulary.keys(self.symbols)[self.order]


class Search:
    """Looks up the suffixes of one block in one shard."""

    def __init__(self, shard: Shard, block: BenchmarkBlock):
        self._shard, self._block = shard, block
        self._shared = PrefixComparer(shard.symbols, block.symbols).shared
        self._firsts = np.searchsorted(shard.keys, block.keys)

    def longest(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the suffixes with any match, and the length and position of each longest match."""
        suffixes = self._block.suffixes
        order = self._shard.order
        max_lengths = len(self._block.symbols) - suffixes
        high = np.searchsorted(self._shard.keys, self._block.keys, "right")
        insertion_points = self._bisect(
            suffixes, max_lengths, self._firsts, high, past_equal=False
        )
        prev_pos = order[insertion_points - 1]
        next_pos = order.take(insertion_points, mode="clip")
        prev_lcp, next_lcp = (
            self._shared(pos, suffixes, max_lengths) for pos in (prev_pos, next_pos)
        )
        lengths = np.maximum(prev_lcp, next_lcp)
        positions = np.where(prev_lcp > next_lcp, prev_pos, next_pos)
        return suffixes[lengths > 0], lengths[lengths > 0], positions[lengths > 0]

    def matches(self, window: int) -> Iterator[tuple]:
        """Yield all maximal matches of at least ``window`` words, or of an entire shorter item.

        Each match is a tuple of document index, start, length, item id and start within the item.
        """
        shard = self._shard
        block = self._block
        vocabulary = self._shard.vocabulary
        has_key = shard.keys.take(self._firsts, mode="clip") == block.keys
        candidates = np.flatnonzero(has_key | block.short_items)
        suffixes = block.suffixes[candidates]
        low = self._firsts[candidates]
        sizes = np.diff(block.bounds)
        min_lengths = np.repeat(np.minimum(sizes - 1, window), sizes)[suffixes]
        wildcard_mask = (
            1 << vocabulary.bits * np.maximum(vocabulary.depth - min_lengths, 0)
        ) - 1
        high = np.searchsorted(
            shard.keys, block.keys[candidates] | wildcard_mask, "right"
        )

        low = self._bisect(suffixes, min_lengths, low, high, past_equal=False)
        found = (
            self._shared(shard.order.take(low, mode="clip"), suffixes, min_lengths)
            == min_lengths
        )
        suffixes = suffixes[found]
        min_lengths = min_lengths[found]
        low = low[found]
        high = high[found]
        counts = self._bisect(suffixes, min_lengths, low, high, past_equal=True) - low
        batch_ids = offsets(counts)[:-1] // _OCCURRENCES_PER_BATCH
        for batch_id in np.unique(batch_ids):
            in_batch = batch_ids == batch_id
            positions = shard.order[concat_ranges(low[in_batch], counts[in_batch])]
            yield from self._extend(
                positions, np.repeat(suffixes[in_batch], counts[in_batch])
            )

    def _extend(self, positions: np.ndarray, suffixes: np.ndarray) -> Iterator[tuple]:
        """Keep the left-maximal window occurrences and extend each to its full match length."""
        shard, block = self._shard, self._block
        is_match_start = shard.symbols[positions - 1] != block.symbols[suffixes - 1]
        positions = positions[is_match_start]
        suffixes = suffixes[is_match_start]
        lengths = self._shared(positions, suffixes, len(block.symbols) - suffixes)
        document, start = locate(shard.bounds, positions)
        item, item_start = locate(block.bounds, suffixes)
        return zip(
            document, start, lengths, block.ids.take(item).to_pylist(), item_start
        )

    def _bisect(
        self,
        suffixes: np.ndarray,
        depths: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
        past_equal: bool,
    ) -> np.ndarray:
        """Find each suffix's insertion point in ``[low, high]`` by its first ``depths`` words."""
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            positions = self._shard.order[middle]
            queries, depth = suffixes[active], depths[active]
            lcp = self._shared(positions, queries, depth)
            is_smaller = (
                self._shard.symbols[positions + lcp]
                < self._block.symbols[queries + lcp]
            )
            go_right = np.where(lcp < depth, is_smaller, past_equal)
            low[active[go_right]] = middle[go_right] + 1
            high[active[~go_right]] = middle[~go_right]
            active = active[low[active] < high[active]]
        return low
