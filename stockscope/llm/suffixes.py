"""Suffix array construction and longest common prefix (LCP) lengths for one shard of texts."""

from __future__ import annotations

import numpy as np

from stockscope.llm.arrays import run_start_mask, uint64_windows


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order, using prefix doubling.

    Symbols are positive, and every text is terminated by 0. A suffix stops at the end of its text,
    and equal suffixes keep the order of their texts. Each round sorts only the remaining ties.
    """
    keys, depth, terminated = _pack_leading_symbols(symbols)
    order, keys = _stable_sort(keys)
    is_group_start = run_start_mask(keys) | terminated[order]
    ranks = np.empty(len(symbols), np.int32)
    indices = np.arange(len(symbols), dtype=np.int32)
    tied = order
    while True:
        groups = np.maximum.accumulate(np.where(is_group_start, indices, 0))
        ranks[tied] = groups
        unresolved = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        if not len(unresolved):
            return order
        indices = indices[unresolved]
        tied = tied[unresolved]
        groups = groups[unresolved]
        permutation, keys = _stable_sort(
            groups.astype(np.int64) * len(symbols) + ranks[tied + depth]
        )
        order[indices] = tied = tied[permutation]
        is_group_start = run_start_mask(keys)
        depth *= 2


def _pack_leading_symbols(symbols: np.ndarray) -> tuple[np.ndarray, int, np.ndarray]:
    """Return packed prefix keys, the symbols per key, and whether each suffix ends within its key."""
    present = np.bincount(symbols) > 0
    dense_ids = (np.cumsum(present) - 1).astype(np.int32)[symbols]
    bits = int(present.sum()).bit_length()
    depth = max(1, (63 - len(symbols).bit_length()) // bits)
    padded = np.concatenate([dense_ids, np.zeros(depth, np.int32)])
    keys = np.zeros(len(symbols), np.int64)
    active = np.ones(len(symbols), bool)
    for shift in range(depth):
        next_symbols = padded[shift : shift + len(symbols)]
        active &= next_symbols > 0
        keys <<= bits
        keys |= next_symbols * active
    return keys, depth, ~active


def _stable_sort(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort order and sorted keys. Packing both into one integer sorts faster."""
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return order, keys[order]
    packed = (keys << index_bits) | np.arange(len(keys))
    packed.sort()
    return packed & ((1 << index_bits) - 1), packed >> index_bits


class PrefixComparer:
    """Computes LCP lengths for suffixes of two arrays of the same dtype, eight bytes at a time."""

    def __init__(self, left: np.ndarray, right: np.ndarray):
        self._left = uint64_windows(left)
        self._right = uint64_windows(right)
        self._symbol_bits = 8 * left.itemsize

    def shared(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return the LCP length in symbols for each pair of positions, capped at its limit."""
        stride = 64 // self._symbol_bits
        lengths = np.zeros(len(left), np.int64)
        active, offset = np.flatnonzero(limits > 0), 0
        while len(active):
            diff_bits = (
                self._left[left[active] + offset] ^ self._right[right[active] + offset]
            )
            trailing_zeros = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1)))
            lengths[active] += trailing_zeros // self._symbol_bits
            offset += stride
            active = active[diff_bits == 0]
            active = active[limits[active] > offset]
        return np.minimum(lengths, limits)
