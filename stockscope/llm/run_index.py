"""A run-length compressed Burrows-Wheeler transform (BWT) index over one shard of texts."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from stockscope.llm.arrays import run_start_mask, offsets
from stockscope.llm.suffixes import PrefixComparer, suffix_array


class RunLengthIndex:
    """Run-length encoded BWT of a text collection, with suffix array samples at run boundaries.

    The full suffix array is needed only during construction. A text flagged as ``doubled`` counts
    twice; the duplicate only lengthens existing runs, so its suffixes don't need sorting.
    """

    def __init__(self, texts: Sequence[bytes], doubled: Sequence[bool]):
        self.lengths = np.array([len(text) for text in texts])
        self.bounds = offsets(self.lengths + 1)
        self._data = np.frombuffer(b"\0".join([*texts, b""]), np.uint8)
        symbols = self._data.astype(np.int16) + 1
        symbols[self.bounds[1:] - 1] = 0
        copy_counts = np.array(doubled, np.int8) + 1
        self._end_rows = offsets(copy_counts)[:-1]

        suffix_order = suffix_array(symbols).astype(np.int32)
        bwt = symbols[suffix_order - 1]
        edges = np.append(np.flatnonzero(run_start_mask(bwt)), len(suffix_order))
        self.run_symbols = bwt[edges[:-1]]
        self.run_bounds = offsets(
            np.repeat(copy_counts, self.lengths + 1)[suffix_order]
        )[edges]
        self.first_samples = suffix_order[edges[:-1]]
        self.last_samples = suffix_order[edges[1:] - 1]

        is_run_start = np.zeros((self.run_bounds[-1] // 64 + 1) * 64, bool)
        is_run_start[self.run_bounds[:-1]] = True
        self._run_marks = np.packbits(is_run_start, bitorder="little").view("<u8")
        self._runs_before = offsets(np.bitwise_count(self._run_marks))

    def matching_statistics(self) -> np.ndarray:
        """Return the length of the longest repeated substring starting at each byte offset.

        Text ``i`` begins at ``bounds[i]``. All texts are traversed backwards in lockstep, tracking
        the longest common prefix (LCP) with the BWT rows above and below. Inside a run, the
        adjacent row has the same preceding byte, so the LCP grows by one. At a run boundary, the
        LCP comes from the suffix array sample of the nearest run of that byte.
        """
        runs = self._run_table()
        text_order = np.argsort(-self.lengths, kind="stable")
        active_counts = np.searchsorted(
            -self.lengths[text_order], -np.arange(self.lengths.max())
        )
        rows = self._end_rows[text_order]
        ends = self.bounds[1:][text_order] - 2
        lcp_above = lcp_below = np.zeros(len(text_order), np.int32)
        match_lengths = np.zeros(len(self._data), np.int32)
        for step, count in enumerate(active_counts.tolist()):
            rows = rows[:count]
            first_row, last_row, shift, first_lcp, last_lcp = runs.take(
                self._run_of(rows), axis=0
            ).T
            lcp_above = np.where(rows == first_row, first_lcp, lcp_above[:count] + 1)
            lcp_below = np.where(rows == last_row, last_lcp, lcp_below[:count] + 1)
            rows = rows + shift
            match_lengths[ends[:count] - step] = np.maximum(lcp_above, lcp_below)
        return match_lengths

    def _run_of(self, rows: np.ndarray) -> np.ndarray:
        blocks = rows >> 6
        run_start_bits = self._run_marks[blocks] << (~rows & 63).view(np.uint64)
        return self._runs_before[blocks] + np.bitwise_count(run_start_bits) - 1

    def _run_table(self) -> np.ndarray:
        """Return each run's first and last row, LF-mapping offset, and boundary LCP lengths.

        The LF mapping (one backward step) places the runs contiguously in symbol order.
        """
        symbol_order = np.argsort(self.run_symbols, kind="stable")
        prev_runs = symbol_order[:-1]
        next_runs = symbol_order[1:]
        table = np.zeros((len(symbol_order), 5), np.int32)
        table[:, 0], table[:, 1] = self.run_bounds[:-1], self.run_bounds[1:] - 1
        table[symbol_order, 2] = offsets(np.diff(self.run_bounds)[symbol_order])[:-1]
        table[:, 2] -= table[:, 0]

        left = self.last_samples[prev_runs] - 1
        right = self.first_samples[next_runs] - 1
        text_ends = np.repeat((self.bounds[1:] - 1).astype(np.int32), self.lengths + 1)
        remaining = text_ends - np.arange(len(self._data), dtype=np.int32)
        comparer = PrefixComparer(self._data, self._data)
        lcp_lengths = comparer.shared(
            left, right, np.minimum(remaining[left], remaining[right])
        )
        table[next_runs, 3] = table[prev_runs, 4] = lcp_lengths
        return table
