"""NumPy helpers for working on many texts at once inside a task."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\v\f\r"
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where things of these sizes start when laid end to end, and where the last one ends."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=bounds[1:])
    return bounds


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """``count`` consecutive numbers from each start, one run after another."""
    bounds = offsets(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value starts a run of equal values."""
    starts = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=starts[1:])
    return starts


def find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and exclusive ends of the maximal runs of true flags."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2]


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one, by the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """For each element, the eight bytes from it on as one number. Zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, data.dtype)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=data.itemsize)


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The byte strings between consecutive bounds, without a copy."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def build_translation_table(
    separators: bytes = WHITE_SPACE, lower: bool = True
) -> bytes:
    """A translation for ``split_words``: A-Z to lower case if asked, then separators to spaces."""
    table = bytes(range(256)).lower() if lower else bytes(range(256))
    return table.translate(bytes.maketrans(separators, b" " * len(separators)))


# Words of letters, digits and non-ASCII characters only, with A-Z in lower case.
ALNUM_WORD_TABLE = build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


class Words(NamedTuple):
    """The words of several texts. Text ``i`` has the words ``bounds[i]`` to ``bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray
    text_starts: np.ndarray

    def strings(self) -> pa.Array:
        """The words as an Arrow array."""
        return to_binary_array(self.data[self.data != ord(" ")], offsets(self.lengths))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word."""
        blocks = uint64_windows(self.data)
        hashes = mix64(mask_leading_bytes(blocks[self.starts], self.lengths))
        long = np.flatnonzero(self.lengths > 8)
        counts = (self.lengths[long] - 1) // 8
        owners = np.repeat(long, counts)
        skipped = 8 * concat_ranges(1, counts)
        rest = mask_leading_bytes(
            blocks[self.starts[owners] + skipped], self.lengths[owners] - skipped
        )
        placed = mix64(rest + skipped.astype(np.uint64) * HASH_MULTIPLIER)
        hashes[long] += np.add.reduceat(placed, offsets(counts)[:-1])
        return hashes + self.lengths.astype(np.uint64) * HASH_MULTIPLIER


def mask_leading_bytes(blocks: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Blocks of eight bytes reduced to their first ``count``, which is at least one."""
    return blocks << (8 * np.maximum(8 - counts, 0)).astype(np.uint64)


def split_words(texts: Sequence[bytes], table: bytes) -> Words:
    """Find the words of the texts, as a ``word_table`` defines them."""
    data = np.frombuffer(b" ".join([*texts, b""]).translate(table), np.uint8)
    starts, ends = find_true_runs(data != ord(" "))
    text_starts = offsets([len(text) + 1 for text in texts])
    starts = np.ascontiguousarray(starts)
    return Words(
        data, starts, ends - starts, np.searchsorted(starts, text_starts), text_starts
    )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` consecutive hashes."""
    count = max(len(hashes) - width + 1, 0)
    windows = hashes[:count].copy()
    for shift in range(1, width):
        windows *= HASH_MULTIPLIER
        windows += hashes[shift : shift + count]
    return windows
