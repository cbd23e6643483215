"""Shingling, prefix filtering under multiple global orderings, and per-tile similarity joins."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np

from stockscope.llm.arrays import (
    HASH_MULTIPLIER,
    run_start_mask,
    mix64,
    offsets,
    split_words,
    window_hashes,
    build_translation_table,
)

SLOT_BITS = 22

_WORD_TABLE = build_translation_table()
_MAX_LENGTH = 127


def shingle_sets(texts: Sequence[bytes], width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``width`` words as sorted fingerprints.

    A text with fewer words yields one shingle containing all of them. A fingerprint stores a hash
    in its upper 57 bits and the shingle's length in bytes in the lower seven.
    """
    words = split_words(texts, _WORD_TABLE)
    # Pad each text with empty words to fill out short texts and stop shingles spanning two texts.
    pad_positions = np.repeat(words.bounds[1:], width - 1)
    hashes = mix64(window_hashes(np.insert(words.hashes(), pad_positions, 0), width))
    byte_offsets = offsets(np.insert(words.lengths, pad_positions, 0))
    lengths = np.minimum(
        byte_offsets[width:] - byte_offsets[:-width], _MAX_LENGTH
    ).astype(np.uint64)
    fingerprints = (hashes << 7) | lengths

    sets = []
    for index, (first_word, count) in enumerate(
        zip(words.bounds.tolist(), np.diff(words.bounds))
    ):
        start = first_word + index * (width - 1)
        sorted_shingles = np.sort(
            fingerprints[start : start + max(count - width + 1, min(count, 1))]
        )
        sets.append(sorted_shingles[run_start_mask(sorted_shingles)])
    return sets


def slots(shingles: np.ndarray) -> np.ndarray:
    """Return each shingle's bucket index in the shingle frequency table."""
    return (shingles >> (64 - SLOT_BITS)).astype(np.int32)


class PrefixFilter:
    """Prefix filter for a Jaccard similarity threshold, using multiple global shingle orderings.

    Under any ordering, two sets that meet the threshold have their first shared shingle in both
    the probe prefix of the larger set and the shorter index prefix (lead) of the smaller set.

    All orderings sort frequent shingles last, using the frequency ``levels``. Ordering 0 breaks
    ties by preferring long shingles, which unrelated texts rarely share. The others break ties
    with independent hashes.
    """

    def __init__(self, threshold: Fraction, orders: int, levels: np.ndarray):
        self._part, self._whole = threshold.as_integer_ratio()
        self._orders = orders
        self._levels = levels

    def signature(self, shingles: np.ndarray) -> tuple:
        """Return size and slack for this set and its smallest match, index prefix size and prefixes.

        Index and probe prefixes are extended by the slack. Each extra shingle guarantees one more
        shared shingle between the index prefix and the probe prefix of an equal or larger match.
        """

        def get_slack(size: int) -> int:
            return (
                size * self._part * (self._whole - self._part) // (2 * self._whole**2)
            )

        size = len(shingles)
        min_size = size * self._part // self._whole
        prefixes = [
            self._prefix(shingles, order, get_slack(size))
            for order in range(self._orders)
        ]
        index_prefix_size = self._lead_size(size) + get_slack(size)
        return (
            size,
            get_slack(size),
            min_size,
            get_slack(min_size),
            index_prefix_size,
            np.concatenate(prefixes),
        )

    def _prefix(self, shingles: np.ndarray, order: int, slack: int = 0) -> np.ndarray:
        """Return the sorted keys of a set's probe prefix."""
        if order:
            keys = mix64(shingles + np.uint64(order) * np.uint64(HASH_MULTIPLIER >> 16))
        else:
            keys = (~shingles << 57) | (shingles >> 7)
        keys = (self._levels[slots(shingles)].astype(np.uint64) << 58) | (keys >> 6)
        prefix_size = len(shingles) * (self._whole - self._part) // self._whole + 1
        return np.sort(keys)[: prefix_size + slack].view(np.int64)

    def _lead_size(self, set_size: int) -> int:
        """Return the number of shingles in the index prefix."""
        return set_size * (self._whole - self._part) // (self._whole + self._part) + 1

    def links(
        self, sets: list[np.ndarray], components: list[int]
    ) -> Iterator[tuple[int, int]]:
        """Return the edges of a spanning forest over the components connected by similar sets.

        A candidate pair is verified only if it passes the filter under every ordering and its
        components aren't already connected. Groups of sets are stored as integer bitmasks.
        """
        sorted_sets = sorted(zip(sets, components), key=lambda entry: len(entry[0]))
        members: dict[int, int] = {}
        for index, (_, component) in enumerate(sorted_sets):
            members[component] = members.get(component, 0) | 1 << index
        parents = {component: component for component in members}

        def find_root(component: int) -> int:
            while parents[component] != component:
                parents[component] = component = parents[parents[component]]
            return component

        inverted_indexes: list[dict[int, int]] = [{} for _ in range(self._orders)]
        for index, (shingles, component) in enumerate(sorted_sets):
            candidates = self._probe_and_add(inverted_indexes, shingles, 1 << index)
            while candidates := candidates & ~members[find_root(component)]:
                candidate_index = candidates.bit_length() - 1
                candidates ^= 1 << candidate_index
                candidate_set, candidate_component = sorted_sets[candidate_index]
                if self._similar(candidate_set, shingles):
                    root, child = sorted(
                        (find_root(component), find_root(candidate_component))
                    )
                    parents[child] = root
                    members[root] |= members.pop(child)
        return (
            (find_root(component), component)
            for component in parents.keys() - members.keys()
        )

    def _probe_and_add(
        self, inverted_indexes: list[dict[int, int]], shingles: np.ndarray, bit: int
    ) -> int:
        """Index this set and return a bitmask of earlier sets that are candidates in all orderings."""
        candidates = bit - 1
        for order, postings in enumerate(inverted_indexes):
            prefix = self._prefix(shingles, order).tolist()
            overlap_mask = 0
            for key in postings.keys() & prefix:
                overlap_mask |= postings[key]
            candidates &= overlap_mask
            for key in prefix[: self._lead_size(len(shingles))]:
                postings[key] = postings.get(key, 0) | bit
        return candidates

    def _similar(self, smaller: np.ndarray, larger: np.ndarray) -> bool:
        if len(smaller) * self._whole < len(larger) * self._part:
            return False
        overlap = np.count_nonzero(
            larger.take(larger.searchsorted(smaller), mode="clip") == smaller
        )
        return (
            int(overlap) * self._whole
            >= (len(smaller) + len(larger) - int(overlap)) * self._part
        )
