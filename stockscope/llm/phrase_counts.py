"""Compute exact counts of frequent phrases using dynamic itemset counting (Brin et al., 1997).

The corpus is split into shards that are scanned round-robin, one per step. All words are counted
from the first step. A longer phrase becomes a candidate once both of its subphrases (dropping the
last word, and dropping the first) reach the threshold, and is then counted for one full cycle.
Phrases of all lengths are therefore counted concurrently, each over every shard exactly once.

The candidate set is never materialised. Instead, scans use a fixed-size lookup table that records,
per hash slot, the step from which a phrase in that slot is frequent. Slots are write-once, so a
phrase's start step never changes. Hash collisions only make counting start earlier than necessary,
because the counters themselves are keyed by phrase text.

Most counters belong to rare bigrams, which are far too numerous for one row each. They are shuffled
in packed form, one row per cohort: the phrases that share a language, length, start step and hash
bucket. Each task's fan-out is capped to keep the rows large. If a corpus needs more buckets than
the cap allows, intermediate combiner stages sum the partial counts and repartition them.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from stockscope.llm.arrays import (
    HASH_MULTIPLIER,
    to_binary_array,
    run_start_mask,
    mix64,
    offsets,
    split_words,
    build_translation_table,
)
from stockscope.llm.batches import map_rows, batch_by_size
from stockscope.llm.tables import release, stage, to_utf8
from stockscope.operators.skew import task_count

# Phrases never span punctuation or line breaks.
PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"
UNKNOWN_LANGUAGE = "und"
SLOT_BITS = 26
BUCKET_BYTES = 64 * 2**20
FAN_OUT = 64

_WORD_TABLE = build_translation_table(PHRASE_DELIMITERS + b" \t")
_IS_DELIMITER = bytes(byte in PHRASE_DELIMITERS for byte in range(256))
_NEVER = 255
_SCAN_BATCH_BYTES = 4 * 2**20
_MERGE_BATCH_BYTES = 8 * 2**20
_STORED_PHRASES = 2**13
_MIN_BUCKET_BYTES = 2 * 2**20
# A cohort's phrases are newline-terminated, and its counts are packed as int64.
_COHORT_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "lang": pa.string(),
        "n_words": pa.int32(),
        "start": pa.int32(),
        "occurrences": pa.int64(),
        "counts": pa.binary(),
        "phrases": pa.binary(),
    }
)
_COHORT_KEY = _COHORT_SCHEMA.names[:4]
_AGGREGATED_SCHEMA = _COHORT_SCHEMA.append(pa.field("reached", pa.list_(pa.int64())))
_FREQUENT_PHRASE_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        "n_words": pa.int32(),
        "phrase": pa.string(),
        "count": pa.int64(),
    }
)


class PhraseCounts(NamedTuple):
    frequent: DataFrame
    """``lang``, ``n_words``, ``phrase`` and ``count`` of each frequent word and phrase."""
    totals: DataFrame
    """Total word count ``n`` for each ``lang`` with at least one word."""
    steps: int
    """Number of shard scans performed."""


class _Step(NamedTuple):
    number: int
    shards: int
    buckets: int
    widths: Sequence[int]
    """Buckets per shuffle key after the scan and after each combiner stage. The last width is 1."""
    min_count: int
    max_words: int
    frequent_since: Broadcast


def count_phrases(
    documents: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    shards: int = 3,
    slot_bits: int = SLOT_BITS,
    bucket_bytes: int = BUCKET_BYTES,
    fan_out: int = FAN_OUT,
) -> PhraseCounts:
    """Count phrases of up to ``max_words`` words seen at least ``min_count`` times in a ``lang``.

    Texts are split into segments on ``PHRASE_DELIMITERS``, then into words on spaces and tabs, with
    A-Z lowercased. Every n-gram within a segment is counted, including overlapping ones. The words
    of a phrase are joined with single spaces.

    A null language becomes ``und``. Null and empty texts have no words, duplicate rows are each
    counted, and extra columns are ignored. The parameters from ``shards`` onwards only affect
    performance. A task holds the counters for ``bucket_bytes`` of text at a time. The broadcast
    table uses at most ``2 ** slot_bits`` one-byte slots, and should have several per frequent
    phrase.
    """
    if min(min_count, max_words, shards, bucket_bytes) < 1 or fan_out < 2:
        raise ValueError("the options must be positive, and the fan-out at least 2")
    if max_words * shards >= _NEVER:
        raise ValueError(f"words times shards must stay below {_NEVER}")
    lang = F.coalesce(
        F.make_valid_utf8(F.col("lang").cast("string")), F.lit(UNKNOWN_LANGUAGE)
    )
    shard = F.pmod(F.monotonically_increasing_id(), shards)
    texts_df = documents.select(
        lang.alias("lang"), to_utf8().alias("content"), shard.alias("shard")
    )
    observation = Observation()
    texts_df = texts_df.observe(observation, F.sum(F.length("content")).alias("size"))
    corpus_df = stage(texts_df.sortWithinPartitions("shard", "lang"), "shard")
    total_bytes = observation.get["size"] or 1
    num_buckets = max(
        math.ceil(total_bytes / bucket_bytes),
        min(fan_out, total_bytes // _MIN_BUCKET_BYTES),
    )
    widths = [1]
    while widths[0] * fan_out < num_buckets:
        widths.insert(0, widths[0] * fan_out)

    num_slots = min(2**slot_bits, 2**12 + max_words * total_bytes // min_count)
    frequent_since = np.full(num_slots, _NEVER, np.uint8)
    counters_df, step_idx, end_step = None, 0, shards
    while step_idx < end_step:
        broadcast_table = documents.sparkSession.sparkContext.broadcast(frequent_since)
        step = _Step(
            step_idx, shards, num_buckets, widths, min_count, max_words, broadcast_table
        )
        counters_df = _update_counters(
            counters_df, corpus_df.filter(F.col("shard") == step_idx % shards), step
        )
        broadcast_table.destroy()
        step_idx += 1
        new_slots = (
            counters_df.select(F.explode("reached")).distinct().toArrow()[0].to_numpy()
        )
        if len(new_slots):
            frequent_since[new_slots], end_step = step_idx, step_idx + shards
    release(corpus_df)

    unigrams_df = counters_df.filter(F.col("n_words") == 1)
    return PhraseCounts(
        map_rows(
            counters_df.select("lang", "n_words", "counts", "phrases"),
            _FREQUENT_PHRASE_SCHEMA,
            _unpack_cohorts,
        ),
        unigrams_df.groupBy("lang").agg(F.sum("occurrences").alias("n")),
        step_idx,
    )


def _update_counters(
    counters_df: DataFrame | None, shard_df: DataFrame, step: _Step
) -> DataFrame:
    """Merge one shard into the counters, stage the result and release the previous counters."""
    cohorts_df = map_rows(
        shard_df.select("lang", "content"),
        _COHORT_SCHEMA,
        partial(_count_active_phrases, step),
    )
    for width, next_width in pairwise(step.widths):
        salt = F.pmod(F.xxhash64("phrases", "counts"), width)
        partitioned_df = cohorts_df.repartition(task_count(shard_df), "bucket", salt)
        combiner = partial(_combine_partial_counts, step, next_width)
        cohorts_df = map_rows(
            partitioned_df.sortWithinPartitions(*_COHORT_KEY), _COHORT_SCHEMA, combiner
        )
    if counters_df is not None:
        cohorts_df = cohorts_df.unionByName(counters_df.drop("reached"))
    partitioned_df = cohorts_df.repartitionById(
        min(step.buckets, task_count(shard_df)), "bucket"
    )
    updated_df = map_rows(
        partitioned_df.sortWithinPartitions(*_COHORT_KEY),
        _AGGREGATED_SCHEMA,
        partial(_aggregate_cohorts, step),
    )
    updated_df = stage(updated_df)
    if counters_df is not None:
        release(counters_df)
    return updated_df


def _count_active_phrases(step: _Step, rows: Iterator[tuple]) -> Iterator:
    """Count the phrases active in this step, in single-language batches of a few megabytes."""
    for lang, lang_rows in groupby(rows, itemgetter(0)):
        for texts in batch_by_size(
            (content for _, content in lang_rows), _SCAN_BATCH_BYTES
        ):
            for n_words, phrases, hashes, start_steps in _active_phrases(
                step, lang, texts
            ):
                encoded = phrases.dictionary_encode()
                codes = encoded.indices.to_numpy()
                unique_idx = np.empty(len(encoded.dictionary), np.int64)
                unique_idx[codes] = np.arange(len(codes))
                lines = _join_elementwise(
                    b"\n", encoded.dictionary, pa.scalar(b"", pa.large_binary())
                )
                buckets = (
                    _hash_to_index(hashes[unique_idx], step.buckets) // step.widths[0]
                )
                yield _pack_cohorts(
                    buckets,
                    lang,
                    n_words,
                    start_steps[unique_idx],
                    np.bincount(codes),
                    lines,
                )


def _active_phrases(step: _Step, lang: str, texts: Sequence[bytes]) -> Iterator[tuple]:
    """Yield the active phrase occurrences of each length, with their hashes and start steps."""
    frequent_since = step.frequent_since.value
    words = split_words(texts, _WORD_TABLE)
    word_strings = words.strings()
    word_hashes = words.hashes()
    delimiter_offsets = np.flatnonzero(
        np.frombuffer(b"\n".join(texts).translate(_IS_DELIMITER), bool)
    )
    continues_segment = np.ones(len(word_hashes) + 1, bool)
    continues_segment[np.searchsorted(words.starts, delimiter_offsets)] = False

    positions, hashes = np.arange(len(word_hashes)), _extend(
        _language_seed(lang), word_hashes
    )
    start_steps = np.zeros(len(positions), np.uint8)
    for n_words in range(1, step.max_words + 1):
        active = np.flatnonzero(start_steps >= max(step.number + 1 - step.shards, 0))
        if len(active):
            parts = (
                word_strings.take(positions[active] + shift) for shift in range(n_words)
            )
            yield n_words, _join_elementwise(b" ", *parts), hashes[active], start_steps[
                active
            ]
        frequent_steps = np.maximum(
            frequent_since[_hash_to_index(hashes, len(frequent_since))], start_steps
        )
        next_start_steps = np.maximum(frequent_steps[:-1], frequent_steps[1:])
        candidates = np.flatnonzero(
            (next_start_steps != _NEVER) & (np.diff(positions) == 1)
        )
        candidates = candidates[continues_segment[positions[candidates] + n_words]]
        positions, start_steps = positions[candidates], next_start_steps[candidates]
        hashes = _extend(hashes[candidates], word_hashes[positions + n_words])


def _pack_cohorts(
    buckets: np.ndarray,
    lang: str,
    n_words: int,
    start_steps: np.ndarray | int,
    counts: np.ndarray,
    lines: pa.Array,
) -> tuple:
    """Pack distinct phrases of one language and length into ``_COHORT_SCHEMA`` columns."""
    cohort_keys = buckets << 8 | start_steps
    order = np.argsort(cohort_keys)
    cohort_keys = cohort_keys[order]
    counts = counts[order]
    lines = lines.take(order)
    cohort_offsets = np.flatnonzero(run_start_mask(cohort_keys))
    bounds = np.append(cohort_offsets, len(cohort_keys))
    return (
        cohort_keys[cohort_offsets] >> 8,
        [lang] * len(cohort_offsets),
        [n_words] * len(cohort_offsets),
        cohort_keys[cohort_offsets] & 255,
        np.add.reduceat(counts, cohort_offsets),
        to_binary_array(counts, bounds * counts.itemsize),
        to_binary_array(
            lines.buffers()[2], offsets(pc.binary_length(lines).to_numpy())[bounds]
        ),
    )


def _group_by_cohort(rows: Iterator[tuple]) -> Iterator[tuple]:
    return groupby(rows, itemgetter(slice(len(_COHORT_KEY))))


def _combine_partial_counts(step: _Step, width: int, rows: Iterator[tuple]) -> Iterator:
    """Pre-aggregate partial counts and split them into ranges of ``width`` buckets."""
    for (_, lang, n_words, start_step), cohort_rows in _group_by_cohort(rows):
        for batch in batch_by_size(
            cohort_rows, _MERGE_BATCH_BYTES, lambda row: len(row[-1])
        ):
            _, counts, lines = _merge_counts(batch)
            buckets = (
                _hash_to_index(
                    _hash_phrases(lang, n_words, _pack_lines(lines)), step.buckets
                )
                // width
            )
            yield _pack_cohorts(buckets, lang, n_words, start_step, counts, lines)


def _aggregate_cohorts(step: _Step, rows: Iterator[tuple]) -> Iterator:
    """Sum the counts per cohort, pruning infrequent phrases once a cohort completes its cycle."""

    def aggregate_rows() -> Iterator[tuple]:
        for cohort_key, cohort_rows in _group_by_cohort(rows):
            _, lang, n_words, start_step = cohort_key
            occurrences, counts, phrases = _merge_counts(cohort_rows)
            is_frequent = counts >= step.min_count
            frequent_phrases = phrases.filter(is_frequent)
            new_slots = _new_frequent_slots(
                step, lang, n_words, _pack_lines(frequent_phrases)
            )
            if start_step + step.shards <= step.number + 1:
                counts = counts[is_frequent]
                phrases = frequent_phrases
            # Keep unigram cohorts even when empty, since they contribute to the total word count.
            for offset in range(0, max(len(counts), n_words == 1), _STORED_PHRASES):
                indices = np.arange(offset, min(offset + _STORED_PHRASES, len(counts)))
                packed = counts[indices].tobytes(), _pack_lines(phrases.take(indices))
                yield *cohort_key, occurrences, *packed, new_slots
                occurrences, new_slots = 0, []

    for batch in batch_by_size(aggregate_rows(), size=lambda cohort: len(cohort[-2])):
        yield zip(*batch)


def _merge_counts(cohort_rows: Iterable[tuple]) -> tuple[int, np.ndarray, pa.Array]:
    """Merge a cohort's rows in batches, returning the total, counts and distinct phrases."""
    total = 0
    counts = np.empty(0, np.int64)
    phrases = _unpack_lines(b"")
    for batch in batch_by_size(
        cohort_rows, _MERGE_BATCH_BYTES, lambda row: len(row[-1])
    ):
        *_, batch_totals, batch_counts, batch_phrases = zip(*batch)
        encoded = _unpack_lines(
            b"".join([_pack_lines(phrases), *batch_phrases])
        ).dictionary_encode()
        partial_counts = np.frombuffer(
            b"".join([counts.tobytes(), *batch_counts]), np.int64
        )
        phrases = encoded.dictionary
        counts = np.zeros(len(encoded.dictionary), np.int64)
        np.add.at(counts, encoded.indices.to_numpy(), partial_counts)
        total += sum(batch_totals)
    return total, counts, phrases


def _new_frequent_slots(
    step: _Step, lang: str, n_words: int, frequent_phrases: bytes
) -> np.ndarray:
    """Return the unset slots of frequent phrases that are shorter than ``max_words``."""
    if n_words == step.max_words or not frequent_phrases:
        return np.empty(0, np.int64)
    frequent_since = step.frequent_since.value
    slots = _hash_to_index(
        _hash_phrases(lang, n_words, frequent_phrases), len(frequent_since)
    )
    return slots[frequent_since[slots] == _NEVER]


def _hash_phrases(lang: str, n_words: int, packed: bytes) -> np.ndarray:
    hashes_by_position = (
        split_words([packed], _WORD_TABLE).hashes().reshape(-1, n_words).T
    )
    return reduce(_extend, hashes_by_position, _language_seed(lang))


def _unpack_cohorts(rows: Iterator[tuple]) -> Iterator:
    for cohorts in batch_by_size(rows, size=lambda cohort: len(cohort[-1])):
        yield zip(
            *(
                (lang, n_words, phrase, count)
                for lang, n_words, counts, phrases in cohorts
                for phrase, count in zip(
                    phrases.split(b"\n"), np.frombuffer(counts, np.int64)
                )
            )
        )


def _language_seed(lang: str) -> np.ndarray:
    return np.array([zlib.crc32(lang.encode())], np.uint64)


def _extend(hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Extend each phrase's rolling hash by one word."""
    return hashes * HASH_MULTIPLIER + word_hashes


def _hash_to_index(hashes: np.ndarray, table_size: int) -> np.ndarray:
    """Map each hash to a slot or bucket index in ``[0, table_size)``."""
    return ((mix64(hashes) >> 32) * np.uint64(table_size) >> 32).view(np.int64)


def _join_elementwise(separator: bytes, *parts: pa.Array | pa.Scalar) -> pa.Array:
    if len(parts) == 1:
        return parts[0]
    return pc.binary_join_element_wise(*parts, pa.scalar(separator, pa.large_binary()))


def _unpack_lines(packed: bytes) -> pa.Array:
    data = np.frombuffer(packed, np.uint8)
    return to_binary_array(data, np.append(0, np.flatnonzero(data == ord("\n")) + 1))


def _pack_lines(lines: pa.Array) -> bytes:
    return (
        lines.buffers()[2][: lines.total_values_length].to_pybytes()
        if len(lines)
        else b""
    )
