"""Exact substring deduplication: remove long byte strings that occur more than once in a corpus.

Matches are found with run-length indexes (``run_index``), each built over a shard of about a
megabyte. Spark co-locates all occurrences of a substring in one shard:

1. Each sliding window of ``min_bytes`` gets an anchor (minimizer), the minimum hash of its n-grams.
   Identical windows have the same anchor, and adjacent windows usually do too.
2. Windows whose anchor occurs only once can't be duplicates. The rest are partitioned by their
   anchor's ``home``, one of the text blocks that contain it. Copies of a passage are therefore
   shuffled intact to the same partition.
3. A hot anchor is its own partition key, salted across several shards if necessary. Windows left
   unmatched in a salted shard are reprocessed with longer anchors, which cover the context around
   a common line. The final pass uses the whole window as the anchor for the few that remain.

Hashes are used only for partitioning; the index compares the actual bytes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockscope.llm.arrays import (
    HASH_MULTIPLIER,
    run_start_mask,
    mix64,
    offsets,
    concat_ranges,
    find_true_runs,
)
from stockscope.llm.batches import map_rows, batch_by_size, batch_groups
from stockscope.llm.run_index import RunLengthIndex
from stockscope.llm.tables import (
    digest,
    release,
    stage,
    stage_and_count,
    to_utf8,
    working_tables,
)
from stockscope.operators.skew import null_safe_join, task_count

SHARD_PASSAGES = 4096

# Approximate number of anchors assigned to one home block, all sharing its shard capacity.
_RUNS_PER_HOME = 16
_BLOCK_WINDOWS = 2048
_HASHED_BYTES = 64 * _BLOCK_WINDOWS
_EDGES = {"start": pa.int32(), "end": pa.int32()}
_SPAN = pa.struct(_EDGES)
_ANCHORS = pa.schema(
    {"text_key": pa.binary(), **_EDGES, "anchor": pa.int64()}
    | {"repeated": pa.bool_(), "wanted": pa.bool_()}
)
_RUNS = pa.schema(
    {"home": pa.int64(), "passage_key": pa.binary(), **_EDGES}
    | {"matched": pa.bool_(), "content": pa.binary()}
)
_RESULT = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "spans": pa.list_(_SPAN),
        "kept": pa.binary(),
    }
)


def remove_repeats(
    documents: DataFrame, min_bytes: int = 200, shard_passages: int = SHARD_PASSAGES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for each row.

    A byte is removed if it is part of a substring of ``min_bytes`` that also occurs elsewhere,
    including in the same text. All occurrences are removed, and matches never cross text
    boundaries. Spans are maximal, sorted and end-exclusive. They may split a multibyte character,
    so ``kept`` is binary. ``shard_passages`` limits shard size and does not affect the result.

    Null texts are treated as empty, texts shorter than ``min_bytes`` are unchanged, and duplicate
    rows count as separate occurrences.
    """
    if min(min_bytes, shard_passages) < 1:
        raise ValueError("min_bytes and shard_passages must be positive")

    def remove_spans(doc_id: int, content: bytes, windows: list[dict] | None) -> tuple:
        edges = [0]
        for window in windows or ():
            if len(edges) == 1 or window["start"] > edges[-1]:
                edges += [window["start"], 0]
            edges[-1] = max(edges[-1], window["end"] - 1 + min_bytes)
        kept_bytes = b"".join(
            content[a:b] for a, b in zip(edges[::2], [*edges[1::2], None])
        )
        return doc_id, len(content), list(zip(edges[1::2], edges[2::2])), kept_bytes

    def process_partition(rows: Iterator[tuple]) -> Iterator:
        for batch in batch_by_size(rows, size=lambda row: len(row[1])):
            yield zip(*(remove_spans(*row) for row in batch))

    doc_id = F.col("doc_id").cast("long")
    texts = documents.select(doc_id, to_utf8().alias("content"))
    texts = texts.withColumns({"doubled": F.lit(False), "wanted": F.lit(True)})
    planned_df, windows = _find_repeated_windows(
        texts, _anchor_sizes(min_bytes), shard_passages
    )

    sorted_windows = F.sort_array(F.collect_set(F.struct("start", "end"))).alias(
        "windows"
    )
    windows_by_text = windows.groupBy("text_key").agg(sorted_windows)
    candidates_df = null_safe_join(
        planned_df.filter("suspect"), windows_by_text, ["text_key"], "left"
    )
    unchanged_df = planned_df.filter(~F.col("suspect"))
    return map_rows(
        candidates_df.select("doc_id", "content", "windows"), _RESULT, process_partition
    ).union(unchanged_df.select("doc_id", F.length("content"), F.array(), "content"))


def _anchor_sizes(width: int) -> list[int]:
    """Return the anchor size in bytes for each pass. Shorter anchors fit more windows in a row."""
    return sorted({max(1, width // 3), width - width // 8, width})


def _find_repeated_windows(
    texts: DataFrame, anchor_sizes: Sequence[int], shard_passages: int
) -> tuple[DataFrame, DataFrame]:
    """Return the staged texts and the start offset ranges of duplicate windows per ``text_key``.

    ``doubled`` flags a known duplicate. Texts with ``wanted`` set to false are included only as
    match targets for the others. The last of ``anchor_sizes`` is the full window width.
    """
    gram, width = anchor_sizes[0], anchor_sizes[-1]
    texts = texts.withColumn("text_key", digest("content"))
    # Stage the plans to release the anchors and their shuffle data before shuffling the texts.
    with working_tables() as retain:
        anchors = _anchors(texts, width, gram)
        plans = retain(
            stage(_plan_passages(anchors, shard_passages, divisible=gram < width))
        )
    planned_df = null_safe_join(texts, plans, ["text_key"], "left")
    planned_df = stage(
        planned_df.withColumn("suspect", F.col("plan").isNotNull()), "suspect"
    )
    release(plans)

    passage_length = F.col("end") - F.col("start") + width - 1
    passages = (
        planned_df.filter("suspect")
        .select("text_key", "doubled", "content", F.inline("plan"))
        .withColumn(
            "content", F.substring("content", F.col("start") + 1, passage_length)
        )
        .withColumn(
            "home", F.xxhash64("home", F.pmod(F.xxhash64("content"), F.col("shards")))
        )
    )
    distinct_passages = passages.groupBy("home", "content").agg(
        _is_repeated("doubled").alias("doubled"), (F.max("shards") > 1).alias("divided")
    )
    runs, unmatched_count = stage_and_count(
        _search_shards(distinct_passages, width), ~F.col("matched")
    )

    passage_keys = ["home", "passage_key"]
    matches = runs.filter("matched").select(*passage_keys, "start", "end")
    if unmatched_count:
        retry_df = runs.filter(F.col("content").isNotNull()).groupBy("content")
        retry_df = retry_df.agg(
            _is_repeated("matched").alias("doubled"),
            (~F.every("matched")).alias("wanted"),
        )
        _, retry_matches = _find_repeated_windows(
            retry_df, anchor_sizes[1:], shard_passages
        )
        unmatched_df = runs.filter(~F.col("matched")).withColumn(
            "text_key", digest("content")
        )
        matches = matches.union(
            _propagate_marks(retry_matches, unmatched_df, ["text_key"], passage_keys)
        )
    passages = passages.withColumn("passage_key", digest("content"))
    return planned_df, _propagate_marks(matches, passages, passage_keys, ["text_key"])


def _is_repeated(duplicate_flag_col: str) -> Column:
    return (F.count("*") > 1) | F.bool_or(duplicate_flag_col)


def _propagate_marks(
    matches: DataFrame, fragments: DataFrame, part: list[str], parent_keys: list[str]
) -> DataFrame:
    """Join matches to fragments on ``part`` and convert them to offsets in each parent text."""
    occurrences = fragments.select(*parent_keys, *part, F.col("start").alias("base"))
    offset_cols = (
        (F.col("base") + F.col(name)).alias(name) for name in ("start", "end")
    )
    return null_safe_join(occurrences, matches, part).select(*parent_keys, *offset_cols)


def _anchors(texts: DataFrame, width: int, gram: int) -> DataFrame:
    """Return one row per run of consecutive windows that share an anchor within a block."""

    def split_into_chunks(rows: Iterator[tuple]) -> Iterator[tuple]:
        for *metadata, content in rows:
            for base in range(0, len(content) - width + 1, _HASHED_BYTES):
                yield *metadata, base, content[base : base + _HASHED_BYTES + width - 1]

    def process_partition(rows: Iterator[tuple]) -> Iterator:
        for batch in batch_by_size(
            split_into_chunks(rows), size=lambda row: len(row[-1])
        ):
            runs = map(
                compute_anchors,
                batch_by_size(batch, _HASHED_BYTES, lambda row: len(row[-1])),
            )
            yield map(np.concatenate, zip(*runs))

    def compute_anchors(part: list[tuple]) -> tuple:
        keys, *metadata, contents = zip(*part)
        text_indices, starts, ends, anchors, anchor_repeats = anchor_runs(
            contents, width, gram
        )
        is_duplicate, needs_check, base = (
            np.array(column)[text_indices] for column in metadata
        )
        keys = np.array(keys, object)[text_indices]
        return (
            keys,
            base + starts,
            base + ends,
            anchors,
            anchor_repeats | is_duplicate,
            needs_check,
        )

    input_df = texts.select("text_key", "doubled", "wanted", "content")
    return stage(map_rows(input_df, _ANCHORS, process_partition))


def anchor_runs(
    texts: Sequence[bytes], width: int, gram: int
) -> tuple[np.ndarray, ...]:
    """Return each window run's text index, start, end, anchor, and whether the anchor recurs in it.

    The anchor is the minimum hash of the window's n-grams of ``gram`` bytes. Every text must
    contain at least one window.
    """
    bounds = offsets([len(text) for text in texts])
    hashes = mix64(
        _sliding_reduce(
            np.frombuffer(b"".join(texts), np.uint8).astype(np.uint64),
            gram,
            _combine_hashes,
        )
    )
    min_hashes = _sliding_reduce(
        hashes, width - gram + 1, lambda left, right, _: np.minimum(left, right)
    )

    last_windows = bounds[1:] - width
    block_counts = (last_windows - bounds[:-1]) // _BLOCK_WINDOWS + 1
    is_boundary = np.append(run_start_mask(min_hashes), True)
    is_boundary[
        np.repeat(bounds[:-1], block_counts)
        + _BLOCK_WINDOWS * concat_ranges(0, block_counts)
    ] = True
    is_boundary[last_windows + 1] = True
    edges = np.flatnonzero(is_boundary)
    # If a run continues after its anchor leaves the window, the anchor must occur a second time.
    has_next_occurrence = (hashes[: len(min_hashes)] == min_hashes) & ~is_boundary[1:]
    anchor_repeats = np.logical_or.reduceat(has_next_occurrence, edges[:-1])

    text_indices = np.searchsorted(bounds, edges[:-1], "right") - 1
    is_valid = edges[:-1] <= last_windows[text_indices]
    text_indices = text_indices[is_valid]
    starts = edges[:-1][is_valid]
    ends = edges[1:][is_valid]
    anchors = min_hashes[starts].view(np.int64)
    return (
        text_indices,
        starts - bounds[text_indices],
        ends - bounds[text_indices],
        anchors,
        anchor_repeats[is_valid],
    )


def _sliding_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by combining progressively wider windows."""
    covered = 1
    while covered < width:
        shift = min(covered, width - covered)
        values = combine(values[:-shift], values[shift:], covered)
        covered += shift
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray, covered: int) -> np.ndarray:
    return left * np.uint64(pow(int(HASH_MULTIPLIER), covered, 2**64)) + right


def _plan_passages(
    anchors: DataFrame, shard_passages: int, divisible: bool
) -> DataFrame:
    """Build a ``plan`` for each candidate text, mapping its windows to ``home`` partition keys."""
    occurrence_count = F.count("*")
    block_key = F.xxhash64("text_key", F.floor(F.col("start") / _BLOCK_WINDOWS))
    is_rare = occurrence_count <= max(1, shard_passages // _RUNS_PER_HOME)
    assignments = (
        anchors.groupBy("anchor")
        .agg(
            F.when(is_rare, F.min(block_key)).otherwise(F.col("anchor")).alias("home"),
            F.ceil(occurrence_count / shard_passages if divisible else F.lit(1)).alias(
                "shards"
            ),
            (_is_repeated("repeated") & F.bool_or("wanted")).alias("needed"),
        )
        .filter("needed")
    )
    runs = F.sort_array(F.collect_set(F.struct("start", "end", "home", "shards")))
    return (
        null_safe_join(anchors, assignments, ["anchor"])
        .groupBy("text_key")
        .agg(runs.alias("runs"))
        .select("text_key", _merge_runs(F.col("runs")).alias("plan"))
    )


def _merge_runs(runs: Column) -> Column:
    """Merge sorted runs that are adjacent within a block and have the same ``home``."""

    def is_boundary(previous: Column, current: Column) -> Column:
        is_adjacent = (previous["end"] == current["start"]) & (
            current["start"] % _BLOCK_WINDOWS != 0
        )
        return ~F.coalesce(
            is_adjacent & (previous["home"] == current["home"]), F.lit(False)
        )

    first_runs = F.filter(
        runs, lambda run, index: is_boundary(F.get(runs, index - 1), run)
    )
    last_runs = F.filter(
        runs, lambda run, index: is_boundary(run, F.get(runs, index + 1))
    )
    return F.zip_with(
        first_runs, last_runs, lambda first, last: first.withField("end", last["end"])
    )


def _search_shards(passages: DataFrame, width: int) -> DataFrame:
    """Index passages in batches of complete ``home`` groups and return ``matched`` window runs.

    For salted (``divided``) keys, also return the unmatched runs and the ``content`` of every run.
    """

    def search_shard(shard: list[tuple]) -> Iterator[tuple]:
        partition_keys, passage_keys, is_duplicate, is_salted, contents = zip(*shard)
        index = RunLengthIndex(contents, is_duplicate)
        match_mask = index.matching_statistics() >= width
        salted_mask = np.zeros_like(match_mask)
        salted_mask[
            concat_ranges(index.bounds[:-1], (index.lengths - width + 1) * is_salted)
        ] = True
        for is_matched, mask in (
            (True, match_mask),
            (False, salted_mask & ~match_mask),
        ):
            edges = np.stack(find_true_runs(mask))
            text_indices = np.searchsorted(index.bounds, edges[0], "right") - 1
            for i, start, end in zip(
                text_indices.tolist(), *(edges - index.bounds[text_indices]).tolist()
            ):
                content = contents[i][start : end + width - 1] if is_salted[i] else None
                yield partition_keys[i], passage_keys[
                    i
                ], start, end, is_matched, content

    def process_partition(rows: Iterator[tuple]) -> Iterator:
        for groups in batch_groups(rows, key_columns=1):
            yield zip(*search_shard([row for group in groups for row in group]))

    partitioned_df = passages.repartition(
        task_count(passages), "home"
    ).sortWithinPartitions("home")
    input_df = partitioned_df.select(
        "home", digest("content"), "doubled", "divided", "content"
    )
    return map_rows(input_df, _RUNS, process_partition)
