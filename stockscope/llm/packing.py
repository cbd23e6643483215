"""Pack tokenised documents into training sequences with multiple context window sizes.

Each document is assigned to the smallest tier whose window fits it, so short documents avoid the
attention cost of long windows. Tiers are packed longest first, filling gaps with documents from
shorter tiers. Each tier's sequences are then grouped into steps, load-balanced across ranks.

Texts are hash-partitioned into groups in a single shuffle, and the group count depends only on the
corpus size. Token ids are never shuffled: each group is encoded and packed independently, one pool
at a time.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import count, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockscope.llm.batches import map_rows, batch_by_size
from stockscope.llm.tables import to_utf8
from stockscope.llm.word_encoder import WordEncoder

POOL_TOKENS = 8 * 2**20
GROUP_BYTES = 48 * 2**20

_TOKEN_ID_DTYPE = np.dtype("<u4")
_ENCODE_BATCH_BYTES = 4 * 2**20
# Split a small corpus into up to _MIN_GROUPS groups, each at least _MIN_SHARE of the target size.
_MIN_GROUPS = 6
_MIN_SHARE = 1 / 16
_INTEGER_COLUMNS = (
    "doc_id doc_tokens start length sequence_id offset window step_id rank".split()
)
_PIECE_SCHEMA = pa.schema(
    {**dict.fromkeys(_INTEGER_COLUMNS, pa.int64()), "ids": pa.binary()}
)


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    windows: Sequence[int] = (512, 1024, 2048),
    ranks: int = 8,
    rank_tokens: int = 8192,
    pool_tokens: int = POOL_TOKENS,
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Tokenise and pack documents, returning one row per piece with its position in a sequence.

    Each document is encoded as its token ids plus ``eos_id``, ``doc_tokens`` tokens in total. A
    piece covers ``length`` tokens from ``start``, stored in ``ids`` as little-endian uint32, and is
    placed at ``offset`` in sequence ``sequence_id`` of size ``window``. The sequence is assigned to
    ``rank`` in training step ``step_id``. Each step uses one window size and ``rank_tokens`` tokens
    per rank.

    A document is split only if it exceeds the longest window, or to fill a gap that no whole
    document fits. Documents are packed in groups of up to about ``group_bytes``. Each group can
    leave one partial sequence, and one partial step per tier. The output is deterministic across
    clusters.

    Null or empty text encodes to just ``eos_id``. Every row is packed regardless of its ``doc_id``.
    """
    if (
        not windows
        or min(*windows, ranks, pool_tokens) < 1
        or rank_tokens < max(windows)
    ):
        raise ValueError(
            "all sizes must be positive, and a rank must hold the longest window"
        )
    encoder = WordEncoder(documents.sparkSession, tokenizer_file)
    eos_bytes = np.array(eos_id, _TOKEN_ID_DTYPE).tobytes()

    def pack_group(group_id: int, rows: Iterator[tuple]) -> Iterator[tuple]:
        pool = _PiecePool(windows)
        assigner = _StepAssigner(ranks, rank_tokens, first_id=group_id << 32)
        for batch in batch_by_size(rows, _ENCODE_BATCH_BYTES, lambda row: len(row[-1])):
            _, doc_ids, texts = zip(*batch)
            for doc_id, ids in zip(doc_ids, encoder.encode(texts)):
                pool.route(
                    _Piece(
                        doc_id,
                        len(ids) + 1,
                        0,
                        ids.astype(_TOKEN_ID_DTYPE).tobytes() + eos_bytes,
                    )
                )
                if pool.tokens >= pool_tokens:
                    yield from assigner.place(pool.pack(last=False), last=False)
        yield from assigner.place(pool.pack(last=True), last=True)

    def pack_partition(rows: Iterator[tuple]) -> Iterator:
        for group in groupby(rows, itemgetter(0)):
            for batch in batch_by_size(
                pack_group(*group), size=lambda row: len(row[-1])
            ):
                yield zip(*batch)

    texts_df = documents.select(
        F.col("doc_id").cast("long"), to_utf8().alias("content")
    )
    num_groups, num_tasks = _plan_groups_and_tasks(documents, group_bytes)
    row_hash = F.xxhash64(*texts_df.columns)
    grouped_df = texts_df.select(
        F.pmod(row_hash, num_groups).cast("int").alias("group"), "*"
    )
    # Sort deterministically so that a retried task produces the same packing.
    partitioned_df = grouped_df.repartitionById(num_tasks, "group")
    sorted_df = partitioned_df.sortWithinPartitions(
        "group", row_hash, *texts_df.columns
    )
    return map_rows(sorted_df, _PIECE_SCHEMA, pack_partition)


def build_sequences(pieces: DataFrame, pad_id: int = 0) -> DataFrame:
    """Assemble ``pack_documents`` output into one row per sequence, with padded ids and offsets.

    A sequence never exceeds its window, regardless of document length. All pieces are included
    regardless of ``doc_id``, extra columns are ignored, and empty input produces empty output.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    num_bytes = (F.col("window") * _TOKEN_ID_DTYPE.itemsize).cast("int")
    return (
        pieces.groupBy("sequence_id", "window", "step_id", "rank")
        .agg(sorted_pieces.alias("pieces"))
        .withColumn("offsets", F.col("pieces.offset"))
        .withColumn(
            "ids",
            F.rpad(ids, num_bytes, F.lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes())),
        )
        .drop("pieces")
    )


def _plan_groups_and_tasks(documents: DataFrame, group_bytes: int) -> tuple[int, int]:
    """Return the number of packing groups and the number of tasks to run them in.

    Each task has to rebuild its word cache, so small groups share a task when cores are limited.
    """
    total_bytes = (
        documents.select(F.sum(F.octet_length("text")) + F.count("*")).first()[0] or 1
    )
    min_groups = min(_MIN_GROUPS, int(total_bytes / (group_bytes * _MIN_SHARE)))
    num_groups = max(math.ceil(total_bytes / group_bytes), min_groups)
    num_cores = documents.sparkSession.sparkContext.defaultParallelism
    return num_groups, min(
        num_groups, max(num_cores, math.ceil(total_bytes / GROUP_BYTES))
    )


class _Piece(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // _TOKEN_ID_DTYPE.itemsize

    def part(self, start: int, end: int) -> _Piece:
        ids = self.ids[
            start * _TOKEN_ID_DTYPE.itemsize : end * _TOKEN_ID_DTYPE.itemsize
        ]
        return _Piece(self.doc_id, self.doc_tokens, self.start + start, ids)


class _PiecePool:
    """Buffer of pieces to pack, bucketed by length. Each tier covers a range of lengths."""

    def __init__(self, windows: Sequence[int]):
        self.tokens = 0
        self._windows = sorted(windows, reverse=True)
        self._shelves: dict[int, list[_Piece]] = defaultdict(list)
        self._stocked = np.zeros(self._windows[0] + 1, bool)

    def route(self, document: _Piece) -> None:
        """Add a document, splitting a long one into full top-tier windows and a remainder."""
        for start in range(0, document.length, self._windows[0]):
            piece = document.part(start, start + self._windows[0])
            self._shelves[piece.length].append(piece)
            self._stocked[piece.length] = True
            self.tokens += piece.length

    def pack(self, last: bool) -> Iterator[tuple[int, list[_Piece]]]:
        """Drain the pool into sequences. A partial one stays buffered unless ``last`` is set."""
        for tier, next_tier in zip(self._windows, [*self._windows[1:], 0]):
            while (length := self._longest(tier)) > next_tier:
                window, sequence = self._complete(self._take(length), tier)
                if not last and sum(piece.length for piece in sequence) < window:
                    for piece in sequence:
                        self.route(piece)
                    return
                yield window, sequence

    def _complete(self, first: _Piece, tier: int) -> tuple[int, list[_Piece]]:
        """Fill a window starting with ``first``, using pieces from its tier, then shorter tiers.

        Prefer a longer window that whole pieces fill exactly over splitting a piece.
        """
        for window in reversed(self._windows):
            if (
                window >= tier
                and (fillers := self._closing(window - first.length)) is not None
            ):
                return window, [first, *fillers]
        sequence, gap = [first], tier - first.length
        while gap and self.tokens:
            piece = self._take(self._longest(gap) or int(self._stocked.argmax()))
            self.route(piece.part(gap, piece.length))
            sequence.append(piece.part(0, gap))
            gap -= sequence[-1].length
        return tier, sequence

    def _closing(self, gap: int) -> list[_Piece] | None:
        """Pop up to two pieces that fill ``gap`` exactly, or return None if no fit is found.

        Choose the most balanced pair, to save the scarce short pieces for small gaps.
        """
        if not gap or self._stocked[gap]:
            return [self._take(gap)] if gap else []
        longer_len = gap // 2 + 1
        pair_mask = (
            self._stocked[longer_len : gap + 1] & self._stocked[gap - longer_len :: -1]
        )
        longer_len += int(pair_mask.argmax())
        return (
            [self._take(longer_len), self._take(gap - longer_len)]
            if pair_mask.any()
            else None
        )

    def _longest(self, limit: int) -> int:
        length = limit - int(self._stocked[limit::-1].argmax())
        return length if self._stocked[length] else 0

    def _take(self, length: int) -> _Piece:
        bucket = self._shelves[length]
        self._stocked[length] = len(bucket) > 1
        self.tokens -= length
        return bucket.pop()


class _StepAssigner:
    """Groups each tier's sequences into training steps and assigns step and sequence ids."""

    def __init__(self, ranks: int, rank_tokens: int, first_id: int):
        self._ranks = ranks
        self._rank_tokens = rank_tokens
        self._waiting: dict[int, list[list[_Piece]]] = defaultdict(list)
        self._step_ids = count(first_id)
        self._sequence_ids = count(first_id)

    def place(
        self, packed: Iterator[tuple[int, list[_Piece]]], last: bool
    ) -> Iterator[tuple]:
        """Yield the rows of every full step, also flushing partial steps if ``last`` is set.

        A step takes as long as its slowest rank, so sequences with similar attention cost are
        grouped together and assigned to ranks in snake order.
        """
        for window, sequence in packed:
            self._waiting[window].append(sequence)
        for window, pending in self._waiting.items():
            batch_size = self._ranks * (self._rank_tokens // window)
            pending.sort(
                key=lambda sequence: sum(piece.length**2 for piece in sequence)
            )
            while len(pending) >= (1 if last else batch_size):
                yield from self._rows(window, pending[: -batch_size - 1 : -1])
                del pending[-batch_size:]

    def _rows(self, window: int, sequences: list[list[_Piece]]) -> Iterator[tuple]:
        step_id = next(self._step_ids)
        for index, sequence in enumerate(sequences):
            round_idx, position = divmod(index, self._ranks)
            rank = self._ranks - 1 - position if round_idx % 2 else position
            sequence_id, offset = next(self._sequence_ids), 0
            for piece in sequence:
                placement = sequence_id, offset, window, step_id, rank
                yield piece.doc_id, piece.doc_tokens, piece.start, piece.length, *placement, piece.ids
                offset += piece.length
