"""Detect benchmark text in training documents using word-level suffix arrays.

Each task splits its documents into shards and builds one suffix array per shard. Every suffix of
every benchmark item is then looked up by binary search, one benchmark block at a time. The benchmark
is split by size and broadcast, so the search never shuffles documents. Each scan covers as many
blocks as fit in a worker's memory; only larger benchmarks need multiple scans.

Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import partial, reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockscope.llm.batches import (
    map_rows,
    batch_by_size,
    broadcast_with_code,
    with_text_columns,
)
from stockscope.llm.suffix_search import (
    BenchmarkBlock,
    Search,
    Shard,
    Vocabulary,
    locate,
)
from stockscope.llm.tables import (
    digest,
    nest_columns,
    filter_with_operator,
    release,
    stage,
    to_utf8,
)
from stockscope.operators.skew import null_safe_join

SHARD_BYTES = 8 * 2**20
BLOCK_BYTES = 4 * 2**20
BLOCKS_PER_SCAN = 16

_MATCH = pa.struct(
    {
        "start": pa.int64(),
        "n_words": pa.int64(),
        "item_id": pa.string(),
        "item_start": pa.int64(),
    }
)
_FOUND = pa.schema({"n_words": pa.int64(), "matches": pa.list_(_MATCH)})
_LONGEST = pa.schema(
    {
        "item_id": pa.string(),
        "item_start": pa.int64(),
        "n_words": pa.int64(),
        "doc_id": pa.int64(),
        "start": pa.int64(),
    }
)


def with_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_share: float = 0.05,
    block_bytes: int = BLOCK_BYTES,
    blocks_per_scan: int = BLOCKS_PER_SCAN,
) -> DataFrame:
    """Add ``n_words``, ``matches``, ``n_hit`` and ``contaminated``.

    ``matches`` holds every maximal run of at least ``window`` words that the document shares with
    a benchmark item (``item_id``, ``text``); shorter items must match in full. Each match has
    ``start`` (its word offset in the document), ``n_words``, ``item_id`` and ``item_start``.
    ``n_hit`` counts the words covered by any match. A document is contaminated if ``n_hit`` is
    positive and at least ``min_share`` of its word count.

    Null texts and texts without words match nothing. Item ids are cast to strings, with null as the
    empty string, and items are deduplicated. Each document row is evaluated independently. The last
    two options affect only performance: a worker needs three times the size of a scan's blocks.
    """
    rows = nest_columns(documents, "n_words", "matches", "n_hit", "contaminated")

    def scan_documents(broadcasts: Sequence[Broadcast]) -> DataFrame:
        def find_matches(texts: list[bytes]) -> tuple:
            vocabulary, *blocks = (broadcast.value for broadcast in broadcasts)
            shard = Shard(texts, vocabulary)
            doc_matches = [[] for _ in texts]
            for block in blocks:
                for doc_index, *match in Search(shard, block).matches(window):
                    doc_matches[doc_index].append(tuple(match))
            return np.diff(shard.bounds) - 1, doc_matches

        return with_text_columns(
            rows, _FOUND, find_matches, "document.text", SHARD_BYTES
        )

    scans = _broadcast_benchmark_blocks(benchmark, window, block_bytes, blocks_per_scan)
    results = scan_documents(next(scans))
    text_key = digest("document.text").alias("text_key")
    extra_results = [
        _stage_and_release(
            scan_documents(broadcasts).select(text_key, F.explode("matches")),
            broadcasts,
        )
        for broadcasts in scans
    ]
    if extra_results:
        extra_matches = reduce(DataFrame.union, extra_results).groupBy("text_key")
        extra_matches = extra_matches.agg(F.collect_set("col").alias("more"))
        results = null_safe_join(
            results.select("*", text_key), extra_matches, ["text_key"], "left"
        )
        results = results.withColumn(
            "matches", F.concat("matches", F.coalesce("more", F.array()))
        )

    min_ratio = Fraction(str(min_share))
    n_hit = F.col("n_hit")
    meets_threshold = (
        n_hit * min_ratio.denominator >= F.col("n_words") * min_ratio.numerator
    )
    return (
        results.withColumn("matches", F.sort_array(F.array_distinct("matches")))
        .withColumn("n_hit", _count_covered_words(F.col("matches")))
        .withColumn("contaminated", (n_hit > 0) & meets_threshold)
        .select("document.*", "n_words", "matches", "n_hit", "contaminated")
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Drop the documents flagged by ``with_contamination``, preserving the input columns."""
    flag_contamination = partial(with_contamination, benchmark=benchmark, **options)
    return filter_with_operator(documents, flag_contamination, ~F.col("contaminated"))


def longest_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    block_bytes: int = BLOCK_BYTES,
    blocks_per_scan: int = BLOCKS_PER_SCAN,
) -> DataFrame:
    """Return each benchmark suffix's longest exact match in the corpus, with no minimum length.

    Each row has ``item_id``, ``item_start``, ``n_words``, and the ``doc_id`` and ``start`` of one
    occurrence of the match. Suffixes whose first word appears in no document are omitted.

    Null texts and texts without words match nothing, and the result is empty if either input is.
    Items with the same id share output rows, and a null item id becomes the empty string. Document
    ids may be null or duplicated. Other columns are ignored.
    """

    def scan_documents(broadcasts: Sequence[Broadcast]) -> DataFrame:
        def find_matches(rows: Iterator[tuple]) -> Iterator:
            vocabulary, *blocks = (broadcast.value for broadcast in broadcasts)
            for batch in batch_by_size(rows, SHARD_BYTES, lambda row: len(row[1])):
                doc_ids, texts = zip(*batch)
                shard = Shard(texts, vocabulary)
                doc_ids = pa.array(doc_ids, pa.int64())
                for block in blocks:
                    suffixes, lengths, positions = Search(shard, block).longest()
                    item_indices, item_starts = locate(block.bounds, suffixes)
                    doc_indices, starts = locate(shard.bounds, positions)
                    yield block.ids.take(
                        item_indices
                    ), item_starts, lengths, doc_ids.take(doc_indices), starts

        return keep_longest(
            map_rows(documents.select("doc_id", to_utf8()), _LONGEST, find_matches)
        )

    def keep_longest(candidates: DataFrame) -> DataFrame:
        longest = F.max(F.struct("n_words", "doc_id", "start")).alias("longest")
        suffix_key = ("item_id", "item_start")
        return (
            candidates.groupBy(*suffix_key)
            .agg(longest)
            .select(*suffix_key, "longest.*")
        )

    scans = _broadcast_benchmark_blocks(benchmark, None, block_bytes, blocks_per_scan)
    return keep_longest(
        reduce(
            DataFrame.union, (_stage_and_release(scan_documents(s), s) for s in scans)
        )
    )


def _broadcast_benchmark_blocks(
    benchmark: DataFrame, window: int | None, block_bytes: int, blocks_per_scan: int
) -> Iterator[list[Broadcast]]:
    """Hash-partition the benchmark and yield each scan's broadcast vocabulary and blocks."""
    spark = benchmark.sparkSession
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id")
    items = benchmark.select(item_id, to_utf8().alias("content")).distinct()
    (total_bytes,) = items.select(
        F.sum(F.length("content") + F.length("item_id") + 16)
    ).first()
    n_blocks = math.ceil((total_bytes or 1) / block_bytes)
    items = items.withColumn(
        "block", F.pmod(F.xxhash64("item_id", "content"), n_blocks)
    )
    items = stage(items, "block") if n_blocks > 1 else items
    for block_ids in batched(range(n_blocks), blocks_per_scan):
        tables = [
            items.filter(F.col("block") == block_id).toArrow() for block_id in block_ids
        ]
        vocabulary = Vocabulary(
            (table["content"].to_pylist() for table in tables), window
        )
        blocks = (
            BenchmarkBlock(
                table["item_id"].combine_chunks(),
                table["content"].to_pylist(),
                vocabulary,
            )
            for table in tables
        )
        yield [
            broadcast_with_code(spark, vocabulary),
            *(broadcast_with_code(spark, block) for block in blocks),
        ]
    release(items)


def _stage_and_release(
    results: DataFrame, broadcasts: Sequence[Broadcast]
) -> DataFrame:
    staged = stage(results)
    for broadcast in broadcasts:
        broadcast.destroy()
    return staged


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match. ``matches`` must be sorted by start."""

    def merge_match(acc: Column, match: Column) -> Column:
        end = F.greatest(acc["end"], match["start"] + match["n_words"])
        new_words = end - F.greatest(acc["end"], match["start"])
        return F.struct(end.alias("end"), (acc["words"] + new_words).alias("words"))

    zero = F.lit(0).cast("long")
    return F.aggregate(
        matches, F.struct(zero.alias("end"), zero.alias("words")), merge_match
    )["words"]
