from __future__ import annotations

import zlib
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockscope.llm import queries
from stockscope.llm.sharding import (
    communication_matrix,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpora import (
    to_multiset,
    preserves_conflicting_columns,
    make_documents_df,
    make_edge_case_rows,
    read_table_rows,
    with_conflicting_columns,
)
from tests.tables import get_physical_plan


def expected_shard_positions(n_rows: int, n_shards: int) -> Counter:
    return Counter((index % n_shards, index // n_shards) for index in range(n_rows))


def test_matrix_distribution_matches_brute_force_permutations():
    blocks = [0, 0, 0, 1, 1, 2, 2]
    shard_by_position = [0, 0, 0, 1, 1, 2, 2]
    expected = Counter()
    for permutation in permutations(blocks):
        expected[
            tuple(
                np.bincount(3 * np.array(permutation) + shard_by_position, minlength=9)
            )
        ] += 1
    rng = np.random.default_rng(1)
    n_samples = expected.total()
    matrices = (
        communication_matrix(np.array([3, 2, 2]), 3, rng) for _ in range(n_samples)
    )
    observed = Counter(tuple(matrix.ravel()) for matrix in matrices)
    assert observed.keys() <= expected.keys()
    assert sum(
        (observed[outcome] - n) ** 2 / n for outcome, n in expected.items()
    ) < 2 * len(expected)


def test_matrix_for_trillion_rows_has_exact_sums_and_expected_variance():
    matrix = communication_matrix(np.full(1000, 10**9), 16, np.random.default_rng(2))
    assert set(matrix.sum(axis=1)) == {10**9} and set(matrix.sum(axis=0)) == {
        10**12 // 16
    }
    assert matrix.var() == pytest.approx(10**9 * 15 / 16**2, rel=0.05)


def test_shuffle_is_uniform_with_duplicates_and_independent_of_partitioning(
    spark, settings
):
    doc_id = F.when(F.col("id") >= 2000, F.col("id")).alias("doc_id")
    documents_df = spark.range(6001).select(doc_id, F.lit("one text").alias("text"))
    actual = shuffle_into_shards(documents_df, 4, block_rows=100).collect()
    assert to_multiset(actual, "shard", "slot") == expected_shard_positions(6001, 4)
    bucket_counts = Counter(
        (min((row.doc_id or 0) // 2000, 2), row.shard, min(row.slot // 300, 4))
        for row in actual
    )
    assert (
        len(bucket_counts) == 60
        and sum((n - 100) ** 2 / 100 for n in bucket_counts.values()) < 80
    )

    settings("spark.sql.shuffle.partitions", 7)
    assert to_multiset(
        shuffle_into_shards(documents_df.repartition(3), 4, block_rows=100)
    ) == to_multiset(actual)
    assert to_multiset(
        shuffle_into_shards(documents_df, 4, seed=1, block_rows=100)
    ) != to_multiset(actual)


def test_writes_edge_case_rows_unchanged_in_slot_order(spark, output_dir):
    internal_columns = ("block", "rank", "draw", "copy", "cuts", "segment", "earlier")
    documents_df = with_conflicting_columns(
        make_documents_df(spark, make_edge_case_rows()),
        *internal_columns,
        "shard",
        "slot",
    )
    write_shards(
        documents_df.withColumn("tags", F.create_map(F.lit("a"), "doc_id")),
        output_dir,
        5,
    )
    actual = spark.read.parquet(output_dir).collect()
    assert to_multiset(actual, "doc_id", "text") == to_multiset(make_edge_case_rows())
    assert to_multiset(actual, "shard", "slot") == expected_shard_positions(
        len(actual), 5
    )
    assert [row.slot for row in actual if row.shard == 0] == [0, 1, 2, 3]
    assert preserves_conflicting_columns(actual, *internal_columns)


def test_empty_table_and_fewer_rows_than_shards(spark):
    assert shuffle_into_shards(make_documents_df(spark, []), 16).collect() == []
    result_df = shuffle_into_shards(make_documents_df(spark, [(1, None), (2, "")]), 16)
    assert to_multiset(result_df, "shard", "slot") == expected_shard_positions(2, 16)


def test_query_on_sample_corpus(spark, medium_dir):
    result_df = queries.shuffled_shards(spark, medium_dir)
    actual = result_df.collect()
    rows = read_table_rows(medium_dir, "documents", "doc_id", "text")
    assert to_multiset(actual, "shard", "slot") == expected_shard_positions(
        len(rows), 16
    )
    assert to_multiset(
        actual, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == to_multiset(
        (n, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows", None)
        for n, text in rows
    )
    assert not any(
        operator in get_physical_plan(result_df)
        for operator in ("Python", "Arrow", "RDD")
    )
