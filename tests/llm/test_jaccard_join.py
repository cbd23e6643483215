from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockscope.llm import jaccard_join, queries, tables
from stockscope.llm.components import connected_components
from stockscope.llm.jaccard_join import drop_near_duplicates, with_components
from stockscope.llm.neighbourhoods import SIGNATURE_SCHEMA, assign_neighbourhoods
from stockscope.llm.shingles import SLOT_BITS, PrefixFilter, shingle_sets
from tests.llm import plain
from tests.llm.corpora import (
    to_multiset,
    preserves_conflicting_columns,
    replace_words,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "component_size")


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    def make_text(start: int, end: int) -> str:
        return " ".join(f"w{number}" for number in range(start, end))

    rows = [
        (3, make_text(0, 20)),
        (2, make_text(0, 17)),
        (1, make_text(0, 15)),
        (4, make_text(50, 70)),
    ]
    rows += [(5, make_text(50, 66))]
    actual = with_components(
        make_documents_df(spark, rows), shingle_words=1, threshold=0.85
    )
    assert to_multiset(actual, "doc_id", "component_id") == to_multiset(
        [(1, 1), (2, 1), (3, 1), (4, 4), (5, 5)]
    )


def test_edge_cases_match_reference(spark):
    rows = [
        *make_edge_case_rows(),
        (20, "two Words"),
        (21, "Two\twords\n"),
        (22, "two"),
        (23, "two \x00"),
    ]
    actual = with_components(
        with_conflicting_columns(make_documents_df(spark, rows), "component_id")
    ).collect()
    assert to_multiset(actual, *RESULT_COLUMNS) == to_multiset(
        plain.components(rows, 5, "0.8")
    )
    assert sum(row.component_size for row in actual if row.is_representative) == len(
        rows
    )
    assert preserves_conflicting_columns(actual)


@pytest.mark.parametrize("block_documents", [512, 4])
def test_dense_neighbourhoods_match_reference(spark, block_documents):
    rng = random.Random(3)
    texts = [generate_text(1, 80), generate_text(2, 60)]
    for seed in range(150):
        texts.append(replace_words(rng.choice(texts), seed, rng.choice([0, 1, 1, 2])))
    texts += [
        f"{generate_text(9, 90)} {generate_text(100 + n, 12 if n else 1)}"
        for n in range(20)
    ]
    texts += [
        f"{generate_text(8, 90)} {generate_text(200 + n, 14 if n else 6)}"
        for n in range(20)
    ]
    texts += [
        f"{generate_text(7, 90)} {generate_text(300 + n % 2, 9)}" for n in range(30)
    ]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    actual = with_components(
        make_documents_df(spark, rows), 4, 0.85, block_documents=block_documents
    )
    assert to_multiset(actual, *RESULT_COLUMNS) == to_multiset(
        plain.components(rows, 4, "0.85")
    )


def make_templated_pages(spark, count: int):
    """Generate pages of 178 template and 18 unique words, just below the similarity threshold.

    Every tenth page is a near duplicate of the previous one, differing only in the last word.
    """
    source_id = F.when(F.col("id") % 10 == 9, F.col("id") - 1).otherwise(F.col("id"))
    suffix_words = [
        F.format_string(f"w%dx{i}", source_id if i < 17 else "id") for i in range(18)
    ]
    text = F.concat_ws(" ", F.lit(generate_text(1, 178)), *suffix_words)
    return spark.range(count).select(F.col("id").alias("doc_id"), text.alias("text"))


@pytest.fixture
def dealt_texts(monkeypatch):
    """Record the number of texts shuffled to tiles in each round of the join."""
    counts, connect = [], jaccard_join._connect

    def connect_spy(tiled, **options):
        counts.append(tiled.count())
        return connect(tiled, **options)

    monkeypatch.setattr(jaccard_join, "_connect", connect_spy)
    return counts


@pytest.mark.parametrize("pages", [4_000, 16_000])
def test_only_near_duplicate_templated_pages_are_shuffled(spark, dealt_texts, pages):
    expected = [(n, 193, n - (n % 10 == 9), 1 + (n % 10 >= 8)) for n in range(pages)]
    sample_rows = list(map(tuple, make_templated_pages(spark, 100).collect()))
    assert plain.components(sample_rows, 4, "0.85") == expected[:100]

    actual = with_components(make_templated_pages(spark, pages), 4, 0.85)

    assert to_multiset(actual, *RESULT_COLUMNS) == to_multiset(expected)
    assert sum(dealt_texts) <= pages / 4


def test_recount_detects_template_missed_by_initial_frequency_estimate(
    spark, dealt_texts, monkeypatch
):
    estimators = [jaccard_join._commonness, lambda *_: np.zeros(2**SLOT_BITS, np.uint8)]
    monkeypatch.setattr(
        jaccard_join, "_commonness", lambda *args: estimators.pop()(*args)
    )
    actual = with_components(
        make_templated_pages(spark, 2_000), 4, 0.85, block_documents=64
    )
    assert to_multiset(actual, "component_size") == {(1,): 1_600, (2,): 400}
    assert sum(dealt_texts) <= 500


@pytest.mark.parametrize(("sieve_words", "moved"), [(2**19, 2), (1, 20)])
def test_pre_shuffle_filter_keeps_all_matches_despite_hash_collisions(
    spark, monkeypatch, sieve_words, moved
):
    row_counts = []

    def prefilter_spy(*args):
        filtered = tables.sifted(*args)
        row_counts.append(filtered.count())
        return filtered

    monkeypatch.setattr(tables, "_SIEVE_WORDS", sieve_words)
    monkeypatch.setattr(jaccard_join, "sifted", prefilter_spy)
    rows = [(n, f"word{n % 639}") for n in range(640)]
    actual = with_components(make_documents_df(spark, rows).coalesce(1)).filter(
        "component_size > 1"
    )
    assert to_multiset(actual, "doc_id", "component_id") == to_multiset(
        [(0, 0), (639, 0)]
    )
    assert row_counts == [moved]


def test_document_pruned_by_one_ordering_gets_no_neighbourhood(spark):
    prefixes = {1: [10, 11, 20, 21], 2: [10, 12, 20, 22], 3: [10, 13, 23, 24]}
    rows = [(node, 10, 0, 8, 0, 1, keys) for node, keys in prefixes.items()]
    signatures = spark.createDataFrame(rows, ["node", *SIGNATURE_SCHEMA.names])
    assert to_multiset(
        assign_neighbourhoods(signatures, orders=2), "node", "home"
    ) == to_multiset([(1, 1), (2, 1)])


def test_more_orderings_verify_fewer_pairs_and_find_same_edges():
    texts = [
        replace_words(generate_text(1, 100), seed, 1 + seed % 4).encode()
        for seed in range(80)
    ]
    shingles = shingle_sets(texts, 4)
    verification_counts = Counter()
    edges = {}

    class CountingPrefixFilter(PrefixFilter):
        def _similar(self, smaller, larger):
            verification_counts[self._orders] += 1
            return super()._similar(smaller, larger)

    for n_orderings in (1, 6):
        prefix_filter = CountingPrefixFilter(
            Fraction("0.92"), n_orderings, np.zeros(2**SLOT_BITS, np.uint8)
        )
        edges[n_orderings] = sorted(
            prefix_filter.links(shingles, list(range(len(shingles))))
        )
    assert (
        edges[1] == edges[6] != [] and verification_counts[6] < verification_counts[1]
    )


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    text = generate_text(1, 200)
    rows = [
        (4, text),
        (4, text),
        (None, text),
        (6, replace_words(text, 1, 1)),
        (7, generate_text(2, 9)),
    ]
    documents = with_conflicting_columns(
        make_documents_df(spark, [*rows, (8, None), (9, None)]), "n_shingles"
    )
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert sorted(row.doc_id for row in deduplicated.collect()) == [4, 7, 8, 9]
    assert preserves_conflicting_columns(deduplicated.collect(), "n_shingles")


def test_connected_components_of_chain_and_star_graphs(spark):
    edges = (
        [(n, n + 1) for n in range(40)]
        + [(500, n) for n in range(450, 550)]
        + [(900, 901)]
    )
    actual = connected_components(
        spark.createDataFrame(edges, "left long, right long")
    ).collect()
    assert len({(row.node // 400, row.component) for row in actual}) == 3
    assert sorted(Counter(row.component for row in actual).values()) == [2, 41, 100]


def test_empty_input_returns_no_rows(spark):
    assert with_components(make_documents_df(spark, [])).collect() == []


def test_job_matches_reference_on_sample_corpus(spark, medium_dir):
    rows = read_table_rows(medium_dir, "documents", "doc_id", "text")
    assert to_multiset(
        queries.near_duplicates(spark, medium_dir), *RESULT_COLUMNS
    ) == to_multiset(plain.components(rows, 4, "0.85"))
