from __future__ import annotations

import random

import pytest

from stockscope.llm import decontamination, queries
from stockscope.llm.decontamination import (
    drop_contaminated,
    longest_matches,
    with_contamination,
)
from tests.llm import plain
from tests.llm.corpora import (
    to_multiset,
    preserves_conflicting_columns,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)


def summary(rows):
    return to_multiset(
        (
            r.doc_id,
            r.n_words,
            r.n_hit,
            sorted({m.item_id for m in r.matches}),
            r.contaminated,
        )
        for r in rows
    )


def test_reports_maximal_matches_with_offsets(spark):
    benchmark = make_documents_df(
        spark, [(7, "One two three four five."), (8, "Six!")], "item_id"
    )
    rows = [
        (1, "zero TWO, three-four five six; two three"),
        (2, "one two"),
        (3, "three four"),
    ]
    actual = with_contamination(
        make_documents_df(spark, rows).coalesce(1), benchmark, window=3
    )
    assert to_multiset(actual, "doc_id", "matches", "n_hit") == to_multiset(
        [(1, [(1, 4, "7", 1), (5, 1, "8", 0)], 5), (2, [], 0), (3, [], 0)]
    )


def test_drops_documents_at_five_percent_word_overlap(spark):
    item = generate_text(1, 13)
    rows = [
        (1, f"{item} {generate_text(2, 247)}"),
        (2, f"{item} {generate_text(2, 248)}"),
        (3, None),
    ]
    documents = with_conflicting_columns(
        make_documents_df(spark, rows), "contaminated", "n_words"
    )
    decontaminated = drop_contaminated(
        documents, make_documents_df(spark, [(1, item)], "item_id")
    )
    assert decontaminated.columns == documents.columns
    assert sorted(row.doc_id for row in decontaminated.collect()) == [2, 3]
    assert preserves_conflicting_columns(
        decontaminated.collect(), "contaminated", "n_words"
    )


@pytest.mark.parametrize(
    ("block_bytes", "blocks_per_scan"), [(2**20, 16), (500, 16), (250, 2)]
)
def test_edge_cases_match_reference_across_block_sizes(
    spark, block_bytes, blocks_per_scan
):
    items = [
        (1, None),
        (2, "?!"),
        (3, "Word"),
        (3, "Word"),
        (None, "ab " * 20),
        (10, generate_text(1, 30)),
    ]
    items += [
        (9, generate_text(1, 14)),
        (9, generate_text(2, 20)),
        (4, generate_text(3, 12) + " other"),
    ]
    documents = with_conflicting_columns(
        make_documents_df(spark, make_edge_case_rows()), "matches"
    )
    benchmark = with_conflicting_columns(make_documents_df(spark, items, "item_id"))
    block_options = {"block_bytes": block_bytes, "blocks_per_scan": blocks_per_scan}
    actual = with_contamination(documents, benchmark, **block_options).collect()
    assert summary(actual) == to_multiset(
        plain.detect_contamination(make_edge_case_rows(), items)
    )
    assert preserves_conflicting_columns(actual)


def test_finds_longest_match_per_suffix_across_shards(spark):
    rng = random.Random(5)
    rows = [(n, " ".join(rng.choices("abc", k=40))) for n in range(20)]
    items = [(n, " ".join(rng.choices("aabbccd", k=25))) for n in range(6)]
    documents = make_documents_df(spark, rows)
    benchmark = make_documents_df(spark, items, "item_id")
    matches = longest_matches(documents, benchmark, block_bytes=200).collect()
    match_by_suffix = {(match.item_id, match.item_start): match for match in matches}
    for item_id, item in items:
        for start in range(25):
            prefixes = [
                " ".join(item.split()[start:end]) for end in range(start + 1, 26)
            ]
            matched_prefixes = [
                prefix for prefix in prefixes if any(prefix in text for _, text in rows)
            ]
            if matched_prefixes:
                match = match_by_suffix.pop((str(item_id), start))
                matched_words = rows[match.doc_id][1].split()[
                    match.start : match.start + match.n_words
                ]
                assert " ".join(matched_words) == matched_prefixes[-1]
    assert not match_by_suffix
    actual = with_contamination(documents, benchmark, window=5).collect()
    assert summary(actual) == to_multiset(plain.detect_contamination(rows, items, 5))


def test_suffix_array_is_built_once_per_shard_and_reused_across_blocks(
    spark, monkeypatch
):
    items = [(n, generate_text(n, 40)) for n in range(60)]
    rows = [
        (n, f"{generate_text(n + 100, 30)} {generate_text(2 * n, 10 + n)}")
        for n in range(40)
    ]
    total_bytes = sum(len(text.encode()) + len(str(n)) + 16 for n, text in items)
    calls = {name: spark.sparkContext.accumulator(0) for name in ("Shard", "Search")}

    def count_calls(constructor, counter):
        return lambda *args: counter.add(1) or constructor(*args)

    for name, counter in calls.items():
        constructor = getattr(decontamination, name)
        monkeypatch.setattr(decontamination, name, count_calls(constructor, counter))
    documents = make_documents_df(spark, rows).repartition(2)
    benchmark = make_documents_df(spark, items, "item_id")

    actual = with_contamination(
        documents, benchmark, block_bytes=-(-total_bytes // 10)
    ).collect()

    assert summary(actual) == to_multiset(plain.detect_contamination(rows, items))
    assert (calls["Shard"].value, calls["Search"].value) == (2, 20)


def test_longest_matches_handles_edge_cases_and_empty_inputs(spark):
    items = [(None, "WORD unheard"), (1, None), (2, "ab ab"), (2, "ab ab")]
    documents = with_conflicting_columns(
        make_documents_df(spark, make_edge_case_rows()), "longest", "item_id"
    )
    benchmark = with_conflicting_columns(
        make_documents_df(spark, items, "item_id"), "block"
    )
    actual = longest_matches(documents, benchmark)
    assert to_multiset(
        actual, "item_id", "item_start", "n_words", "doc_id"
    ) == to_multiset([("", 0, 1, 4), ("2", 0, 2, 10), ("2", 1, 1, 10)])
    assert longest_matches(documents.limit(0), benchmark).collect() == []
    assert longest_matches(documents, benchmark.limit(0)).collect() == []


def test_with_contamination_handles_empty_inputs(spark):
    rows, empty_rows = [(1, "some words")], []
    assert (
        with_contamination(
            make_documents_df(spark, empty_rows),
            make_documents_df(spark, rows, "item_id"),
        ).collect()
        == []
    )
    actual = with_contamination(
        make_documents_df(spark, rows), make_documents_df(spark, empty_rows, "item_id")
    ).collect()
    assert summary(actual) == to_multiset([(1, 2, 0, [], False)])


def test_job_matches_reference_on_sample_corpus(spark, medium_dir):
    expected = plain.detect_contamination(
        read_table_rows(medium_dir, "documents", "doc_id", "text"),
        read_table_rows(medium_dir, "benchmark", "item_id", "text"),
    )
    assert any(row[-1] for row in expected)
    actual = queries.benchmark_contamination(spark, medium_dir).collect()
    texts = dict(read_table_rows(medium_dir, "documents", "doc_id", "text"))
    items = {
        str(n): text
        for n, text in read_table_rows(medium_dir, "benchmark", "item_id", "text")
    }
    for doc_id, _, n_hit, *_, match_length, start, item_id, item_start in actual:
        assert bool(match_length) == bool(n_hit)
        if match_length:
            passage = plain.tokenize_words(items[item_id])[item_start:][:match_length]
            assert plain.tokenize_words(texts[doc_id])[start:][:match_length] == passage
            assert len(passage) == match_length
    assert to_multiset(row[:6] for row in actual) == to_multiset(
        (doc_id, n_words, n_hit, len(ids), plain.sha256(",".join(ids)), contaminated)
        for doc_id, n_words, n_hit, ids, contaminated in expected
    )
