from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockscope.llm import queries, repeats
from stockscope.llm.repeats import remove_repeats
from stockscope.llm.run_index import RunLengthIndex
from stockscope.llm.suffixes import suffix_array
from tests.llm import plain
from tests.llm.corpora import (
    to_multiset,
    replace_words,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)

TEXTS = st.lists(st.sampled_from(b"ab\0\xff"), max_size=50).map(bytes)


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(1, 2), max_size=70), min_size=1, max_size=5))
def test_suffix_array_compares_suffixes_up_to_terminator(texts):
    symbols = [symbol for text in texts * 2 for symbol in (*text, 0)]
    expected = sorted(
        range(len(symbols)), key=lambda start: symbols[start : symbols.index(0, start)]
    )
    assert suffix_array(np.array(symbols)).tolist() == expected


@settings(deadline=None)
@given(st.lists(st.tuples(TEXTS, st.booleans()), min_size=1, max_size=5))
def test_matching_statistics_equal_longest_repeat_lengths(entries):
    texts, duplicate_flags = zip(*entries)
    suffixes = [
        text[start:]
        for text, is_duplicate in entries
        for start in [*range(len(text))] * (1 + is_duplicate)
    ]
    index = RunLengthIndex(texts, duplicate_flags)
    statistics = index.matching_statistics()
    for text, text_offset in zip(texts, index.bounds):
        for start in range(len(text)):
            prefixes = (text[start:end] for end in range(start + 1, len(text) + 1))
            expected_length = sum(
                sum(s.startswith(prefix) for s in suffixes) > 1 for prefix in prefixes
            )
            assert statistics[text_offset + start] == expected_length


def test_run_length_index_compresses_near_duplicates():
    texts = [
        replace_words(generate_text(1, 300), seed, 1).encode() for seed in range(50)
    ]
    index = RunLengthIndex(texts, [False] * len(texts))
    assert (
        len(index.run_symbols) == len(index.first_samples) < sum(map(len, texts)) / 20
    )


def test_min_bytes_threshold_is_inclusive(spark):
    rows = [
        (1, "<12345678>"),
        (2, "(12345678)"),
        (3, "[1234567]"),
        (4, "abcd"),
        (5, "efgh"),
    ]
    rows += [(6, "abcdefgh"), (7, "z" * 9), (8, "y" * 8)]
    assert to_multiset(
        remove_repeats(make_documents_df(spark, rows), min_bytes=8),
        "doc_id",
        "spans",
        "kept",
    ) == to_multiset(
        [
            (1, [(1, 9)], b"<>"),
            (2, [(1, 9)], b"()"),
            (3, [], b"[1234567]"),
            (4, [], b"abcd"),
            (5, [], b"efgh"),
            (6, [], b"abcdefgh"),
            (7, [(0, 9)], b""),
            (8, [], b"yyyyyyyy"),
        ]
    )


def test_edge_case_rows(spark):
    result_df = remove_repeats(
        with_conflicting_columns(
            make_documents_df(spark, make_edge_case_rows()), "spans", "doubled"
        )
    )
    assert to_multiset(result_df) == to_multiset(
        plain.remove_repeated_spans(make_edge_case_rows(), 200)
    )


@pytest.mark.parametrize(("width", "shard_passages"), [(40, 3), (200, 40)])
def test_splitting_frequent_anchors_preserves_all_matches(spark, width, shard_passages):
    rng = random.Random(width)
    passage = generate_text(7, 60)[: width * 5 // 4]

    def generate_context() -> str:
        return "".join(rng.choices("xy", k=rng.randrange(width)))

    shared_passages = [passage, passage[: width - 9]]
    rows = [
        (n, generate_context() + rng.choice(shared_passages) + generate_context())
        for n in range(90)
    ]
    rows += [(100 + n, "ho" * (width + n)) for n in range(6)]
    result_df = remove_repeats(make_documents_df(spark, rows), width, shard_passages)
    assert to_multiset(result_df) == to_multiset(
        plain.remove_repeated_spans(rows, width)
    )


def test_frequent_short_lines_do_not_explode_anchor_row_count(spark, monkeypatch):
    rng = random.Random(0)
    lines = [rng.randbytes(75).hex() for _ in range(3)]
    rows = [
        (n, "".join(rng.randbytes(100).hex() + line for line in lines))
        for n in range(300)
    ]
    find_anchors, anchor_counts = repeats._anchors, []

    def find_and_count_anchors(*args):
        anchors_df = find_anchors(*args)
        anchor_counts.append(anchors_df.count())
        return anchors_df

    monkeypatch.setattr(repeats, "_anchors", find_and_count_anchors)
    result_df = remove_repeats(make_documents_df(spark, rows), shard_passages=256)

    assert to_multiset(result_df) == to_multiset(plain.remove_repeated_spans(rows, 200))
    assert 0 < sum(anchor_counts[1:]) < 3 * anchor_counts[0]


def test_empty_table(spark):
    assert remove_repeats(make_documents_df(spark, [])).collect() == []


def test_query_on_sample_corpus(spark, small_dir):
    expected = plain.remove_repeated_spans(
        read_table_rows(small_dir, "documents", "doc_id", "text"), 200
    )
    assert to_multiset(queries.repeated_passages(spark, small_dir)) == to_multiset(
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            plain.sha256(retained_bytes),
        )
        for doc_id, size, spans, retained_bytes in expected
    )
