from __future__ import annotations

import random

import pytest

from stockscope.llm import collocations
from stockscope.llm.collocations import top_collocations_per_language, mine_collocations
from stockscope.llm.phrase_counts import PhraseCounts, count_phrases
from tests.llm import plain
from tests.llm.corpora import to_multiset, make_edge_case_rows, with_conflicting_columns


def make_corpus_df(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string").coalesce(1)


def generate_small_vocab_rows(seed: int) -> list[tuple]:
    """Generate (lang, text) rows from a small vocabulary.

    This lets phrases of every length reach a count threshold, at many different steps.
    """
    rng = random.Random(seed)
    vocab = ["a", "A", "b", "É", "é", "c,", "\td", "\n", "x\x1c"]
    weights = [9, 3, 7, 2, 2, 2, 1, 1, 1]
    langs = ["en", "en", "de", None, "und"]
    return [
        (rng.choice(langs), " ".join(rng.choices(vocab, weights, k=60)))
        for _ in range(60)
    ]


@pytest.mark.parametrize(
    "options",
    [{}, {"shards": 2, "slot_bits": 5, "bucket_bytes": 1_500, "fan_out": 2}],
    ids=["as usual", "with crowded slots and two relays"],
)
def test_counts_are_exact(spark, options):
    counts, totals = plain.phrase_counts(generate_small_vocab_rows(1), max_words=4)
    actual = count_phrases(
        make_corpus_df(spark, generate_small_vocab_rows(1)),
        min_count=6,
        max_words=4,
        **options,
    )
    assert to_multiset(actual.frequent) == to_multiset(
        (lang, len(words), " ".join(words), n)
        for (lang, words), n in counts.items()
        if n >= 6
    )
    assert dict(actual.totals.collect()) == totals


def test_phrase_lengths_are_counted_in_interleaved_steps(spark):
    actual = count_phrases(
        make_corpus_df(spark, [("en", "a b c. " * 5)] * 4), 5, max_words=3, shards=4
    )
    assert actual.steps == 6
    assert to_multiset(actual.frequent, "count") == {(20,): 6}


def test_edge_case_scores_and_ranks_match_reference(spark):
    rows = [
        *generate_small_vocab_rows(2),
        *((None if n is None else "xx", text) for n, text in make_edge_case_rows()),
    ]
    documents = with_conflicting_columns(
        make_corpus_df(spark, rows), "shard", "phrase", "a", "n"
    )
    actual = top_collocations_per_language(
        mine_collocations(documents, min_count=4, shards=1), 40
    )
    assert to_multiset(actual) == to_multiset(
        plain.find_collocations(rows, min_count=4, best=40)
    )


def test_scores_avoid_int64_overflow_and_ties_use_first_split(spark, monkeypatch):
    n, base_count = 10**17 + 1, 10**15 + 3
    counts = {
        "x": base_count + 7,
        "y": 4 * base_count,
        "z": base_count + 9,
        "x y": base_count + 1,
        "y z": base_count,
        "x y z": base_count,
    }
    frequent = [
        ("en", phrase.count(" ") + 1, phrase, count) for phrase, count in counts.items()
    ]
    stub_counts = PhraseCounts(
        spark.createDataFrame(
            frequent, "lang string, n_words int, phrase string, count long"
        ),
        spark.createDataFrame([("en", n)], "lang string, n long"),
        steps=0,
    )
    monkeypatch.setattr(collocations, "count_phrases", lambda *_: stub_counts)
    assert to_multiset(
        mine_collocations(make_corpus_df(spark, [])), "phrase", "l", "r", "score"
    ) == to_multiset(
        (
            phrase,
            base_count + 7,
            right_count,
            1000 * counts[phrase] * n // ((base_count + 7) * right_count),
        )
        for phrase, right_count in (("x y", 4 * base_count), ("x y z", base_count))
    )


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", " .\n")]])
def test_corpus_without_words_has_no_collocations(spark, rows):
    assert mine_collocations(make_corpus_df(spark, rows), shards=2).collect() == []
