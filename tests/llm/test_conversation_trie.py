"""Tests for the conversation trie. All chat turns are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from stockscope.llm import contraction
from stockscope.llm.contraction import subtree_totals
from stockscope.llm.conversation_trie import build_trie, describe_nodes, number_turns
from tests.llm import plain
from tests.llm.corpora import to_multiset, with_conflicting_columns

FOREST_SCHEMA = "node long, parent long, weight long"


def table(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )


def test_deep_forest_contracts_in_bounded_rounds(spark, monkeypatch):
    rng = random.Random(4)
    sparse_ids = rng.sample(range(-(10**12), -1), 60)
    parents = {
        0: None,
        **{n: n - 1 for n in range(1, 250)},
        **dict.fromkeys(range(300, 500), 100),
    }
    parents |= {
        n: rng.choice(sparse_ids[:i][-4:] or [None]) for i, n in enumerate(sparse_ids)
    }
    parents[900] = None
    weights = {node: rng.choice([None, -3, 10**12]) for node in parents}
    child_counts = Counter(parents.values())
    leaf_counts = Counter()
    weight_sums = Counter()
    for node in parents:
        ancestor = node
        while ancestor is not None:
            leaf_counts[ancestor] += not child_counts[node]
            weight_sums[ancestor] += weights[node] or 0
            ancestor = parents[ancestor]
    compress, rounds = contraction._compress, []
    monkeypatch.setattr(
        contraction, "_compress", lambda *args: rounds.append(1) or compress(*args)
    )

    forest = spark.createDataFrame(
        [(n, parents[n], weights[n]) for n in parents], FOREST_SCHEMA
    )
    actual = subtree_totals(forest.coalesce(1), ["weight"])

    assert to_multiset(actual) == to_multiset(
        (n, child_counts[n], leaf_counts[n], weight_sums[n]) for n in parents
    )
    assert len(rounds) <= 11


def test_subtree_totals_rejects_cycles(spark):
    with pytest.raises(ValueError, match="loop"):
        subtree_totals(spark.createDataFrame([(1, 2, 0), (2, 1, 0)], FOREST_SCHEMA), [])


def test_edge_cases_and_conversations_spanning_partitions_match_reference(
    spark, settings
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(1)
    rows = [
        (c, t, "u", rng.choice("ab")) for c in range(8, 30) for t in range(c % 4 + 1)
    ]
    rows += [(c, 5 * t, "a", "é" * (t % 3)) for c in (40, 41) for t in range(c - 30)]
    rows += [
        (1, None, None, None),
        (1, 0, "u", "b"),
        (1, 0, "u", "a"),
        (1, 0, "u", "a"),
    ]
    rows += [
        (2, -1, "", ""),
        (2, 3, "u", "a"),
        (2, 4, "u", "a"),
        (2, 4, "t", "z" * 300_000),
    ]
    rows += [(3, 0, "ua", ""), (-4, 0, "", "ua"), (2**62, 0, "u", "a")]
    turns = number_turns(
        with_conflicting_columns(table(spark, rows), "depth", "said", "part", "count")
    )
    conv_ids = spark.createDataFrame([(6,), (7,), (8,)], "conv_id long")

    actual = describe_nodes(build_trie(turns, conv_ids, part_turns=3))

    assert to_multiset(actual) == to_multiset(
        plain.trie({**plain.conversations(rows), 6: [], 7: []})
    )


def test_null_id_is_treated_as_separate_conversation(spark):
    trie = build_trie(
        number_turns(table(spark, [(None, 0, "u", "hi"), (5, 0, "u", "hi")]))
    )
    assert to_multiset(describe_nodes(trie)) == to_multiset(
        [
            (5, 0, None, 2, 1, 1, 2, plain.sha256("")),
            (5, 1, 5, 2, 0, 1, 2, plain.sha256(",5")),
        ]
    )


def test_empty_input_returns_no_rows(spark):
    assert describe_nodes(build_trie(number_turns(table(spark, [])))).collect() == []
