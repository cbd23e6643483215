"""All personal data in these tests is synthetic."""

from __future__ import annotations

import re
import zlib
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockscope.llm import queries
from stockscope.llm.crf import SequenceBatch, forward_backward, viterbi
from stockscope.llm.pii import train_tagger, with_pii_spans
from stockscope.llm.pii_examples import compose_examples, generate_synthetic_examples
from stockscope.llm.pii_patterns import (
    PATTERN_KINDS,
    to_code_point_spans,
    pattern_spans,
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

EXAMPLES_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)
FRAGMENTS = [
    *"a_@.-+( \né019",
    "255",
    "256",
    "1.2.3.",
    "@b.c",
    "+49 30",
    "4111111111111111",
]
HAND_WRITTEN_PHONES = [
    ("Ring {} today.", "202 555 0143"),
    ("{}", "(202)555-0143"),
    ("<a href='tel:{}'>", "202-555-0143"),
    ("Our London desk is on {}, ask for Sam.", "020 7946 0958"),
    ("Appelez le {} avant midi", "01 99 00 12 34"),
    ("Rückfragen unter {}!", "030/23125000"),
    ("Sydney office {}", "(02) 5550 1234"),
    ("or text {} instead", "07700 900123"),
]


@pytest.fixture(scope="module")
def tagger(spark):
    rows = [
        (n, f"{generate_text(n, 6).capitalize()}, {generate_text(-n, 9)}.")
        for n in range(50)
    ]
    return train_tagger(generate_synthetic_examples(make_documents_df(spark, rows)))


def detect_pii_spans(spark, tagger, texts: list[str]) -> list[list[tuple]]:
    rows = with_pii_spans(
        make_documents_df(spark, list(enumerate(texts))), tagger
    ).collect()
    return [
        [(s.kind, row.text[s.start : s.end], s.by_pattern) for s in row.spans]
        for row in rows
    ]


@settings(max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_linear_time_patterns_match_reference(text):
    actual = to_code_point_spans(text.encode(), pattern_spans(text.encode()))
    assert sorted(actual) == sorted(plain.find_pii_spans(text))


def test_patterns_scan_long_runs_in_linear_time():
    content = (
        b"x" * 10**6 + b" @ " + b"1" * 10**6 + b".0.0.0 " + b"0" * 10**6 + b".0.0.255"
    )
    assert pattern_spans(content) == [("ip", len(content) - 10**6 - 8, len(content))]


def test_viterbi_and_forward_backward_match_brute_force():
    rng = np.random.default_rng(2)
    lengths = [3, 1, 5, 2]
    emissions = rng.normal(size=(sum(lengths), 3))
    transitions = rng.normal(size=(3, 3))
    transitions[0, 2] = -np.inf
    best_tags = []
    marginals = np.zeros_like(emissions)
    transition_counts = np.zeros((3, 3))
    start = 0
    for length in lengths:
        paths = np.array(list(product(range(3), repeat=length)))
        tokens = start + np.arange(length)
        prev_tags = np.pad(paths, ((0, 0), (1, 0)))[:, :-1]
        weights = np.exp(
            (emissions[tokens, paths] + transitions[prev_tags, paths]).sum(axis=1)
        )
        best_tags += paths[weights.argmax()].tolist()
        np.add.at(marginals, (tokens, paths), (weights / weights.sum())[:, None])
        np.add.at(
            transition_counts, (prev_tags, paths), (weights / weights.sum())[:, None]
        )
        start += length
    batch = SequenceBatch(
        np.concatenate([np.arange(length) == 0 for length in lengths])
    )
    assert viterbi(emissions, transitions, batch).tolist() == best_tags
    for actual, expected in zip(
        forward_backward(emissions, transitions, batch), (marginals, transition_counts)
    ):
        assert actual == pytest.approx(expected)


def test_tagger_detects_pii_missed_by_patterns(spark, tagger):
    cases = [
        ("email", "ann.lee@mail.example.org", True),
        ("email", "ann [at] example [dot] org", False),
        ("ip", "192.0.2.17", True),
        ("ip", "2001:db8::8a2e:7334", False),
        ("card", "4111 1111 1111 1111", True),
        ("card", "3782 822463 10005", False),
        ("phone", "+1 (202) 555-0143", True),
        ("phone", "(202) 555-0143", False),
        ("phone", "202-555-0143", False),
        ("national_id", "000-12-3456", False),
    ]
    for template in (
        "Émile 😀 wrote {}, then left.",
        "First line\n{}\nlast line",
        "{}",
    ):
        texts = [template.format(value) for _, value, _ in cases]
        assert detect_pii_spans(spark, tagger, texts) == [[case] for case in cases]


def layout(kind: str, form: str) -> str:
    """Return a format's layout key. Phone numbers use only digit group sizes, ignoring separators."""
    group_sizes = [len(group) for group in re.findall("[0-9#!]+", form)]
    return str(group_sizes) if kind == "phone" else form.lstrip("345")


def is_held_out(kind: str, form: str) -> bool:
    hand_written_layouts = [
        layout("phone", number) for _, number in HAND_WRITTEN_PHONES
    ]
    return (
        layout(kind, form) in hand_written_layouts
        or zlib.crc32(layout(kind, form).encode()) % 4 == 0
    )


@pytest.fixture(scope="module")
def tagger_of_other_forms(spark):
    contexts = [generate_text(seed, 16).split() for seed in range(100)]
    examples = compose_examples(contexts, admits=lambda *args: not is_held_out(*args))
    return train_tagger(spark.createDataFrame(examples, EXAMPLES_SCHEMA))


def test_tagger_generalizes_to_held_out_formats(spark, tagger_of_other_forms):
    contexts = [generate_text(seed, 16).split() for seed in range(100, 200)]
    examples = compose_examples(contexts, 3_000, seed=1, admits=is_held_out)
    documents_df = make_documents_df(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(examples)]
    )
    rows = with_pii_spans(documents_df, tagger_of_other_forms).collect()
    tagger_spans, pattern_matches = (
        {
            (row.doc_id, *span[:3])
            for row in rows
            for span in row.spans
            if span.by_pattern == by_pattern
        }
        for by_pattern in (False, True)
    )
    expected = {
        (n, *span) for n, (_, spans) in enumerate(examples) for span in spans
    } - pattern_matches
    assert len(expected) > 400
    assert len(tagger_spans & expected) >= 0.9 * max(len(expected), len(tagger_spans))


def test_detects_hand_written_phones_with_unseen_layouts(spark, tagger_of_other_forms):
    texts = [template.format(number) for template, number in HAND_WRITTEN_PHONES]
    expected = [[("phone", number, False)] for _, number in HAND_WRITTEN_PHONES]
    assert detect_pii_spans(spark, tagger_of_other_forms, texts) == expected


def test_distinguishes_secrets_from_checksums_by_preceding_word(spark, tagger):
    # This is a fake credential used only for testing.
    value = "0123456789abcdef" * 2 + "fedcba98"
    secrets = [
        f'so token = "{value}" then',
        f"DB_PASSWORD={value}",
        f"'api_key': '{value}',",
    ]
    checksums = [
        f"in commit {value}.",
        f'sha256 = "{value}"',
        "the token is a secret key",
    ]
    expected = [[("secret", value, False)]] * 3 + [[]] * 3
    assert detect_pii_spans(spark, tagger, secrets + checksums) == expected


def test_span_offsets_are_correct_in_long_text(spark, tagger):
    text = f"{generate_text(1, 90_000, 12)}\né call 202-555-0143 or a@b.cc"
    expected = [("email", "a@b.cc", True), ("phone", "202-555-0143", False)]
    assert detect_pii_spans(spark, tagger, [text]) == [expected]


def test_no_false_positives_on_pii_like_text(spark, tagger):
    texts = [
        "On 2024-01-15 at 12:30:59 we shipped version 3.11.2 for $1,299.99 (2019) [4].",
        "Order 4111111111111112 went to build 999.1.2.3, ISBN 978-3-161-48410-0.",
        "See https://example.org/page or ask @someone about std::vector (see above).",
        "THE!! END!! and&&& more### | a | b |",
    ]
    assert detect_pii_spans(spark, tagger, texts) == [[]] * len(texts)


def test_trains_on_small_table_and_enforces_size_limit(spark):
    rows = [
        ("né X1/22 ok", [("national_id", 3, 8)]),
        ("né 1/22 ok", []),
        (None, None),
    ] * 5
    examples_df = spark.createDataFrame(rows, EXAMPLES_SCHEMA)
    actual = detect_pii_spans(
        spark, train_tagger(examples_df), ["so B7/31 and 7/31 too"]
    )
    assert actual == [[("national_id", "B7/31", False)]]
    with pytest.raises(ValueError, match="pass a sample"):
        train_tagger(examples_df, max_bytes=10)


def test_edge_case_rows(spark, tagger):
    rows = [
        *make_edge_case_rows(),
        (20, "x" * 2_000 + " @ " + "1" * 2_000 + ".0.0.0 a@b.cc"),
    ]
    rows += [
        (21, "+4111111111111111@1.2.3.4 +1.2.3.004567"),
        (22, "0" * 2_000 + ".0.0.255"),
    ]
    actual = with_pii_spans(
        with_conflicting_columns(make_documents_df(spark, rows), "spans"), tagger
    ).collect()
    pattern_matches = [
        (row.doc_id, [span[:3] for span in row.spans if span.by_pattern])
        for row in actual
    ]
    assert to_multiset(pattern_matches) == to_multiset(
        (doc_id, plain.find_pii_spans(text)) for doc_id, text in rows
    )
    assert {row.doc_id for row in actual if row.spans} == {20, 21, 22}
    assert preserves_conflicting_columns(actual)


def test_empty_tables(spark, tagger):
    assert with_pii_spans(make_documents_df(spark, []), tagger).collect() == []
    assert (
        generate_synthetic_examples(make_documents_df(spark, []), examples=20).count()
        == 20
    )
    untrained_tagger = train_tagger(spark.createDataFrame([], EXAMPLES_SCHEMA))
    assert detect_pii_spans(spark, untrained_tagger, ["a@b.cc 202-555-0143"]) == [
        [("email", "a@b.cc", True)]
    ]


def test_query_on_sample_corpus(spark, medium_dir):
    expected = []
    pattern_matches = set()
    secret_spans = set()
    for doc_id, text in read_table_rows(medium_dir, "documents", "doc_id", "text"):
        spans = plain.find_pii_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in PATTERN_KINDS)
        expected.append((doc_id, *counts, plain.sha256(serialized_spans)))
        pattern_matches |= {
            (doc_id, span) for span in serialized_spans.split(",") if span
        }
        token_matches = re.finditer('token = "([0-9a-f]+)"', text, re.IGNORECASE)
        secret_spans |= {
            (doc_id, "secret:{}:{}".format(*match.span(1))) for match in token_matches
        }

    actual = queries.personal_data(spark, medium_dir).collect()

    assert to_multiset(row[:-1] for row in actual) == to_multiset(expected)
    serialized_spans = {
        (row.doc_id, span) for row in actual for span in row.spans.split(",") if span
    }
    assert secret_spans and serialized_spans == pattern_matches | secret_spans


def test_infers_kinds_from_training_data_and_ignores_invalid_spans(spark):
    # These names and postcodes are synthetic.
    text = "for Ada Quill in the house at 12345-678 since 1999"
    spans = [(4, 13, "name"), (30, 39, "postcode")]
    invalid_spans = [
        None,
        (0, 3, None),
        (None, 3, "x"),
        (46, None, "x"),
        (46, 99, "x"),
        (-4, 50, "x"),
    ]
    schema = "text string, spans array<struct<start: long, end: long, kind: string>>"

    custom_tagger = train_tagger(
        spark.createDataFrame([(text, spans + invalid_spans)] * 20, schema)
    )

    assert custom_tagger.kinds == ("email", "ip", "card", "phone", "name", "postcode")
    documents_df = make_documents_df(spark, [(1, "é at 98765-432 is Bo Tarn now")])
    (actual,) = with_pii_spans(documents_df, custom_tagger).collect()
    assert actual.spans == [("name", 18, 25, False), ("postcode", 5, 14, False)]
