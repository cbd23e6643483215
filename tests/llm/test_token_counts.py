from __future__ import annotations

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stockscope.llm import queries, word_encoder
from stockscope.llm.token_counts import count_tokens, find_stable_boundaries
from stockscope.llm.word_encoder import WordEncoder, tokenizer_path
from tests.llm.corpora import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [*"aZ9 \n\t.,!'-é漢。٣İΣ😀́ 　 \x85\x1c᠎", "'s", "'ll", "  "]
TEXTS = st.lists(
    st.sampled_from([*EDGE_CASE_FRAGMENTS, "<|endoftext|>"])
    | st.characters(codec="utf-8"),
    max_size=30,
).map("".join)


@pytest.fixture(scope="module")
def path() -> str:
    return tokenizer_path(queries.COUNTING_TOKENIZER)


@pytest.fixture(scope="module")
def encode(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(
    scope="module", params=[queries.COUNTING_TOKENIZER, queries.PACKING_TOKENIZER]
)
def encoder(request, spark) -> WordEncoder:
    return WordEncoder(spark, tokenizer_path(request.param))


def expected_counts(rows, encode):
    return to_multiset(
        (doc_id, len((text or "").encode()), len(encode(text))) for doc_id, text in rows
    )


@settings(deadline=None, max_examples=400)
@given(st.lists(TEXTS, max_size=4))
def test_word_encoder_matches_tokenizers_library(encoder, texts):
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        ids.tolist() for ids in encoder.encode([text.encode() for text in texts])
    ] == expected


def test_full_word_cache_does_not_affect_token_ids(encoder, monkeypatch):
    monkeypatch.setattr(word_encoder, "_CACHE_BYTES", 1_000)
    monkeypatch.setattr(word_encoder, "_WORDS_AT_ONCE", 16)
    text = generate_text(1, 500, 9)
    (ids,) = encoder.encode([text.encode()])
    assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


@settings(deadline=None, max_examples=300)
@given(TEXTS, TEXTS, TEXTS)
def test_stable_boundaries_are_context_independent(encode, prefix, text, suffix):
    content = text.encode()
    for offset in find_stable_boundaries(content):
        left = prefix + content[:offset].decode()
        right = content[offset:].decode() + suffix
        assert encode(left) + encode(right) == encode(left + right)


def test_edge_case_rows(spark, path, encode):
    actual = count_tokens(
        with_conflicting_columns(
            make_documents_df(spark, make_edge_case_rows()), "n_tokens"
        ),
        path,
    ).collect()
    assert to_multiset(actual, "doc_id", "n_bytes", "n_tokens") == expected_counts(
        make_edge_case_rows(), encode
    )
    assert [row.doc_id for row in actual if row.n_splices] == [8]


def test_overlap_expands_until_chunks_align(spark, path, encode):
    rows = [
        *make_edge_case_rows(long_words=300),
        (
            20,
            generate_text(1, 40)
            + " "
            + "x" * 700
            + " "
            + generate_text(2, 40)
            + " " * 90
            + "7" * 60,
        ),
        (21, "<|endoftext|>" * 40),
        (22, "😀" * 100),
    ]
    actual = count_tokens(
        make_documents_df(spark, rows), path, chunk_bytes=32, overlap_bytes=8
    ).collect()
    assert to_multiset(actual, "doc_id", "n_bytes", "n_tokens") == expected_counts(
        rows, encode
    )
    splice_counts = {row.doc_id: row.n_splices for row in actual}
    assert splice_counts[20] > 10 and splice_counts[21] == splice_counts[22] == 0


def test_rejects_tokenizers_without_proven_stable_boundaries(spark, path, tmp_path):
    with pytest.raises(ValueError, match="proven stable"):
        count_tokens(
            make_documents_df(spark, []), tokenizer_path(queries.PACKING_TOKENIZER)
        )
    with open(path, encoding="utf-8") as file:
        unsupported_config = json.load(file) | {"pre_tokenizer": None}
    (tmp_path / "unsplit.json").write_text(json.dumps(unsupported_config))
    with pytest.raises(ValueError, match="known way"):
        count_tokens(make_documents_df(spark, []), str(tmp_path / "unsplit.json"))


def test_empty_table(spark, path):
    assert count_tokens(make_documents_df(spark, []), path).collect() == []


def test_query_on_sample_corpus(spark, medium_dir, encode):
    actual = queries.token_counts(spark, medium_dir).collect()
    rows = read_table_rows(medium_dir, "documents", "doc_id", "text")
    assert to_multiset(actual, "doc_id", "n_bytes", "n_tokens") == expected_counts(
        rows, encode
    )
    assert all(row.over_limit == (row.n_tokens > 512) for row in actual)
