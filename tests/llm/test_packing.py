from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from stockscope.llm import queries
from stockscope.llm.packing import pack_documents, build_sequences
from stockscope.llm.word_encoder import tokenizer_path
from tests.llm.corpora import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def path() -> str:
    return tokenizer_path(queries.PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def encode(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def group_segments(segments, group_key: str, sort_key: str) -> dict[int, list]:
    groups = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment[sort_key]):
        groups[segment[group_key]].append(segment)
    return groups


def check_contiguous_length(segments, offset_column: str) -> int:
    """Assert that segments are non-empty and contiguous from 0, and return their total length."""
    total_length = 0
    for segment in segments:
        assert segment[offset_column] == total_length and segment.length > 0
        total_length += segment.length
    return total_length


def compute_padding(segments) -> list[int]:
    groups = group_segments(segments, "sequence_id", "offset").values()
    return [
        group[0].window - check_contiguous_length(group, "offset") for group in groups
    ]


def test_long_windows_are_filled_from_shorter_tiers_without_splitting(spark, path):
    rows = [(size, "a " * (size - 1)) for size in (13, 9, 8, 7, 5, 4, 3, 2, 17)]
    segments = pack_documents(
        make_documents_df(spark, rows), path, 1, windows=(4, 8, 16)
    ).collect()
    layout = [
        (group[0].window, [segment.length for segment in group])
        for group in group_segments(segments, "sequence_id", "offset").values()
    ]
    assert to_multiset(layout) == to_multiset(
        [(16, [16]), (16, [13, 3]), (16, [9, 7]), (8, [8]), (8, [5, 2, 1]), (4, [4])]
    )


@pytest.mark.parametrize("pool_tokens", [2**20, 300])
def test_edge_case_tokens_are_packed_exactly_once(spark, path, encode, pool_tokens):
    documents = with_conflicting_columns(
        make_documents_df(spark, make_edge_case_rows()), "ids", "length"
    )
    segments = pack_documents(documents, path, 1, pool_tokens=pool_tokens).collect()
    assert Counter(
        (segment.doc_id, segment.doc_tokens, position, token)
        for segment in segments
        for position, token in enumerate(
            np.frombuffer(segment.ids, "<u4").tolist(), segment.start
        )
    ) == Counter(
        (doc_id, len(ids), position, token)
        for doc_id, ids in (
            (doc_id, encode(text)) for doc_id, text in make_edge_case_rows()
        )
        for position, token in enumerate(ids)
    )
    assert (
        min(compute_padding(segments)) == 0
        and np.count_nonzero(compute_padding(segments)) <= 1
    )


def test_steps_use_one_window_size_and_balance_load_across_ranks(
    spark, path, medium_dir
):
    documents = spark.read.parquet(f"{medium_dir}/documents.parquet")
    segments = pack_documents(documents, path, 1, ranks=4, rank_tokens=4096).collect()
    max_cost_sum = mean_cost_sum = partial_steps = 0
    for step in group_segments(segments, "step_id", "rank").values():
        assert len({segment.window for segment in step}) == 1
        ranks = group_segments(step, "rank", "offset").values()
        if [sum(segment.length for segment in rank) for rank in ranks] == [4096] * 4:
            costs = [sum(segment.length**2 for segment in rank) for rank in ranks]
            max_cost_sum = max_cost_sum + max(costs)
            mean_cost_sum = mean_cost_sum + np.mean(costs)
        else:
            partial_steps += 1
    assert partial_steps <= 4 and max_cost_sum < 1.02 * mean_cost_sum
    repacked = pack_documents(
        documents.repartition(5), path, 1, ranks=4, rank_tokens=4096
    )
    assert to_multiset(repacked) == to_multiset(segments)


def test_grouping_is_size_based_and_packing_is_independent_of_parallelism(
    spark, path, settings, monkeypatch
):
    documents = make_documents_df(
        spark, [(n, generate_text(n, 40 + 3 * n)) for n in range(120)]
    )

    def pack_with_parallelism(cores: int, df):
        settings("spark.sql.shuffle.partitions", 4 * cores)
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        return pack_documents(
            df.repartition(cores), path, 1, group_bytes=20_000
        ).collect()

    segments = pack_with_parallelism(1, documents)
    assert to_multiset(pack_with_parallelism(4, documents)) == to_multiset(segments)
    total_bytes = sum(len(row.text.encode()) + 1 for row in documents.collect())
    assert len({segment.sequence_id >> 32 for segment in segments}) == -(
        -total_bytes // 20_000
    )


def test_build_sequences_handles_edge_cases_and_empty_input(spark, path, encode):
    segments = pack_documents(
        make_documents_df(spark, make_edge_case_rows(3_000)), path, 1
    )
    sequences = build_sequences(
        with_conflicting_columns(segments, "pieces", "offsets"), pad_id=2**31
    ).collect()
    assert all(len(sequence.ids) == 4 * sequence.window for sequence in sequences)
    non_padding_count = sum(
        (np.frombuffer(sequence.ids, "<u4") < 2**31).sum() for sequence in sequences
    )
    assert non_padding_count == sum(
        len(encode(text)) for _, text in make_edge_case_rows(3_000)
    )
    assert build_sequences(segments.limit(0)).collect() == []


def test_sequences_are_assembled_and_padded(spark, path, encode):
    segments = pack_documents(
        make_documents_df(spark, [(1, "a b c"), (2, "d")]), path, 1, windows=(8,)
    )
    (sequence,) = build_sequences(segments, pad_id=9).collect()
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [
        *encode("a b c"),
        *encode("d"),
        9,
        9,
    ]
    assert sequence.offsets == [0, 4]


def test_empty_input_returns_no_rows(spark, path):
    assert pack_documents(make_documents_df(spark, []), path, 1).collect() == []


def test_job_packs_all_tokens_of_sample_corpus(spark, medium_dir, encode):
    segments = queries.packed_sequences(spark, medium_dir).collect()
    segments_by_doc = group_segments(segments, "doc_id", "start")
    min_segments = 0
    for doc_id, text in read_table_rows(medium_dir, "documents", "doc_id", "text"):
        ids = np.array(encode(text), "<u4")
        doc_segments = segments_by_doc.pop(doc_id)
        assert check_contiguous_length(doc_segments, "start") == len(ids)
        for segment in doc_segments:
            assert segment.doc_tokens == len(ids)
            assert segment.ids_crc32 == zlib.crc32(
                ids[segment.start : segment.start + segment.length]
            )
        min_segments += -(-len(ids) // 2048)
    assert not segments_by_doc and len(segments) < 1.1 * min_segments
    assert {segment.window for segment in segments} == {512, 1024, 2048}
    assert min(compute_padding(segments)) == 0 and sum(compute_padding(segments)) < 2048
