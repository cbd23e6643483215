from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stockscope.llm.stages import run_stages
from stockscope.llm.tables import stage
from stockscope.sources import scratch
from tests.llm.corpora import (
    preserves_conflicting_columns,
    replace_words,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

FOOTER = "This footer is shared by several pages"
RESULT_COLUMNS = (
    "rejected_by",
    "n_lines",
    "component_id",
    "contaminated",
    "n_words",
    "ids",
)


@pytest.fixture
def tables(spark, tmp_path):
    def write_tables(document_rows: list[tuple], benchmark_rows: list[tuple]) -> str:
        documents_df = make_documents_df(spark, document_rows).withColumn(
            "n_chars", F.length("text").cast("long")
        )
        with_conflicting_columns(documents_df, *RESULT_COLUMNS).write.parquet(
            f"{tmp_path}/documents.parquet"
        )
        make_documents_df(spark, benchmark_rows, "item_id").write.parquet(
            f"{tmp_path}/benchmark.parquet"
        )
        return str(tmp_path)

    return write_tables


def test_each_stage_filters_previous_stage_output(spark, tables):
    rows = [
        (1, f"{generate_text(1, 200)}\n{FOOTER}"),
        (2, f"{replace_words(generate_text(1, 200), 1, 2)}\n{FOOTER}"),
        (3, f"{generate_text(3, 50)}\n{FOOTER}"),
        (4, f"{generate_text(4, 50)} {generate_text(99, 20)}"),
        (5, f"{generate_text(5, 50).upper()}\n{FOOTER}"),
        (6, None),
        *((doc_id, generate_text(7, 40)) for doc_id in (7, 8, 9)),
    ]
    input_dir = tables(rows, [(1, generate_text(99, 20))])
    documents_df = original_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    expected_ids_by_stage = [
        [1, 2, 3, 4, 7, 8, 9],
        [1, 2, 3, 4, 9],
        [1, 3, 4, 9],
        [1, 3, 9],
    ]
    for (_, transform), expected_ids in zip(
        corpus_pipeline.STAGES, expected_ids_by_stage
    ):
        documents_df = stage(transform(spark, documents_df, input_dir))
        assert documents_df.dtypes == original_df.dtypes
        assert sorted(row.doc_id for row in documents_df.collect()) == expected_ids
    actual = documents_df.collect()
    assert [row.doc_id for row in actual if FOOTER in row.text] == [3]
    assert all(row.n_chars == len(row.text) for row in actual)
    assert preserves_conflicting_columns(actual, *RESULT_COLUMNS)


def test_near_duplicates_and_low_quality_remainders_are_not_packed(spark, tables):
    lines = [generate_text(100 + n, 30) for n in range(10)]

    def make_near_duplicate(seed: int) -> str:
        return "\n".join(
            replace_words(line, seed, n % 5 == seed) for n, line in enumerate(lines)
        )

    rows = [(doc_id, make_near_duplicate(doc_id)) for doc_id in (1, 2, 3)]
    unique_lines = {
        4: "just three words",
        5: generate_text(5, 12).upper(),
        6: generate_text(6, 200),
        7: generate_text(7, 200),
    }
    rows += [
        (doc_id, f"{generate_text(50, 60)}\n{line}")
        for doc_id, line in unique_lines.items()
    ]

    packed_df = corpus_pipeline.run(spark, tables(rows, []))

    assert {row.doc_id for row in packed_df.collect()} == {3, 6, 7}


def test_failed_run_resumes_and_cleans_up_intermediate_output(
    spark, tables, output_dir
):
    calls, pending_failures = [], ["third"]

    def make_filter_stage(name: str, doc_id: int):
        def transform(spark, documents_df, _):
            calls.append(name)
            staged_df = stage(documents_df.filter(F.col("doc_id") != doc_id))
            if name in pending_failures:
                raise RuntimeError(pending_failures.pop())
            return staged_df

        return name, transform

    def list_persisted_stages() -> list[str]:
        return sorted(path.name.split("-")[0] for path in Path(output_dir).glob("*-*"))

    stages = [
        make_filter_stage(name, n)
        for n, name in enumerate(["first", "second", "third", "fourth"])
    ]
    input_dir = tables([(n, "text") for n in range(5)], [])
    checkpoint_dir = Path(scratch.get_checkpoint_dir(spark).removeprefix("file:"))
    initial_staged_paths = set(checkpoint_dir.glob("staged-*"))

    with pytest.raises(RuntimeError, match="third"):
        run_stages(spark, stages, input_dir, output_dir)
    assert list_persisted_stages() == ["second"]
    result_df = run_stages(spark, stages, input_dir, output_dir)

    assert [row.doc_id for row in result_df.collect()] == [4]
    assert calls == ["first", "second", "third", "third", "fourth"]
    assert (
        list_persisted_stages() == ["fourth", "second"]
        and set(checkpoint_dir.glob("staged-*")) == initial_staged_paths
    )
    with pytest.raises(ValueError, match="another run"):
        run_stages(spark, stages[1:], input_dir, output_dir)


def test_edge_case_rows(spark, tables):
    packed_rows = corpus_pipeline.run(
        spark, tables(make_edge_case_rows(), [(None, None)])
    ).collect()
    assert {row.doc_id for row in packed_rows} == {None, 5, 8, 2**62}


def test_empty_tables(spark, tables):
    assert corpus_pipeline.run(spark, tables([], [])).collect() == []
