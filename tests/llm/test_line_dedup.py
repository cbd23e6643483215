from __future__ import annotations

from stockscope.llm import queries
from stockscope.llm.line_dedup import drop_shared_lines, deduplicate_lines
from tests.llm import plain
from tests.llm.corpora import (
    to_multiset,
    preserves_conflicting_columns,
    make_documents_df,
    make_edge_case_rows,
    read_table_rows,
    with_conflicting_columns,
)

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")
TWENTY = "twenty code points é"
NINETEEN_CODE_POINT_LINE = "nineteen code poi😀😀"


def test_shared_line_is_kept_only_in_document_with_max_id(spark):
    rows = [
        (1, f"first\n{TWENTY}\n\n{NINETEEN_CODE_POINT_LINE}\n{TWENTY}"),
        (2, f" \tTWENTY code points é\r\n{NINETEEN_CODE_POINT_LINE}"),
        (3, f"{TWENTY}\n{TWENTY}\n{NINETEEN_CODE_POINT_LINE}\n"),
        (4, TWENTY.upper()),
    ]
    assert to_multiset(
        drop_shared_lines(make_documents_df(spark, rows))
    ) == to_multiset(
        [
            (1, f"first\n\n{NINETEEN_CODE_POINT_LINE}", 5, 2),
            (2, NINETEEN_CODE_POINT_LINE, 2, 1),
            (3, rows[2][1], 4, 0),
            (4, rows[3][1], 1, 0),
        ]
    )


def test_rows_with_same_id_count_as_one_document(spark):
    rows = [(1, TWENTY), (1, TWENTY), (1, f"{TWENTY}\nmore"), (2, TWENTY)]
    assert to_multiset(
        drop_shared_lines(make_documents_df(spark, rows)), "doc_id", "text"
    ) == to_multiset(rows)


def test_edge_cases_match_reference(spark):
    actual = drop_shared_lines(
        with_conflicting_columns(
            make_documents_df(spark, make_edge_case_rows()), "n_lines"
        )
    ).collect()
    assert to_multiset(actual, *RESULT_COLUMNS) == to_multiset(
        plain.remove_shared_lines(make_edge_case_rows())
    )
    assert preserves_conflicting_columns(actual)


def test_deduplicate_lines_drops_documents_with_no_remaining_lines(spark):
    rows = [(1, TWENTY), (2, f"own\n{TWENTY}"), (3, TWENTY), (4, None)]
    deduplicated = deduplicate_lines(
        with_conflicting_columns(make_documents_df(spark, rows), "n_lines")
    ).collect()
    assert to_multiset(deduplicated, "doc_id", "text") == to_multiset(
        [(2, "own"), (3, TWENTY), (4, "")]
    )
    assert preserves_conflicting_columns(deduplicated, "n_lines")


def test_empty_input_returns_no_rows(spark):
    assert drop_shared_lines(make_documents_df(spark, [])).collect() == []


def test_job_matches_reference_on_sample_corpus(spark, medium_dir):
    expected = plain.remove_shared_lines(
        read_table_rows(medium_dir, "documents", "doc_id", "text")
    )
    assert to_multiset(queries.line_dedup(spark, medium_dir)) == to_multiset(
        (doc_id, n_lines, n_dropped, plain.sha256(text))
        for doc_id, text, n_lines, n_dropped in expected
    )


def test_downstream_filter_does_not_recompute_split(spark):
    footer = "A footer that three documents share"
    lines = [f"line number {number} of a long document" for number in range(50_000)]
    rows = [(1, "\n".join([footer, *lines])), (2, footer), (3, footer)]

    filtered = drop_shared_lines(make_documents_df(spark, rows)).filter(
        "length(text) > 100"
    )

    assert (
        filtered._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
    )
    assert to_multiset(filtered, "doc_id", "text", "n_dropped") == to_multiset(
        [(1, "\n".join(lines), 1)]
    )
