from __future__ import annotations

from hypothesis import given
from hypothesis import strategies as st

from stockscope.llm import queries
from stockscope.llm.quality import (
    CascadeStep,
    filter_by_quality,
    plan_cascade,
    with_verdicts,
)
from stockscope.llm.quality_rules import DEFAULT_RULES, Rule, TextMetrics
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

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def get_failed_rules(text: str | None) -> set[str]:
    return {
        rule.name
        for rule in DEFAULT_RULES
        if rule.rejects(TextMetrics((text or "").encode()))
    }


@given(
    st.lists(st.sampled_from(["a ", "a ", "b\n", *"é#\r\n \x1c😀"]), max_size=60).map(
        "".join
    )
)
def test_metrics_match_reference(text):
    metrics = TextMetrics(text.encode())
    assert tuple(
        getattr(metrics, name) for name in METRIC_COLUMNS
    ) == plain.compute_quality_metrics(text)


def test_each_rule_rejects_only_its_target_defect():
    # The corrupted texts are synthetic.
    clean_text = generate_text(1, 60, 10)
    failing_text_by_rule = {
        "too_few_words": generate_text(1, 9),
        "repeated_phrases": f"{clean_text} {generate_text(2, 8)} {generate_text(2, 8)}",
        "repeated_lines": "".join(
            f"Subscribe to our newsletter\nw{n}\nv{n}\n" for n in range(9)
        ),
        "many_symbols": clean_text.replace(" ", " | "),
        "shouting": clean_text.upper(),
        "mostly_digits": " ".join(str(10_000 + n) for n in range(60)),
        "garbled": clean_text.replace("a", "�"),
        "odd_word_length": " ".join("abcdefghijklmnop"),
    }
    assert (
        get_failed_rules(clean_text) == get_failed_rules(generate_text(1, 10)) == set()
    )
    assert {
        name: get_failed_rules(text) for name, text in failing_text_by_rule.items()
    } == {rule.name: {rule.name} for rule in DEFAULT_RULES}


def test_orders_rules_by_marginal_rejections_per_cost(spark):
    def make_rule(name: str, cost: int, rejected_ids: range) -> Rule:
        return Rule(
            name,
            lambda metrics: sum(range(cost)) > 0
            and int(metrics.content) in rejected_ids,
        )

    rules = [
        make_rule("never", 300_000, range(0)),
        make_rule("dear", 100_000, range(40, 100)),
        make_rule("redundant", 4_000, range(45)),
        make_rule("narrow", 2_000, range(80, 90)),
        make_rule("wide", 1_000, range(50)),
    ]
    cascade = plan_cascade(
        make_documents_df(spark, [(n, str(n)) for n in range(100)]), rules
    )
    assert [(step.rule.name, step.rejected_share) for step in cascade] == [
        ("wide", 0.5),
        ("narrow", 0.2),
        ("dear", 1.0),
        ("redundant", 0.0),
        ("never", 0.0),
    ]


def test_cascade_short_circuits_on_first_rejection(spark):
    cascade = [
        CascadeStep(Rule("empty", lambda metrics: not metrics.n_words), 0, 0),
        CascadeStep(
            Rule(
                "long_words", lambda metrics: metrics.word_chars / metrics.n_words > 5
            ),
            0,
            0,
        ),
    ]
    result_df = with_verdicts(
        make_documents_df(spark, [(1, None), (2, "lengthy"), (3, "ok")]), cascade
    )
    assert to_multiset(result_df, "doc_id", "rejected_by") == to_multiset(
        [(1, "empty"), (2, "long_words"), (3, None)]
    )


def test_edge_case_rows(spark):
    documents_df = with_conflicting_columns(
        make_documents_df(spark, make_edge_case_rows()), "n_words", "rejected_by"
    )
    actual = with_verdicts(documents_df, measures=METRIC_COLUMNS).collect()
    assert to_multiset(actual, "doc_id", *METRIC_COLUMNS) == to_multiset(
        (n, *plain.compute_quality_metrics(t)) for n, t in make_edge_case_rows()
    )
    passing_rows = filter_by_quality(documents_df).collect()
    assert to_multiset(passing_rows, "doc_id", "text") == to_multiset(
        row for row in make_edge_case_rows() if not get_failed_rules(row[1])
    )
    assert preserves_conflicting_columns(actual) and preserves_conflicting_columns(
        passing_rows, "n_words", "rejected_by"
    )


def test_empty_table(spark):
    assert (
        tuple(step.rule for step in plan_cascade(make_documents_df(spark, [])))
        == DEFAULT_RULES
    )
    assert filter_by_quality(make_documents_df(spark, [])).collect() == []


def test_query_on_sample_corpus(spark, medium_dir):
    verdicts_by_id = {
        row.doc_id: row for row in queries.quality_verdicts(spark, medium_dir).collect()
    }
    for doc_id, text in read_table_rows(medium_dir, "documents", "doc_id", "text"):
        n_words, *_, n_repeat_words = metrics = plain.compute_quality_metrics(text)
        failed = n_words < 10 or 5 * n_repeat_words > n_words
        assert tuple(verdicts_by_id[doc_id]) == (
            doc_id,
            *metrics,
            failed,
            not get_failed_rules(text),
        )
        assert not (failed and verdicts_by_id[doc_id].kept)
    labels = read_table_rows(medium_dir, "labels", "doc_id", "quality")
    assert sum(
        verdicts_by_id[doc_id].kept == bool(label) for doc_id, label in labels
    ) > 0.95 * len(labels)
