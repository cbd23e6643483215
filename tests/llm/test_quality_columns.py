"""The corrupted texts in these tests are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from stockscope.llm.quality_columns import passes_default_rules
from stockscope.llm.quality_rules import DEFAULT_RULES, TextMetrics
from tests.llm.corpora import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)


def test_column_expression_matches_rules_on_both_sides_of_each_threshold(spark):
    rng = random.Random(1)
    defects = ["#", " LOUD{}ER", " 12345678{}", "\x01", "\ufffd", "x" * 40, " {}"]
    defects.append("\nagainandagain{}")
    texts = [
        generate_text(1, 9),
        generate_text(1, 10),
        *(text for _, text in make_edge_case_rows()),
    ]
    for seed in range(600):
        defect = rng.choice(defects)
        noise = (defect.format(rng.randrange(10)) for _ in range(rng.randrange(80)))
        texts.append(generate_text(seed, rng.randint(7, 50)) + "".join(noise))
        texts.append(
            f"{generate_text(seed, rng.randint(40, 70))}\n{generate_text(seed, rng.randint(4, 9))}"
        )
    metrics_by_doc = [TextMetrics((text or "").encode()) for text in texts]
    failures_by_doc = [
        {rule.name for rule in DEFAULT_RULES if rule.rejects(metrics)}
        for metrics in metrics_by_doc
    ]
    assert all({rule.name} in failures_by_doc for rule in DEFAULT_RULES)

    documents_df = make_documents_df(spark, list(enumerate(texts)))
    result_df = documents_df.select("doc_id", passes_default_rules(F.col("text")))

    assert to_multiset(result_df) == to_multiset(
        (doc_id, not failures) for doc_id, failures in enumerate(failures_by_doc)
    )
