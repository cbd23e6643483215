"""Filter documents with a cascade of quality rules that short-circuits on the first rejection.

Rule order affects the cost but not whether a document passes. Each rule is therefore profiled on a
sample, and the rules with the most rejections per unit of CPU time run first.
"""

from __future__ import annotations

import time
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockscope.llm.batches import map_rows, batch_by_size, with_text_columns
from stockscope.llm.quality_rules import DEFAULT_RULES, Rule, TextMetrics
from stockscope.llm.tables import filter_with_operator, to_utf8

SAMPLE_ROWS = 2_000

_PROFILE_SCHEMA = pa.schema(
    {"rejecting": pa.list_(pa.int32()), "seconds": pa.list_(pa.float64())}
)


class CascadeStep(NamedTuple):
    """A rule with its mean cost per text and its rejection rate on the texts that reach it."""

    rule: Rule
    seconds: float
    rejected_share: float


def plan_cascade(
    documents: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> list[CascadeStep]:
    """Order the rules by rejections per second, measured on about ``sample_rows`` random texts.

    Rules overlap, so each rejection rate is computed on the texts that pass all earlier rules. Ties
    go to the cheaper rule. If the sample is empty, the original order is preserved.
    """

    def profile_rules(content: bytes) -> tuple[list[int], list[float]]:
        rejecting_indices, seconds = [], []
        for index, rule in enumerate(rules):
            start_time = time.thread_time()
            if rule.rejects(TextMetrics(content)):
                rejecting_indices.append(index)
            seconds.append(time.thread_time() - start_time)
        return rejecting_indices, seconds

    def profile_batches(rows: Iterator[tuple]) -> Iterator:
        for texts in batch_by_size(content for (content,) in rows):
            yield zip(*map(profile_rules, texts))

    fraction = min(1.0, sample_rows / max(documents.count(), 1))
    outcomes = (
        map_rows(
            documents.sample(fraction, seed=0).select(to_utf8()),
            _PROFILE_SCHEMA,
            profile_batches,
        )
        .groupBy("rejecting")
        .agg(
            F.count("*").alias("texts"),
            F.array(*(F.sum(F.get("seconds", i)) for i in range(len(rules)))).alias(
                "seconds"
            ),
        )
        .collect()
    )
    n_sampled = max(sum(outcome.texts for outcome in outcomes), 1)
    costs = {
        i: sum(o.seconds[i] for o in outcomes) / n_sampled for i in range(len(rules))
    }

    steps = []
    while costs:
        n_remaining = max(sum(outcome.texts for outcome in outcomes), 1)
        rates = {
            i: sum(o.texts for o in outcomes if i in o.rejecting) / n_remaining
            for i in costs
        }
        best = max(costs, key=lambda i: (rates[i] / max(costs[i], 1e-9), -costs[i]))
        steps.append(CascadeStep(rules[best], costs.pop(best), rates[best]))
        outcomes = [outcome for outcome in outcomes if best not in outcome.rejecting]
    return steps


def with_verdicts(
    documents: DataFrame,
    cascade: Sequence[CascadeStep] | None = None,
    measures: Sequence[str] = (),
) -> DataFrame:
    """Add ``rejected_by``: the name of the first rule in the cascade to reject the text, or null.

    If ``cascade`` is omitted, it is planned on these documents using the default rules. Planning
    depends on timings, so a text that fails several rules may report a different one on each run.
    ``measures`` names integer ``TextMetrics`` attributes to add as columns, for rejected texts too.

    Rows are evaluated independently. A null or empty text has all-zero metrics and too few words.
    """
    rules = [
        step.rule for step in (plan_cascade(documents) if cascade is None else cascade)
    ]
    schema = pa.schema(
        {**dict.fromkeys(measures, pa.int64()), "rejected_by": pa.string()}
    )

    def evaluate_text(content: bytes) -> tuple:
        metrics = TextMetrics(content)
        rejected_by = next((rule.name for rule in rules if rule.rejects(metrics)), None)
        return *(getattr(metrics, name) for name in measures), rejected_by

    return with_text_columns(
        documents, schema, lambda texts: zip(*map(evaluate_text, texts))
    )


def filter_by_quality(
    documents: DataFrame, cascade: Sequence[CascadeStep] | None = None
) -> DataFrame:
    """Return the documents that pass every rule, with their columns unchanged."""
    add_verdicts = partial(with_verdicts, cascade=cascade)
    return filter_with_operator(documents, add_verdicts, F.col("rejected_by").isNull())
