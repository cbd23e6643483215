"""Generate synthetic training data for the PII tagger, for corpora without annotations.

Synthetic PII values and hard negatives, such as dates and order numbers, are inserted among words
from the corpus. The labels are correct by construction, and the tagger contains no real PII.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockscope.llm.pii_forms import CUES, TEMPLATE_GENERATORS, fill_template
from stockscope.llm.pii_patterns import pattern_spans

SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
DEFAULT_EXAMPLE_COUNT = 2_500

_EXAMPLE_SCHEMA = pa.schema({"text": pa.string(), "spans": pa.list_(SPAN_TYPE)})
_CONTEXT_WORDS = 16
# Negatives (None) are sampled about as often as all PII kinds combined. Phone numbers are
# oversampled because their formats vary the most.
_KINDS = (*TEMPLATE_GENERATORS, "phone", "secret", "secret", *[None] * 8)


def generate_synthetic_examples(
    documents: DataFrame, max_contexts: int = 500, examples: int = DEFAULT_EXAMPLE_COUNT
) -> DataFrame:
    """Generate ``examples`` labelled rows of ``text`` and ``spans``.

    Context words come from up to ``max_contexts`` documents, sampled by hash so that the result is
    independent of partitioning and row order. Words containing a digit or ``@`` are excluded, as
    they may be PII. If there are no documents, or a document has no words, synthetic context words
    are used instead.
    """
    words = F.regexp_extract_all("text", F.lit(r"(?<!\S)[^\s0-9@]{1,40}(?!\S)"), 0)
    start = (
        F.pmod(F.hash("text"), F.greatest(F.size(words) - _CONTEXT_WORDS, F.lit(1))) + 1
    )
    sample_df = documents.filter(
        F.pmod(F.xxhash64("text"), documents.count() // max_contexts + 1) == 0
    )
    contexts_df = sample_df.select(
        F.slice(words, start, F.lit(_CONTEXT_WORDS)).alias("words")
    )
    contexts_df = (
        contexts_df.dropna().distinct().orderBy(F.xxhash64("words")).limit(max_contexts)
    )
    lines = compose_examples([row.words for row in contexts_df.collect()], examples)
    rows = [{"text": text, "spans": spans} for text, spans in lines]
    return documents.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, _EXAMPLE_SCHEMA)
    )


def compose_examples(
    contexts: Sequence[list[str]],
    num_examples: int = DEFAULT_EXAMPLE_COUNT,
    seed: int = 0,
    admits: Callable[[str, str], bool] = lambda kind, template: True,
) -> list[tuple[str, list[tuple]]]:
    """Build (text, spans) pairs, each mixing up to three synthetic values with context words.

    Only PII templates accepted by ``admits(kind, template)`` are used, so the rest can be held out
    for testing.
    """
    rng, lines = Random(seed), []
    for _ in range(num_examples):
        context = rng.choice(contexts or [[]])
        text = ""
        spans = []
        for remaining in reversed(range(rng.randint(1, 4))):
            for _ in range(rng.randint(bool(text and remaining), 3)):
                text += (
                    rng.choice(context) if context else fill_template("W", rng)
                ) + " "
            kind = rng.choice(_KINDS)
            template = TEMPLATE_GENERATORS[kind](rng)
            value = fill_template(template, rng)
            # One in ten random numbers passes the Luhn check and can't be used as a negative.
            if remaining and (
                admits(kind, template) if kind else not pattern_spans(value.encode())
            ):
                prefix, suffix = _sample_affixes(kind, template, rng)
                text += prefix
                spans += [(kind, len(text), len(text) + len(value))] if kind else []
                text += value + suffix + rng.choice([" ", " ", " ", ", ", ". "])
        lines.append((text, spans))
    return lines


def _sample_affixes(kind: str | None, template: str, rng: Random) -> tuple[str, str]:
    """Sample a value's prefix and suffix. Only a cue distinguishes a secret from a checksum."""
    needs_cue = kind == "secret" and "X" in template
    quotes = rng.choice(
        ['""', "''", *[("", "")] * (2 if kind == "secret" else 10), "()", "()"]
    )
    if not needs_cue and rng.random() > (0.7 if kind == "secret" else 0.25):
        return quotes[0], quotes[1]
    use_random_cue = kind is None and "X" not in template and rng.random() < 0.3
    cue = rng.choice(CUES[rng.choice(list(CUES)) if use_random_cue else kind])
    cue = fill_template(rng.choice(["", "", "", "W_"]), rng) + cue
    cue = rng.choice([cue, cue, cue.capitalize(), cue.upper()])
    return (
        cue + rng.choice([" ", " ", ": ", ": ", ":", " = ", "="]) + quotes[0],
        quotes[1],
    )
