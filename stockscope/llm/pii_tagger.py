"""Tag PII with a conditional random field (CRF).

Each line is one sequence. Tokens are labelled with the BIO scheme (beginning, inside, outside),
with separate B and I labels for each kind of PII.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from stockscope.llm.arrays import run_start_mask
from stockscope.llm.crf import SequenceBatch, Crf
from stockscope.llm.pii_features import Attribute, Tokens
from stockscope.llm.pii_patterns import PATTERN_KINDS, Span, pattern_spans


class PiiTagger:
    """A trained BIO tagger. Label 0 is O; kind ``k`` uses ``2k + 1`` for B and ``2k + 2`` for I."""

    def __init__(self, texts: Sequence[bytes], spans: Sequence[Sequence[Span]]):
        """Train on UTF-8 texts and the byte spans of all PII in each.

        ``kinds`` lists the pattern-based kinds, then the other kinds in ``spans`` sorted by name.
        """
        labelled_kinds = {span.kind for text_spans in spans for span in text_spans}
        self.kinds = (*PATTERN_KINDS, *sorted(labelled_kinds.difference(PATTERN_KINDS)))
        tokens = Tokens(texts)
        targets = _label_tokens(tokens, spans, self.kinds)
        self._cues = tokens.cues_of(targets % 2 == 1)
        attributes, sequences = self._describe(
            tokens, [pattern_spans(text) for text in texts]
        )
        labels = np.arange(2 * len(self.kinds) + 1)
        same_kind = (labels[:, None] + 1) // 2 == (labels + 1) // 2
        allowed_transitions = same_kind | (labels % 2 == 1) | (labels == 0)
        targets[sequences.starts] -= ~allowed_transitions[0, targets[sequences.starts]]
        self._field = Crf(attributes, targets, sequences, allowed_transitions)

    def tag(
        self, texts: Sequence[bytes], regex_spans: Sequence[Sequence[Span]]
    ) -> list[list[Span]]:
        """Predict the PII byte spans in each text, given its ``pattern_spans`` output."""
        tokens = Tokens(texts)
        labels = np.append(self._field.decode(*self._describe(tokens, regex_spans)), 0)
        predictions = [[] for _ in texts]
        for first in np.flatnonzero(labels % 2).tolist():
            last = first
            while labels[last + 1] == labels[first] + 1:
                last += 1
            text_idx = (
                np.searchsorted(tokens.text_starts, tokens.starts[first], "right") - 1
            )
            bounds = (
                np.array([tokens.starts[first], tokens.ends[last]])
                - tokens.text_starts[text_idx]
            )
            predictions[text_idx].append(
                Span(self.kinds[labels[first] // 2], *bounds.tolist())
            )
        return predictions

    def _describe(
        self, tokens: Tokens, regex_spans: Sequence[Sequence[Span]]
    ) -> tuple[list[Attribute], SequenceBatch]:
        features = [
            [],
            *([("pattern", label)] for label in range(2 * len(PATTERN_KINDS))),
        ]
        pattern_attr = _label_tokens(tokens, regex_spans, PATTERN_KINDS), features
        return [*tokens.describe(self._cues), pattern_attr], SequenceBatch(
            run_start_mask(tokens.lines)
        )


def _label_tokens(
    tokens: Tokens, spans: Sequence[Sequence[Span]], kinds: Sequence[str]
) -> np.ndarray:
    """Return each token's BIO label, based on the spans that overlap it."""
    labels = np.zeros(len(tokens.starts), np.int64)
    for text_start, text_spans in zip(tokens.text_starts.tolist(), spans):
        for kind, start, end in text_spans:
            span_labels = labels[tokens.touched(text_start + start, text_start + end)]
            if not span_labels.any():
                span_labels[:] = 2 * kinds.index(kind) + 2
                span_labels[:1] -= 1
    return labels
