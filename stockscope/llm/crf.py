"""A linear-chain conditional random field (CRF) with batched training and decoding."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from stockscope.llm.adam import Adam

# Tokens whose true label has a probability this close to 1 are left out of the weight gradient.
_NEGLIGIBLE = 1e-3


class SequenceBatch:
    """Concatenated token sequences, indexed for iterating over one position at a time."""

    def __init__(self, start_mask: np.ndarray):
        """``start_mask`` is true for each token that starts a sequence."""
        self.firsts = start_mask
        starts = np.flatnonzero(start_mask)
        lengths = np.diff(starts, append=len(start_mask))
        order = np.argsort(-lengths, kind="stable")
        self.starts = starts[order]
        self._running = np.searchsorted(
            -lengths[order], -np.arange(lengths.max(initial=0))
        )

    def later_tokens(self, backwards: bool = False) -> Iterator[np.ndarray]:
        """Yield the indices of the second token of every sequence, then the third, and so on."""
        positions = range(1, len(self._running))
        for position in reversed(positions) if backwards else positions:
            yield self.starts[: self._running[position]] + position


def viterbi(
    emissions: np.ndarray, transitions: np.ndarray, batch: SequenceBatch
) -> np.ndarray:
    """Return each token's label on its sequence's best path, with label 0 as the initial state.

    A path's score differs from that of the all-zero path by one term per token with a nonzero
    label. Sequences in which no such term can be positive keep label 0 and skip the search.
    """
    exit_scores = transitions[:, 0]
    entry_bounds = (
        transitions - transitions[0, 0] + exit_scores - exit_scores[:, None]
    ).max(axis=0)
    candidates = np.flatnonzero(
        emissions + entry_bounds > emissions[:, :1] + entry_bounds[0]
    ) // len(exit_scores)
    sequence_ids = np.cumsum(batch.firsts)
    search_mask = np.isin(sequence_ids, sequence_ids[candidates])
    labels = np.zeros(len(emissions), np.int64)
    batch = SequenceBatch(batch.firsts[search_mask])
    labels[search_mask] = _best_paths(emissions[search_mask], transitions, batch)
    return labels


def _best_paths(
    emissions: np.ndarray, transitions: np.ndarray, batch: SequenceBatch
) -> np.ndarray:
    scores = emissions.copy()
    scores[batch.starts] += transitions[0]
    for tokens in batch.later_tokens():
        prev_scores = np.ascontiguousarray(scores.take(tokens - 1, axis=0).T)
        scores[tokens] += (prev_scores[:, None] + transitions[:, :, None]).max(axis=0).T
    labels = scores.argmax(axis=1)
    for tokens in batch.later_tokens(backwards=True):
        path_scores = scores.take(tokens - 1, axis=0) + transitions.T.take(
            labels[tokens], axis=0
        )
        labels[tokens - 1] = path_scores.argmax(axis=1)
    return labels


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, batch: SequenceBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's marginal label probabilities and the expected transition counts."""

    def normalise(weights: np.ndarray) -> np.ndarray:
        return weights / weights.sum(axis=1, keepdims=True)

    exp_emissions = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    exp_transitions = np.exp(transitions)
    alpha = np.empty_like(exp_emissions)
    beta = np.ones_like(exp_emissions)
    alpha[batch.starts] = normalise(exp_emissions[batch.starts] * exp_transitions[0])
    for tokens in batch.later_tokens():
        alpha[tokens] = normalise(
            alpha[tokens - 1] @ exp_transitions * exp_emissions[tokens]
        )

    counts = np.zeros_like(exp_transitions)
    for tokens in batch.later_tokens(backwards=True):
        weighted_beta = exp_emissions[tokens] * beta[tokens]
        prev_alpha = alpha[tokens - 1]
        prev_beta = weighted_beta @ exp_transitions.T
        counts += exp_transitions * (
            (prev_alpha / (prev_alpha * prev_beta).sum(axis=1, keepdims=True)).T
            @ weighted_beta
        )
        beta[tokens - 1] = normalise(prev_beta)
    marginals = normalise(alpha * beta)
    counts[0] += marginals[batch.starts].sum(axis=0)
    return marginals, counts


class Crf:
    """A CRF model over tokens with several categorical attributes.

    Each attribute is dictionary-encoded as a code per token and a feature list per code, so a
    value's features are looked up once however often it occurs. If code 0 has no features, tokens
    with that code are skipped.
    """

    def __init__(
        self,
        attributes: list[tuple[np.ndarray, list[list]]],
        labels: np.ndarray,
        batch: SequenceBatch,
        allowed: np.ndarray,
        steps: int = 50,
        l2_penalty: float = 0.5,
    ):
        """Fit by maximising the L2-regularised likelihood, using only ``allowed`` transitions."""
        features = (
            feature for _, values in attributes for value in values for feature in value
        )
        self._rows = {
            feature: row for row, feature in enumerate(dict.fromkeys(features))
        }
        self.weights = np.zeros((len(self._rows), len(allowed)))
        transitions = np.zeros(allowed.shape)
        transition_mask = np.where(allowed, 0, -np.inf)

        prev_labels = np.roll(labels, 1)
        prev_labels[batch.starts] = 0
        observed = np.zeros(allowed.shape)
        np.add.at(observed, (prev_labels, labels), 1)
        known_features = [self._known_features(values) for _, values in attributes]
        optimiser = Adam([self.weights, transitions], rate=0.2)
        for _ in range(steps):
            emissions = self._emissions(attributes, known_features).astype(float)
            errors, expected = forward_backward(
                emissions, transitions + transition_mask, batch
            )
            errors[np.arange(len(labels)), labels] -= 1
            error_tokens = np.flatnonzero(
                errors[np.arange(len(labels)), labels] < -_NEGLIGIBLE
            )
            errors = np.asfortranarray(errors[error_tokens])
            weight_grad = l2_penalty * self.weights
            for (codes, values), (value_codes, weight_rows) in zip(
                attributes, known_features
            ):
                codes = codes[error_tokens]
                active_tokens = _tokens_with_features(codes, values)
                value_grad = _sum_by_group(
                    codes[active_tokens], errors[active_tokens], len(values)
                )
                weight_grad += _sum_by_group(
                    weight_rows, value_grad[value_codes], len(weight_grad)
                )
            optimiser.step(
                [weight_grad, expected - observed + l2_penalty * transitions]
            )
        self.transitions = (transitions + transition_mask).astype(np.float32)

    def decode(
        self, attributes: list[tuple[np.ndarray, list[list]]], batch: SequenceBatch
    ) -> np.ndarray:
        """Predict each token's label using Viterbi decoding."""
        known_features = [self._known_features(values) for _, values in attributes]
        return viterbi(
            self._emissions(attributes, known_features), self.transitions, batch
        )

    def _emissions(
        self,
        attributes: list[tuple[np.ndarray, list[list]]],
        known_features: list[np.ndarray],
    ) -> np.ndarray:
        emissions = np.zeros((len(attributes[0][0]), self.weights.shape[1]), np.float32)
        for (codes, values), (value_codes, weight_rows) in zip(
            attributes, known_features
        ):
            value_scores = _sum_by_group(
                value_codes, self.weights[weight_rows], len(values)
            ).astype(np.float32)
            active_tokens = _tokens_with_features(codes, values)
            emissions[active_tokens] += value_scores.take(codes[active_tokens], axis=0)
        return emissions

    def _known_features(self, values: list[list]) -> np.ndarray:
        """Return the value codes and weight row indices of all features seen in training."""
        pairs = [
            (code, self._rows[feature])
            for code, features in enumerate(values)
            for feature in features
            if feature in self._rows
        ]
        return np.array(pairs, np.int64).reshape(-1, 2).T


def _tokens_with_features(codes: np.ndarray, values: list[list]) -> np.ndarray | slice:
    """Return an index selecting the tokens for which an attribute may have features."""
    return slice(None) if values[0] else np.flatnonzero(codes != 0)


def _sum_by_group(group_ids: np.ndarray, rows: np.ndarray, n_groups: int) -> np.ndarray:
    """Sum ``rows`` by group id, returning one row for each of the ``n_groups`` groups."""
    group_ids = group_ids.astype(np.int64, copy=False)
    return np.stack(
        [np.bincount(group_ids, column, n_groups) for column in rows.T], axis=1
    )
