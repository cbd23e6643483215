"""A convolutional text classifier on hashed word embeddings, based on Kim (2014).

A word's vector is the sum of the embeddings of its hash and its prefix hashes, so unseen forms of a
known stem are recognised. Filters of several widths are convolved over the vectors, max-pooled over
the whole text, and fed to a logistic output layer.

Max pooling passes a gradient to just one window per filter, so with few labels the model overfits
before it finds the informative words. Some embedding channels therefore hold count-based features
for the positive class; the others are learned by gradient descent along with the filters.

For the same reason, a training step needs only each filter's best window. These are found one chunk
at a time, so a very long example needs little more memory than its word ids.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import cached_property, partial

import numpy as np

from stockscope.llm.adam import Adam
from stockscope.llm.arrays import (
    ALNUM_WORD_TABLE,
    uint64_windows,
    mask_leading_bytes,
    mix64,
    concat_ranges,
    split_words,
)

STEM_BYTES = (4, 6, 8)
FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
LEARNED_CHANNELS = 4

_VIEWS = 1 + len(STEM_BYTES)
_VIEW_BITS = 21
_CHANNELS = _VIEWS + LEARNED_CHANNELS
_GAP = max(FILTER_WIDTHS)
_WORDS_AT_ONCE = 2**14
_BATCH_BYTES = 2**17
_TEXTS_PER_CLASS = 16
_FOLDS = 8
_FILTER_LEARNING_RATE = 0.02
_EMBEDDING_LEARNING_RATE = 0.002
# Count features use the lower bound of a confidence interval of this many standard errors.
_WILSON_Z = 1.5


def hash_words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the words' hash slots, one row per view (full word or prefix), and the text bounds."""
    words = split_words(texts, ALNUM_WORD_TABLE)
    prefixes = uint64_windows(words.data)[words.starts]
    stems = (
        mask_leading_bytes(prefixes, np.minimum(words.lengths, size))
        for size in STEM_BYTES
    )
    slots = [
        (mix64(hashes) >> (64 - _VIEW_BITS)).astype(np.int32) + (view << _VIEW_BITS)
        for view, hashes in enumerate([words.hashes(), *stems])
    ]
    return np.stack(slots), words.bounds


class TextCnn:
    """A trained classifier. Out-of-vocabulary slots map to the zero vector in row 0."""

    def __init__(
        self,
        texts: Sequence[bytes],
        labels: Sequence[int],
        prior: float,
        steps: int = 400,
    ):
        """Train on texts with labels 0 and 1, where ``prior`` is the true positive-class rate.

        Unless both classes are present, every score equals the prior.
        """
        rng = np.random.default_rng(0)
        self.slots = np.empty(0, np.int32)
        self.embedding = np.zeros((1, _CHANNELS), np.float32)
        self.filters = [
            rng.normal(0, 0.1, (width, FILTERS_PER_WIDTH, _CHANNELS)).astype(np.float32)
            for width in FILTER_WIDTHS
        ]
        self.thresholds = np.zeros(len(FILTER_WIDTHS) * FILTERS_PER_WIDTH, np.float32)
        self.weights = np.zeros_like(self.thresholds)
        self.bias = np.zeros(1, np.float32)
        if len(set(labels)) == 2:
            self._train(texts, np.array(labels), steps, rng)
        self.bias += np.log(prior / (1 - prior))

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        """Predict the probability of label 1 for each text."""
        slots, bounds = hash_words(texts)
        rows, bounds = _pad_texts(self._row_of_slot[slots], bounds)
        pooled = np.full((len(self.weights), len(texts)), -np.inf, np.float32)
        for start in range(0, bounds[-1], _WORDS_AT_ONCE):
            chunk = rows[:, start : start + _WORDS_AT_ONCE + _GAP]
            responses = self._convolve(
                sum(self.embedding.take(view, axis=0) for view in chunk)
            )
            low, high = np.searchsorted(
                bounds, [start + 1, start + responses.shape[1]]
            ) - (1, 0)
            maxima = np.maximum.reduceat(
                responses, np.maximum(bounds[low:high] - start, 0), axis=1
            )
            np.maximum(pooled[:, low:high], maxima, out=pooled[:, low:high])
        return self._probabilities(np.maximum(pooled.T - self.thresholds, 0))

    @cached_property
    def _row_of_slot(self) -> np.ndarray:
        rows = np.zeros(_VIEWS << _VIEW_BITS, np.int32)
        rows[self.slots] = np.arange(1, len(self.slots) + 1)
        return rows

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "_row_of_slot"
        }

    def _convolve(self, vectors: np.ndarray) -> np.ndarray:
        """Compute each filter's response at every position before the trailing padding."""
        n_positions = len(vectors) - _GAP
        return np.concatenate(
            [
                sum(
                    tap @ vectors[shift : shift + n_positions].T
                    for shift, tap in enumerate(kernel)
                )
                for kernel in self.filters
            ]
        )

    def _probabilities(self, hidden: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh(
            (hidden.astype(float) @ self.weights + self.bias) / 2
        )

    def _train(
        self,
        texts: Sequence[bytes],
        labels: np.ndarray,
        steps: int,
        rng: np.random.Generator,
    ) -> None:
        self.slots = _recurring_slots(texts)
        rows = list(map(self._rows_of, texts))
        folds = np.argsort(np.argsort(labels, kind="stable")) % _FOLDS
        fold_counts = np.zeros((_FOLDS, 2, len(self.slots) + 1), np.float32)
        one = np.float32(1)
        for fold, label, text in zip(folds, labels, texts):
            np.add.at(
                fold_counts[fold, label],
                self._row_of_slot[_hash_distinct_words(text)].ravel(),
                one,
            )
        fold_counts[:, :, 0] = 0
        counts = fold_counts.sum(axis=0)
        base_rate = (counts[1].sum() + 1) / (counts.sum() + 2)
        # Train on out-of-fold counts, treating each text as unseen, to avoid target leakage.
        out_of_fold_scores = [
            _wilson_scores(counts - held_out, base_rate) for held_out in fold_counts
        ]
        del fold_counts

        learned = np.zeros((len(self.slots) + 1, LEARNED_CHANNELS), np.float32)
        self.weights += 0.1
        dense_params = [*self.filters, self.thresholds, self.weights, self.bias]
        optimiser = Adam(dense_params, _FILTER_LEARNING_RATE)
        class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
        windows = {}
        next_search = np.zeros(len(texts), int)

        def embed(text_index: int, embedding_ids: np.ndarray) -> np.ndarray:
            count_features = out_of_fold_scores[folds[text_index]].take(embedding_ids).T
            return np.hstack(
                [count_features, learned.take(embedding_ids, axis=0).sum(axis=0)]
            )

        for step in range(steps):
            batch = np.concatenate(
                [rng.choice(indices, _TEXTS_PER_CLASS) for indices in class_indices]
            )
            for text in np.unique(batch[next_search[batch] <= step]):
                windows[text] = self._best_windows(rows[text], partial(embed, text))
                # As the filters converge, long texts reuse their cached windows for several steps.
                next_search[text] = step + min(
                    rows[text].shape[1] // _WORDS_AT_ONCE, step // 4
                )
            batch_rows = np.hstack([windows[text] for text in batch])
            vectors = np.vstack([embed(text, windows[text]) for text in batch])
            window_starts = np.arange(0, len(vectors), _GAP).reshape(len(batch), -1)
            dense_grads, positions, vector_grads = self._gradients(
                vectors, window_starts, labels[batch]
            )
            optimiser.step(dense_grads)
            for view in batch_rows:
                np.subtract.at(
                    learned,
                    view[positions],
                    _EMBEDDING_LEARNING_RATE * vector_grads[:, _VIEWS:],
                )
            learned[0] = 0

        view_one_hot = np.eye(_VIEWS, dtype=np.float32)[
            np.append(0, self.slots >> _VIEW_BITS)
        ]
        self.embedding = np.hstack(
            [view_one_hot * _wilson_scores(counts, base_rate)[:, None], learned]
        )

    def _rows_of(self, text: bytes) -> np.ndarray:
        """Return the embedding row indices for each view of a text's words, padded at both ends."""
        chunks = [self._row_of_slot[slots] for slots in _hash_sections(text)]
        padding = np.zeros((_VIEWS, _GAP), np.int32)
        return np.hstack([padding, *chunks, padding])

    def _best_windows(self, rows: np.ndarray, embed: Callable) -> np.ndarray:
        """Return the embedding row indices of each filter's peak-response window, concatenated."""
        filters = np.arange(len(self.weights))
        peaks = np.full(len(filters), -np.inf)
        window_starts = np.zeros_like(filters)
        for start in range(0, rows.shape[1] - _GAP, _WORDS_AT_ONCE):
            responses = self._convolve(
                embed(rows[:, start : start + _WORDS_AT_ONCE + _GAP])
            )
            argmax = responses.argmax(axis=1)
            window_starts = np.where(
                responses[filters, argmax] > peaks, start + argmax, window_starts
            )
            peaks = np.maximum(peaks, responses[filters, argmax])
        return rows[:, np.add.outer(window_starts, np.arange(_GAP)).ravel()]

    def _gradients(
        self, vectors: np.ndarray, window_starts: np.ndarray, labels: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Compute mean log loss gradients for the dense layers and, by position, the input vectors.

        ``window_starts`` holds the position of each text's best window for each filter.
        """
        responses = self._convolve(np.vstack([vectors, vectors[:_GAP]]))
        hidden = np.maximum(
            np.take_along_axis(responses.T, window_starts, axis=0) - self.thresholds, 0
        )
        errors = (self._probabilities(hidden) - labels) / len(labels)
        pooled_grads = errors[:, None] * self.weights * (hidden > 0)

        filter_grads, positions, vector_grads = [], [], []
        for index, kernel in enumerate(self.filters):
            filter_ids = concat_ranges(index * FILTERS_PER_WIDTH, [FILTERS_PER_WIDTH])
            window = (
                window_starts[:, filter_ids] + np.arange(len(kernel))[:, None, None]
            )
            filter_grads.append(
                np.einsum("tf,wtfc->wfc", pooled_grads[:, filter_ids], vectors[window])
            )
            vector_grads.append(
                np.einsum("tf,wfc->wtfc", pooled_grads[:, filter_ids], kernel)
            )
            positions.append(window)
        dense_grads = [
            *filter_grads,
            -pooled_grads.sum(axis=0),
            errors @ hidden,
            errors.sum(keepdims=True),
        ]
        return (
            dense_grads,
            np.vstack(positions).ravel(),
            np.vstack(vector_grads).reshape(-1, _CHANNELS),
        )


def _hash_sections(text: bytes) -> Iterator[np.ndarray]:
    """Yield the hash slots of a text's words in chunks split at word boundaries."""
    text, start = text.translate(ALNUM_WORD_TABLE), 0
    while start < len(text):
        end = text.find(b" ", start + _BATCH_BYTES) + 1 or len(text)
        yield hash_words([text[start:end]])[0]
        start = end


def _hash_distinct_words(text: bytes) -> np.ndarray:
    """Return the hash slots of a text's distinct words, so a stem counts once per word form."""
    distinct = np.empty((_VIEWS, 0), np.int32)
    for slots in _hash_sections(text):
        distinct = np.hstack([distinct, slots])
        distinct = distinct[:, np.unique(distinct[0], return_index=True)[1]]
    return distinct


def _recurring_slots(texts: Sequence[bytes]) -> np.ndarray:
    """Return the hash slots that occur in more than one text."""
    last_text_id = np.zeros(_VIEWS << _VIEW_BITS, np.min_scalar_type(len(texts)))
    is_recurring = np.zeros(len(last_text_id), bool)
    for text_id, text in enumerate(texts, start=1):
        for slots in _hash_sections(text):
            previous_ids = last_text_id[slots]
            is_recurring[slots[(previous_ids > 0) & (previous_ids < text_id)]] = True
            last_text_id[slots] = text_id
    return np.flatnonzero(is_recurring).astype(np.int32)


def _pad_texts(
    embedding_ids: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Insert padding before each text and after the last, so that no filter spans two texts."""
    pad_positions = np.repeat(bounds, _GAP)
    return np.insert(
        embedding_ids, pad_positions, 0, axis=1
    ), bounds + _GAP * np.arange(len(bounds))


def _wilson_scores(counts: np.ndarray, base_rate: float) -> np.ndarray:
    """Score how far each slot's positive rate exceeds the base rate, scaled from 0 to 1.

    The rate is estimated conservatively, as the lower bound of the Wilson score interval.
    """
    negative, positive = np.maximum(counts, 0)
    total = np.maximum(negative + positive, 1)
    margin = _WILSON_Z * np.sqrt(positive * negative / total + _WILSON_Z**2 / 4)
    lower_bound = (positive + _WILSON_Z**2 / 2 - margin) / (total + _WILSON_Z**2)
    return (np.maximum(lower_bound - base_rate, 0) / (1 - base_rate)).astype(np.float32)
