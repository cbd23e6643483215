from __future__ import annotations

import random
import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockscope.llm import queries
from stockscope.llm.text_cnn import TextCnn, hash_words
from stockscope.llm.toxicity import calibrate_thresholds, score_toxicity
from tests.llm.corpora import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)

# These insults are made up for the test.
INSULTS = ("blorgface", "snivelwort", "grubnik")


def labelled_text(seed: int) -> tuple[str, int]:
    rng = random.Random(seed)
    words = generate_text(seed, 60).split()
    toxic = int(seed % 4 == 0)
    if toxic:
        words.insert(
            rng.randrange(60), rng.choice(INSULTS) + rng.choice(["", "s", "ed", "!"])
        )
    return " ".join(words), toxic


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model() -> TextCnn:
    texts, labels = zip(*map(labelled_text, range(300)))
    return TextCnn([text.encode() for text in texts], labels, prior=0.25)


def test_model_generalizes_to_unseen_texts_and_word_forms(model):
    texts, labels = zip(
        *map(labelled_text, range(1_000, 1_200)), ("You SNIVELWORTISH one", 1)
    )
    assert (model.scores([text.encode() for text in texts]) >= 0.5).tolist() == list(
        labels
    )


def test_scores_use_full_text_and_are_independent_of_batch(model):
    long_text = generate_text(1, 40_000)
    texts = [
        text.encode()
        for text in ("grubnik", "", long_text, f"{long_text} grubnik", "kalo")
    ]
    scores = model.scores(texts)
    assert (scores >= 0.5).tolist() == [True, False, False, True, False]
    assert scores == pytest.approx(
        [model.scores([text])[0] for text in texts], abs=1e-5
    )


def test_gradients_match_finite_differences(model):
    rng = np.random.default_rng(1)
    vectors = rng.normal(0, 0.2, (43, model.embedding.shape[1]))
    offsets = np.array([0, 15, 40])
    labels = np.array([1, 0])

    def compute_loss(inputs: np.ndarray) -> float:
        pooled = np.maximum.reduceat(model._convolve(inputs), offsets[:-1], axis=1)
        logits = np.maximum(pooled.T - model.thresholds, 0) @ model.weights + model.bias
        return np.logaddexp(0, np.where(labels, -logits, logits)).mean()

    activations = model._convolve(vectors)
    max_positions = np.stack(
        [
            start + activations[:, start:end].argmax(axis=1)
            for start, end in zip(offsets, offsets[1:])
        ]
    )
    _, positions, input_gradients = model._gradients(vectors, max_positions, labels)
    perturbation = rng.normal(0, 1e-6, vectors.shape)
    expected = compute_loss(vectors + perturbation) - compute_loss(vectors)
    assert (input_gradients * perturbation[positions]).sum() == pytest.approx(
        expected, rel=1e-3
    )


def test_scores_match_reference_forward_pass(model):
    slot_to_row = {slot: row for row, slot in enumerate(model.slots.tolist(), start=1)}
    texts = [
        b"",
        b"grubnik",
        *(labelled_text(seed)[0].encode() for seed in range(500, 506)),
    ]
    expected = []
    for text in texts:
        words = [[None]] * 3 + hash_words([text])[0].T.tolist()
        vectors = [
            sum(model.embedding[slot_to_row.get(slot, 0)] for slot in word)
            for word in words
        ]
        filters = [
            taps[:, index] for taps in model.filters for index in range(taps.shape[1])
        ]
        logit = float(model.bias[0])
        for taps, threshold, weight in zip(filters, model.thresholds, model.weights):
            starts = range(len(vectors))
            max_activation = max(
                sum(tap @ vector for tap, vector in zip(taps, vectors[start:]))
                for start in starts
            )
            logit += weight * max(max_activation - threshold, 0)
        expected.append(1 / (1 + np.exp(-logit)))
    assert model.scores(texts) == pytest.approx(expected, rel=1e-3)


def test_trains_on_large_example_without_truncation_in_bounded_memory():
    texts, labels = zip(*map(labelled_text, range(36)))
    texts = [text.encode() for text in (*texts, "quibbleton")]

    def fit_and_trace_memory(padding: bytes) -> tuple[TextCnn, int]:
        examples = [*texts, padding + b" quibbleton"]
        tracemalloc.start()
        try:
            return (
                TextCnn(examples, [*labels, 1, 1], 0.25, 10),
                tracemalloc.get_traced_memory()[1],
            )
        finally:
            tracemalloc.stop()

    padding = (generate_text(1, 10_000).encode() * 110)[: 8 * 2**20]
    (_, baseline_bytes), (model, peak_bytes) = fit_and_trace_memory(
        b""
    ), fit_and_trace_memory(padding)
    assert peak_bytes - baseline_bytes < 6 * len(padding)
    assert set(hash_words([b"quibbleton"])[0].ravel()) <= set(model.slots)


def test_language_thresholds_shrink_toward_pooled_threshold_by_label_count(spark):
    scores = {"low": (0.105, 0.305), "high": (0.705, 1.0), None: (0.0, 0.905)}
    rows = [
        (lang, pair[toxic], toxic) for lang, pair in scores.items() for toxic in (0, 1)
    ] * 90
    rows += [("rare", 0.405, 1), ("rare", 0.005, 0), ("all clean", 0.005, 0)]
    scored_df = spark.createDataFrame(rows, "lang string, score double, toxic int")

    thresholds_df, pooled_threshold = calibrate_thresholds(scored_df)

    assert pooled_threshold == pytest.approx((271 * 0.205 + 10 * 0.5) / 281)
    language_stats = {
        "low": (90, 0.205),
        "high": (90, 0.85),
        None: (90, 0.455),
        "rare": (1, 0.205),
    }
    expected = {
        lang: (n * threshold + 10 * pooled_threshold) / (n + 10)
        for lang, (n, threshold) in language_stats.items()
    }
    assert dict(thresholds_df.collect()) == pytest.approx(
        {**expected, "all clean": pooled_threshold}
    )


@pytest.mark.parametrize("sample_bytes", [100_000, 2**25])
def test_handles_edge_case_documents_and_labels(spark, sample_bytes):
    examples = {doc_id: labelled_text(doc_id) for doc_id in range(100, 300)}
    rows = [
        *make_edge_case_rows(),
        *((doc_id, text) for doc_id, (text, _) in examples.items()),
    ]
    labels = [(doc_id, toxic) for doc_id, (_, toxic) in examples.items()]
    labels += [
        (100, 0),
        (101, None),
        (None, 1),
        (999, 1),
        (1, 0),
        (5, 0),
        (5, 0),
        (8, 0),
    ]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, rows), "score", "toxic"
    ).withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "en"))
    actual = score_toxicity(
        documents_df, make_labels_df(spark, labels), 8_000, sample_bytes
    ).collect()
    assert to_multiset(actual, "doc_id", "flagged") == to_multiset(
        (doc_id, any(insult in (text or "") for insult in INSULTS))
        for doc_id, text in rows
    )
    assert all(0 <= row.score <= 1 for row in actual)


def test_empty_tables(spark):
    documents_df = make_documents_df(spark, [(1, "words"), (2, None)]).withColumn(
        "lang", F.lit("en")
    )
    assert (
        score_toxicity(documents_df.limit(0), make_labels_df(spark, [(1, 1)])).collect()
        == []
    )
    actual = score_toxicity(documents_df, make_labels_df(spark, [])).collect()
    assert [row.score for row in actual] == pytest.approx([1 / 3] * 2)


def test_toxicity_job_classifies_held_out_documents(spark, medium_dir):
    rows_by_id = {
        row.doc_id: row for row in queries.toxicity_scores(spark, medium_dir).collect()
    }
    assert sorted(rows_by_id) == sorted(
        doc_id for (doc_id,) in read_table_rows(medium_dir, "documents", "doc_id")
    )
    for doc_id, row in rows_by_id.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert row.predicted == (row.score >= 0.5)
    labels = read_table_rows(medium_dir, "labels", "doc_id", "toxic")
    false_positive_rate, recall = (
        np.mean(
            [
                rows_by_id[doc_id].predicted
                for doc_id, label in labels
                if rows_by_id[doc_id].held_out and label == target_label
            ]
        )
        for target_label in (0, 1)
    )
    assert false_positive_rate < 0.03 and recall >= 0.7
    langs = dict(read_table_rows(medium_dir, "documents", "doc_id", "lang"))
    thresholds = {
        (langs[doc_id], row.language_threshold) for doc_id, row in rows_by_id.items()
    }
    assert len(thresholds) == 4 and len({value for _, value in thresholds} - {0.5}) >= 2
