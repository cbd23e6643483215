"""Toxicity scoring and flagging of documents with per-language thresholds.

The classifier uses only the text and is trained on a bounded sample of the labelled documents. The
thresholds are then calibrated on all labelled documents, each scored by a model that wasn't trained
on it: documents in the training sample use out-of-fold scores.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterator
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockscope.llm.batches import (
    map_rows,
    batch_by_size,
    broadcast_with_code,
    with_text_columns,
)
from stockscope.llm.tables import stage_with_row_ids, release, stage, to_utf8
from stockscope.llm.text_cnn import TextCnn
from stockscope.operators.skew import broadcast_if_small, null_safe_join

SAMPLE_ROWS = 8_000
SAMPLE_BYTES = 32 * 2**20
DEFAULT_THRESHOLD = 0.5
FOLDS = 3
PRIOR_EXAMPLES = 10

_THRESHOLD_STEPS = 100
_FIT_RESULT_SCHEMA = pa.schema({"fold": pa.int64(), "result": pa.binary()})


class Thresholds(NamedTuple):
    by_language: DataFrame
    """``lang`` and ``threshold`` of each language that has labels."""
    pooled: float
    """The threshold across all languages, also the fallback for languages without labels."""


def score_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``score``, the language's ``threshold`` and ``flagged`` per row.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). The model is trained on at most ``sample_rows``
    texts totalling at most ``sample_bytes``, with a third of the row limit reserved for toxic ones.
    A very long text is used without truncation if it fits that budget.

    Labels with a null in either column are ignored, and a document with conflicting labels is
    toxic. A null or empty text scores the same as one with no informative words. Unless both classes
    are present, every score is the smoothed toxic label rate. A null ``lang`` is its own group.
    """
    valid_labels = stage(
        labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max((F.col("toxic").cast("int") > 0).cast("int")).alias("toxic"))
    )
    sampled_labels = _sample_examples(valid_labels, sample_rows)
    n_labels, n_toxic = valid_labels.select(
        F.count("*"), F.count_if(F.col("toxic") == 1)
    ).first()
    examples = _collect_examples(documents, sampled_labels, sample_rows, sample_bytes)
    texts = examples["content"].to_pylist()
    targets = examples["toxic"].to_pylist()
    model, out_of_fold_scores = _fit_with_cross_validation(
        documents.sparkSession, texts, targets, (n_toxic + 1) / (n_labels + 3)
    )
    train_scores = examples.drop_columns("content").append_column(
        "score", pa.array(out_of_fold_scores)
    )
    train_scores = documents.sparkSession.createDataFrame(train_scores)

    scored = stage(
        with_scores(documents.select("doc_id", "lang", "text"), model).drop("text")
    )
    held_out_scores = valid_labels.join(
        F.broadcast(train_scores), "doc_id", "left_anti"
    ).join(scored, "doc_id")
    thresholds, pooled = calibrate_thresholds(held_out_scores.unionByName(train_scores))
    threshold = F.coalesce("threshold", F.lit(pooled))
    return null_safe_join(
        scored, broadcast_if_small(thresholds), ["lang"], "left"
    ).select(
        *scored.columns,
        threshold.alias("threshold"),
        (F.col("score") >= threshold).alias("flagged"),
    )


def with_scores(documents: DataFrame, model: TextCnn) -> DataFrame:
    """Add a trained model's ``score``. The model's size is bounded by its number of hash slots."""
    broadcast_model = broadcast_with_code(documents.sparkSession, model)
    schema = pa.schema({"score": pa.float64()})
    return with_text_columns(
        documents, schema, lambda texts: [broadcast_model.value.scores(texts)]
    )


def calibrate_thresholds(
    scored: DataFrame, prior_examples: int = PRIOR_EXAMPLES
) -> Thresholds:
    """Calibrate per-``lang`` and pooled thresholds from rows with ``score`` and ``toxic``.

    A group's raw threshold is the midpoint of the 0.01 steps that maximize its F1. It is weighted by
    the group's minority class count and shrunk toward a prior of weight ``prior_examples``: the
    pooled threshold for a language, and 0.5 for the pooled threshold. A language with few labels
    therefore stays close to the prior, and no language is excluded.
    """
    score_bin = F.least(
        F.floor(F.col("score") * _THRESHOLD_STEPS), F.lit(_THRESHOLD_STEPS - 1)
    )
    counts = F.sum("toxic").alias("toxic"), F.count("*").alias("rows")
    histogram = stage(scored.groupBy("lang", score_bin.alias("step")).agg(*counts))
    overall = _smoothed_rates(
        histogram.withColumn("lang", F.lit("")), DEFAULT_THRESHOLD, prior_examples
    )
    _, pooled = overall.first() or (None, DEFAULT_THRESHOLD)
    return Thresholds(stage(_smoothed_rates(histogram, pooled, prior_examples)), pooled)


def _smoothed_rates(
    histogram: DataFrame, prior_threshold: float, prior_examples: int
) -> DataFrame:
    lang_window = Window.partitionBy("lang")
    n_toxic = F.col("toxic")
    raw_threshold = F.col("own")
    n_minority = F.least(n_toxic, F.col("rows") - n_toxic)
    f1_sort_key = F.struct(
        2 * F.col("caught") / (F.col("flagged") + n_toxic), raw_threshold
    )
    threshold = (n_minority * raw_threshold + prior_examples * prior_threshold) / (
        n_minority + prior_examples
    )
    return (
        histogram.repartition("lang")
        .withColumn("step", F.explode(F.sequence(F.lit(0), "step")))
        .groupBy("lang", "step")
        .agg(F.sum("toxic").alias("caught"), F.sum("rows").alias("flagged"))
        .groupBy("lang", "caught", "flagged")
        .agg((F.avg("step") / _THRESHOLD_STEPS).alias("own"))
        .withColumn("toxic", F.max("caught").over(lang_window))
        .withColumn("rows", F.max("flagged").over(lang_window))
        .groupBy("lang")
        .agg(F.max_by(threshold, f1_sort_key).alias("threshold"))
    )


def _fit_with_cross_validation(
    spark: SparkSession, texts: list[bytes], labels: list[int], prior: float
) -> tuple[TextCnn, np.ndarray]:
    """Return a model trained on the full sample, and each text's out-of-fold score.

    The models are trained in parallel, one per task. Duplicate texts go to the same fold.
    """
    broadcast_texts = broadcast_with_code(spark, texts)
    folds = np.array([zlib.crc32(text) % FOLDS for text in texts])

    def fit_folds(rows: Iterator[tuple]) -> Iterator:
        for (fold,) in rows:
            is_train = folds != fold
            model = TextCnn(
                list(compress(broadcast_texts.value, is_train)),
                list(compress(labels, is_train)),
                prior,
            )
            held_out_batches = batch_by_size(compress(broadcast_texts.value, ~is_train))
            scores = [
                score for batch in held_out_batches for score in model.scores(batch)
            ]
            yield [fold], [
                pickle.dumps(scores if fold < FOLDS else model.__getstate__())
            ]

    tasks = spark.range(FOLDS + 1, numPartitions=FOLDS + 1)
    results = {
        fold: pickle.loads(payload)
        for fold, payload in map_rows(tasks, _FIT_RESULT_SCHEMA, fit_folds).collect()
    }
    broadcast_texts.destroy()
    model = TextCnn([], [], prior)
    scores = np.zeros(len(texts))
    vars(model).update(results.pop(FOLDS))
    for fold, fold_scores in results.items():
        scores[folds == fold] = fold_scores
    return model, scores


def _sample_examples(labels: DataFrame, max_rows: int) -> DataFrame:
    toxic, non_toxic = (
        labels.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(limit)
        for label, limit in ((1, max_rows // 3), (0, max_rows - max_rows // 3))
    )
    return stage(toxic.union(non_toxic))


def _collect_examples(
    documents: DataFrame, sampled_labels: DataFrame, max_rows: int, byte_budget: int
) -> pa.Table:
    """Collect the sampled documents and labels that fit the budget, checking sizes before fetching."""
    texts = documents.select("doc_id", "lang", to_utf8().alias("content"))
    examples = stage_with_row_ids(
        texts.join(F.broadcast(sampled_labels), "doc_id"), "row"
    )
    sample_key = F.xxhash64("content", "doc_id").alias("draw")
    sizes = examples.groupBy(sample_key).agg(F.min("row"), F.max(F.length("content")))
    selected_ids = []
    for _, row_id, size in sizes.orderBy("draw").take(max_rows):
        if size <= byte_budget:
            byte_budget -= size
            selected_ids.append(row_id)
    selected = examples.sparkSession.createDataFrame(
        pa.table({"row": pa.array(selected_ids, pa.int64())})
    )
    collected = (
        examples.join(F.broadcast(selected), "row")
        .select(sample_key, "*")
        .drop("row")
        .toArrow()
    )
    release(examples)
    return collected.sort_by("draw").drop_columns("draw")
