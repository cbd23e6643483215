"""Predict a material's family from the words in its description."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockscope.functions.keys import PUNCTUATION_PATTERN, is_raw_material
from stockscope.operators.raw_materials import FAMILIES
from stockscope.operators.skew import salted_join, task_count
from stockscope.sources import scratch

SMOOTHING = 0.5
# Log counts are summed as fixed-point multiples of this, so summation order can't flip a near tie.
_LOG_UNIT = 1e-9


def tokenize_descriptions(item_listing_df: DataFrame) -> DataFrame:
    """Return ``listed_family`` and distinct ``words`` from each material's first described row."""
    first_row = F.min_by(F.struct("description", "mpf_or_line"), "row_id").alias(
        "first"
    )
    family = F.col("first.mpf_or_line")
    casefolded = F.lower(F.upper("first.description"))
    return (
        item_listing_df.filter(
            F.col("description").isNotNull() & is_raw_material("item_number")
        )
        .groupBy(F.col("item_number").alias("item"))
        .agg(first_row)
        .select(
            "item",
            F.when(family.isin(*FAMILIES), family).alias("listed_family"),
            F.array_distinct(F.split(casefolded, PUNCTUATION_PATTERN)).alias("words"),
        )
    )


def predict_families(materials_df: DataFrame) -> DataFrame:
    """Predict each material's family with leave-one-out naive Bayes.

    The model consists only of word counts per family, so a material is left out by subtracting
    its own contribution. This avoids training a separate model for each material.
    """
    materials_df = scratch.checkpoint(
        materials_df.withColumn("length", F.size("words"))
    )
    words_df = materials_df.select(
        "item", "listed_family", "length", F.explode("words").alias("word")
    )
    word_counts_df, vocab_size = scratch.save_and_count(
        words_df.groupBy("word").agg(
            *(F.sum(_own_family_indicator(family)).alias(family) for family in FAMILIES)
        )
    )
    family_totals = (
        materials_df.groupBy("listed_family")
        .agg(F.count("*"), F.sum("length"))
        .dropna()
        .collect()
    )

    def log_count(family: str) -> Column:
        return (
            F.log(F.col(family) - _own_family_indicator(family) + SMOOTHING) / _LOG_UNIT
        ).cast("long")

    salt = F.pmod(F.xxhash64("item"), F.lit(task_count(words_df)))
    log_counts_df = (
        salted_join(words_df, word_counts_df, ["word"], salt)
        .groupBy("item", "listed_family", "length")
        .agg(
            *(
                (F.sum(log_count(family)) * _LOG_UNIT).alias(family)
                for family in FAMILIES
            )
        )
    )

    def score_family(family: str, num_items: int, num_words: int) -> Column:
        other_items = num_items - _own_family_indicator(family)
        other_words = num_words - _own_family_indicator(family) * F.col("length")
        log_total = F.log(other_words + SMOOTHING * vocab_size)
        score = F.log(other_items) + F.col(family) - F.col("length") * log_total
        return F.when(
            other_items > 0, F.struct(score.alias("score"), F.lit(family).alias("name"))
        )

    if family_totals:
        prediction = F.array_max(
            F.array(*(score_family(*row) for row in family_totals))
        )["name"]
    else:
        prediction = F.lit(None).cast("string")
    return log_counts_df.select(
        "item", "listed_family", prediction.alias("predicted_family")
    )


def _own_family_indicator(family: str) -> Column:
    """Return 1 if the material is listed in ``family``, otherwise 0."""
    return F.col("listed_family").eqNullSafe(family).cast("long")
