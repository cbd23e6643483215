"""Collocation mining: find phrases whose words co-occur far more often than expected by chance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockscope.llm.phrase_counts import count_phrases
from stockscope.llm.tables import stage
from stockscope.operators.skew import null_safe_join, task_count

SCORE_SCALE = 1000

_PHRASE = ("lang", "phrase")


def mine_collocations(
    documents: DataFrame,
    min_count: int = 100,
    subsumption_percent: int = 100,
    **options,
) -> DataFrame:
    """Return ``lang``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score`` for frequent phrases.

    For a phrase of two or more words, ``a`` is its count (at least ``min_count``) and ``n`` is its
    language's total word count. Each two-way split has left and right counts ``l`` and ``r`` and
    the score ``1000 * a * n // (l * r)``, computed exactly. The lowest-scoring split is used, with
    ties broken by earliest position. A phrase is excluded if a longer frequent phrase contains it
    and accounts for at least ``subsumption_percent`` percent of its occurrences.

    See ``count_phrases`` for tokenisation, other options and edge cases. Input without words
    produces an empty result.
    """
    counts = count_phrases(documents, min_count, **options)
    frequent_df = stage(counts.frequent)
    phrases = frequent_df.filter(F.col("n_words") > 1).withColumnRenamed("count", "a")
    is_not_subsumed = 100 * F.col("longer") < subsumption_percent * F.col("a")
    candidates_df = null_safe_join(phrases, _find_subphrases(phrases), _PHRASE, "left")
    candidates_df = candidates_df.filter(F.coalesce(is_not_subsumed, F.lit(True)))

    split_pos = F.col("cut")
    splits_df = candidates_df.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1))
    )
    for side, part in {
        "l": _words(1, split_pos),
        "r": _words(split_pos + 1, "n_words"),
    }.items():
        part_counts_df = frequent_df.select(
            "lang", F.col("phrase").alias("part"), F.col("count").alias(side)
        )
        splits_df = null_safe_join(
            splits_df.withColumn("part", part), part_counts_df, ["lang", "part"]
        )

    # Decimals allow products of up to 38 digits, and div performs exact integer division.
    score = F.expr(
        f"(CAST(a AS DECIMAL(19)) * n * {SCORE_SCALE}) div (CAST(l AS DECIMAL(19)) * r)"
    )
    return (
        null_safe_join(splits_df, counts.totals, ["lang"])
        .groupBy(*_PHRASE, "a", "n")
        .agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest"))
        .select(*_PHRASE, "a", "weakest.l", "weakest.r", "n", "weakest.score")
    )


def top_collocations_per_language(collocations: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` phrases per language with their ``rank``.

    Phrases are ordered by descending score, descending frequency, then text. One language may have
    most of the phrases, so rank within salted buckets first to mitigate skew.
    """

    def get_top_k(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        rank_window = Window.partitionBy(*partition_cols).orderBy(
            F.desc("score"), F.desc("a"), "phrase"
        )
        return df.withColumn("rank", F.row_number().over(rank_window)).filter(
            F.col("rank") <= count
        )

    salt = F.pmod(F.xxhash64("phrase"), task_count(collocations))
    other_cols = collocations.drop("lang").columns
    ranked_df = get_top_k(get_top_k(collocations, "lang", salt), "lang")
    return ranked_df.select("lang", F.col("rank").cast("long"), *other_cols)


def _words(first: Column | int, count: Column | str) -> Column:
    """Return up to ``count`` words of ``phrase``, starting at the 1-based position ``first``."""
    return F.array_join(F.slice(F.split("phrase", " "), first, count), " ")


def _find_subphrases(phrases: DataFrame) -> DataFrame:
    """Return each subphrase, with the highest count of any containing phrase as ``longer``."""
    size = F.col("size")
    return (
        phrases.filter(F.col("n_words") > 2)
        .withColumn("size", F.explode(F.sequence(F.lit(2), F.col("n_words") - 1)))
        .withColumn(
            "first", F.explode(F.sequence(F.lit(1), F.col("n_words") - size + 1))
        )
        .groupBy("lang", _words(F.col("first"), size).alias("phrase"))
        .agg(F.max("a").alias("longer"))
    )
