"""Detect weekly stock balances that look like export or counting errors.

A key's total balance is volatile as lots arrive and are depleted, but individual lots change
steadily. Weeks are therefore compared on their shared lots, using log ratios so that a tenfold
decrease and a tenfold increase are treated symmetrically.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockscope.functions.numbers import strict_sum
from stockscope.operators import lots
from stockscope.sources import scratch
from stockscope.sources.quantities import BALANCE_COLUMN

# Flag a balance when its log ratio to the expected balance reaches this multiple of the spread
# (median absolute deviation).
THRESHOLD = 4.0
# Floor on the spread, so that a key with a constant balance isn't flagged on its first change.
MIN_SPREAD = 0.15
# Weight of the estimate pooled across all keys, in weeks of a key's own movements.
POOLED_WEEKS = 6
# Added to numerator and denominator to keep ratios defined at zero and dampen small changes.
SMALL_QUANTITY = 1.0

_STOCK = ("item", "site", "sheet")


def balance_anomalies(
    stock_lots_df: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Return anomalous weekly balances with their ``finding`` and supporting metrics.

    - ``doubled``: every lot of the key was exported more than once.
    - ``spike``, ``dip`` or ``zeroed``: the lots are far above or below both adjacent weeks, after
      adjusting for the key's typical weekly movement. A sustained level shift is not an anomaly.
    - ``negative``: the balance turned negative this week.

    ``score`` is the log ratio of ``balance`` to ``expected_balance``, divided by the spread.
    Movement and spread are per-key medians, shrunk towards the medians across all keys. The score
    is halved if a week shares lots with only one adjacent week. Weeks with an unparseable lot
    balance are skipped.
    """
    weekly_df = scratch.checkpoint(_weekly_movements(_lot_histories(stock_lots_df)))
    # Rounding keeps the cardinality low enough for an exact median.
    medians = (
        F.median(F.round(name, 2)).alias(name) for name in ("movement", "spread")
    )
    pooled_medians = (
        weekly_df.filter(F.col("movements") > 2).select(*medians).fillna(0.0).first()
    )

    def shrink_to_pooled(name: str) -> Column:
        weight = F.greatest(F.col("movements") - 2, F.lit(0))
        weighted_estimate = F.coalesce(name, F.lit(0.0)) * weight
        return (weighted_estimate + pooled_medians[name] * POOLED_WEEKS) / (
            weight + POOLED_WEEKS
        )

    prev_residual = F.col("step_in") - shrink_to_pooled("movement")
    next_residual = shrink_to_pooled("movement") - F.col("step_out")
    residual = F.greatest(F.least(prev_residual, next_residual), F.lit(0.0)) + F.least(
        F.greatest(prev_residual, next_residual), F.lit(0.0)
    )
    num_adjacent = prev_residual.isNotNull().cast(
        "int"
    ) + next_residual.isNotNull().cast("int")
    score = (
        residual
        * num_adjacent
        / 2
        / F.greatest(shrink_to_pooled("spread"), F.lit(MIN_SPREAD))
    )
    scored_df = weekly_df.withColumns(
        {
            "expected_balance": (F.col("once") + SMALL_QUANTITY) / F.exp(residual)
            - SMALL_QUANTITY,
            "score": score,
            "suspicion": F.when(
                F.abs(score) >= threshold, F.struct(num_adjacent, "remoteness")
            ),
        }
    )

    key_window = Window.partitionBy(*_STOCK).orderBy("snapshot_date")

    def is_explained_by(
        shift_fn: Callable[[str], Column], opposite_step: str
    ) -> Column:
        """Check whether a one-sided jump is attributable to a more anomalous adjacent week."""
        is_outranked = shift_fn("suspicion").over(key_window) > F.col("suspicion")
        return F.col(opposite_step).isNull() & is_outranked.eqNullSafe(True)

    balance = F.col("balance")
    is_explained = is_explained_by(F.lag, "step_out") | is_explained_by(
        F.lead, "step_in"
    )
    is_outlier = F.col("suspicion").isNotNull() & ~is_explained
    finding = (
        F.when(F.col("all_repeated") & (balance != 0), "doubled")
        .when(
            (balance < 0) & (F.lag(balance, default=0).over(key_window) >= 0),
            "negative",
        )
        .when(is_outlier & (F.col("score") > 0), "spike")
        .when(is_outlier, F.when(balance == 0, "zeroed").otherwise("dip"))
    )
    findings_df = scored_df.select(
        *lots.KEY, balance, "expected_balance", "score", finding.alias("finding")
    )
    return findings_df.filter(F.col("finding").isNotNull())


def _lot_histories(stock_lots_df: DataFrame) -> DataFrame:
    """Return each lot's weekly ``size``, with its sizes ``before`` and ``after`` where comparable.

    A key's rows with a null lot id are treated as one lot. A drop to zero is excluded if it is
    consistent with the lot's depletion rate and the lot doesn't reappear.
    """
    copies = F.when(F.col("lot_id").isNotNull(), F.count("*")).otherwise(1)
    lot_window = Window.partitionBy("lot_id", *_STOCK).orderBy("snapshot_date")

    def size_at(offset: int) -> Column:
        return F.lead("size", offset).over(lot_window) if offset else F.col("size")

    def is_depleted(offset: int) -> Column:
        is_early = 1.75 * size_at(offset - 1) > size_at(offset - 2)
        return (size_at(offset) == 0) & ~F.coalesce(
            size_at(offset + 1) > 0, is_early, F.lit(False)
        )

    return (
        lots.with_site(stock_lots_df)
        .groupBy(*lots.KEY, "lot_id")
        .agg(strict_sum(BALANCE_COLUMN).alias("balance"), copies.alias("copies"))
        .withColumn("once", F.col("balance") / F.col("copies"))
        .withColumn("size", F.abs("once"))
        .withColumns(
            {
                "before": F.when(~is_depleted(0), size_at(-1)),
                "after": F.when(~is_depleted(1), size_at(1)),
            }
        )
    )


def _weekly_movements(lot_histories_df: DataFrame) -> DataFrame:
    """Compute weekly log ratios ``step_in`` and ``step_out``, plus per-key summary statistics."""

    def log_ratio(numerator: Column, denominator: Column) -> Column:
        return F.log((numerator + SMALL_QUANTITY) / (denominator + SMALL_QUANTITY))

    def log_ratio_to(baseline: str) -> Column:
        return log_ratio(
            F.sum(F.when(F.col(baseline).isNotNull(), F.col("size"))), F.sum(baseline)
        )

    is_duplicated = F.when(F.col("lot_id").isNotNull(), F.col("copies") > 1)
    abs_balance = F.abs("balance")
    window = Window.partitionBy(*_STOCK)
    return (
        lot_histories_df.groupBy(*lots.KEY)
        .agg(
            F.bool_and(F.col("balance").isNotNull()).alias("is_known"),
            *(F.sum(name).cast("double").alias(name) for name in ("balance", "once")),
            F.bool_and(is_duplicated).alias("all_repeated"),
            log_ratio_to("before").alias("step_in"),
            (-log_ratio_to("after")).alias("step_out"),
        )
        .filter("is_known")
        .withColumns(
            {
                "movements": F.count("step_in").over(window),
                "movement": F.median("step_in").over(window),
                "remoteness": F.abs(
                    log_ratio(abs_balance, F.median(abs_balance).over(window))
                ),
            }
        )
        .withColumn(
            "spread", F.median(F.abs(F.col("step_in") - F.col("movement"))).over(window)
        )
    )
