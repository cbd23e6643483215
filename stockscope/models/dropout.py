"""Predict the probability that each live finished good drops off the list in the next weekly run."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockscope.models.linear import feature_vector, linear_term
from stockscope.models.weeks import split_by_run

RULE_FLAGS = ("has_stock", "has_orders", "has_forecast", "is_listed")
FEATURES = (*RULE_FLAGS, "has_one_rule", "is_new", "has_flickered")
RIDGE_PENALTY = 1e-3


def dropout_risk(fg_tiers_df: DataFrame) -> DataFrame:
    """Return the second-latest run's keys with their predicted ``risk`` and ``dropped`` label.

    The logistic regression is trained only on earlier runs, so ``dropped`` is a held-out label.
    """
    split = split_by_run(fg_tiers_df.drop("tier"), _describe)
    risk = _fit_risk_model(split.training)
    return split.held_out.select(
        "snapshot_date", "location", "item", F.round(risk, 6).alias("risk"), "dropped"
    )


def _describe(keys: DataFrame) -> DataFrame:
    """Add the feature and label columns. Features use no data from later runs."""
    key_window = Window.partitionBy("item", "location").orderBy("run")
    run = F.col("run")
    runs_since_first = run - F.min(run).over(key_window) + 1
    return keys.withColumns(
        {
            "has_one_rule": sum(F.col(rule).cast("int") for rule in RULE_FLAGS) == 1,
            "is_new": F.lag(run, default=-1).over(key_window) != run - 1,
            "has_flickered": F.row_number().over(key_window) < runs_since_first,
            "dropped": ~F.lead(run).over(key_window).eqNullSafe(run + 1),
        }
    )


def _fit_risk_model(examples_df: DataFrame) -> Column:
    """Fit the model and return it as a column expression over the features.

    All features are boolean, so the examples are pre-aggregated into at most 256 weighted rows.
    This gives the same fit in a single pass over the data, regardless of partitioning.
    """
    counts_df = examples_df.groupBy(*FEATURES, "dropped").count()
    counts_table = counts_df.toArrow().sort_by(
        [(name, "ascending") for name in counts_df.columns]
    )
    if len(counts_table["dropped"].unique()) < 2:
        num_examples = sum(counts_table["count"].to_pylist())
        num_dropped = num_examples if any(counts_table["dropped"].to_pylist()) else 0
        return F.lit((num_dropped + 1) / (num_examples + 2))

    training_df = examples_df.sparkSession.createDataFrame(counts_table).select(
        feature_vector(FEATURES),
        F.col("dropped").cast("double").alias("label"),
        "count",
    )
    regression = LogisticRegression(weightCol="count", regParam=RIDGE_PENALTY, tol=1e-4)
    model = regression.fit(training_df.coalesce(1))
    return 1 / (1 + F.exp(-linear_term(model, FEATURES)))
