"""Predict the next weekly run's open cases for each key with open orders."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockscope.functions.numbers import as_doubles, exact_sum, or_zero
from stockscope.models.linear import feature_vector, linear_term
from stockscope.models.weeks import split_by_run
from stockscope.operators import finished_goods
from stockscope.sources import scratch
from stockscope.sources.quantities import ORDER_CASES_COLUMNS

FEATURES = (
    "log_current",
    "log_later",
    "log_staying",
    "has_staying",
    "log_staying_beyond_usual",
    "log_usual",
    "is_new",
)
RIDGE_PENALTY = 1e-3
DAYS_BETWEEN_RUNS = 7
# Exceeds any parseable quantity; prevents extreme extrapolations from overflowing to infinity.
MAX_LOG_CASES = 50.0


def predict_next_week_cases(open_orders_df: DataFrame) -> DataFrame:
    """Return predicted and actual latest-run cases for keys with orders in the second-latest run.

    A ridge regression on log cases is trained on earlier runs. Its features capture which cases
    are due before the next run (and will mostly have shipped) and the key's typical order volume.
    """
    split = split_by_run(_weekly_cases(open_orders_df), _describe)
    has_orders = F.col("current_cases") > 0
    log_cases = _fit_log_cases_model(split.training.filter(has_orders))
    clipped_log_cases = F.least(F.greatest(log_cases, F.lit(0.0)), F.lit(MAX_LOG_CASES))
    return split.held_out.filter(has_orders).select(
        *finished_goods.KEY,
        *as_doubles("current_cases"),
        F.round(F.expm1(clipped_log_cases), 4).alias("predicted_cases"),
        *as_doubles("actual_cases"),
    )


def _weekly_cases(open_orders_df: DataFrame) -> DataFrame:
    """Sum net cases per week and key: total, due on or after the next run, and not due this week."""
    days_until_due = F.datediff("due_date", "snapshot_date")
    due_bucket = (
        F.when(days_until_due >= DAYS_BETWEEN_RUNS, "later")
        .when(days_until_due >= 0, "this_week")
        .otherwise("overdue_or_undated")
    )

    def sum_cases_where(condition: Column) -> Column:
        return or_zero(F.sum(F.when(condition, F.col("cases"))))

    return (
        finished_goods.order_rows(open_orders_df)
        .groupBy(*finished_goods.KEY, due_bucket.alias("timing"))
        .agg(exact_sum(*ORDER_CASES_COLUMNS).alias("cases"))
        .groupBy(*finished_goods.KEY)
        .agg(
            F.sum("cases").alias("current_cases"),
            sum_cases_where(F.col("timing") == "later").alias("later_cases"),
            sum_cases_where(F.col("timing") != "this_week").alias("staying_cases"),
        )
    )


def _clipped_log1p(cases_col: str) -> Column:
    return F.log1p(F.greatest(cases_col, F.lit(0)))


def _describe(weekly: DataFrame) -> DataFrame:
    """Add the feature and label columns. Features use no data from later runs."""
    window = Window.partitionBy("item", "location").orderBy("run")
    run = F.col("run")
    running_mean = F.sum(_clipped_log1p("current_cases")).over(window) / (run + 1)
    next_cases = F.when(
        F.lead(run).over(window) == run + 1, F.lead("current_cases").over(window)
    )
    return weekly.withColumns(
        {
            "log_current": _clipped_log1p("current_cases"),
            "log_later": _clipped_log1p("later_cases"),
            "log_staying": _clipped_log1p("staying_cases"),
            "has_staying": F.col("staying_cases") > 0,
            "log_staying_beyond_usual": F.greatest(
                _clipped_log1p("staying_cases") - running_mean, F.lit(0.0)
            ),
            "log_usual": running_mean,
            "is_new": F.lag(run, default=-1).over(window) != run - 1,
            "actual_cases": F.greatest(next_cases, F.lit(0)),
        }
    )


def _fit_log_cases_model(examples_df: DataFrame) -> Column:
    """Fit the model and return it as a column expression. Without examples, predict no change."""
    training_df, num_examples = scratch.save_and_count(
        examples_df.select(*FEATURES, _clipped_log1p("actual_cases").alias("label"))
    )
    if not num_examples:
        return F.col("log_current")
    regression = LinearRegression(solver="normal", regParam=RIDGE_PENALTY)
    return linear_term(
        regression.fit(training_df.select(feature_vector(FEATURES), "label")), FEATURES
    )
