"""Time-based train/test split for evaluating next-week models on a held-out week."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockscope.operators.relational import with_run_numbers


@dataclass(frozen=True)
class Split:
    """Training and held-out sets, where each row's label comes from the following run."""

    training: DataFrame
    """Rows whose label was known before the latest run."""
    held_out: DataFrame
    """Rows from the second-latest run; empty if there is no earlier run to train on."""


def split_by_run(
    weekly_df: DataFrame, featurize: Callable[[DataFrame], DataFrame]
) -> Split:
    """Number the runs, add features and labels with ``featurize``, and split the rows by run."""
    numbered_df, runs = with_run_numbers(weekly_df)
    examples_df = featurize(numbered_df)
    run, held_out_run = F.col("run"), len(runs) - 2
    return Split(
        training=examples_df.filter(run < held_out_run),
        held_out=examples_df.filter((run == held_out_run) & (run > 0)),
    )
