"""DataFrame helpers shared by several rules."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockscope.functions.dates import run_index
from stockscope.functions.keys import make_ref
from stockscope.sources import scratch


def append(*tables: DataFrame) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    if len(tables) == 1:
        return tables[0]
    # Union as a balanced tree, because Spark reanalyzes the whole subplan for each added union.
    mid = len(tables) // 2
    return append(*tables[:mid]).unionByName(
        append(*tables[mid:]), allowMissingColumns=True
    )


def union_with_label(label_column: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the tables like ``append``, adding each table's name in ``label_column``."""
    return append(
        *(df.withColumn(label_column, F.lit(name)) for name, df in tables.items())
    )


def membership_flags(key: Sequence[str], tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per distinct key, with a flag per table showing whether it contains the key.

    This implements a multi-way full outer join as a single aggregation, so duplicate keys are
    combined before the shuffle and never cause join fan-out.
    """
    labelled_keys = union_with_label(
        "found_in", {name: df.select(*key) for name, df in tables.items()}
    )
    return labelled_keys.groupBy(*key).agg(
        *(F.bool_or(F.col("found_in") == name).alias(name) for name in tables)
    )


def with_ref(keys: DataFrame, site_column: str = "location") -> DataFrame:
    """Return keys in their published format: week, site, item and ``ref``."""
    return keys.select(
        "snapshot_date", site_column, "item", make_ref(site_column, "item").alias("ref")
    )


def run_dates(*tables: DataFrame) -> list[date]:
    """Collect the tables' distinct run dates in order. There is at most one run per day."""
    weeks = append(*(df.select("snapshot_date") for df in tables)).distinct()
    return sorted(row.snapshot_date for row in weeks.collect() if row.snapshot_date)


def week_sizes(*tables: DataFrame) -> dict[date, int]:
    """Return the total row count across the tables for each weekly run, in date order."""
    weeks = append(*(df.select("snapshot_date") for df in tables))
    return dict(sorted(weeks.groupBy("snapshot_date").count().collect()))


def with_run_numbers(df: DataFrame) -> tuple[DataFrame, list[date]]:
    """Checkpoint ``df``, add a zero-based ``run`` index, and return it with the run dates."""
    checkpointed = scratch.checkpoint(df)
    runs = run_dates(checkpointed)
    return checkpointed.withColumn("run", run_index(runs)), runs
