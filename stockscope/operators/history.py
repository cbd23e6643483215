"""Track changes to the live item lists and statuses across weekly runs.

Windows are partitioned by key and applied after reducing each week to one row per key, so the
size of a window partition is bounded by the number of runs.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stockscope.functions.dates import is_in_dates, run_date
from stockscope.operators.health import ACTIVE, status_rows
from stockscope.operators.relational import append, with_run_numbers

ITEM_KEY = ("kind", "location", "item")
STATUS_KEY = ("kind", "ref")
DORMANT_WEEKS = 4


def _key_window(key_cols: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by key, highest-cardinality column first to speed up sorting."""
    return Window.partitionBy(*reversed(key_cols))


def _consecutive_run_ranges(numbered: DataFrame) -> DataFrame:
    """Return ``first_run`` and ``last_run`` for each range of consecutive runs containing a key."""
    runs_missed = F.col("run") - F.row_number().over(
        _key_window(ITEM_KEY).orderBy("run")
    )
    return (
        numbered.withColumn("runs_missed", runs_missed)
        .groupBy(*ITEM_KEY, "runs_missed")
        .agg(F.min("run").alias("first_run"), F.max("run").alias("last_run"))
    )


def live_periods(live_items: DataFrame) -> DataFrame:
    """Return one row per contiguous period in which a key was live."""
    numbered, runs = with_run_numbers(live_items.select("snapshot_date", *ITEM_KEY))
    first_run = F.col("first_run")
    last_run = F.col("last_run")
    return _consecutive_run_ranges(numbered).select(
        *ITEM_KEY,
        F.row_number().over(_key_window(ITEM_KEY).orderBy(first_run)).alias("spell_no"),
        run_date(runs, first_run).alias("first_date"),
        run_date(runs, last_run).alias("last_date"),
        (last_run - first_run + 1).cast("long").alias("weeks"),
        (last_run == len(runs) - 1).alias("ongoing"),
    )


def weekly_changes(live_items: DataFrame) -> DataFrame:
    """Return the keys added to or removed from the lists in each run."""
    numbered, runs = with_run_numbers(live_items.select("snapshot_date", *ITEM_KEY))
    changes = F.create_map(
        F.lit("added"), "first_run", F.lit("removed"), F.col("last_run") + 1
    )
    run = F.col("run")
    return (
        _consecutive_run_ranges(numbered)
        .select(*ITEM_KEY, F.explode(changes).alias("movement", "run"))
        .filter(run.between(1, len(runs) - 1))
        .select(
            run_date(runs, run).alias("snapshot_date"),
            run_date(runs, run - 1).alias("previous_date"),
            *ITEM_KEY,
            "movement",
        )
    )


def dormant_listings(tiers: DataFrame, min_weeks: int = DORMANT_WEEKS) -> DataFrame:
    """Return keys that matched only the listing rule for at least the last ``min_weeks`` runs."""
    numbered, runs = with_run_numbers(tiers)
    is_listed_only = F.col("tier") == "listed"
    latest_first = _key_window(ITEM_KEY).orderBy(F.desc("run"))
    in_dormant_streak = F.count_if(is_listed_only).over(latest_first) == len(
        runs
    ) - F.col("run")
    return (
        numbered.withColumn("dormant", in_dormant_streak)
        .groupBy(*ITEM_KEY)
        .agg(
            F.count_if("dormant").alias("dormant_weeks"),
            F.min(F.when(F.col("dormant"), F.col("snapshot_date"))).alias(
                "dormant_since"
            ),
            F.max(F.when(~is_listed_only, F.col("snapshot_date"))).alias(
                "last_activity"
            ),
        )
        .filter(F.col("dormant_weeks") >= min_weeks)
    )


def merge_into_master(
    master: DataFrame | None, new_snapshots: DataFrame, runs: Sequence[date]
) -> DataFrame:
    """Merge previously unprocessed weeks into the master table of all keys that were ever live.

    ``runs`` must contain the dates of all weeks in the result, both existing and new.
    """
    updates = new_snapshots.select(
        *ITEM_KEY,
        F.col("snapshot_date").alias("first_live"),
        F.col("snapshot_date").alias("last_live"),
        F.lit(1).alias("weeks_live"),
    )
    combined = updates if master is None else append(master, updates)
    return combined.groupBy(*ITEM_KEY).agg(
        F.min("first_live").alias("first_live"),
        F.max("last_live").alias("last_live"),
        F.sum("weeks_live").alias("weeks_live"),
        is_in_dates(sorted(runs)[-1:], F.max("last_live")).alias("is_live"),
    )


def weekly_statuses(item_status: DataFrame) -> DataFrame:
    """Return one status per week and key: ``ACTIVE`` if present, else the first in sort order."""
    status = F.when(F.bool_or(F.col("status") == ACTIVE), ACTIVE).otherwise(
        F.min("status")
    )
    weekly = status_rows(item_status).groupBy("snapshot_date", *STATUS_KEY)
    return weekly.agg(status.alias("status"))


def merge_status_history(
    history: DataFrame | None, new_statuses: DataFrame
) -> DataFrame:
    """Merge weeks later than any in ``history`` into the SCD Type 2 status history.

    Only current versions are compared with the new weeks; closed versions skip the shuffle.
    """
    statuses = weekly_statuses(new_statuses).withColumnRenamed(
        "snapshot_date", "valid_from"
    )
    if history is not None:
        statuses = append(
            history.filter("is_current").select(*statuses.columns), statuses
        )

    window = _key_window(STATUS_KEY).orderBy("valid_from")
    valid_to = F.lead("valid_from").over(window)
    versions = (
        statuses.withColumn(
            "unchanged", F.lag("status").over(window).eqNullSafe(F.col("status"))
        )
        .filter(~F.col("unchanged"))
        .select(
            *STATUS_KEY,
            "valid_from",
            valid_to.alias("valid_to"),
            "status",
            valid_to.isNull().alias("is_current"),
        )
    )
    return (
        versions
        if history is None
        else append(history.filter(~F.col("is_current")), versions)
    )
