"""Jobs that track, persist and export the live lists across weekly runs.

Jobs that write results accept an ``output_dir``, which defaults to a new directory under the
session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from stockscope.operators import history, live_lists, publishing, restatement
from stockscope.operators.relational import week_sizes
from stockscope.sources import scratch, site_files
from stockscope.sources.feeds import InputError, RunDate, read_feeds
from stockscope.sources.store import TableStore

MAX_WEEKS_PER_COMMIT = 26


def universe_weekly_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys added to or removed from the live lists in each weekly run."""
    return history.weekly_changes(live_lists.both_lists(read_feeds(spark, data_dir)))


def live_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each key's contiguous live periods, to identify intermittently live keys."""
    return history.live_periods(live_lists.both_lists(read_feeds(spark, data_dir)))


def dormant_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deactivation candidates: keys live only through a listing for at least four runs."""
    return history.dormant_listings(
        live_lists.combined_tiers(read_feeds(spark, data_dir))
    )


def universe_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: RunDate = None,
    max_weeks_per_commit: int = MAX_WEEKS_PER_COMMIT,
) -> DataFrame:
    """Backfill ``live_lists`` with both lists for every week and return the table's summary counts.

    Each commit covers at most half of the weeks (rounded up) and skips those recorded as complete,
    so an interrupted job resumes where it stopped. Weeks with new input rows are overwritten, and
    an explicit ``run_date`` is always overwritten.
    """
    store = TableStore(spark, output_dir)
    feeds = read_feeds(spark, data_dir, run_date)
    weekly_row_counts = week_sizes(*(feeds[table] for table in live_lists.INPUT_TABLES))
    if run_date is None:
        batch_size = min(max_weeks_per_commit, math.ceil(len(weekly_row_counts) / 2))
        while (
            publishing.publish_next_weeks(store, feeds, weekly_row_counts, batch_size)
            > 0
        ):
            pass
    elif weekly_row_counts:
        publishing.publish_lists(store, feeds, weekly_row_counts)
    else:
        raise InputError(f"no feed in {data_dir} has rows for {run_date}")
    return publishing.list_sizes(store.read(publishing.LIST_HISTORY_TABLE))


def restate_late_weeks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restate published lists for late-arriving rows and return the keys added or removed per day.

    Each week is first written to ``live_lists`` as of its snapshot date. When new rows arrive for
    that week, its lists and its entries in the ``late_movements`` log are overwritten.
    """
    store = TableStore(spark, output_dir)
    restatement.restate(store, read_feeds(spark, data_dir))
    return store.read(restatement.MOVEMENTS_TABLE)


def live_item_master_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert into the master table of all keys that have ever been live and return the table.

    Only unmerged weeks are computed, unless a merged week has new rows. Any backlog is merged
    first, then a new latest week separately, so the previous commit reflects the previous week.
    """
    store = TableStore(spark, output_dir)
    feeds = read_feeds(spark, data_dir)
    weekly_row_counts = week_sizes(*(feeds[table] for table in live_lists.INPUT_TABLES))
    pending_feeds = feeds.in_weeks(
        publishing.weeks_for_master(store, weekly_row_counts)
    )
    live_keys = scratch.checkpoint(
        live_lists.both_lists(pending_feeds).select(*live_lists.KEY)
    )
    for batch in publishing.plan_merge_batches(
        store, publishing.MASTER_TABLE, weekly_row_counts
    ):
        publishing.merge_master(store, live_keys, batch)
    return store.read(publishing.MASTER_TABLE)


def item_status_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update and return the SCD Type 2 history of each key's status.

    Any backlog, including late-arriving rows for merged weeks, is merged first. A new latest week
    is merged separately, so the previous commit reflects the previous week.
    """
    store = TableStore(spark, output_dir)
    item_status = read_feeds(spark, data_dir)["item_status"]
    for batch in publishing.plan_merge_batches(
        store, publishing.STATUS_HISTORY_TABLE, week_sizes(item_status)
    ):
        publishing.merge_statuses(store, item_status, batch)
    return store.read(publishing.STATUS_HISTORY_TABLE)


def export_site_lists(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: RunDate = None,
) -> DataFrame:
    """Export both lists as CSV files partitioned by list and site, and return the exported rows."""
    store = TableStore(spark, output_dir)
    feeds = read_feeds(spark, data_dir, run_date)
    lists = live_lists.both_lists(feeds)
    site_files.export(store, live_lists.with_descriptions(lists, feeds["item_listing"]))
    return site_files.read(store)
