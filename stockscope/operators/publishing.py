"""Incrementally load weekly runs into stored tables. Each step is one commit and safe to retry."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockscope.functions.dates import is_in_dates
from stockscope.operators import history, live_lists
from stockscope.operators.relational import run_dates, week_sizes
from stockscope.sources.feeds import Feeds, InputError
from stockscope.sources.store import Transaction, TableStore

LIST_HISTORY_TABLE = "live_lists"
MASTER_TABLE = "live_item_master"
STATUS_HISTORY_TABLE = "item_status_history"
_LATEST_LISTS_TABLE = f"{MASTER_TABLE}.latest_lists"

# Input row count per week, used to detect late-arriving rows.
WeekSizes = Mapping[date, int]


def pending_weeks(
    store: TableStore, table: str, row_counts: WeekSizes
) -> dict[date, int]:
    """Return the weeks that are new to the table or have gained input rows, oldest first."""
    recorded_counts = store.note(f"{table}.input_rows", {})
    return {
        week: count
        for week, count in sorted(row_counts.items())
        if count > recorded_counts.get(str(week), -1)
    }


def record_input_sizes(txn: Transaction, table: str, row_counts: WeekSizes) -> None:
    """Record these weeks and their input row counts in the table's metadata."""
    note_key = f"{table}.input_rows"
    recorded_counts = txn.state["notes"].get(note_key, {})
    txn.note(
        note_key,
        recorded_counts | {str(week): count for week, count in row_counts.items()},
    )
    txn.record_weeks(table, row_counts)


def publish_lists(store: TableStore, feeds: Feeds, row_counts: WeekSizes) -> None:
    """Write both live lists to the history table, overwriting the given weeks."""
    with store.commit() as txn:
        txn.replace_weeks(
            LIST_HISTORY_TABLE,
            live_lists.both_lists(feeds.in_weeks(row_counts)),
            row_counts,
        )
        record_input_sizes(txn, LIST_HISTORY_TABLE, row_counts)


def publish_next_weeks(
    store: TableStore, feeds: Feeds, row_counts: WeekSizes, batch_size: int
) -> int:
    """Publish the oldest ``batch_size`` pending weeks and return the number still pending."""
    pending = list(pending_weeks(store, LIST_HISTORY_TABLE, row_counts).items())
    if pending or not store.has(LIST_HISTORY_TABLE):
        publish_lists(store, feeds, dict(pending[:batch_size]))
    return len(pending[batch_size:])


def list_sizes(lists: DataFrame) -> DataFrame:
    """Count keys, distinct locations and distinct items per week and kind."""
    return lists.groupBy("snapshot_date", "kind").agg(
        F.count("*").alias("live_keys"),
        F.count_distinct("location").alias("locations"),
        F.count_distinct("item").alias("distinct_items"),
    )


def weeks_for_master(store: TableStore, row_counts: WeekSizes) -> dict[date, int]:
    """Return the weeks to merge into the master: new weeks, or all if a merged week gained rows.

    The master only counts each key's weeks, so reprocessing a merged week requires a full rebuild.
    """
    pending = pending_weeks(store, MASTER_TABLE, row_counts)
    if pending.keys().isdisjoint(store.weeks(MASTER_TABLE)):
        return pending
    _require_merged_weeks(store, MASTER_TABLE, row_counts)
    return dict(row_counts)


def merge_master(store: TableStore, lists: DataFrame, row_counts: WeekSizes) -> None:
    """Merge the given weeks of the lists into the master table, skipping up-to-date weeks."""
    weeks = weeks_for_master(store, row_counts)
    if store.has(MASTER_TABLE) and not weeks:
        return
    is_incremental = store.has(MASTER_TABLE) and weeks.keys().isdisjoint(
        store.weeks(MASTER_TABLE)
    )
    new_lists = lists.filter(is_in_dates(weeks))
    # The latest non-empty week of the lists determines which keys are live.
    previous_latest = map(
        date.fromisoformat,
        store.note(_LATEST_LISTS_TABLE, []) if is_incremental else [],
    )
    latest = sorted([*previous_latest, *run_dates(new_lists)])[-1:]
    merged = history.merge_into_master(
        store.read(MASTER_TABLE) if is_incremental else None, new_lists, latest
    )
    with store.commit() as txn:
        txn.replace(MASTER_TABLE, merged)
        txn.note(_LATEST_LISTS_TABLE, list(map(str, latest)))
        record_input_sizes(txn, MASTER_TABLE, weeks)


def merge_statuses(
    store: TableStore, item_status: DataFrame, row_counts: WeekSizes
) -> None:
    """Merge the given weeks of the status sheets into the status history table.

    Out-of-order rows can split a stored version, and versions don't record the individual weeks
    they span. In that case the history is rebuilt, which requires ``item_status`` to still contain
    all previously merged weeks.
    """
    weeks = pending_weeks(store, STATUS_HISTORY_TABLE, row_counts)
    stored_history = (
        store.read(STATUS_HISTORY_TABLE) if store.has(STATUS_HISTORY_TABLE) else None
    )
    if stored_history is not None and not weeks:
        return
    merged_weeks = store.weeks(STATUS_HISTORY_TABLE)
    if merged_weeks and min(weeks) <= merged_weeks[-1]:
        available_counts = week_sizes(item_status)
        _require_merged_weeks(store, STATUS_HISTORY_TABLE, available_counts)
        stored_history = None
        weeks = {week: available_counts[week] for week in merged_weeks} | weeks
    merged = history.merge_status_history(
        stored_history, item_status.filter(is_in_dates(weeks))
    )
    with store.commit() as txn:
        txn.replace(STATUS_HISTORY_TABLE, merged)
        record_input_sizes(txn, STATUS_HISTORY_TABLE, weeks)


def plan_merge_batches(
    store: TableStore, table: str, row_counts: WeekSizes
) -> list[WeekSizes]:
    """Return a batch of all weeks, preceded by the backlog if the table lacks the latest week."""
    backlog = {
        week: count for week, count in row_counts.items() if week != max(row_counts)
    }
    return (
        [backlog, row_counts]
        if backlog and max(row_counts) not in store.weeks(table)
        else [row_counts]
    )


def _require_merged_weeks(store: TableStore, table: str, row_counts: WeekSizes) -> None:
    recorded_counts = store.note(f"{table}.input_rows", {})
    incomplete = [
        week
        for week, count in recorded_counts.items()
        if row_counts.get(date.fromisoformat(week), 0) < count
    ]
    if incomplete:
        raise InputError(
            f"late rows need {table} rebuilt, but the input lacks {', '.join(incomplete)}"
        )
