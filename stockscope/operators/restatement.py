"""Restate published weekly lists for late-arriving rows and maintain a change log."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockscope.functions.dates import delay_days, is_in_dates
from stockscope.functions.keys import make_ref
from stockscope.functions.numbers import exact_sum, strict_sum
from stockscope.operators import finished_goods, raw_materials
from stockscope.operators.live_lists import INPUT_TABLES, KEY
from stockscope.operators.publishing import (
    LIST_HISTORY_TABLE,
    WeekSizes,
    pending_weeks,
    record_input_sizes,
)
from stockscope.operators.relational import union_with_label, week_sizes
from stockscope.operators.sizing import bounded_tasks
from stockscope.sources import scratch
from stockscope.sources.feeds import Feeds
from stockscope.sources.quantities import (
    BALANCE_COLUMN,
    FORECAST_CASES_COLUMN,
    ORDER_CASES_COLUMNS,
)
from stockscope.sources.store import TableStore

MOVEMENTS_TABLE = "late_movements"


def presence_changes(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return each date (``known_on``) a key entered (``change`` 1) or left (-1) its week's list.

    Rows loaded on or before the snapshot date are assigned to that date. The rules are evaluated as
    running totals, so one pass over each key's dates avoids recomputing the lists for every day.
    """
    rule_window = Window.partitionBy(*KEY, "rule", "spelling").orderBy("known_on")
    all_parseable = F.bool_and(F.col("quantity").isNotNull()).over(rule_window)
    rule_satisfied = (all_parseable & (F.sum("quantity").over(rule_window) > 0)).cast(
        "int"
    )
    key_window = Window.partitionBy(*KEY).orderBy("known_on")
    return (
        _daily_rule_quantities(feeds)
        .repartition(*KEY)
        .withColumn("holds", rule_satisfied)
        .withColumn(
            "gained", F.col("holds") - F.lag("holds", default=0).over(rule_window)
        )
        .groupBy(*KEY, "known_on")
        .agg(F.sum("gained").alias("gained"))
        .withColumn("present", (F.sum("gained").over(key_window) > 0).cast("int"))
        .withColumn(
            "change", F.col("present") - F.lag("present", default=0).over(key_window)
        )
        .filter(F.col("change") != 0)
        .select(*KEY, "known_on", "change")
    )


def _daily_rule_quantities(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate the ``quantity`` loaded per day, key and rule; null for unparseable stock."""
    known_on = F.greatest(F.col("loaded_at").cast("date"), "snapshot_date").alias(
        "known_on"
    )

    def aggregate_daily(
        df: DataFrame, agg_expr: Column, key=finished_goods.KEY
    ) -> DataFrame:
        return df.groupBy(*key, known_on).agg(agg_expr.alias("quantity"))

    goods = {
        "stock": aggregate_daily(
            finished_goods.stock_rows(feeds["stock_fg"]), strict_sum(BALANCE_COLUMN)
        ),
        "orders": aggregate_daily(
            finished_goods.order_rows(feeds["open_orders"]),
            exact_sum(*ORDER_CASES_COLUMNS),
        ),
        "forecast": aggregate_daily(
            finished_goods.horizon_rows(feeds["forecast"]),
            exact_sum(FORECAST_CASES_COLUMN),
        ),
        "listed": aggregate_daily(
            finished_goods.listing_rows(feeds["item_listing"]), F.count("*")
        ),
    }
    lots = raw_materials.stock_rows(feeds["stock_rm"])
    lots = aggregate_daily(lots, strict_sum(BALANCE_COLUMN), raw_materials.KEY)
    # Material stock is netted separately for each raw spelling of a key.
    lots_with_spelling = lots.withColumn(
        "spelling", F.to_json(F.array("campus", "item"))
    )
    materials = {
        "stock": raw_materials.list_keys(
            raw_materials.canonical_keys(lots_with_spelling)
        )
    }
    for rule, rule_df in raw_materials.row_rules(feeds).items():
        materials[rule] = aggregate_daily(
            raw_materials.list_keys(rule_df), F.count("*")
        )
    kinds = {
        "FG": union_with_label("rule", goods),
        "RM": union_with_label("rule", materials),
    }
    return union_with_label("kind", kinds)


def restate(store: TableStore, feeds: Feeds) -> None:
    """Publish new weeks as of their snapshot date, then restate all weeks with late-arriving rows.

    The lists and the change log are updated in a single commit. Up-to-date weeks are skipped.
    """
    tables = [feeds[table] for table in INPUT_TABLES]
    sizes = pending_weeks(store, MOVEMENTS_TABLE, week_sizes(*tables))
    if store.has(MOVEMENTS_TABLE) and not sizes:
        return
    pending_feeds = feeds.in_weeks(sizes)
    with bounded_tasks(*(pending_feeds[table] for table in INPUT_TABLES)):
        changes = scratch.checkpoint(presence_changes(pending_feeds))

        unpublished = sizes.keys() - store.weeks(MOVEMENTS_TABLE)
        if unpublished or not store.has(MOVEMENTS_TABLE):
            on_time = (
                df.filter(is_in_dates(unpublished) & (delay_days() <= 0))
                for df in tables
            )
            initial_changes = changes.filter(
                F.col("known_on") == F.col("snapshot_date")
            )
            _publish(
                store,
                initial_changes,
                dict.fromkeys(unpublished, 0) | week_sizes(*on_time),
            )
        if stale_weeks := pending_weeks(store, MOVEMENTS_TABLE, sizes):
            _publish(store, changes, stale_weeks)


def _publish(store: TableStore, changes: DataFrame, sizes: WeekSizes) -> None:
    changes = changes.filter(is_in_dates(sizes))
    present_keys = (
        changes.groupBy(*KEY).agg(F.sum("change").alias("net")).filter(F.col("net") > 0)
    )
    lists = present_keys.select(*KEY, make_ref("location", "item").alias("ref"))
    movement = (
        F.when(F.col("change") > 0, "added").otherwise("withdrawn").alias("movement")
    )
    is_late = F.col("known_on") > F.col("snapshot_date")
    change_log = changes.filter(is_late).select(*KEY, "known_on", movement)
    with store.commit() as transaction:
        transaction.replace_weeks(LIST_HISTORY_TABLE, lists, sizes)
        transaction.replace_weeks(MOVEMENTS_TABLE, change_log, sizes)
        record_input_sizes(transaction, MOVEMENTS_TABLE, sizes)
