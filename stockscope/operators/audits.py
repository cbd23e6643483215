"""Data quality checks that show where invalid or missing data affects the lists."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockscope.functions.dates import delay_days
from stockscope.functions.numbers import exact_sum, is_numeric, to_double
from stockscope.operators import lots
from stockscope.operators.health import ACTIVE, status_rows
from stockscope.operators.relational import union_with_label
from stockscope.operators.skew import broadcast_if_small, null_safe_join
from stockscope.sources import scratch
from stockscope.sources.quantities import (
    BALANCE_COLUMN,
    FORECAST_CASES_COLUMN,
    ORDER_CASES_COLUMNS,
)

LOCATION_COLUMNS = {
    "stock_lots": "location",
    "open_orders": "location",
    "item_listing": "b_p",
    "label_stock": "bp",
}
CAMPUS_LEVEL_FEEDS = ("label_stock", "item_listing")
QUANTITY_TABLES = {
    BALANCE_COLUMN: "stock_lots",
    **dict.fromkeys(ORDER_CASES_COLUMNS, "open_orders"),
    FORECAST_CASES_COLUMN: "forecast",
    "on_hand": "label_stock",
}


def keys_lost_to_blanks(stock_lots_df: DataFrame) -> DataFrame:
    """Return keys that would count as stocked if blank or unparseable balances were ignored."""
    return (
        lots.with_site(stock_lots_df)
        .groupBy(*lots.KEY)
        .agg(
            F.count("*").alias("lot_rows"),
            F.count_if(~is_numeric(BALANCE_COLUMN)).alias("unreadable_rows"),
            exact_sum(BALANCE_COLUMN).cast("double").alias("readable_balance"),
        )
        .filter((F.col("unreadable_rows") > 0) & (F.col("readable_balance") > 0))
    )


def _union_feed_locations(
    feeds: Mapping[str, DataFrame], *feed_names: str
) -> DataFrame:
    locations_by_feed = {
        name: feeds[name].select(
            "snapshot_date",
            "loaded_at",
            F.col(LOCATION_COLUMNS[name]).alias("location"),
        )
        for name in feed_names
    }
    return union_with_label("feed", locations_by_feed)


def campus_lookup_problems(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return locations that the campus lookup drops or duplicates, with affected row counts."""
    feed_counts_df = (
        _union_feed_locations(feeds, *CAMPUS_LEVEL_FEEDS)
        .groupBy("snapshot_date", "feed", "location")
        .agg(F.count("*").alias("feed_rows"))
    )
    map_stats_df = (
        feeds["campus_map"]
        .groupBy("location")
        .agg(
            F.count("*").alias("map_rows"),
            F.count("campus").alias("filled_rows"),
            (F.min("campus") != F.max("campus")).alias("campuses_differ"),
        )
    )
    map_rows = F.col("map_rows")
    filled_rows = F.col("filled_rows")
    problem = (
        F.when(map_rows.isNull(), "unmapped")
        .when(
            F.col("campuses_differ") | filled_rows.between(1, map_rows - 1), "ambiguous"
        )
        .when(filled_rows == 0, "blank_campus")
        .when(map_rows > 1, "repeated")
    )
    return (
        null_safe_join(feed_counts_df, map_stats_df, ["location"], "left")
        .select(
            "snapshot_date",
            "feed",
            "location",
            problem.alias("problem"),
            F.coalesce(map_rows, F.lit(0)).alias("map_rows"),
            "feed_rows",
        )
        .filter(F.col("problem").isNotNull())
    )


def arrival_gaps(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Classify each feed, week and location as missing, late, partly late or on time.

    Only locations that are in the campus map and appear in the feed at least once are included.
    """
    arrivals_df = scratch.checkpoint(
        _union_feed_locations(feeds, *LOCATION_COLUMNS)
        .groupBy("snapshot_date", "feed", "location")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(delay_days() > 0).alias("late_rows"),
            F.max(delay_days()).alias("max_delay_days"),
        )
    )
    weeks_df = arrivals_df.groupBy("feed").agg(
        F.collect_set("snapshot_date").alias("weeks")
    )
    known_locations_df = broadcast_if_small(feeds["campus_map"].select("location"))
    expected_df = (
        arrivals_df.join(known_locations_df, "location", "left_semi")
        .select("feed", "location")
        .distinct()
        .join(weeks_df, "feed")
        .select(F.explode("weeks").alias("snapshot_date"), "feed", "location")
    )
    state = (
        F.when(F.col("row_count") == 0, "missing")
        .when(F.col("late_rows") == F.col("row_count"), "late")
        .when(F.col("late_rows") > 0, "partly_late")
        .otherwise("on_time")
    )
    return (
        expected_df.join(arrivals_df, expected_df.columns, "left")
        .fillna(0, ["row_count", "late_rows"])
        .withColumn("state", state)
    )


def number_profile(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each quantity column by week: blanks, unparseable values, signs, range and total."""
    values_by_column = {
        column: feeds[table].select("snapshot_date", F.col(column).alias("text"))
        for column, table in QUANTITY_TABLES.items()
    }
    number = F.col("number")
    return (
        union_with_label("column_name", values_by_column)
        .withColumn("number", to_double("text"))
        .groupBy("snapshot_date", "column_name")
        .agg(
            (F.count("*") - F.count("text")).alias("blanks"),
            (F.count("text") - F.count(number)).alias("unreadable"),
            F.count_if(number < 0).alias("negatives"),
            F.count_if(number == 0).alias("zeros"),
            F.count_if(number > 0).alias("positives"),
            F.min(number).alias("lowest"),
            F.max(number).alias("highest"),
            F.when(F.count(number) > 0, exact_sum("text").cast("double")).alias(
                "total"
            ),
        )
    )


def status_conflicts(item_status_df: DataFrame) -> DataFrame:
    """Return keys with more than one distinct status in the same week's status sheet."""
    return (
        status_rows(item_status_df)
        .groupBy("snapshot_date", "kind", "ref")
        .agg(
            F.sort_array(F.collect_set("status")).alias("found"),
            F.count("*").alias("rows"),
        )
        .filter(F.size("found") > 1)
        .select(
            "snapshot_date",
            "kind",
            "ref",
            F.array_join("found", "|").alias("statuses"),
            F.col("rows").alias("status_rows"),
            F.array_contains("found", ACTIVE).alias("any_active"),
        )
    )
