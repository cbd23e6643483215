"""Reconcile the raw feeds against the health sheets and the status sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockscope.functions.keys import make_ref, normalize_ref
from stockscope.functions.numbers import as_doubles, exact_sum, or_zero
from stockscope.operators import finished_goods
from stockscope.operators.health import ACTIVE
from stockscope.operators.relational import membership_flags
from stockscope.sources.quantities import BALANCE_COLUMN, HEALTH_STOCK_COLUMNS

REF_KEY = ["snapshot_date", "kind", "ref"]


def list_differences(feed_lists: DataFrame, health_lists: DataFrame) -> DataFrame:
    """Return keys that are live in either the feed lists or the health lists, but not both."""
    membership = membership_flags(
        REF_KEY, {"feeds": feed_lists, "health": health_lists}
    )
    return membership.filter(
        F.col("ref").isNotNull() & (F.col("feeds") != F.col("health"))
    ).select(
        *REF_KEY, F.when(F.col("feeds"), "feeds").otherwise("health").alias("only_in")
    )


def stock_differences(stock_fg: DataFrame, health_fg: DataFrame) -> DataFrame:
    """Return finished goods whose total lot balance differs from the health sheet's stock."""
    key = list(finished_goods.KEY)
    lot_stock = (
        stock_fg.dropna(subset=key)
        .groupBy(*key)
        .agg(exact_sum(BALANCE_COLUMN).alias("lot_stock"))
    )
    sheet_stock = (
        health_fg.withColumnsRenamed({"loc": "location", "item_2": "item"})
        .dropna(subset=key)
        .groupBy(*key)
        .agg(exact_sum(*HEALTH_STOCK_COLUMNS).alias("sheet_stock"))
    )
    return (
        lot_stock.join(sheet_stock, key, "full")
        .withColumn("difference", or_zero("lot_stock") - or_zero("sheet_stock"))
        .filter(F.col("difference") != 0)
        .select(*key, *as_doubles("lot_stock", "sheet_stock", "difference"))
    )


def live_but_not_active(tiers: DataFrame, item_status: DataFrame) -> DataFrame:
    """Return keys with stock or demand but no active status row, with their reported status."""
    statuses = (
        item_status.withColumn("ref", normalize_ref("status_ref"))
        .groupBy(*REF_KEY)
        .agg(
            F.count("*").alias("status_rows"),
            F.min("status").alias("status"),
            F.bool_or(F.col("status") == ACTIVE).alias("is_active"),
        )
    )
    return (
        tiers.filter(F.col("tier") != "listed")
        .withColumn("ref", normalize_ref(make_ref("location", "item")))
        .join(statuses, REF_KEY, "left")
        .filter(~F.col("is_active").eqNullSafe(True))
        .select(*tiers.columns, or_zero("status_rows").alias("status_rows"), "status")
    )
