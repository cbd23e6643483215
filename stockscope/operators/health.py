"""The first-generation method, based on pre-aggregated health sheets and status sheets.

Health rules are evaluated per row, without aggregation. Unparseable values fail every comparison,
so a row with unparseable or negative stock matches none of the three health rules.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockscope.functions.keys import normalize_ref, split_key
from stockscope.functions.numbers import row_total, to_number
from stockscope.operators.relational import append, union_with_label
from stockscope.operators.skew import repeat_rows
from stockscope.sources.quantities import (
    HEALTH_DEMAND_COLUMN,
    HEALTH_FORECAST_COLUMNS,
    HEALTH_ORDER_COLUMNS,
    HEALTH_STOCK_COLUMNS,
)

# Weekly source tables for the finished goods (FG) and raw materials (RM) lists.
INPUT_TABLES = ("health_fg", "health_rm", "item_status")

# The only status that marks a key as live.
ACTIVE = "ACTIVE"


def has_stock() -> Column:
    """Match rows where usable and on-hold stock sum to more than 0."""
    return row_total(*HEALTH_STOCK_COLUMNS) > 0


def has_orders_only() -> Column:
    """Match rows with no stock but with customer or manufacturing orders in the next 28 days."""
    return _has_no_stock() & _has_orders()


def has_forecast_only() -> Column:
    """Match rows with no stock, either order measure at 0, and a forecast in the next 12 months."""
    return _has_no_stock() & _has_forecast_and_zero_order_measure()


def has_demand_only() -> Column:
    """Match rows with no stock but with dependent demand in the next six months."""
    return _has_no_stock() & (to_number(HEALTH_DEMAND_COLUMN) > 0)


def _has_no_stock() -> Column:
    return row_total(*HEALTH_STOCK_COLUMNS) == 0


def _has_orders() -> Column:
    customer, manufacturing = map(to_number, HEALTH_ORDER_COLUMNS)
    return (customer > 0) | (manufacturing > 0)


def _has_forecast_and_zero_order_measure() -> Column:
    customer, manufacturing = map(to_number, HEALTH_ORDER_COLUMNS)
    sales, production = map(to_number, HEALTH_FORECAST_COLUMNS)
    return ((customer == 0) | (manufacturing == 0)) & ((sales > 0) | (production > 0))


def _fg_is_live() -> Column:
    return has_stock() | (
        _has_no_stock() & (_has_orders() | _has_forecast_and_zero_order_measure())
    )


def _rm_is_live() -> Column:
    return has_stock() | has_demand_only()


def fg_items(health_fg: DataFrame, rule: Column) -> DataFrame:
    """Return distinct finished goods matching ``rule``, using the health sheet's identifiers."""
    items = health_fg.filter(rule).select(
        "snapshot_date", "loc", "campus", "item_2", "base"
    )
    return items.distinct()


def rm_items(health_rm: DataFrame, rule: Column) -> DataFrame:
    """Return distinct raw materials matching ``rule``, with the key split into site and item."""
    site, item = split_key("loc_sku")
    items = health_rm.filter(rule).select(
        "snapshot_date", site.alias("loc"), item.alias("item_2")
    )
    return items.distinct()


def status_rows(item_status: DataFrame) -> DataFrame:
    """Return rows with a non-null key and status, adding the normalized key as ``ref``."""
    valid_rows = item_status.filter(
        F.col("status_ref").isNotNull() & F.col("status").isNotNull()
    )
    return valid_rows.withColumn("ref", normalize_ref("status_ref"))


def _normalized_refs(df: DataFrame, key_col: str) -> DataFrame:
    return df.select("snapshot_date", normalize_ref(key_col).alias("ref"))


def _active_refs(status: DataFrame) -> DataFrame:
    return _normalized_refs(status.filter(F.col("status") == ACTIVE), "status_ref")


def active_status_rows(health: DataFrame, key_col: str, status: DataFrame) -> DataFrame:
    """Return each active status row once per matching health row, or once if unmatched.

    Rows are replicated from per-key counts to avoid a many-to-many join on hot keys.
    """
    refs = union_with_label(
        "sheet",
        {"health": _normalized_refs(health, key_col), "status": _active_refs(status)},
    )
    health_count = F.count_if(F.col("sheet") == "health")
    active_count = F.count_if(F.col("sheet") == "status")
    counts = refs.groupBy("snapshot_date", "ref").agg(
        (active_count * F.greatest(health_count, F.lit(1))).alias("copies")
    )
    return repeat_rows(counts, "copies")


def _fg_refs(health_fg: DataFrame, status_fg: DataFrame) -> DataFrame:
    return append(
        _normalized_refs(health_fg.filter(_fg_is_live()), "ref"),
        _active_refs(status_fg),
    )


def _rm_refs(health_rm: DataFrame, status_rm: DataFrame) -> DataFrame:
    return append(
        _normalized_refs(health_rm.filter(_rm_is_live()), "loc_sku"),
        _active_refs(status_rm),
    )


def fg_universe(health_fg: DataFrame, status_fg: DataFrame) -> DataFrame:
    """Return finished goods that match a health rule or are marked active."""
    return _fg_refs(health_fg, status_fg).distinct()


def rm_universe(health_rm: DataFrame, status_rm: DataFrame) -> DataFrame:
    """Return raw materials that match a health rule or are marked active."""
    return _rm_refs(health_rm, status_rm).distinct()


def live_refs(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return both lists' week, ``kind`` and ``ref``, leaving deduplication to the caller."""
    refs_by_kind = {
        "FG": _fg_refs(feeds["health_fg"], feeds["status_fg"]),
        "RM": _rm_refs(feeds["health_rm"], feeds["status_rm"]),
    }
    return union_with_label("kind", refs_by_kind).select("snapshot_date", "kind", "ref")


def both_lists(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return the deduplicated union of both first-generation lists, labeled by ``kind``."""
    return live_refs(feeds).distinct()


def legacy_lists(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Reproduce the legacy output for both lists, which lost the keys matched by health rules.

    In that output, only active keys had a ``ref`` when the rule results were unioned. All other
    rows were deduplicated to one row per week with a null ``ref``.
    """

    def union_with_active_refs(live_rows: DataFrame, status: DataFrame) -> DataFrame:
        return append(live_rows.select("snapshot_date"), _active_refs(status))

    refs_by_kind = {
        "FG": union_with_active_refs(
            feeds["health_fg"].filter(_fg_is_live()), feeds["status_fg"]
        ),
        "RM": union_with_active_refs(
            feeds["health_rm"].filter(_rm_is_live()), feeds["status_rm"]
        ),
    }
    return (
        union_with_label("kind", refs_by_kind)
        .select("snapshot_date", "kind", "ref")
        .distinct()
    )
