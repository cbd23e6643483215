"""Streaming jobs that incrementally maintain the live finished goods and raw materials lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockscope.functions.numbers import exact_sum, is_numeric, strict_sum
from stockscope.operators import finished_goods, raw_materials
from stockscope.operators.relational import append, union_with_label, with_ref
from stockscope.sources.quantities import (
    BALANCE_COLUMN,
    FORECAST_CASES_COLUMN,
    ORDER_CASES_COLUMNS,
)
from stockscope.streaming.job import AggregateJob


class FinishedGoodsListJob(AggregateJob):
    """Maintains live finished goods. A later negative or unparseable quantity can retract a key."""

    tables = ("stock_lots", "open_orders", "forecast", "item_listing")
    stored_table = "fg_list"
    key = finished_goods.KEY

    def aggregate(self) -> DataFrame:
        feeds = self.feeds
        dfs_by_rule = {
            "stock": finished_goods.stock_rows(feeds["stock_fg"]),
            "orders": finished_goods.order_rows(feeds["open_orders"]),
            "forecast": finished_goods.horizon_rows(feeds["forecast"]),
            "listed": finished_goods.listing_rows(feeds["item_listing"]),
        }
        rule = F.col("rule")
        all_balances_numeric = F.bool_and(
            (rule != "stock") | is_numeric(BALANCE_COLUMN)
        )
        is_live = (
            (all_balances_numeric & (exact_sum(BALANCE_COLUMN) > 0))
            | (exact_sum(*ORDER_CASES_COLUMNS) > 0)
            | (exact_sum(FORECAST_CASES_COLUMN) > 0)
            | F.bool_or(rule == "listed")
        )
        combined_df = union_with_label("rule", dfs_by_rule)
        return combined_df.groupBy(*self.key).agg(is_live.alias("is_live"))

    def result(self) -> DataFrame:
        return with_ref(self.stored.read().filter("is_live"))


class RawMaterialsListJob(AggregateJob):
    """Maintains live raw materials, using the campus map as a static lookup table.

    Stock is netted per raw key, before normalization. Each key therefore has one stored row per
    raw variant (``spelling``) in its lots, plus one with a null ``spelling`` for the other rules.
    A key is live if any of these rows is live.
    """

    tables = ("stock_lots", "label_stock", "bom_demand", "item_listing")
    lookups = ("campus_map",)
    stored_table = "rm_list"
    key = (*raw_materials.LIST_KEY, "spelling")

    def aggregate(self) -> DataFrame:
        lots_df = raw_materials.stock_rows(self.feeds["stock_rm"]).select(
            *raw_materials.KEY,
            F.to_json(F.array("campus", "item")).alias("spelling"),
            BALANCE_COLUMN,
        )
        dfs_by_rule = raw_materials.row_rules(self.feeds)
        rule_key_dfs = [df.select(*raw_materials.KEY) for df in dfs_by_rule.values()]
        combined_df = raw_materials.list_keys(
            append(raw_materials.canonical_keys(lots_df), *rule_key_dfs)
        )
        is_live = F.col("spelling").isNull() | F.coalesce(
            strict_sum(BALANCE_COLUMN) > 0, F.lit(False)
        )
        return combined_df.groupBy(*self.key).agg(is_live.alias("is_live"))

    def result(self) -> DataFrame:
        live_df = self.stored.read().filter("is_live")
        return with_ref(live_df.select(*raw_materials.LIST_KEY).distinct())
