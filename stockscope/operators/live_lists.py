"""Combine the live lists of finished goods and raw materials."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockscope.functions.keys import PUNCTUATION_PATTERN, make_ref, split_key
from stockscope.operators import finished_goods, raw_materials
from stockscope.operators.relational import append, union_with_label
from stockscope.operators.skew import null_safe_join

# Weekly source tables for both lists.
INPUT_TABLES = (
    "stock_lots",
    "open_orders",
    "forecast",
    "item_listing",
    "label_stock",
    "bom_demand",
)
KEY = ("snapshot_date", "kind", "location", "item")


def combined_tiers(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return the keys of both lists with their ``kind`` and ``tier``."""
    tiers = {"FG": finished_goods.tiers(feeds), "RM": raw_materials.tiers(feeds)}
    return union_with_label("kind", tiers).select(*KEY, "tier")


def both_lists(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return the keys of both lists with their ``kind`` and ``ref``."""
    return combined_tiers(feeds).select(*KEY, make_ref("location", "item").alias("ref"))


def live_refs(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return week, ``kind`` and ``ref`` for both lists, leaving duplicates for callers to group."""
    ref = make_ref("location", "item").alias("ref")
    return append(
        *(
            keys.select("snapshot_date", F.lit(kind).alias("kind"), ref)
            for kind, apply_rules in (
                ("FG", finished_goods.rules),
                ("RM", raw_materials.rules),
            )
            for keys in apply_rules(feeds).values()
        )
    )


def with_legacy_keys(lists: DataFrame) -> DataFrame:
    """Map each ``ref`` to its key in the legacy output, which split keys on any punctuation.

    Both ``10_123-AB`` and ``10_123-CD`` were truncated to ``10_123`` and were not deduplicated.
    """
    refs = lists.select(
        "snapshot_date", "kind", F.col("ref").alias("source_ref")
    ).distinct()
    location, item = split_key("source_ref", PUNCTUATION_PATTERN)
    return refs.withColumns(
        {"location": location, "item": item, "ref": make_ref(location, item)}
    )


def deduplicate_listing(item_listing: DataFrame) -> DataFrame:
    """Keep the first listing row per week and key, with the original row count in ``copies``."""
    row_struct = F.struct(
        "row_id", "b_p", "item_number", "description", "mpf_or_line", "planner"
    )
    return (
        item_listing.groupBy(
            "snapshot_date", make_ref("b_p", "item_number").alias("ref")
        )
        .agg(
            F.min_by(row_struct, "row_id").alias("first"), F.count("*").alias("copies")
        )
        .select("snapshot_date", "ref", "first.*", "copies")
    )


def with_descriptions(lists: DataFrame, item_listing: DataFrame) -> DataFrame:
    """Join each key to its item's first non-empty description that week, from any location."""
    descriptions = (
        item_listing.filter(F.col("description") != "")
        .groupBy("snapshot_date", F.col("item_number").alias("item"))
        .agg(F.min_by("description", "row_id").alias("description"))
    )
    return null_safe_join(
        lists.select(*KEY), descriptions, ["snapshot_date", "item"], "left"
    )
