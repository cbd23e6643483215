"""Apply the four rules that determine which raw materials are live at each campus.

The two stock exports zero-pad their codes, so their keys are normalized to canonical ids. This
happens after aggregation, so ``007`` and ``7`` are summed separately. Demand and listing keys are
not normalized.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockscope.functions.keys import (
    MISSING_KEY_PART,
    is_raw_material,
    fill_missing_key_part,
    split_key,
)
from stockscope.functions.numbers import canonical_id, to_numbers, strict_sum, to_number
from stockscope.operators import campuses
from stockscope.operators.relational import append, membership_flags, with_ref
from stockscope.sources.quantities import BALANCE_COLUMN, MONTHLY_DEMAND_COLUMNS

KEY = ("snapshot_date", "campus", "item")
LIST_KEY = ("snapshot_date", "location", "item")

# Planned material families: labels, packaging and ingredients.
LABELS = "LBL"
FAMILIES = (LABELS, "PKG", "ING")


def canonical_keys(df: DataFrame) -> DataFrame:
    """Normalize ``campus`` and ``item`` to canonical ids; non-numeric values become null."""
    return df.withColumns(
        {"campus": canonical_id("campus"), "item": canonical_id("item")}
    )


def list_keys(df: DataFrame) -> DataFrame:
    """Convert keys to the published format: the campus as ``location``, and ``NA`` for null."""
    return df.withColumns(
        {
            "location": fill_missing_key_part("campus"),
            "item": fill_missing_key_part("item"),
        }
    )


def stock_rows(stock_rm: DataFrame) -> DataFrame:
    """Return lots with their unnormalized keys."""
    return stock_rm.withColumns(
        {
            "campus": fill_missing_key_part("campus_no"),
            "item": fill_missing_key_part("item"),
        }
    )


def label_rows(label_stock: DataFrame, campus_lookup: DataFrame) -> DataFrame:
    """Return one row per label bin and campus of its location, with unnormalized keys."""
    bins = campuses.with_campus(
        label_stock.filter(F.col("mpf") == LABELS), "bp", campus_lookup
    )
    return bins.withColumns(
        {
            "campus": fill_missing_key_part("campus"),
            "item": fill_missing_key_part("item_number"),
        }
    )


def filled_label_rows(label_stock: DataFrame, campus_lookup: DataFrame) -> DataFrame:
    """Return the ``label_rows`` with positive stock. Bins are never netted against each other."""
    return label_rows(label_stock.filter(to_number("on_hand") > 0), campus_lookup)


def component_rows(bom_demand: DataFrame) -> DataFrame:
    """Return bill-of-materials rows with their unnormalized component keys."""
    campus, item = split_key("comp_ref")
    return bom_demand.withColumns({"campus": campus, "item": item})


def demand_rows(bom_demand: DataFrame) -> DataFrame:
    """Return the ``component_rows`` whose six monthly values are all numeric and sum above 0."""
    total_demand = reduce(add, to_numbers(bom_demand, *MONTHLY_DEMAND_COLUMNS))
    return component_rows(bom_demand.filter(total_demand > 0))


def listing_rows(item_listing: DataFrame, campus_lookup: DataFrame) -> DataFrame:
    """Return the listing rows of planned materials, once for each campus of their location."""
    is_planned = F.col("mpf_or_line").isin(*FAMILIES) & is_raw_material("item_number")
    planned_rows = campuses.with_campus(
        item_listing.filter(is_planned), "b_p", campus_lookup
    )
    return planned_rows.withColumns(
        {
            "campus": F.nullif("campus", F.lit(MISSING_KEY_PART)),
            "item": F.col("item_number"),
        }
    )


def stocked(stock_rm: DataFrame) -> DataFrame:
    """Return a canonical key per source key whose lot balances are all numeric and sum above 0."""
    totals = (
        stock_rows(stock_rm)
        .groupBy(*KEY)
        .agg(strict_sum(BALANCE_COLUMN).alias("on_hand"))
    )
    return canonical_keys(totals.filter(F.col("on_hand") > 0).select(*KEY))


def label_stock_keys(label_stock: DataFrame, campus_map: DataFrame) -> DataFrame:
    """Return a canonical key per source key with label stock in at least one bin."""
    bins = filled_label_rows(label_stock, campuses.build_lookup(campus_map))
    return canonical_keys(bins.select(*KEY).distinct())


def on_hand(
    stock_rm: DataFrame, label_stock: DataFrame, campus_map: DataFrame
) -> DataFrame:
    """Union ``stocked`` and ``label_stock_keys`` without deduplicating."""
    return append(stocked(stock_rm), label_stock_keys(label_stock, campus_map))


def demand_keys(bom_demand: DataFrame) -> DataFrame:
    """Return a key for each ``comp_ref`` with demand from any parent in the next six months."""
    component_refs = (
        demand_rows(bom_demand).select("snapshot_date", "comp_ref").distinct()
    )
    return component_rows(component_refs).select(*KEY)


def listed(item_listing: DataFrame, campus_map: DataFrame) -> DataFrame:
    """Return the distinct keys of labels, packaging and ingredients in the item listing."""
    return (
        listing_rows(item_listing, campuses.build_lookup(campus_map))
        .select(*KEY)
        .distinct()
    )


def row_rules(feeds: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Map each row-level rule's flag name to the rows that satisfy it."""
    campus_lookup = campuses.build_lookup(feeds["campus_map"])
    return {
        "has_labels": canonical_keys(
            filled_label_rows(feeds["label_stock"], campus_lookup)
        ),
        "has_demand": demand_rows(feeds["bom_demand"]),
        "is_listed": listing_rows(feeds["item_listing"], campus_lookup),
    }


def rules(feeds: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Map each rule's flag name to the list keys that satisfy it, including duplicates."""
    rule_matches = {"has_stock": stocked(feeds["stock_rm"]), **row_rules(feeds)}
    return {flag: list_keys(df) for flag, df in rule_matches.items()}


def tiers(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return every live key with a flag per rule and its ``tier``: stock, demand or listed."""
    tier = (
        F.when(F.col("has_stock") | F.col("has_labels"), "stock")
        .when(F.col("has_demand"), "demand")
        .otherwise("listed")
    )
    return membership_flags(LIST_KEY, rules(feeds)).withColumn("tier", tier)


def universe(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return the live raw materials: every key that satisfies at least one rule."""
    return with_ref(tiers(feeds))
