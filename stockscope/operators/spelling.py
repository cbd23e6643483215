"""Fuzzy matching of item codes to find likely spelling variants of the same item."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockscope.functions.keys import (
    MISSING_KEY_PART,
    normalize_code,
    fill_missing_key_part,
    sku_to_item,
)
from stockscope.operators import finished_goods
from stockscope.operators.relational import append
from stockscope.operators.skew import null_safe_join
from stockscope.sources import scratch


def spelling_variants(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Group codes differing only in punctuation, case or leading zeros; flag the most common."""
    codes = {
        "stock_lots": F.col("item"),
        "item_listing": F.col("item_number"),
        "label_stock": F.col("item_number"),
        "open_orders": sku_to_item("product_label_sku"),
        "forecast": sku_to_item("product_label_sku_code"),
    }
    occurrences = append(
        *(feeds[table].select(code.alias("spelling")) for table, code in codes.items())
    )
    spelling_counts = occurrences.groupBy("spelling").agg(
        normalize_code("spelling").alias("folded"), F.count("*").alias("row_count")
    )
    spellings = scratch.checkpoint(spelling_counts).filter(F.col("folded") != "")

    most_common = F.min(F.struct(-F.col("row_count"), "spelling"))["spelling"]
    variant_groups = (
        spellings.groupBy("folded")
        .agg(F.count("*").alias("variants"), most_common.alias("main"))
        .filter(F.col("variants") > 1)
    )
    return null_safe_join(spellings, variant_groups, ["folded"]).select(
        *spellings.columns, (F.col("spelling") == F.col("main")).alias("is_main")
    )


def one_edit_pairs(items: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return all (``item``, ``candidate``) pairs with a Levenshtein distance of exactly 1.

    Such codes share a prefix and suffix around a single gap, which holds one character in one code
    and a different character or nothing in the other. Joining on a hash of the prefix and suffix
    finds these pairs directly and avoids a cross join. Broadcasting is disabled because Spark would
    estimate both sides from their size before the gaps are exploded.
    """
    affixes_match = _prefix_and_suffix("item") == _prefix_and_suffix("candidate")
    return (
        _with_gaps(items, "item")
        .join(
            _with_gaps(candidates, "candidate").hint("merge"),
            ["gap", "before", "after"],
        )
        .filter((F.col("item") != F.col("candidate")) & affixes_match)
        .select("item", "candidate")
        .distinct()
    )


def _with_gaps(codes: DataFrame, code_col: str) -> DataFrame:
    """Explode each code to one row per gap of width 0 or 1, with its prefix and suffix lengths."""
    length = F.length(code_col)
    return (
        codes.select(code_col, F.explode(F.sequence(F.lit(0), length)).alias("before"))
        .withColumn("width", F.explode(F.lit([0, 1])))
        .select(
            code_col,
            "before",
            (length - F.col("before") - F.col("width")).alias("after"),
        )
        .filter(F.col("after") >= 0)
        .withColumn("gap", F.xxhash64(_prefix_and_suffix(code_col)))
    )


def _prefix_and_suffix(code_col: str) -> Column:
    return F.array(F.left(code_col, "before"), F.right(code_col, "after"))


def unlisted_item_matches(stock_fg: DataFrame, item_listing: DataFrame) -> DataFrame:
    """Return stocked goods unlisted at their location, with its listed codes at edit distance 1.

    Each distinct code is matched once, regardless of how many weeks and locations it occurs in.
    """
    join_key = list(finished_goods.KEY)
    listing = item_listing.select(
        "snapshot_date",
        fill_missing_key_part("b_p").alias("location"),
        F.col("item_number").alias("item"),
    )
    stocked = (
        finished_goods.stocked_keys(stock_fg)
        .select(*join_key)
        .filter(F.col("item") != MISSING_KEY_PART)
    )
    unlisted = scratch.checkpoint(
        stocked.join(listing.distinct(), join_key, "left_anti")
    )

    active = finished_goods.listing_rows(item_listing).select(
        "snapshot_date", "location", F.col("item").alias("candidate")
    )
    pairs = one_edit_pairs(
        unlisted.select("item").distinct(), active.select("candidate").distinct()
    )
    matches = unlisted.join(pairs, "item").join(active.distinct(), active.columns)
    return unlisted.join(matches, join_key, "left")
