"""Weekly lists of live finished goods and raw materials, and their inclusion rules.

Each job processes all weekly runs in ``data_dir`` unless ``run_date`` is specified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockscope.operators import campuses, finished_goods, live_lists, raw_materials
from stockscope.operators.relational import with_ref
from stockscope.sources.feeds import RunDate, read_feeds


def fg_universe(
    spark: SparkSession, data_dir: str, run_date: RunDate = None
) -> DataFrame:
    """Return finished goods with stock, orders, a forecast or a listing, per location."""
    return finished_goods.universe(read_feeds(spark, data_dir, run_date))


def fg_on_hand(
    spark: SparkSession, data_dir: str, run_date: RunDate = None
) -> DataFrame:
    """Return finished goods with positive net stock."""
    feeds = read_feeds(spark, data_dir, run_date)
    return with_ref(finished_goods.stocked_keys(feeds["stock_fg"]))


def fg_open_orders(
    spark: SparkSession, data_dir: str, run_date: RunDate = None
) -> DataFrame:
    """Return finished goods with positive net customer orders and branch transfers."""
    feeds = read_feeds(spark, data_dir, run_date)
    return with_ref(finished_goods.ordered(feeds["open_orders"]))


def fg_forecast(
    spark: SparkSession, data_dir: str, run_date: RunDate = None
) -> DataFrame:
    """Return finished goods with a positive net forecast over the run month and the next 11."""
    feeds = read_feeds(spark, data_dir, run_date)
    return with_ref(finished_goods.forecasted_keys(feeds["forecast"]))


def fg_active(
    spark: SparkSession, data_dir: str, run_date: RunDate = None
) -> DataFrame:
    """Return finished goods in the item listing."""
    feeds = read_feeds(spark, data_dir, run_date)
    return with_ref(finished_goods.listed(feeds["item_listing"]))


def fg_tiers(spark: SparkSession, data_dir: str, run_date: RunDate = None) -> DataFrame:
    """Flag the rules each live finished good matches and assign its tier from the first match."""
    return finished_goods.tiers(read_feeds(spark, data_dir, run_date))


def fg_campus_rollup(
    spark: SparkSession, data_dir: str, run_date: RunDate = None
) -> DataFrame:
    """Count live finished goods per location, per campus and overall."""
    feeds = read_feeds(spark, data_dir, run_date)
    return campuses.rollup(finished_goods.tiers(feeds), feeds["campus_map"])


def rm_universe(
    spark: SparkSession, data_dir: str, run_date: RunDate = None
) -> DataFrame:
    """Return raw materials with stock, label stock, dependent demand or a listing, per campus."""
    return raw_materials.universe(read_feeds(spark, data_dir, run_date))


def rm_stock(spark: SparkSession, data_dir: str, run_date: RunDate = None) -> DataFrame:
    """Return raw materials with positive net warehouse stock."""
    feeds = read_feeds(spark, data_dir, run_date)
    return with_ref(raw_materials.stocked(feeds["stock_rm"]), "campus")


def rm_label_stock(
    spark: SparkSession, data_dir: str, run_date: RunDate = None
) -> DataFrame:
    """Return labels in stock, rolled up from locations to campuses."""
    feeds = read_feeds(spark, data_dir, run_date)
    return with_ref(
        raw_materials.label_stock_keys(feeds["label_stock"], feeds["campus_map"]),
        "campus",
    )


def rm_on_hand(
    spark: SparkSession, data_dir: str, run_date: RunDate = None
) -> DataFrame:
    """Union the warehouse stock and label stock keys without deduplicating."""
    feeds = read_feeds(spark, data_dir, run_date)
    keys_df = raw_materials.on_hand(
        feeds["stock_rm"], feeds["label_stock"], feeds["campus_map"]
    )
    return with_ref(keys_df, "campus")


def rm_dependent_demand(
    spark: SparkSession, data_dir: str, run_date: RunDate = None
) -> DataFrame:
    """Return components with dependent demand in the next six months."""
    feeds = read_feeds(spark, data_dir, run_date)
    return with_ref(raw_materials.demand_keys(feeds["bom_demand"]), "campus")


def rm_active(
    spark: SparkSession, data_dir: str, run_date: RunDate = None
) -> DataFrame:
    """Return labels, packaging and ingredients in the item listing, rolled up to campuses."""
    feeds = read_feeds(spark, data_dir, run_date)
    return with_ref(
        raw_materials.listed(feeds["item_listing"], feeds["campus_map"]), "campus"
    )


def rm_tiers(spark: SparkSession, data_dir: str, run_date: RunDate = None) -> DataFrame:
    """Flag the rules each live raw material matches and assign its tier from the first match."""
    return raw_materials.tiers(read_feeds(spark, data_dir, run_date))


def listing_first_rows(
    spark: SparkSession, data_dir: str, run_date: RunDate = None
) -> DataFrame:
    """Deduplicate the item listing, keeping the entire first row for each location and item."""
    return live_lists.deduplicate_listing(
        read_feeds(spark, data_dir, run_date)["item_listing"]
    )


def universe_resplit_keys(
    spark: SparkSession, data_dir: str, run_date: RunDate = None
) -> DataFrame:
    """Re-split the keys of both live lists on punctuation for comparison with legacy output."""
    return live_lists.with_legacy_keys(
        live_lists.live_refs(read_feeds(spark, data_dir, run_date))
    )
