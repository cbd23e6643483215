"""Jobs for the first-generation live lists and their rules, based on health and status sheets.

Each job processes all weekly runs in ``data_dir`` unless ``run_date`` is specified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockscope.operators import health
from stockscope.sources.feeds import RunDate, read_feeds


def health_fg_universe(
    spark: SparkSession, data_dir: str, run_date: RunDate = None
) -> DataFrame:
    """Return live finished goods according to the health and status sheets."""
    feeds = read_feeds(spark, data_dir, run_date)
    return health.fg_universe(feeds["health_fg"], feeds["status_fg"])


def health_fg_on_hand(
    spark: SparkSession, data_dir: str, run_date: RunDate = None
) -> DataFrame:
    """Return finished goods with stock on the health sheet, including stock on hold."""
    feeds = read_feeds(spark, data_dir, run_date)
    return health.fg_items(feeds["health_fg"], health.has_stock())


def health_fg_open_orders(
    spark: SparkSession, data_dir: str, run_date: RunDate = None
) -> DataFrame:
    """Return finished goods on the health sheet with no stock but orders in the next 28 days."""
    feeds = read_feeds(spark, data_dir, run_date)
    return health.fg_items(feeds["health_fg"], health.has_orders_only())


def health_fg_forecast(
    spark: SparkSession, data_dir: str, run_date: RunDate = None
) -> DataFrame:
    """Return finished goods with a 12-month forecast, no stock and either order measure at zero."""
    feeds = read_feeds(spark, data_dir, run_date)
    return health.fg_items(feeds["health_fg"], health.has_forecast_only())


def health_fg_active(
    spark: SparkSession, data_dir: str, run_date: RunDate = None
) -> DataFrame:
    """Return active finished goods, with one row per matching health row or one if unmatched."""
    feeds = read_feeds(spark, data_dir, run_date)
    return health.active_status_rows(feeds["health_fg"], "ref", feeds["status_fg"])


def health_rm_universe(
    spark: SparkSession, data_dir: str, run_date: RunDate = None
) -> DataFrame:
    """Return live raw materials according to the health and status sheets."""
    feeds = read_feeds(spark, data_dir, run_date)
    return health.rm_universe(feeds["health_rm"], feeds["status_rm"])


def health_rm_on_hand(
    spark: SparkSession, data_dir: str, run_date: RunDate = None
) -> DataFrame:
    """Return raw materials with stock on the health sheet, including stock on hold."""
    feeds = read_feeds(spark, data_dir, run_date)
    return health.rm_items(feeds["health_rm"], health.has_stock())


def health_rm_dependent_demand(
    spark: SparkSession, data_dir: str, run_date: RunDate = None
) -> DataFrame:
    """Return raw materials on the health sheet with no stock but demand in the next six months."""
    feeds = read_feeds(spark, data_dir, run_date)
    return health.rm_items(feeds["health_rm"], health.has_demand_only())


def health_rm_active(
    spark: SparkSession, data_dir: str, run_date: RunDate = None
) -> DataFrame:
    """Return active raw materials, with one row per matching health row or one if unmatched."""
    feeds = read_feeds(spark, data_dir, run_date)
    return health.active_status_rows(feeds["health_rm"], "loc_sku", feeds["status_rm"])


def health_universe_as_written(
    spark: SparkSession, data_dir: str, run_date: RunDate = None
) -> DataFrame:
    """Return both lists with only active keys and one null key, to compare with legacy output."""
    return health.legacy_lists(read_feeds(spark, data_dir, run_date))
