"""Planning reports that compare stock with demand.

Reports that accept ``run_date`` process all weekly runs in ``data_dir`` when it is omitted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockscope.operators import finished_goods, hindsight, lots, planning
from stockscope.sources.feeds import RunDate, read_feeds


def fg_zero_stock_orders_30_days(
    spark: SparkSession, data_dir: str, run_date: RunDate = None
) -> DataFrame:
    """Return out-of-stock finished goods with customer orders or transfers due within 30 days."""
    feeds = read_feeds(spark, data_dir, run_date)
    return planning.orders_due_without_stock(feeds["stock_fg"], feeds["open_orders"])


def fg_live_by_stale_orders(
    spark: SparkSession, data_dir: str, run_date: RunDate = None
) -> DataFrame:
    """Return finished goods whose only activity is order lines more than 30 days overdue."""
    feeds = read_feeds(spark, data_dir, run_date)
    return planning.live_by_stale_orders(
        finished_goods.tiers(feeds), feeds["open_orders"]
    )


def fg_runout_month(
    spark: SparkSession, data_dir: str, run_date: RunDate = None
) -> DataFrame:
    """Return the first month in which each finished good's cumulative forecast exceeds stock."""
    feeds = read_feeds(spark, data_dir, run_date)
    return planning.runout_month(feeds["stock_fg"], feeds["forecast"])


def rm_shortfall_by_month(
    spark: SparkSession, data_dir: str, run_date: RunDate = None
) -> DataFrame:
    """Return months when cumulative dependent demand exceeds campus material and label stock."""
    return planning.material_shortfall(read_feeds(spark, data_dir, run_date))


def stock_health_by_site(
    spark: SparkSession, data_dir: str, run_date: RunDate = None
) -> DataFrame:
    """Split each site's stock into needed, excess and idle, and compute the needed share."""
    return planning.stock_health(read_feeds(spark, data_dir, run_date))


def top_stock_without_demand(
    spark: SparkSession, data_dir: str, run_date: RunDate = None
) -> DataFrame:
    """Return each location's top ten finished goods with no orders or forecast, ranked by stock."""
    feeds = read_feeds(spark, data_dir, run_date)
    return planning.largest_idle_stock(finished_goods.stock_and_demand(feeds))


def stock_hold_shares(
    spark: SparkSession, data_dir: str, run_date: RunDate = None
) -> DataFrame:
    """Aggregate each key's stock by lot status to find keys that are live due to unusable stock."""
    return lots.hold_shares(read_feeds(spark, data_dir, run_date)["stock_lots"])


def lots_on_long_hold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lots on hold for 28 days or more, which keep a key live until released or scrapped."""
    return lots.long_holds(read_feeds(spark, data_dir)["stock_lots"])


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each key's forecast between consecutive weekly exports."""
    return planning.forecast_revisions(read_feeds(spark, data_dir)["forecast"])


def order_stock_allocation(
    spark: SparkSession, data_dir: str, run_date: RunDate = None
) -> DataFrame:
    """Allocate each location's stock to order lines by due date and report unfilled quantities."""
    feeds = read_feeds(spark, data_dir, run_date)
    return planning.allocate_stock(feeds["stock_fg"], feeds["open_orders"])


def campus_transfer_candidates(
    spark: SparkSession, data_dir: str, run_date: RunDate = None
) -> DataFrame:
    """Match each finished-good shortage to the same-campus location with the largest surplus."""
    feeds = read_feeds(spark, data_dir, run_date)
    return planning.transfer_candidates(
        feeds["stock_fg"], feeds["open_orders"], feeds["campus_map"]
    )


def stock_movement_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each key's opening stock, receipts, withdrawals and closing stock between exports."""
    return hindsight.stock_ledger(read_feeds(spark, data_dir)["stock_lots"])


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each weekly forecast's error against orders for completed months, per location."""
    feeds = read_feeds(spark, data_dir)
    return hindsight.forecast_accuracy(feeds["forecast"], feeds["open_orders"])
