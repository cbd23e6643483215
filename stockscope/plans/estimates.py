"""Approximate aggregation and sampling jobs.

Each job processes all weekly runs in ``data_dir`` unless ``run_date`` is specified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockscope.operators import estimates, finished_goods
from stockscope.sources.feeds import RunDate, read_feeds


def approx_distinct_items(
    spark: SparkSession, data_dir: str, run_date: RunDate = None
) -> DataFrame:
    """Estimate distinct forecast item and customer counts per location, weekly and overall."""
    return estimates.distinct_items_and_customers(
        read_feeds(spark, data_dir, run_date)["forecast"]
    )


def approx_balance_quantiles(
    spark: SparkSession, data_dir: str, run_date: RunDate = None
) -> DataFrame:
    """Estimate lot balance quantiles per site as a baseline for outlier detection."""
    return estimates.balance_quantiles(
        read_feeds(spark, data_dir, run_date)["stock_lots"]
    )


def approx_heavy_forecast_keys(
    spark: SparkSession, data_dir: str, run_date: RunDate = None
) -> DataFrame:
    """Return the locations, SKUs and customers that account for at least 0.5% of forecast rows."""
    return estimates.forecast_heavy_hitters(
        read_feeds(spark, data_dir, run_date)["forecast"]
    )


def stock_count_sample(
    spark: SparkSession, data_dir: str, run_date: RunDate = None
) -> DataFrame:
    """A repeatable 5% sample of each location's stocked finished goods, for the physical count."""
    feeds = read_feeds(spark, data_dir, run_date)
    return estimates.sample_for_stock_count(
        finished_goods.stocked_keys(feeds["stock_fg"])
    )
