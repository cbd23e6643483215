"""Entry points that run each streaming job until it has processed all data in ``data_dir``.

Results and checkpoints are stored in ``output_dir``, which defaults to a new directory under the
session's ``spark.checkpoint.dir``. Rerunning a job with the same ``output_dir`` processes only rows
added since the previous run. To run a job continuously, use its job class directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockscope.streaming.intake import WorkbookIntake
from stockscope.streaming.live_lists import FinishedGoodsListJob, RawMaterialsListJob
from stockscope.streaming.monitors import HourlyLoadMonitor, UnlistedOrdersMonitor
from stockscope.streaming.registers import ListingRegistryJob, OrderBookJob
from stockscope.streaming.replay import replay


def stream_workbook_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest workbooks as they arrive, deduplicating by content and flagging corrupt files."""
    return replay(spark, WorkbookIntake, data_dir, output_dir)


def stream_fg_universe(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the list of live finished goods from its four feeds."""
    return replay(spark, FinishedGoodsListJob, data_dir, output_dir)


def stream_rm_universe(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the list of live raw materials from its four feeds."""
    return replay(spark, RawMaterialsListJob, data_dir, output_dir)


def stream_new_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Register each location and item once, with its class and the week it was first listed."""
    return replay(spark, ListingRegistryJob, data_dir, output_dir)


def stream_order_book(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest state of each order line as the weekly exports arrive."""
    return replay(spark, OrderBookJob, data_dir, output_dir)


def stream_unlisted_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Alert on ordered finished goods whose listing hasn't arrived within a day of the order."""
    return replay(spark, UnlistedOrdersMonitor, data_dir, output_dir)


def stream_hourly_load_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor the stock feed's volume, late rows and unparseable balances in hourly windows."""
    return replay(spark, HourlyLoadMonitor, data_dir, output_dir)
