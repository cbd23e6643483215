"""Jobs that run data quality checks on the feeds and reconcile the two methods.

Jobs with a ``run_date`` parameter process all weekly runs in ``data_dir`` when it is omitted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockscope.operators import audits, health, live_lists, reconciliation, spelling
from stockscope.operators.sizing import bounded_tasks
from stockscope.sources import scratch
from stockscope.sources.feeds import RunDate, read_feeds


def method_reconciliation(
    spark: SparkSession, data_dir: str, run_date: RunDate = None
) -> DataFrame:
    """Return keys that are live according to the raw feeds or the health sheets, but not both."""
    feeds = read_feeds(spark, data_dir, run_date)
    with bounded_tasks(
        *(feeds[name] for name in live_lists.INPUT_TABLES + health.INPUT_TABLES)
    ):
        lists = live_lists.live_refs(feeds), health.live_refs(feeds)
        return scratch.stage(reconciliation.list_differences(*lists))


def stock_reconciliation(
    spark: SparkSession, data_dir: str, run_date: RunDate = None
) -> DataFrame:
    """Return finished goods whose stock on the health sheet differs from the sum of their lots."""
    feeds = read_feeds(spark, data_dir, run_date)
    return reconciliation.stock_differences(feeds["stock_fg"], feeds["health_fg"])


def live_but_not_active(
    spark: SparkSession, data_dir: str, run_date: RunDate = None
) -> DataFrame:
    """Return keys with stock or demand that the status sheets don't mark as active."""
    feeds = read_feeds(spark, data_dir, run_date)
    return reconciliation.live_but_not_active(
        live_lists.combined_tiers(feeds), feeds["item_status"]
    )


def keys_lost_to_blanks(
    spark: SparkSession, data_dir: str, run_date: RunDate = None
) -> DataFrame:
    """Return stocked keys the stock rules drop only because a balance is blank or unparseable."""
    return audits.keys_lost_to_blanks(
        read_feeds(spark, data_dir, run_date)["stock_lots"]
    )


def campus_lookup_audit(
    spark: SparkSession, data_dir: str, run_date: RunDate = None
) -> DataFrame:
    """Return locations with missing, blank, duplicate or conflicting campus mappings."""
    return audits.campus_lookup_problems(read_feeds(spark, data_dir, run_date))


def number_profile(
    spark: SparkSession, data_dir: str, run_date: RunDate = None
) -> DataFrame:
    """Profile the raw feeds' quantity columns: blanks, unparseable values, signs and totals."""
    return audits.number_profile(read_feeds(spark, data_dir, run_date))


def status_conflicts(
    spark: SparkSession, data_dir: str, run_date: RunDate = None
) -> DataFrame:
    """Return keys with conflicting statuses within one week's status sheet."""
    return audits.status_conflicts(read_feeds(spark, data_dir, run_date)["item_status"])


def feed_arrival_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing or late exports by location, so gaps aren't mistaken for inactive items."""
    return audits.arrival_gaps(read_feeds(spark, data_dir))


def key_spelling_variants(
    spark: SparkSession, data_dir: str, run_date: RunDate = None
) -> DataFrame:
    """Return inconsistently spelled item codes, which split one item across multiple keys."""
    return spelling.spelling_variants(read_feeds(spark, data_dir, run_date))


def unlisted_item_matches(
    spark: SparkSession, data_dir: str, run_date: RunDate = None
) -> DataFrame:
    """Return stocked but unlisted finished goods, with listed codes at edit distance 1."""
    feeds = read_feeds(spark, data_dir, run_date)
    return spelling.unlisted_item_matches(feeds["stock_fg"], feeds["item_listing"])
