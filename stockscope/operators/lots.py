"""Lot-level reports on the FG and RM sheets of the inventory workbook."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockscope.functions.keys import fill_missing_key_part
from stockscope.functions.numbers import (
    as_doubles,
    exact_sum,
    or_zero,
    ratio,
    strict_sum,
)
from stockscope.operators.skew import null_safe_join
from stockscope.sources.quantities import BALANCE_COLUMN

KEY = ("snapshot_date", "sheet", "site", "item")

# Maps each lowercase lot status to its reporting bucket.
BUCKETS = {"usable": "usable", "soft hold": "soft_hold", "hard hold": "hard_hold"}
OTHER_BUCKET = "unclassified"
LONG_HOLD_DAYS = 28


def with_site(stock_lots: DataFrame) -> DataFrame:
    """Return FG and RM lots with unnormalized keys; ``site`` is the FG location or RM campus."""
    site = F.when(F.col("sheet") == "FG", F.col("location")).otherwise(
        F.col("campus_no")
    )
    return stock_lots.filter(F.col("sheet").isin("FG", "RM")).withColumns(
        {"site": fill_missing_key_part(site), "item": fill_missing_key_part("item")}
    )


def with_bucket(stock_lots: DataFrame) -> DataFrame:
    """Map each lot's status to a ``bucket``, ignoring case and surrounding spaces."""
    bucket_map = F.create_map(
        *(F.lit(text) for entry in BUCKETS.items() for text in entry)
    )
    bucket = F.try_element_at(bucket_map, F.lower(F.trim("lot_status")))
    return stock_lots.withColumn("bucket", F.coalesce(bucket, F.lit(OTHER_BUCKET)))


def hold_shares(stock_lots: DataFrame) -> DataFrame:
    """Return each stocked key's balance by lot status and the share that is on hold."""
    bucket_names = [*BUCKETS.values(), OTHER_BUCKET]
    balances = (
        with_bucket(with_site(stock_lots))
        .groupBy(*KEY, "bucket")
        .agg(exact_sum(BALANCE_COLUMN).alias("balance"))
        .groupBy(*KEY)
        .agg(
            *(
                or_zero(F.max(F.when(F.col("bucket") == name, F.col("balance")))).alias(
                    name
                )
                for name in bucket_names
            )
        )
    )
    held_balance = F.col("soft_hold") + F.col("hard_hold")
    total_balance = held_balance + F.col("usable") + F.col(OTHER_BUCKET)
    return balances.filter(total_balance > 0).select(
        *KEY,
        *as_doubles(*bucket_names),
        ratio(held_balance, total_balance).alias("held_share"),
    )


def long_holds(stock_lots: DataFrame, min_days: int = LONG_HOLD_DAYS) -> DataFrame:
    """Return lots in the latest run that have been on soft or hard hold for at least ``min_days``.

    A hold starts at the first run that reports it after the lot last had any other status. Runs
    that omit the lot, for example because its site sent no data, don't interrupt a hold.

    Only lots that contribute to keeping their key live are returned: the lot's balance is positive
    and its key meets the stock rule (all lot balances are numeric and their sum is positive).
    """
    lot_key = ("lot_id", "item", "site", "sheet")
    weekly_lots = (
        with_bucket(with_site(stock_lots.filter(F.col("lot_id").isNotNull())))
        .groupBy(*lot_key, "snapshot_date")
        .agg(
            F.bool_and(F.col("bucket").isin("soft_hold", "hard_hold")).alias("is_held"),
            F.bool_or(F.col("bucket") == "hard_hold").alias("is_hard_hold"),
            exact_sum(BALANCE_COLUMN).cast("double").alias("balance"),
        )
    )
    run_date = F.col("snapshot_date")
    latest_first_window = Window.partitionBy(*lot_key).orderBy(F.desc(run_date))
    ongoing_hold_date = F.when(
        F.bool_and("is_held").over(latest_first_window), run_date
    )
    latest_run = stock_lots.select(F.max(run_date)).scalar()
    stocked_keys = (
        with_site(stock_lots.filter(run_date == latest_run))
        .groupBy(*KEY)
        .agg(strict_sum(BALANCE_COLUMN).alias("on_hand"))
        .filter(F.col("on_hand") > 0)
    )
    held_lots = (
        weekly_lots.withColumn("held_since", ongoing_hold_date)
        .withColumn(
            "held_since", F.min("held_since").over(Window.partitionBy(*lot_key))
        )
        .withColumn("days_held", F.datediff(run_date, "held_since"))
        .filter(
            (run_date == latest_run)
            & (F.col("days_held") >= min_days)
            & (F.col("balance") > 0)
        )
        .select(*KEY, "lot_id", "is_hard_hold", "balance", "held_since", "days_held")
    )
    return null_safe_join(held_lots, stocked_keys, KEY, "left_semi")
