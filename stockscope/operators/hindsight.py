"""Derive stock movements and forecast accuracy by comparing successive weekly exports."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockscope.functions.dates import month_id
from stockscope.functions.keys import fill_missing_key_part
from stockscope.functions.numbers import (
    as_doubles,
    canonical_id,
    exact_sum,
    is_numeric,
    or_zero,
    ratio,
    to_double,
    to_number,
)
from stockscope.operators import finished_goods
from stockscope.operators.relational import append, run_dates
from stockscope.operators.sizing import bounded_tasks
from stockscope.operators.skew import broadcast_if_small, null_safe_join
from stockscope.sources import scratch
from stockscope.sources.quantities import BALANCE_COLUMN, FORECAST_CASES_COLUMN

WEEK = "snapshot_date"


def _sum_or_zero(value: Column | str, name: str) -> Column:
    return or_zero(F.sum(value)).alias(name)


def stock_ledger(stock_lots: DataFrame) -> DataFrame:
    """Compute ``received`` and ``drawn`` per key since the site's previous export of that sheet.

    Lots are tracked by ID. Changes to lots with no ID, or an unparseable balance on either date,
    are ``unexplained``. Together the three amounts reconcile ``opening`` to ``closing``.
    """
    with bounded_tasks(stock_lots):
        return scratch.stage(_build_ledger(stock_lots))


def _build_ledger(stock_lots: DataFrame) -> DataFrame:
    site = F.when(F.col("sheet") == "FG", F.col("location")).otherwise(
        F.col("campus_no")
    )
    df = stock_lots.filter(F.col("sheet").isin("FG", "RM"))
    df = df.withColumns(
        {"site": fill_missing_key_part(site), "item": fill_missing_key_part("item")}
    )
    export_key = [WEEK, "sheet", "site"]
    window = Window.partitionBy("sheet", "site").orderBy(WEEK)
    adjacent_dates = {
        "before": F.lag(WEEK).over(window),
        "after": F.lead(WEEK).over(window),
    }
    calendar = scratch.checkpoint(
        df.select(*export_key).distinct().withColumns(adjacent_dates)
    )
    lots = df.groupBy(*export_key, "item", "lot_id").agg(
        exact_sum(BALANCE_COLUMN).alias("held"),
        F.bool_and(is_numeric(BALANCE_COLUMN)).alias("is_sure"),
    )

    def build_entry(
        date_col: str, previous_date_col: str, opening: Column, closing: Column
    ) -> Column:
        dates = F.col(date_col).alias(WEEK), F.col(previous_date_col).alias(
            "previous_date"
        )
        return F.struct(*dates, opening.alias("opening"), closing.alias("closing"))

    balance, zero = F.col("held"), F.lit(0)
    entries = F.array(
        build_entry(WEEK, "before", zero, balance),
        build_entry("after", WEEK, balance, zero),
    )
    ledger_key = [*export_key, "item", "previous_date"]
    balance_cols = ["opening", "closing"]
    change = F.col("closing") - F.col("opening")
    is_traceable = F.col("lot_id").isNotNull() & F.col("is_sure")
    return (
        null_safe_join(lots, broadcast_if_small(calendar), export_key)
        .select("sheet", "site", "item", "lot_id", "is_sure", F.inline(entries))
        .dropna(subset=[WEEK, "previous_date"])
        .groupBy(*ledger_key, "lot_id")
        .agg(
            *map(_sum_or_zero, balance_cols, balance_cols),
            F.bool_and("is_sure").alias("is_sure"),
        )
        .groupBy(*ledger_key)
        .agg(
            *map(_sum_or_zero, balance_cols, balance_cols),
            _sum_or_zero(F.when(is_traceable & (change > 0), change), "received"),
            _sum_or_zero(F.when(is_traceable & (change < 0), -change), "drawn"),
            _sum_or_zero(F.when(~is_traceable, change), "unexplained"),
        )
        .select(
            *ledger_key,
            *as_doubles("opening", "received", "drawn", "unexplained", "closing"),
        )
    )


def forecast_accuracy(forecast: DataFrame, open_orders: DataFrame) -> DataFrame:
    """Compare each weekly forecast with the customer orders due, by month and location.

    Only months fully covered by the order exports are evaluated, excluding any that ended before
    the forecast was made. Absolute errors are computed per item so that they don't cancel out.
    """
    months = _whole_months(run_dates(open_orders))
    key_cols = [WEEK, "month_id", "location", "item"]
    month = to_double("forecast_month_year_id")
    forecast_totals = (
        finished_goods.forecast_rows(forecast.filter(month.isin(months)))
        .withColumn("month_id", month.cast("int"))
        .groupBy(*key_cols)
        .agg(exact_sum(FORECAST_CASES_COLUMN).alias("forecast_cases"))
    )
    forecast_dates = F.lit([day.isoformat() for day in run_dates(forecast)]).cast(
        "array<date>"
    )
    order_totals = (
        _latest_order_lines(open_orders)
        .withColumn("month_id", month_id("due_date"))
        .filter(F.col("month_id").isin(months))
        .groupBy(*key_cols[1:])
        .agg(F.sum("cases").alias("ordered_cases"))
        .withColumn(WEEK, F.explode(forecast_dates))
    )
    case_cols = ["forecast_cases", "ordered_cases"]
    actual = F.col("ordered_cases")
    error = F.abs(F.col("forecast_cases") - actual)
    error_ratio = F.when(actual > 0, ratio(F.col("absolute_error"), actual))
    return (
        append(forecast_totals, order_totals)
        .filter(F.col("month_id") >= month_id(WEEK))
        .groupBy(*key_cols)
        .agg(*map(_sum_or_zero, case_cols, case_cols))
        .groupBy(*key_cols[:3])
        .agg(
            *map(_sum_or_zero, case_cols, case_cols),
            _sum_or_zero(error, "absolute_error"),
        )
        .select(
            *key_cols[:3],
            *as_doubles(*case_cols, "absolute_error"),
            error_ratio.alias("error_share"),
        )
    )


def _latest_order_lines(open_orders: DataFrame) -> DataFrame:
    """Return the latest record per order line, breaking ties by the highest customer ``cases``."""
    df = open_orders.dropna(subset="order_line_id")
    df = df.withColumn("location", canonical_id("location"))
    cases = or_zero(to_number("oo_cases")).alias("cases")
    latest = F.max(F.struct(WEEK, cases, "due_date", "location", "item")).alias("last")
    return (
        finished_goods.order_rows(df)
        .groupBy("order_line_id")
        .agg(latest)
        .select("last.*")
    )


def _whole_months(sorted_dates: list[date]) -> list[int]:
    """Return the IDs of months fully contained between the first and last dates, inclusive."""
    if not sorted_dates:
        return []
    bounds = sorted_dates[0] - timedelta(days=1), sorted_dates[-1] + timedelta(days=1)
    lower, upper = (12 * day.year + day.month - 1 for day in bounds)
    return [100 * (index // 12) + index % 12 + 1 for index in range(lower + 1, upper)]
