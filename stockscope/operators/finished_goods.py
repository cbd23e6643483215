"""Apply the four rules that determine which finished goods are live at each location.

Each ``*_rows`` function normalizes one feed's keys to the list's format. The rules then aggregate
those rows by key. A key can match several rules; ``tiers`` flags which ones.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockscope.functions.dates import within_months
from stockscope.functions.keys import (
    is_finished_good,
    fill_missing_key_part,
    sku_to_item,
)
from stockscope.functions.numbers import canonical_id, exact_sum, strict_sum, to_double
from stockscope.operators.relational import append, membership_flags, with_ref
from stockscope.sources.quantities import (
    BALANCE_COLUMN,
    FORECAST_CASES_COLUMN,
    ORDER_CASES_COLUMNS,
)

KEY = ("snapshot_date", "location", "item")
HORIZON_MONTHS = 12


def _with_key(df: DataFrame, location: Column | str, item: Column | str) -> DataFrame:
    return df.withColumns(
        {
            "location": fill_missing_key_part(location),
            "item": fill_missing_key_part(item),
        }
    )


def stock_rows(stock_fg: DataFrame) -> DataFrame:
    """Return stock lots with normalized key columns."""
    return _with_key(stock_fg, "location", "item")


def order_rows(open_orders: DataFrame) -> DataFrame:
    """Return order and transfer lines with normalized key columns."""
    return _with_key(open_orders, "location", sku_to_item("product_label_sku"))


def forecast_rows(forecast: DataFrame) -> DataFrame:
    """Return forecast rows with normalized key columns. This export zero-pads its locations."""
    return _with_key(
        forecast, canonical_id("location_no"), sku_to_item("product_label_sku_code")
    )


def horizon_rows(forecast: DataFrame, months: int = HORIZON_MONTHS) -> DataFrame:
    """Return forecast rows for ``months`` months, starting with the snapshot month."""
    in_horizon = within_months("forecast_month_year_id", "snapshot_date", months)
    return forecast_rows(forecast.filter(in_horizon))


def listing_rows(item_listing: DataFrame) -> DataFrame:
    """Return the listing rows for finished goods, with normalized key columns."""
    return _with_key(
        item_listing.filter(is_finished_good("item_number")), "b_p", "item_number"
    )


def monthly_cases(forecast: DataFrame) -> DataFrame:
    """Sum forecast ``cases`` per key and ``month`` (numeric month ID) within the horizon."""
    month = to_double("forecast_month_year_id").alias("month")
    return (
        horizon_rows(forecast)
        .groupBy(*KEY, month)
        .agg(exact_sum(FORECAST_CASES_COLUMN).alias("cases"))
    )


def _keys_with_positive_total(
    df: DataFrame, total: Column, output_col: str
) -> DataFrame:
    return df.groupBy(*KEY).agg(total.alias(output_col)).filter(F.col(output_col) > 0)


def stocked_keys(stock_fg: DataFrame) -> DataFrame:
    """Return keys with a positive net ``on_hand`` balance, including lots on hold.

    Any unparseable balance makes the total unknown, which excludes the key.
    """
    return _keys_with_positive_total(
        stock_rows(stock_fg), strict_sum(BALANCE_COLUMN), "on_hand"
    )


def ordered(open_orders: DataFrame) -> DataFrame:
    """Return keys with positive net ``open_cases`` across orders and transfers of any due date."""
    return _keys_with_positive_total(
        order_rows(open_orders), exact_sum(*ORDER_CASES_COLUMNS), "open_cases"
    )


def forecasted_keys(forecast: DataFrame, months: int = HORIZON_MONTHS) -> DataFrame:
    """Return keys with positive net ``forecast_cases`` over the horizon."""
    horizon_df = horizon_rows(forecast, months)
    return _keys_with_positive_total(
        horizon_df, exact_sum(FORECAST_CASES_COLUMN), "forecast_cases"
    )


def listed(item_listing: DataFrame) -> DataFrame:
    """Return the distinct keys in the item listing. Any listed item is considered active."""
    return listing_rows(item_listing).select(*KEY).distinct()


def rules(feeds: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Map each rule's flag name to the keys that match the rule."""
    return {
        "has_stock": stocked_keys(feeds["stock_fg"]),
        "has_orders": ordered(feeds["open_orders"]),
        "has_forecast": forecasted_keys(feeds["forecast"]),
        "is_listed": listed(feeds["item_listing"]),
    }


def tiers(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return every live key with one flag per rule and its first matching rule as ``tier``.

    The four rule outputs are co-partitioned by key, so merging them needs no extra shuffle.
    """
    tier = (
        F.when(F.col("has_stock"), "stock")
        .when(F.col("has_orders"), "orders")
        .when(F.col("has_forecast"), "forecast")
        .otherwise("listed")
    )
    return membership_flags(KEY, rules(feeds)).withColumn("tier", tier)


def universe(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return the live finished goods: every key that matches at least one rule."""
    return with_ref(tiers(feeds))


def stock_and_demand(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``on_hand``, ``open_cases`` and ``forecast_cases`` per key, null unless positive."""
    totals = append(
        stocked_keys(feeds["stock_fg"]),
        ordered(feeds["open_orders"]),
        forecasted_keys(feeds["forecast"]),
    )
    return totals.groupBy(*KEY).agg(
        *(
            F.max(name).alias(name)
            for name in ("on_hand", "open_cases", "forecast_cases")
        )
    )
