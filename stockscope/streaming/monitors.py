"""Streaming alerts and metrics for feed ingestion."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockscope.functions.dates import delay_days
from stockscope.functions.keys import sku_to_item
from stockscope.functions.numbers import is_numeric
from stockscope.operators import finished_goods
from stockscope.operators.relational import append
from stockscope.sources.quantities import BALANCE_COLUMN
from stockscope.streaming.job import AggregateJob

LISTING_GRACE_PERIOD = timedelta(hours=24)


class UnlistedOrdersMonitor(AggregateJob):
    """Flags ordered items whose listing is missing or arrived over a day after the first order row.

    A key is flagged ``never_listed`` as soon as it is ordered without a listing, so no alert is
    left pending when the feeds are idle. A listing within the grace period clears the alert.
    """

    tables = ("open_orders", "item_listing")
    stored_table = "unlisted_order_alerts"
    key = finished_goods.KEY

    def aggregate(self) -> DataFrame:
        orders_df = self.feeds["open_orders"].select(
            "snapshot_date",
            "location",
            sku_to_item("product_label_sku").alias("item"),
            F.col("loaded_at").alias("ordered_at"),
        )
        listings_df = self.feeds["item_listing"].select(
            "snapshot_date",
            F.col("b_p").alias("location"),
            F.col("item_number").alias("item"),
            F.col("loaded_at").alias("listed_at"),
        )
        listed_at = F.min("listed_at")
        deadline = F.min("ordered_at") + F.lit(LISTING_GRACE_PERIOD)
        alert_type = F.when(listed_at.isNull(), "never_listed").when(
            listed_at > deadline, "listed_late"
        )
        return (
            append(orders_df, listings_df)
            .dropna(subset=self.key)
            .groupBy(*self.key)
            .agg(alert_type.alias("problem"), F.count("ordered_at").alias("order_rows"))
            .filter(F.col("order_rows") > 0)
        )

    def result(self) -> DataFrame:
        return self.stored.read().filter(F.col("problem").isNotNull())


class HourlyLoadMonitor(AggregateJob):
    """Counts total, late and invalid rows in the stock feed per sheet and ingestion hour."""

    tables = ("stock_lots",)
    stored_table = "hourly_load"
    key = ("hour_start", "sheet")

    def aggregate(self) -> DataFrame:
        metrics = {
            "row_count": F.count("*"),
            "late_rows": F.count_if(delay_days() > 0),
            "unreadable_rows": F.count_if(~is_numeric(BALANCE_COLUMN)),
            "keyless_rows": F.count_if(F.col("item").isNull()),
        }
        return (
            self.feeds["stock_lots"]
            .groupBy(F.window("loaded_at", "1 hour"), "sheet")
            .agg(*(metric.alias(name) for name, metric in metrics.items()))
            .select(F.col("window.start").alias("hour_start"), "sheet", *metrics)
        )
