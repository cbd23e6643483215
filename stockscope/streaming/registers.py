"""Streaming jobs that track every listed key and every order line ever seen."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from stockscope.functions.keys import item_class, sku_to_item
from stockscope.functions.numbers import as_doubles, or_zero, to_number
from stockscope.sources.feeds import TABLE_SCHEMAS
from stockscope.sources.quantities import ORDER_CASES_COLUMNS
from stockscope.streaming.job import AggregateJob


class ListingRegistryJob(AggregateJob):
    """Maintains one row per location and item, with its class and when it was first listed."""

    tables = ("item_listing",)
    stored_table = "listing_register"
    key = ("location", "item")

    def aggregate(self) -> DataFrame:
        return (
            self.feeds["item_listing"]
            .withColumnsRenamed({"b_p": "location", "item_number": "item"})
            .dropna(subset=self.key)
            .groupBy(*self.key)
            .agg(
                item_class("item").alias("item_class"),
                F.min("snapshot_date").alias("first_listed"),
                F.min("loaded_at").alias("first_loaded_at"),
            )
        )


class OrderBookJob(AggregateJob):
    """Maintains the latest state of each order line. Rows without a line ID are quarantined.

    Quarantined rows also aggregate into one stored row with a null ID. That row is excluded from
    the order book, but can still signal a newer export, which closes any lines missing from it.
    """

    tables = ("open_orders",)
    stored_table = "order_book"
    key = ("order_line_id",)
    set_aside_table = "orders_without_line_id"

    def aggregate(self) -> DataFrame:
        customer_cases, transfer_cases = (
            or_zero(to_number(column)) for column in ORDER_CASES_COLUMNS
        )
        # Field order sets sort precedence, so a late row from an older week can't replace newer state.
        state = F.struct(
            "snapshot_date",
            "loaded_at",
            (customer_cases + transfer_cases).alias("open_cases"),
            "location",
            sku_to_item("product_label_sku").alias("item"),
        )
        return (
            self.feeds["open_orders"]
            .select(*self.key, state.alias("state"))
            .groupBy(*self.key)
            .agg(
                F.max("state").alias("latest"),
                F.min("state.snapshot_date").alias("first_seen"),
            )
            .select(
                *self.key,
                "latest.location",
                "latest.item",
                "latest.open_cases",
                "first_seen",
                F.col("latest.snapshot_date").alias("last_seen"),
            )
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        missing_id_df = self.feeds["open_orders"].filter(
            F.col("order_line_id").isNull()
        )
        path = self.store.folder / self.set_aside_table
        quarantine_writer = missing_id_df.writeStream.format("parquet").option(
            "path", path
        )
        return {**super().writers(), self.set_aside_table: quarantine_writer}

    def set_aside(self) -> DataFrame:
        """Return the order rows quarantined for a missing line ID."""
        reader = self.spark.read.schema(TABLE_SCHEMAS["open_orders"])
        return reader.parquet(self.store.folder / self.set_aside_table)

    def result(self) -> DataFrame:
        latest_snapshot_date = (
            self.store.read(self.stored_table).select(F.max("last_seen")).scalar()
        )
        return (
            self.stored.read()
            .filter(F.col("order_line_id").isNotNull())
            .select(
                *self.key,
                "location",
                "item",
                *as_doubles("open_cases"),
                "first_seen",
                "last_seen",
                (F.col("last_seen") == latest_snapshot_date).alias("is_open"),
            )
        )
