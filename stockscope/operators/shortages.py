"""Trace raw material shortages to the orders they put at risk."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockscope.functions.keys import sku_to_item
from stockscope.operators import bom, finished_goods, planning, raw_materials
from stockscope.operators.sizing import bounded_tasks
from stockscope.operators.skew import fan_out_join, null_safe_join
from stockscope.sources import scratch

_FEEDS = ("bom_demand", "stock_rm", "label_stock", "open_orders")
_MATERIAL_KEY = list(raw_materials.KEY)
_PRODUCT_KEY = ["snapshot_date", "product"]


def impact_on_orders(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return each short material's first shortage month and the open orders that depend on it.

    Each product is counted once, regardless of how many BOM paths reach it, and includes all
    locations with positive net orders. Orders are pre-aggregated by product before the join to
    materials. Only customers are joined individually, as they need a distinct count across
    products; that join splits hot keys into tiles.
    """
    with bounded_tasks(*(feeds[name] for name in _FEEDS)):
        return scratch.stage(_compute_impact(feeds))


def _compute_impact(feeds: Mapping[str, DataFrame]) -> DataFrame:
    first_shortage = F.min(
        F.struct(F.col("month_no").alias("first_month"), "shortfall")
    ).alias("first")
    shortages = (
        planning.material_shortfall(feeds).groupBy(*_MATERIAL_KEY).agg(first_shortage)
    )
    shortages = scratch.stage(shortages.select(*_MATERIAL_KEY, "first.*"))

    join_key = list(finished_goods.KEY)
    product = F.col("item").alias("product")
    ordered = scratch.stage(finished_goods.ordered(feeds["open_orders"]))
    totals = ordered.groupBy(bom.WEEK, product).agg(
        F.sum("open_cases").alias("open_cases")
    )
    order_lines = finished_goods.order_rows(feeds["open_orders"])
    order_lines = null_safe_join(order_lines, ordered, join_key, "left_semi")
    product_customers = order_lines.groupBy(bom.WEEK, product, "customer_id").agg(
        F.min("due_date").alias("due")
    )

    products = _products_using(shortages, feeds["bom_demand"])
    # The join output is already partitioned by product, so deduplication needs no extra shuffle.
    at_risk = scratch.stage(products.join(totals, _PRODUCT_KEY).distinct())
    volumes = at_risk.groupBy(*_MATERIAL_KEY).agg(
        F.count("*").alias("products"),
        F.sum("open_cases").cast("double").alias("open_cases"),
    )
    customers = (
        fan_out_join(
            at_risk.drop("open_cases"), scratch.stage(product_customers), _PRODUCT_KEY
        )
        .groupBy(*_MATERIAL_KEY)
        .agg(
            F.count_distinct("customer_id").alias("customers"),
            F.min("due").alias("first_due"),
        )
    )
    joined = shortages.join(volumes, _MATERIAL_KEY, "left").join(
        customers, _MATERIAL_KEY, "left"
    )
    return joined.fillna(0, ["products", "open_cases", "customers"])


def _products_using(materials: DataFrame, bom_demand: DataFrame) -> DataFrame:
    """Pair each material with every ``product`` using it at any BOM level, once per spelling."""
    usages = bom.where_used(bom.links(bom_demand)).filter(
        F.col("used_in_ref").contains("-")
    )
    keyed_usages = raw_materials.canonical_keys(raw_materials.component_rows(usages))
    product = sku_to_item(F.get(F.split("used_in_ref", "-", 2), 1)).alias("product")
    material_usages = null_safe_join(
        keyed_usages, materials, _MATERIAL_KEY, "left_semi"
    )
    return material_usages.select(*_MATERIAL_KEY, product)
