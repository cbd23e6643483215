"""Jobs that traverse the multi-level bill of materials (BOM).

Each job processes all weekly runs in ``data_dir`` unless ``run_date`` is specified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockscope.operators import (
    bom,
    finished_goods,
    raw_materials,
    requirements,
    shortages,
)
from stockscope.operators.relational import run_dates
from stockscope.sources.feeds import RunDate, read_feeds
from stockscope.sources.store import TableStore

LOOPING_TOPS = "looping_tops"
LOOPING_ITEMS = "looping_items"


def bom_where_used(
    spark: SparkSession, data_dir: str, run_date: RunDate = None
) -> DataFrame:
    """Return all blends and products that use each component, directly or indirectly."""
    return bom.where_used(
        bom.links(read_feeds(spark, data_dir, run_date)["bom_demand"])
    )


def bom_levels(
    spark: SparkSession, data_dir: str, run_date: RunDate = None
) -> DataFrame:
    """Return each item's low-level code (planning order), flagging items blocked by a cycle."""
    return bom.low_level_codes(
        bom.links(read_feeds(spark, data_dir, run_date)["bom_demand"])
    )


def bom_loop_links(
    spark: SparkSession, data_dir: str, run_date: RunDate = None
) -> DataFrame:
    """Return the cyclic BOM links that must be fixed before planning, grouped by cycle."""
    return bom.find_cycle_links(
        bom.links(read_feeds(spark, data_dir, run_date)["bom_demand"])
    )


def bom_total_quantities(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: RunDate = None,
) -> DataFrame:
    """Return the quantity of each purchased material required per unit of each top-level product.

    Products whose BOM contains a cycle are excluded and written to ``looping_tops`` under
    ``output_dir``, which defaults to a new directory under the session's ``spark.checkpoint.dir``.
    """
    bom_demand = read_feeds(spark, data_dir, run_date)["bom_demand"]
    flattened_bom = bom.flatten(bom.weighted_links(bom_demand))
    with TableStore(spark, output_dir).commit() as txn:
        txn.replace_weeks(
            LOOPING_TOPS, flattened_bom.looping_tops, run_dates(bom_demand)
        )
    return flattened_bom.totals


def material_requirements_plan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: RunDate = None,
) -> DataFrame:
    """Plan monthly production and purchases over six months, netting stock at every BOM level.

    Items in or downstream of a cycle can't be planned and are written to ``looping_items`` under
    ``output_dir``, which defaults to a new directory under the session's ``spark.checkpoint.dir``.
    """
    feeds = read_feeds(spark, data_dir, run_date)
    plan = requirements.plan_requirements(feeds)
    with TableStore(spark, output_dir).commit() as txn:
        txn.replace_weeks(
            LOOPING_ITEMS, plan.looping_items, run_dates(feeds["bom_demand"])
        )
    return plan.months


def shortage_impact_on_orders(
    spark: SparkSession, data_dir: str, run_date: RunDate = None
) -> DataFrame:
    """Summarize open orders and customers at risk per raw material shortage, at any BOM level."""
    return shortages.impact_on_orders(read_feeds(spark, data_dir, run_date))


def rm_without_live_product(
    spark: SparkSession, data_dir: str, run_date: RunDate = None
) -> DataFrame:
    """Return live raw materials that no live finished good uses at any BOM level."""
    feeds = read_feeds(spark, data_dir, run_date)
    return bom.materials_without_live_product(
        bom.links(feeds["bom_demand"]),
        finished_goods.universe(feeds),
        raw_materials.universe(feeds),
    )
