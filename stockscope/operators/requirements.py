"""Material requirements planning (MRP): derive monthly make or buy quantities from the forecast.

Stock is netted at every BOM level, so unlike plain quantities, requirements can't be multiplied
along paths. An item is planned only after all its parents, which takes one iteration per level.
Sites are pooled, and all weekly snapshots are planned in parallel.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockscope.functions.dates import month_id
from stockscope.functions.keys import sku_to_item
from stockscope.functions.numbers import (
    NUMBER_TYPE,
    as_doubles,
    canonical_id,
    exact_sum,
    to_numbers,
    to_number,
)
from stockscope.operators.raw_materials import LABELS
from stockscope.operators.relational import append
from stockscope.operators.skew import null_safe_join
from stockscope.sources.quantities import BALANCE_COLUMN, FORECAST_CASES_COLUMN
from stockscope.sources.scratch import save_and_count, stage

MONTHS = 6

_ITEM_KEY = ("snapshot_date", "item")
_GROSS_COLUMNS = [f"gross_{month_no}" for month_no in range(1, MONTHS + 1)]


@dataclass(frozen=True)
class Requirements:
    months: DataFrame
    """``on_hand`` stock, ``gross`` and net (``planned``) requirements per item and ``month_no``."""
    looping_items: DataFrame
    """Items that can't be planned because they are in or downstream of a BOM cycle."""


def plan_requirements(feeds: Mapping[str, DataFrame]) -> Requirements:
    """Plan every item in the bill of materials for the run's month and the next five.

    An item's gross requirement is its own forecast plus the dependent demand from its parents'
    planned quantities. Stock is allocated to the earliest months first. Unparseable quantities,
    negative net stock and negative net monthly forecasts are treated as 0.
    """
    links = stage(_item_links(feeds["bom_demand"]))
    is_ready = F.col("waiting_for") == 0
    pending, ready_count = save_and_count(
        _independent_requirements(feeds, links), is_ready, save=stage
    )
    levels = [pending.filter(is_ready)]
    while ready_count:
        planned = levels[-1].select(
            *_ITEM_KEY,
            *(
                net.alias(gross)
                for net, gross in zip(_net_requirements(), _GROSS_COLUMNS)
            ),
        )
        dependent_demand = null_safe_join(links, planned, _ITEM_KEY).select(
            "snapshot_date",
            F.col("component").alias("item"),
            F.lit(-1).alias("waiting_for"),
            *(
                F.try_multiply(gross, "quantity").try_cast(NUMBER_TYPE).alias(gross)
                for gross in _GROSS_COLUMNS
            ),
        )
        totals = (_non_negative_sum(name) for name in ("on_hand", *_GROSS_COLUMNS))
        remaining = append(pending.filter(~is_ready), dependent_demand).groupBy(
            *_ITEM_KEY
        )
        remaining = remaining.agg(F.sum("waiting_for").alias("waiting_for"), *totals)
        pending, ready_count = save_and_count(remaining, is_ready, save=stage)
        levels.append(pending.filter(is_ready))

    months = (
        F.struct(
            F.lit(month_no).alias("month_no"),
            F.col(gross).alias("gross"),
            net.alias("planned"),
        )
        for month_no, (gross, net) in enumerate(
            zip(_GROSS_COLUMNS, _net_requirements()), start=1
        )
    )
    by_month = append(*levels).select(*_ITEM_KEY, "on_hand", F.inline(F.array(*months)))
    report = by_month.select(
        *_ITEM_KEY, "month_no", *as_doubles("on_hand", "gross", "planned")
    )
    return Requirements(report, pending.select(*_ITEM_KEY))


def _net_requirements() -> list[Column]:
    """Return each month's net requirement, allocating stock to the earliest months first."""
    cumulative_gross = accumulate(map(F.col, _GROSS_COLUMNS))
    shortfalls = (
        F.greatest(demand - F.col("on_hand"), F.lit(0)) for demand in cumulative_gross
    )
    return [
        F.least(gross, shortfall).cast(NUMBER_TYPE)
        for gross, shortfall in zip(_GROSS_COLUMNS, shortfalls)
    ]


def _non_negative_sum(col_name: str) -> Column:
    return F.greatest(F.sum(col_name).try_cast(NUMBER_TYPE), F.lit(0)).alias(col_name)


def _with_normalized_code(
    df: DataFrame, col_name: str, code: Column | str
) -> DataFrame:
    """Set a column to ``code`` without hyphens, canonicalized if numeric; drop rows with no code."""
    stripped = df.withColumn(col_name, sku_to_item(code)).filter(F.col(col_name) != "")
    return stripped.withColumn(col_name, F.coalesce(canonical_id(col_name), col_name))


def _item_links(bom_demand: DataFrame) -> DataFrame:
    """Deduplicate (parent ``item``, ``component``) links, keeping the max positive ``quantity``."""
    (quantity,) = to_numbers(bom_demand, "quantity_per")
    links = bom_demand.withColumn("quantity", quantity).filter(F.col("quantity") > 0)
    for col_name, ref_col in (("item", "parent_ref"), ("component", "comp_ref")):
        links = _with_normalized_code(
            links, col_name, F.get(F.split(ref_col, "-", 2), 1)
        )
    return links.groupBy(*_ITEM_KEY, "component").agg(
        F.max("quantity").alias("quantity")
    )


def _independent_requirements(
    feeds: Mapping[str, DataFrame], links: DataFrame
) -> DataFrame:
    """Return each linked item's stock, forecast and parent count (``waiting_for``)."""

    def sum_by_raw_code(
        df: DataFrame, code_col: str, quantity_col: str, *extra_keys: str
    ) -> DataFrame:
        totals = df.groupBy("snapshot_date", code_col, *extra_keys).agg(
            exact_sum(quantity_col).alias("total")
        )
        return _with_normalized_code(totals, "item", code_col).select(
            *_ITEM_KEY, "total", *extra_keys
        )

    labels = feeds["label_stock"].filter(F.col("mpf") == LABELS)
    stock = append(
        sum_by_raw_code(feeds["stock_lots"], "item", BALANCE_COLUMN),
        sum_by_raw_code(labels, "item_number", "on_hand"),
    )
    month_col = "forecast_month_year_id"
    forecast = sum_by_raw_code(
        feeds["forecast"], "product_label_sku_code", FORECAST_CASES_COLUMN, month_col
    )
    monthly = (
        F.when(
            F.col(month_col) == month_id(F.add_months("snapshot_date", offset)),
            F.col("total"),
        )
        for offset in range(MONTHS)
    )
    combined = append(
        links.select(*_ITEM_KEY, F.lit(0).alias("waiting_for")),
        links.selectExpr("snapshot_date", "component AS item", "1 AS waiting_for"),
        stock.withColumnRenamed("total", "on_hand"),
        forecast.withColumn(month_col, to_number(month_col)).withColumns(
            dict(zip(_GROSS_COLUMNS, monthly))
        ),
    )
    totals = (_non_negative_sum(name) for name in ("on_hand", *_GROSS_COLUMNS))
    items = combined.groupBy(*_ITEM_KEY).agg(
        F.sum("waiting_for").alias("waiting_for"), *totals
    )
    return items.filter(F.col("waiting_for").isNotNull())
