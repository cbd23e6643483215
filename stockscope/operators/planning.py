"""Compare stock with orders, forecast and dependent demand.

Reports that sum lots directly treat an unparseable balance as 0, because planners need a best
estimate. The live lists exclude such keys instead.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from itertools import accumulate
from operator import add

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from stockscope.functions.dates import month_id, run_index
from stockscope.functions.numbers import (
    TOTAL_TYPE,
    as_doubles,
    canonical_id,
    exact_sum,
    to_numbers,
    or_zero,
    ratio,
    to_double,
    to_number,
)
from stockscope.operators import campuses, finished_goods, raw_materials
from stockscope.operators.relational import append, union_with_label, run_dates
from stockscope.operators.sizing import bounded_tasks
from stockscope.operators.skew import with_running_total
from stockscope.sources import scratch
from stockscope.sources.quantities import (
    BALANCE_COLUMN,
    MONTHLY_DEMAND_COLUMNS,
    FORECAST_CASES_COLUMN,
    ORDER_CASES_COLUMNS,
)

KEY = list(finished_goods.KEY)
# Sort key with the item first, since it resolves nearly every comparison on its own.
ITEM_FIRST_KEY = KEY[::-1]
DUE_WITHIN_DAYS = 30
STALE_AFTER_DAYS = 30
TOP_IDLE_KEYS = 10

_CALENDAR_CASES = [f"cases_{offset}" for offset in range(finished_goods.HORIZON_MONTHS)]
_MONTH_ID = "forecast_month_year_id"
_RANGES_PER_MONTH = 100


def _net_stock(stock_fg: DataFrame) -> DataFrame:
    lots = finished_goods.stock_rows(stock_fg)
    return lots.groupBy(*KEY).agg(exact_sum(BALANCE_COLUMN).alias("on_hand"))


def orders_due_without_stock(
    stock_fg: DataFrame, open_orders: DataFrame, days: int = DUE_WITHIN_DAYS
) -> DataFrame:
    """Return out-of-stock keys with orders or transfers that are overdue or due within ``days``."""
    due_orders = (
        finished_goods.order_rows(open_orders)
        .filter(F.datediff("due_date", "snapshot_date") <= days)
        .groupBy(*KEY)
        .agg(
            exact_sum(*ORDER_CASES_COLUMNS).alias("due_cases"),
            F.count("*").alias("order_rows"),
            F.min("due_date").alias("first_due"),
        )
    )
    return (
        due_orders.join(_net_stock(stock_fg), KEY, "left")
        .withColumn("on_hand", or_zero("on_hand"))
        .filter((F.col("due_cases") > 0) & (F.col("on_hand") <= 0))
        .select(*KEY, *as_doubles("on_hand", "due_cases"), "order_rows", "first_due")
    )


def live_by_stale_orders(
    fg_tiers: DataFrame, open_orders: DataFrame, days: int = STALE_AFTER_DAYS
) -> DataFrame:
    """Return keys with no stock or forecast that meet the order rule only through stale lines.

    The order rule has no date limit, so an unclosed line keeps its key live indefinitely.
    Closing the lines overdue by more than ``days`` would remove the key, unless it ``is_listed``.
    """
    is_stale = F.coalesce(F.datediff("snapshot_date", "due_date") > days, F.lit(False))

    def max_if_stale(column: str) -> Column:
        return F.max(F.when(F.col("is_stale"), F.col(column)))

    orders = (
        finished_goods.order_rows(open_orders)
        .groupBy(*KEY, is_stale.alias("is_stale"))
        .agg(
            exact_sum(*ORDER_CASES_COLUMNS).alias("cases"),
            F.count("*").alias("rows"),
            F.min("due_date").alias("first_due"),
        )
        .groupBy(*KEY)
        .agg(
            F.bool_or(~F.col("is_stale") & (F.col("cases") > 0)).alias(
                "has_current_orders"
            ),
            max_if_stale("cases").cast("double").alias("stale_cases"),
            max_if_stale("rows").alias("stale_rows"),
            max_if_stale("first_due").alias("oldest_due"),
        )
    )
    return (
        fg_tiers.filter((F.col("tier") == "orders") & ~F.col("has_forecast"))
        .join(orders.filter(~F.col("has_current_orders")), KEY)
        .select(*KEY, "stale_cases", "stale_rows", "oldest_due", "is_listed")
    )


def _is_calendar_month(month: Column) -> Column:
    """Check for a valid ``yyyyMM``. 202413 and 202502.5 are invalid but can fall in the horizon."""
    return F.pmod(month, 100).isin(*range(1, 13))


def _calendar_cases(forecast: DataFrame) -> DataFrame:
    """Pivot the forecast to one row per key, with ``first_month`` and cases per calendar month.

    The horizon has a fixed number of months, so each key is shuffled once for all of them.
    """
    month = F.col("month")
    years_ahead = F.floor(month / 100) - F.year("snapshot_date")
    months_ahead = 12 * years_ahead + F.pmod(month, 100) - F.month("snapshot_date")
    monthly_columns = {
        name: F.when(F.col("ahead") == offset, F.col(FORECAST_CASES_COLUMN))
        for offset, name in enumerate(_CALENDAR_CASES)
    }
    totals = [exact_sum(name).alias(name) for name in monthly_columns]
    return (
        finished_goods.horizon_rows(forecast)
        .withColumn("month", to_double(_MONTH_ID))
        .withColumn("ahead", F.when(_is_calendar_month(month), months_ahead))
        .withColumns(monthly_columns)
        .groupBy(*KEY)
        .agg(F.min("month").alias("first_month"), *totals)
    )


def _month_range_struct(month: Column, cases: Column, overshoot: Column) -> Column:
    """Build a month range struct: first id, total cases, and peak minus final running total."""
    return F.struct(
        month.alias("month"), cases.alias("cases"), overshoot.alias("overshoot")
    )


def _invalid_month_ranges(forecast: DataFrame) -> DataFrame:
    """Aggregate each key's invalid month ids into ranges (``stretches``) and total ``odd_cases``.

    Ids can have six decimal places, so one key can have a very large number of them. A key has at
    most 10,000 ranges of at most 10,000 ids each, which bounds the array and window sizes.
    """
    invalid_rows = forecast.filter(~_is_calendar_month(to_double(_MONTH_ID)))
    range_window = Window.partitionBy(*ITEM_FIRST_KEY, "stretch_no").orderBy("month")
    running_total = F.sum("cases").over(
        range_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    month_range = _month_range_struct(
        F.min("month"), F.sum("cases"), F.max("so_far") - F.sum("cases")
    )
    return (
        finished_goods.monthly_cases(invalid_rows)
        .withColumn("stretch_no", F.floor(F.col("month") * _RANGES_PER_MONTH))
        .withColumn("so_far", running_total)
        .groupBy(*KEY, "stretch_no")
        .agg(month_range.alias("stretch"))
        .groupBy(*KEY)
        .agg(
            F.collect_list("stretch").alias("stretches"),
            F.sum("stretch.cases").alias("odd_cases"),
        )
    )


def _first_shortage_month() -> Column:
    """Return the first calendar month or month range where cumulative demand exceeds stock."""
    calendar_ranges = F.array(
        *(
            _month_range_struct(
                month_id(F.add_months("snapshot_date", offset)), F.col(name), F.lit(0)
            )
            for offset, name in enumerate(_CALENDAR_CASES)
        )
    )
    sorted_ranges = F.when(F.isnull("stretches"), calendar_ranges).otherwise(
        F.sort_array(F.concat(calendar_ranges, "stretches"))
    )

    def make_state(remaining: Column, shortage_month: Column) -> Column:
        return F.struct(
            remaining.cast(TOTAL_TYPE).alias("left"),
            shortage_month.cast("int").alias("short_in"),
        )

    def consume_stock(acc: Column, month_range: Column) -> Column:
        remaining = acc.left - month_range.cases
        # Negative stock doesn't count as a shortage before the key's first forecast month.
        is_short = (remaining < month_range.overshoot) & (
            month_range.month >= F.col("first_month")
        )
        return make_state(
            remaining, F.coalesce(acc.short_in, F.when(is_short, month_range.month))
        )

    return F.aggregate(
        sorted_ranges, make_state(F.col("on_hand"), F.lit(None)), consume_stock
    ).short_in


def runout_month(stock_fg: DataFrame, forecast: DataFrame) -> DataFrame:
    """Return each forecast key's months of cover and the month its stock runs out, if any."""
    projected = (
        _calendar_cases(forecast)
        .join(_invalid_month_ranges(forecast), KEY, "left")
        .join(_net_stock(stock_fg), KEY, "left")
        .withColumn("on_hand", or_zero("on_hand"))
        .withColumn(
            "forecast_cases", sum(map(F.col, _CALENDAR_CASES), or_zero("odd_cases"))
        )
        .withColumn("runout_month", _first_shortage_month())
    )
    cover_months = ratio(
        F.col("on_hand") * finished_goods.HORIZON_MONTHS, F.col("forecast_cases")
    )
    return projected.filter(F.col("forecast_cases") > 0).select(
        *KEY,
        *as_doubles("on_hand", "forecast_cases"),
        cover_months.alias("cover_months"),
        "runout_month",
    )


def _material_supply_and_demand(
    feeds: Mapping[str, DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Return ``on_hand`` supply (lots and label bins) and six-month demand by canonical key."""
    bom_demand = feeds["bom_demand"]
    campus_map = feeds["campus_map"]
    key = list(raw_materials.KEY)

    def group_by_canonical_key(df: DataFrame) -> GroupedData:
        return raw_materials.canonical_keys(df).groupBy(*key)

    canonical_campuses = campuses.build_lookup(
        campus_map.withColumn("campus", canonical_id("campus"))
    )
    inventory = append(
        raw_materials.stock_rows(feeds["stock_rm"]).select(
            *key, F.col(BALANCE_COLUMN).alias("on_hand")
        ),
        raw_materials.label_rows(feeds["label_stock"], canonical_campuses).select(
            *key, "on_hand"
        ),
    )
    supply = group_by_canonical_key(inventory).agg(
        exact_sum("on_hand").alias("on_hand")
    )
    monthly_demand = zip(
        MONTHLY_DEMAND_COLUMNS, to_numbers(bom_demand, *MONTHLY_DEMAND_COLUMNS)
    )
    demand = group_by_canonical_key(raw_materials.component_rows(bom_demand)).agg(
        *(or_zero(F.sum(quantity)).alias(month) for month, quantity in monthly_demand)
    )
    return supply.dropna(subset=key), demand.dropna(subset=key)


def material_shortfall(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return the months in which a material's cumulative demand exceeds its campus's stock."""
    key = list(raw_materials.KEY)
    supply, demand = _material_supply_and_demand(feeds)
    monthly_demand = [F.col(month) for month in MONTHLY_DEMAND_COLUMNS]
    month_structs = [
        F.struct(
            F.lit(month_no).alias("month_no"),
            quantity.alias("demand"),
            cumulative.alias("so_far"),
        )
        for month_no, (quantity, cumulative) in enumerate(
            zip(monthly_demand, accumulate(monthly_demand)), start=1
        )
    ]
    return (
        demand.join(supply, key, "left")
        .select(
            *key, or_zero("on_hand").alias("on_hand"), F.inline(F.array(*month_structs))
        )
        .withColumn("shortfall", F.col("so_far") - F.col("on_hand"))
        .filter(F.col("shortfall") > 0)
        .select(*key, "month_no", *as_doubles("demand", "on_hand", "shortfall"))
    )


def stock_health(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Split each site's stock into needed, excess and idle (no demand) quantities.

    A finished good's demand is the greater of its open orders and its twelve-month forecast, since
    orders consume the forecast. A material's demand is its six months of dependent demand.
    """
    goods = finished_goods.stock_and_demand(feeds).withColumns(
        {
            "site": F.col("location"),
            "demand": F.greatest("open_cases", "forecast_cases"),
        }
    )
    supply, material_demand = _material_supply_and_demand(feeds)
    materials = supply.join(
        material_demand, list(raw_materials.KEY), "left"
    ).withColumns(
        {
            "site": F.col("campus"),
            "demand": reduce(add, map(F.col, MONTHLY_DEMAND_COLUMNS)),
        }
    )
    stock, demand = F.col("on_hand"), F.col("demand")
    measures = {
        "stock": stock,
        "needed": F.when(demand > 0, F.least(stock, demand)).otherwise(0),
        "idle": F.when(demand > 0, 0).otherwise(stock),
    }
    site_key = ("snapshot_date", "kind", "site")
    return (
        union_with_label("kind", {"FG": goods, "RM": materials})
        .filter(stock > 0)
        .groupBy(*site_key)
        .agg(
            F.count("*").alias("stocked_keys"),
            *(F.sum(measures[name]).alias(name) for name in measures),
        )
        .withColumn("excess", F.col("stock") - F.col("needed") - F.col("idle"))
        .withColumn("needed_share", ratio(F.col("needed"), F.col("stock")))
        .select(
            *site_key,
            "stocked_keys",
            *as_doubles("stock", "needed", "excess", "idle"),
            "needed_share",
        )
    )


def largest_idle_stock(
    stock_and_demand: DataFrame, places: int = TOP_IDLE_KEYS
) -> DataFrame:
    """Return each location's top ``places`` items by stock among those with no orders or forecast.

    Spark also applies the limit on ``place`` before the shuffle, so a location's task receives
    only the top-ranked keys of each partition.
    """
    site_key = ["snapshot_date", "location"]
    is_idle = F.col("open_cases").isNull() & F.col("forecast_cases").isNull()
    idle_stock = scratch.checkpoint(
        stock_and_demand.filter(is_idle).select(*KEY, "on_hand")
    )
    totals = idle_stock.groupBy(*site_key).agg(F.sum("on_hand").alias("idle_total"))
    rank_window = Window.partitionBy(*site_key).orderBy(F.desc("on_hand"), "item")
    return (
        idle_stock.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= places)
        .join(totals, site_key)
        .select(
            *site_key,
            "place",
            "item",
            *as_doubles("on_hand"),
            ratio(F.col("on_hand"), F.col("idle_total")).alias("idle_share"),
        )
    )


def forecast_revisions(forecast: DataFrame) -> DataFrame:
    """Return each key's forecast change since the previous export, for overlapping months."""
    with bounded_tasks(forecast):
        return scratch.stage(_revisions(forecast))


def _revisions(forecast: DataFrame) -> DataFrame:
    run_window = Window.partitionBy("item", "location", "month").orderBy("run")
    is_consecutive = F.lag("run").over(run_window) == F.col("run") - 1
    delta = F.col("cases") - F.col("earlier_cases")
    return (
        finished_goods.forecast_rows(forecast)
        .groupBy(*KEY, canonical_id("forecast_month_year_id").alias("month"))
        .agg(exact_sum(FORECAST_CASES_COLUMN).alias("cases"))
        .withColumn("run", run_index(run_dates(forecast)))
        .withColumn(
            "earlier_cases",
            F.when(
                is_consecutive & F.col("month").isNotNull(),
                F.lag("cases").over(run_window),
            ),
        )
        .filter(F.col("earlier_cases").isNotNull())
        .groupBy(*KEY)
        .agg(
            F.count_if(delta != 0).alias("months_changed"),
            F.sum("earlier_cases").cast("double").alias("previous_cases"),
            F.sum(delta).cast("double").alias("net_change"),
            F.sum(F.abs(delta)).cast("double").alias("gross_change"),
        )
        .filter(F.col("months_changed") > 0)
    )


def allocate_stock(stock_fg: DataFrame, open_orders: DataFrame) -> DataFrame:
    """Allocate each key's stock to its order lines, earliest due date first.

    Stock is sorted before the order lines as negative demand. The running total then gives the
    shortfall after each line, which avoids joining the lines to their key's stock.
    """
    order_lines = (
        finished_goods.order_rows(
            open_orders.filter(F.col("order_line_id").isNotNull())
        )
        .groupBy(*KEY, "order_line_id")
        .agg(
            F.min("due_date").alias("due_date"),
            exact_sum(*ORDER_CASES_COLUMNS).alias("ordered"),
        )
        .filter(F.col("ordered") > 0)
    )
    supply = _net_stock(stock_fg).filter(F.col("on_hand") > 0)
    ledger = append(
        order_lines, supply.select(*KEY, (-F.col("on_hand")).alias("ordered"))
    )

    is_order_line = F.col("order_line_id").isNotNull()
    allocation_order = [is_order_line, F.asc_nulls_last("due_date"), "order_line_id"]
    unfilled = F.least("ordered", F.greatest("running_total", F.lit(0)))
    return (
        with_running_total(ledger, ITEM_FIRST_KEY, allocation_order, F.col("ordered"))
        .filter(is_order_line)
        .withColumns({"unfilled": unfilled, "allocated": F.col("ordered") - unfilled})
        .select(
            *KEY,
            "order_line_id",
            "due_date",
            *as_doubles("ordered", "allocated", "unfilled"),
        )
    )


def transfer_candidates(
    stock_fg: DataFrame, open_orders: DataFrame, campus_map: DataFrame
) -> DataFrame:
    """Match each shortage to the same-campus location with the largest surplus of that item."""
    stock = _net_stock(stock_fg.dropna(subset=["location", "item"]))
    orders = (
        finished_goods.order_rows(
            open_orders.dropna(subset=["location", "product_label_sku"])
        )
        .groupBy(*KEY)
        .agg(exact_sum(*ORDER_CASES_COLUMNS).alias("open_cases"))
    )
    position = F.col("position")
    positions = (
        stock.join(orders, KEY, "full")
        .select(*KEY, (or_zero("on_hand") - or_zero("open_cases")).alias("position"))
        .join(campuses.build_lookup(campus_map).dropna(), "location")
    )

    # After aggregation, each window partition has at most one row per location on the campus.
    campus_window = Window.partitionBy("item", "campus", "snapshot_date")
    candidate = F.when(
        position > 0, F.struct((-position).alias("rank"), "location", "position")
    )
    return (
        positions.withColumn("donor", F.min(candidate).over(campus_window))
        .filter((position < 0) & F.col("donor").isNotNull())
        .groupBy(*KEY, "position")
        .agg(F.min("donor").alias("donor"))
        .select(
            *KEY,
            (-position).cast("double").alias("shortage"),
            F.col("donor.location").alias("from_location"),
            F.col("donor.position").cast("double").alias("surplus"),
        )
    )
