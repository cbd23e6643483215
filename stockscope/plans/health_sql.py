"""DuckDB SQL equivalents of the first-generation live lists and their rules."""

from stockscope.plans.sql_terms import number

_TOTAL_STOCK = (
    f"({number('usable')} + {number('quality_hold')} + {number('soft_hold')})"
)
_CUSTOMER_ORDERS = number("cust_ord_in_next_28_days")
_PLANT_ORDERS = number("mfg_cust_ord_in_next_28_days")

_HAS_STOCK = f"{_TOTAL_STOCK} > 0"
_HAS_ORDERS_ONLY = (
    f"{_TOTAL_STOCK} = 0 AND ({_CUSTOMER_ORDERS} > 0 OR {_PLANT_ORDERS} > 0)"
)
_HAS_FORECAST_ONLY = f"""{_TOTAL_STOCK} = 0 AND ({_CUSTOMER_ORDERS} = 0 OR {_PLANT_ORDERS} = 0)
  AND ({number("total_forecast_next_12_months")} > 0
    OR {number("total_mfg_forecast_next_12_months")} > 0)"""
_HAS_DEMAND_ONLY = (
    f"{_TOTAL_STOCK} = 0 AND {number('total_dep_demand_next_6_months')} > 0"
)

_FG_ITEMS = "SELECT DISTINCT snapshot_date, loc, campus, item_2, base FROM health_fg"
_RM_ITEMS = """
SELECT DISTINCT snapshot_date, string_split(loc_sku, '-')[1] AS loc,
  string_split(loc_sku, '-')[2] AS item_2
FROM health_rm"""

HEALTH_FG_ON_HAND = f"{_FG_ITEMS} WHERE {_HAS_STOCK}"
HEALTH_FG_OPEN_ORDERS = f"{_FG_ITEMS} WHERE {_HAS_ORDERS_ONLY}"
HEALTH_FG_FORECAST = f"{_FG_ITEMS} WHERE {_HAS_FORECAST_ONLY}"
HEALTH_RM_ON_HAND = f"{_RM_ITEMS} WHERE {_HAS_STOCK}"
HEALTH_RM_DEPENDENT_DEMAND = f"{_RM_ITEMS} WHERE {_HAS_DEMAND_ONLY}"

_ACTIVE_TEMPLATE = """
SELECT s.snapshot_date, replace(s.status_ref, '-', '_') AS ref
FROM item_status s LEFT JOIN {sheet} h ON h.snapshot_date = s.snapshot_date
  AND replace(h.{key}, '-', '_') IS NOT DISTINCT FROM replace(s.status_ref, '-', '_')
WHERE s.kind = '{kind}' AND s.status = 'ACTIVE'
"""

HEALTH_FG_ACTIVE = _ACTIVE_TEMPLATE.format(sheet="health_fg", key="ref", kind="FG")
HEALTH_RM_ACTIVE = _ACTIVE_TEMPLATE.format(sheet="health_rm", key="loc_sku", kind="RM")

HEALTH_FG_UNIVERSE = f"""
SELECT snapshot_date, replace(ref, '-', '_') AS ref FROM health_fg
WHERE ({_HAS_STOCK}) OR ({_HAS_ORDERS_ONLY}) OR ({_HAS_FORECAST_ONLY})
UNION {HEALTH_FG_ACTIVE}
"""

HEALTH_RM_UNIVERSE = f"""
SELECT snapshot_date, replace(loc_sku, '-', '_') AS ref FROM health_rm
WHERE ({_HAS_STOCK}) OR ({_HAS_DEMAND_ONLY})
UNION {HEALTH_RM_ACTIVE}
"""

BOTH_HEALTH_LISTS = f"""
SELECT snapshot_date, 'FG' AS kind, ref FROM ({HEALTH_FG_UNIVERSE})
UNION ALL SELECT snapshot_date, 'RM', ref FROM ({HEALTH_RM_UNIVERSE})
"""

HEALTH_UNIVERSE_AS_WRITTEN = f"""
SELECT snapshot_date, 'FG' AS kind, ref FROM (
  ({HEALTH_FG_ON_HAND}) UNION ALL BY NAME ({HEALTH_FG_OPEN_ORDERS})
  UNION ALL BY NAME ({HEALTH_FG_FORECAST}) UNION ALL BY NAME ({HEALTH_FG_ACTIVE}))
UNION
SELECT snapshot_date, 'RM', ref FROM (
  ({HEALTH_RM_ON_HAND}) UNION ALL BY NAME ({HEALTH_RM_DEPENDENT_DEMAND})
  UNION ALL BY NAME ({HEALTH_RM_ACTIVE}))
"""
