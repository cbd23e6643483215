"""DuckDB SQL queries for the live lists and their inclusion rules."""

from stockscope.plans.sql_terms import (
    BALANCE,
    FORECAST_ITEM,
    ORDER_CASES,
    ORDER_ITEM,
    canonical_id_sql,
    na,
    number,
    quantity,
)

FG_POSITIVE_STOCK = f"""
SELECT snapshot_date, {na("location")} AS location, {na("item")} AS item, sum({BALANCE}) AS on_hand
FROM stock_lots WHERE sheet = 'FG'
GROUP BY 1, 2, 3 HAVING count({BALANCE}) = count(*) AND sum({BALANCE}) > 0
"""

FG_ON_HAND = f"""
SELECT snapshot_date, location, item, location || '_' || item AS ref FROM ({FG_POSITIVE_STOCK})
"""

FG_ORDER_TOTALS = f"""
SELECT snapshot_date, {na("location")} AS location, {na(ORDER_ITEM)} AS item,
  sum({ORDER_CASES}) AS cases
FROM open_orders GROUP BY 1, 2, 3
"""

FG_OPEN_ORDERS = f"""
SELECT snapshot_date, location, item, location || '_' || item AS ref
FROM ({FG_ORDER_TOTALS}) WHERE cases > 0
"""

FORECAST_MONTHS = f"""
SELECT snapshot_date, {na(canonical_id_sql("location_no"))} AS location, {na(FORECAST_ITEM)} AS item,
  {number("forecast_month_year_id")} AS month_id,
  sum({quantity("adjusted_forecast_cases")}) AS cases
FROM forecast GROUP BY 1, 2, 3, 4
"""

FORECAST_HORIZON_MONTHS = f"""
SELECT * FROM ({FORECAST_MONTHS})
WHERE month_id BETWEEN CAST(strftime(snapshot_date, '%Y%m') AS INT)
  AND CAST(strftime(date_trunc('month', snapshot_date) + INTERVAL 11 MONTH, '%Y%m') AS INT)
"""

FG_FORECAST = f"""
SELECT snapshot_date, location, item, location || '_' || item AS ref
FROM ({FORECAST_HORIZON_MONTHS}) GROUP BY 1, 2, 3 HAVING sum(cases) > 0
"""

FG_ACTIVE = f"""
SELECT DISTINCT snapshot_date, {na("b_p")} AS location, item_number AS item,
  {na("b_p")} || '_' || item_number AS ref
FROM item_listing WHERE regexp_full_match(item_number, '[0-9]+[a-zA-Z]+')
"""

FG_UNIVERSE = (
    f"({FG_ON_HAND}) UNION ({FG_OPEN_ORDERS}) UNION ({FG_FORECAST}) UNION ({FG_ACTIVE})"
)

FG_TIERS = f"""
SELECT snapshot_date, location, item,
  s.ref IS NOT NULL AS has_stock, o.ref IS NOT NULL AS has_orders,
  f.ref IS NOT NULL AS has_forecast, a.ref IS NOT NULL AS is_listed,
  CASE WHEN has_stock THEN 'stock' WHEN has_orders THEN 'orders'
    WHEN has_forecast THEN 'forecast' ELSE 'listed' END AS tier
FROM ({FG_ON_HAND}) s
FULL JOIN ({FG_OPEN_ORDERS}) o USING (snapshot_date, location, item)
FULL JOIN ({FG_FORECAST}) f USING (snapshot_date, location, item)
FULL JOIN ({FG_ACTIVE}) a USING (snapshot_date, location, item)
"""

FG_CAMPUS_ROLLUP = f"""
WITH placed AS (
  SELECT DISTINCT snapshot_date, {na("campus")} AS campus, location, item, has_stock
  FROM ({FG_TIERS}) LEFT JOIN campus_map USING (location)
), scoped AS (
  SELECT *, 'location' AS level, campus AS in_campus, location AS in_location FROM placed
  UNION ALL SELECT *, 'campus', campus, NULL FROM placed
  UNION ALL SELECT *, 'total', NULL, NULL FROM placed
)
SELECT snapshot_date, level, in_campus AS campus, in_location AS location,
  count(DISTINCT (scoped.location, item)) AS live_keys, count(DISTINCT item) AS distinct_items,
  count(DISTINCT (scoped.location, item)) FILTER (has_stock) AS stocked_keys
FROM scoped GROUP BY 1, 2, 3, 4
"""

_CAMPUS_KEYS = (
    f"""snapshot_date, campus, item, {na("campus")} || '_' || {na("item")} AS ref"""
)

RM_STOCK = f"""
SELECT {_CAMPUS_KEYS} FROM (
  SELECT snapshot_date, {canonical_id_sql("site")} AS campus, {canonical_id_sql("code")} AS item FROM (
    SELECT snapshot_date, {na("campus_no")} AS site, {na("item")} AS code
    FROM stock_lots WHERE sheet = 'RM'
    GROUP BY 1, 2, 3 HAVING count({BALANCE}) = count(*) AND sum({BALANCE}) > 0))
"""

RM_LABEL_STOCK = f"""
SELECT {_CAMPUS_KEYS} FROM (
  SELECT snapshot_date, {canonical_id_sql("site")} AS campus, {canonical_id_sql("code")} AS item FROM (
    SELECT DISTINCT snapshot_date, {na("campus")} AS site, {na("item_number")} AS code
    FROM label_stock LEFT JOIN campus_map ON bp IS NOT DISTINCT FROM location
    WHERE mpf = 'LBL' AND {number("on_hand")} > 0))
"""

RM_ON_HAND = f"({RM_STOCK}) UNION ALL ({RM_LABEL_STOCK})"

_SIX_MONTH_DEMAND = " + ".join(
    number(f"mon_{letter}_dep_demand") for letter in "abcdef"
)

RM_DEPENDENT_DEMAND = f"""
SELECT {_CAMPUS_KEYS} FROM (
  SELECT snapshot_date, string_split(comp_ref, '-')[1] AS campus,
    string_split(comp_ref, '-')[2] AS item
  FROM (SELECT DISTINCT snapshot_date, comp_ref FROM bom_demand WHERE {_SIX_MONTH_DEMAND} > 0))
"""

RM_ACTIVE = f"""
SELECT DISTINCT {_CAMPUS_KEYS} FROM (
  SELECT snapshot_date, nullif(campus, 'NA') AS campus, item_number AS item
  FROM item_listing LEFT JOIN campus_map ON b_p IS NOT DISTINCT FROM location
  WHERE mpf_or_line IN ('LBL', 'PKG', 'ING') AND regexp_full_match(item_number, '[0-9]+'))
"""

RM_TIERS = f"""
SELECT snapshot_date, {na("campus")} AS location, {na("item")} AS item,
  bool_or(rule = 1) AS has_stock, bool_or(rule = 2) AS has_labels,
  bool_or(rule = 3) AS has_demand, bool_or(rule = 4) AS is_listed,
  ['stock', 'stock', 'demand', 'listed'][min(rule)] AS tier
FROM (
  SELECT *, 1 AS rule FROM ({RM_STOCK})
  UNION ALL SELECT *, 2 FROM ({RM_LABEL_STOCK})
  UNION ALL SELECT *, 3 FROM ({RM_DEPENDENT_DEMAND})
  UNION ALL SELECT *, 4 FROM ({RM_ACTIVE}))
GROUP BY 1, 2, 3
"""

RM_UNIVERSE = f"""
SELECT snapshot_date, location, item, location || '_' || item AS ref FROM ({RM_TIERS})
"""

COMBINED_UNIVERSE = f"""
SELECT snapshot_date, kind, location, item, location || '_' || item AS ref, tier FROM (
  SELECT *, 'FG' AS kind FROM ({FG_TIERS}) UNION ALL BY NAME
  SELECT *, 'RM' AS kind FROM ({RM_TIERS}))
"""

LISTING_FIRST_ROWS = f"""
SELECT snapshot_date, ref, row_id, b_p, item_number, description, mpf_or_line, planner,
  count(*) OVER same_key AS copies
FROM (SELECT *, {na("b_p")} || '_' || {na("item_number")} AS ref FROM item_listing)
WINDOW same_key AS (PARTITION BY snapshot_date, ref)
QUALIFY row_id = min(row_id) OVER same_key
"""

UNIVERSE_RESPLIT_KEYS = rf"""
SELECT snapshot_date, kind, source_ref, pieces[1] AS location, pieces[2] AS item,
  pieces[1] || '_' || pieces[2] AS ref
FROM (
  SELECT DISTINCT snapshot_date, kind, ref AS source_ref,
    string_split(regexp_replace(ref, '[^\pL\pN]+', '_', 'g'), '_') AS pieces
  FROM ({COMBINED_UNIVERSE}))
"""
