"""DuckDB SQL equivalents of the feed data quality checks."""

from stockscope.plans.health_sql import BOTH_HEALTH_LISTS
from stockscope.plans.lists_sql import COMBINED_UNIVERSE, FG_ACTIVE, FG_ON_HAND
from stockscope.plans.sql_terms import (
    BALANCE,
    FORECAST_ITEM,
    LOT_SITE,
    ORDER_ITEM,
    na,
    number,
    quantity,
)

METHOD_RECONCILIATION = f"""
SELECT snapshot_date, kind, ref, min(side) AS only_in FROM (
  SELECT snapshot_date, kind, ref, 'feeds' AS side FROM ({COMBINED_UNIVERSE})
  UNION SELECT snapshot_date, kind, ref, 'health' FROM ({BOTH_HEALTH_LISTS}))
WHERE ref IS NOT NULL GROUP BY ALL HAVING count(*) = 1
"""

STOCK_RECONCILIATION = f"""
SELECT snapshot_date, location, item, CAST(sum(lots) AS DOUBLE) AS lot_stock,
  CAST(sum(sheet) AS DOUBLE) AS sheet_stock,
  CAST(sum(coalesce(lots, -sheet)) AS DOUBLE) AS difference
FROM (
  SELECT snapshot_date, location, item, coalesce({BALANCE}, 0) AS lots, NULL AS sheet
  FROM stock_lots WHERE stock_lots.sheet = 'FG'
  UNION ALL
  SELECT snapshot_date, loc, item_2, NULL, {quantity("usable", "quality_hold", "soft_hold")}
  FROM health_fg)
WHERE location IS NOT NULL AND item IS NOT NULL GROUP BY 1, 2, 3 HAVING difference <> 0
"""

LIVE_BUT_NOT_ACTIVE = f"""
SELECT l.snapshot_date, l.kind, location, item, tier,
  count(s.kind) AS status_rows, min(s.status) AS status
FROM ({COMBINED_UNIVERSE}) l LEFT JOIN item_status s
  ON s.snapshot_date = l.snapshot_date AND s.kind = l.kind
  AND replace(status_ref, '-', '_') = replace(ref, '-', '_')
WHERE tier <> 'listed' GROUP BY 1, 2, 3, 4, 5 HAVING count(*) FILTER (s.status = 'ACTIVE') = 0
"""

KEYS_LOST_TO_BLANKS = f"""
SELECT snapshot_date, sheet, {LOT_SITE} AS site, {na("item")} AS item, count(*) AS lot_rows,
  count(*) - count({BALANCE}) AS unreadable_rows,
  CAST(sum({BALANCE}) AS DOUBLE) AS readable_balance
FROM stock_lots WHERE sheet IN ('FG', 'RM')
GROUP BY 1, 2, 3, 4 HAVING unreadable_rows > 0 AND readable_balance > 0
"""

CAMPUS_LOOKUP_AUDIT = """
WITH usage AS (
  SELECT snapshot_date, 'label_stock' AS feed, bp AS location, count(*) AS feed_rows
  FROM label_stock GROUP BY ALL
  UNION ALL SELECT snapshot_date, 'item_listing', b_p, count(*) FROM item_listing GROUP BY ALL
), entries AS (
  SELECT location AS mapped, count(*) AS size, count(DISTINCT [campus]) AS campuses,
    max(campus) AS campus
  FROM campus_map GROUP BY 1
)
SELECT snapshot_date, feed, location,
  CASE WHEN size IS NULL THEN 'unmapped' WHEN campuses > 1 THEN 'ambiguous'
    WHEN campus IS NULL THEN 'blank_campus' WHEN size > 1 THEN 'repeated' END AS problem,
  coalesce(size, 0) AS map_rows, feed_rows
FROM usage LEFT JOIN entries ON location IS NOT DISTINCT FROM mapped
WHERE problem IS NOT NULL
"""

NUMBER_PROFILE = f"""
WITH texts AS (
  SELECT snapshot_date, 'current_inventory_balance' AS column_name,
    current_inventory_balance AS raw FROM stock_lots
  UNION ALL SELECT snapshot_date, 'oo_cases', oo_cases FROM open_orders
  UNION ALL SELECT snapshot_date, 'b_t_open_order_cases', b_t_open_order_cases FROM open_orders
  UNION ALL SELECT snapshot_date, 'adjusted_forecast_cases', adjusted_forecast_cases FROM forecast
  UNION ALL SELECT snapshot_date, 'on_hand', on_hand FROM label_stock
)
SELECT snapshot_date, column_name, count(*) FILTER (raw IS NULL) AS blanks,
  count(raw) FILTER (n IS NULL) AS unreadable, count(*) FILTER (n < 0) AS negatives,
  count(*) FILTER (n = 0) AS zeros, count(*) FILTER (n > 0) AS positives,
  CAST(min(n) AS DOUBLE) AS lowest, CAST(max(n) AS DOUBLE) AS highest,
  CAST(sum(n) AS DOUBLE) AS total
FROM (SELECT *, {number("raw")} AS n FROM texts) GROUP BY ALL
"""

STATUS_CONFLICTS = """
SELECT snapshot_date, kind, replace(status_ref, '-', '_') AS ref,
  string_agg(DISTINCT status, '|' ORDER BY status) AS statuses, count(*) AS status_rows,
  bool_or(status = 'ACTIVE') AS any_active
FROM item_status WHERE status_ref IS NOT NULL AND status IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT status) > 1
"""

FEED_ARRIVAL_GAPS = """
WITH arrivals AS (
  SELECT snapshot_date, feed, location, CAST(loaded_at AS DATE) - snapshot_date AS delay FROM (
    SELECT snapshot_date, loaded_at, 'stock_lots' AS feed, location FROM stock_lots
    UNION ALL SELECT snapshot_date, loaded_at, 'open_orders', location FROM open_orders
    UNION ALL SELECT snapshot_date, loaded_at, 'item_listing', b_p FROM item_listing
    UNION ALL SELECT snapshot_date, loaded_at, 'label_stock', bp FROM label_stock)
)
SELECT snapshot_date, feed, location, count(delay) AS row_count,
  count(*) FILTER (delay > 0) AS late_rows, CAST(max(delay) AS INT) AS max_delay_days,
  CASE WHEN count(delay) = 0 THEN 'missing' WHEN min(delay) > 0 THEN 'late'
    WHEN max(delay) > 0 THEN 'partly_late' ELSE 'on_time' END AS state
FROM (SELECT DISTINCT feed, location FROM arrivals SEMI JOIN campus_map USING (location))
JOIN (SELECT DISTINCT feed, snapshot_date FROM arrivals) USING (feed)
LEFT JOIN arrivals USING (snapshot_date, feed, location)
GROUP BY 1, 2, 3
"""

KEY_SPELLING_VARIANTS = f"""
WITH counted AS (
  SELECT spelling, ltrim(upper(regexp_replace(spelling, '[^A-Za-z0-9]', '', 'g')), '0') AS folded,
    count(*) AS row_count
  FROM (
    SELECT item AS spelling FROM stock_lots
    UNION ALL SELECT item_number FROM item_listing
    UNION ALL SELECT item_number FROM label_stock
    UNION ALL SELECT {ORDER_ITEM} FROM open_orders
    UNION ALL SELECT {FORECAST_ITEM} FROM forecast)
  GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY folded ORDER BY row_count DESC, spelling) = 1 AS is_main
FROM counted WHERE folded <> '' QUALIFY count(*) OVER (PARTITION BY folded) > 1
"""

UNLISTED_ITEM_MATCHES = f"""
WITH unlisted AS (
  SELECT snapshot_date, location, item FROM ({FG_ON_HAND}) WHERE item <> 'NA'
  EXCEPT SELECT snapshot_date, {na("b_p")}, item_number FROM item_listing
), matches AS (
  SELECT snapshot_date, location, u.item, a.item AS candidate
  FROM unlisted u JOIN ({FG_ACTIVE}) a USING (snapshot_date, location)
  WHERE list_bool_or([
    left(u.item, cut) = left(a.item, cut) AND (
      substr(u.item, cut + 2) IN (substr(a.item, cut + 2), substr(a.item, cut + 1))
      OR substr(u.item, cut + 1) = substr(a.item, cut + 2))
    FOR cut IN range(length(u.item) + 1)])
)
SELECT * FROM unlisted LEFT JOIN matches USING (snapshot_date, location, item)
"""
