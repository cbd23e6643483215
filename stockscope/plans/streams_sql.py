"""DuckDB SQL queries for the expected output of the streaming jobs once all rows have arrived."""

from stockscope.plans.lists_sql import FG_UNIVERSE, RM_UNIVERSE
from stockscope.plans.sql_terms import BALANCE, ORDER_CASES, ORDER_ITEM

STREAM_FG_UNIVERSE = FG_UNIVERSE
STREAM_RM_UNIVERSE = RM_UNIVERSE

STREAM_NEW_LISTINGS = """
SELECT b_p AS location, item_number AS item,
  CASE WHEN regexp_full_match(item_number, '[0-9]+[a-zA-Z]+') THEN 'FG'
    WHEN regexp_full_match(item_number, '[0-9]+') THEN 'RM' ELSE 'OTHER' END AS item_class,
  min(snapshot_date) AS first_listed, min(loaded_at) AS first_loaded_at
FROM item_listing WHERE b_p IS NOT NULL AND item_number IS NOT NULL GROUP BY ALL
"""

STREAM_ORDER_BOOK = f"""
SELECT order_line_id, location, item, CAST(cases AS DOUBLE) AS open_cases,
  min(snapshot_date) OVER (PARTITION BY order_line_id) AS first_seen, snapshot_date AS last_seen,
  snapshot_date = (SELECT max(snapshot_date) FROM open_orders) AS is_open
FROM (SELECT *, {ORDER_ITEM} AS item, {ORDER_CASES} AS cases FROM open_orders)
WHERE order_line_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY snapshot_date DESC, loaded_at DESC,
  cases DESC, location DESC NULLS LAST, item DESC NULLS LAST) = 1
"""

STREAM_UNLISTED_ORDERS = f"""
SELECT snapshot_date, location, item,
  CASE WHEN listed_at IS NULL THEN 'never_listed' ELSE 'listed_late' END AS problem, order_rows
FROM (
  SELECT snapshot_date, location, {ORDER_ITEM} AS item, min(loaded_at) AS ordered_at,
    count(*) AS order_rows
  FROM open_orders WHERE location IS NOT NULL AND product_label_sku IS NOT NULL GROUP BY ALL)
LEFT JOIN (
  SELECT snapshot_date, b_p AS location, item_number AS item, min(loaded_at) AS listed_at
  FROM item_listing GROUP BY ALL) USING (snapshot_date, location, item)
WHERE listed_at IS NULL OR listed_at > ordered_at + INTERVAL 24 HOUR
"""

STREAM_HOURLY_LOAD_MONITOR = f"""
SELECT date_trunc('hour', loaded_at) AS hour_start, sheet, count(*) AS row_count,
  count(*) FILTER (CAST(loaded_at AS DATE) > snapshot_date) AS late_rows,
  count(*) - count({BALANCE}) AS unreadable_rows, count(*) - count(item) AS keyless_rows
FROM stock_lots GROUP BY 1, 2
"""
