"""DuckDB SQL queries for the planning reports."""

from stockscope.plans.lists_sql import (
    FG_FORECAST,
    FG_OPEN_ORDERS,
    FG_ORDER_TOTALS,
    FG_POSITIVE_STOCK,
    FG_TIERS,
    FORECAST_MONTHS,
    FORECAST_HORIZON_MONTHS,
)
from stockscope.plans.sql_terms import (
    BALANCE,
    LOT_SITE,
    ORDER_CASES,
    ORDER_ITEM,
    canonical_id_sql,
    na,
    quantity,
)

FG_NET_STOCK = f"""
SELECT snapshot_date, {na("location")} AS location, {na("item")} AS item, sum({BALANCE}) AS stock
FROM stock_lots WHERE sheet = 'FG' GROUP BY 1, 2, 3
"""

FG_ZERO_STOCK_ORDERS_30_DAYS = f"""
SELECT snapshot_date, location, item, CAST(coalesce(stock, 0) AS DOUBLE) AS on_hand,
  CAST(cases AS DOUBLE) AS due_cases, order_rows, first_due
FROM (
  SELECT snapshot_date, {na("location")} AS location, {na(ORDER_ITEM)} AS item,
    sum({ORDER_CASES}) AS cases, count(*) AS order_rows, min(due_date) AS first_due
  FROM open_orders WHERE due_date <= snapshot_date + 30 GROUP BY 1, 2, 3)
LEFT JOIN ({FG_NET_STOCK}) USING (snapshot_date, location, item)
WHERE cases > 0 AND coalesce(stock, 0) <= 0
"""

FG_LIVE_BY_STALE_ORDERS = f"""
SELECT snapshot_date, location, item, CAST(sum(cases) FILTER (stale) AS DOUBLE) AS stale_cases,
  count(*) FILTER (stale) AS stale_rows, min(due_date) AS oldest_due, is_listed
FROM (
  SELECT snapshot_date, {na("location")} AS location, {na(ORDER_ITEM)} AS item, due_date,
    {ORDER_CASES} AS cases, (due_date < snapshot_date - 30) IS TRUE AS stale
  FROM open_orders)
JOIN ({FG_TIERS}) USING (snapshot_date, location, item)
WHERE has_orders AND NOT has_stock AND NOT has_forecast
GROUP BY ALL HAVING sum(if(stale, 0, cases)) <= 0
"""

FG_RUNOUT_MONTH = f"""
SELECT snapshot_date, location, item, CAST(held AS DOUBLE) AS on_hand,
  CAST(sum(cases) AS DOUBLE) AS forecast_cases, 12 * held / sum(cases) AS cover_months,
  CAST(floor(min(month_id) FILTER (so_far > held)) AS INT) AS runout_month
FROM (
  SELECT *, coalesce(stock, 0) AS held,
    sum(cases) OVER (PARTITION BY snapshot_date, location, item ORDER BY month_id) AS so_far
  FROM ({FORECAST_HORIZON_MONTHS}) LEFT JOIN ({FG_NET_STOCK}) USING (snapshot_date, location, item))
GROUP BY snapshot_date, location, item, held HAVING sum(cases) > 0
"""

_MONTHLY_DEMAND = ", ".join(quantity(f"mon_{letter}_dep_demand") for letter in "abcdef")

_DEMAND_AND_SUPPLY_CTES = f"""
WITH needs AS (
  SELECT snapshot_date, campus, item, month_no, sum(need) AS need FROM (
    SELECT snapshot_date, {canonical_id_sql("string_split(comp_ref, '-')[1]")} AS campus,
      {canonical_id_sql("string_split(comp_ref, '-')[2]")} AS item,
      unnest([1, 2, 3, 4, 5, 6]) AS month_no, unnest([{_MONTHLY_DEMAND}]) AS need
    FROM bom_demand)
  WHERE campus IS NOT NULL AND item IS NOT NULL GROUP BY ALL
), supply AS (
  SELECT snapshot_date, campus, item, sum(held) AS held FROM (
    SELECT snapshot_date, {canonical_id_sql("campus_no")} AS campus, {canonical_id_sql("item")} AS item,
      {BALANCE} AS held
    FROM stock_lots WHERE sheet = 'RM'
    UNION ALL
    SELECT snapshot_date, campus, {canonical_id_sql("item_number")}, {quantity("on_hand")}
    FROM label_stock
    JOIN (SELECT DISTINCT location, {canonical_id_sql("campus")} AS campus FROM campus_map)
      ON bp IS NOT DISTINCT FROM location
    WHERE mpf = 'LBL')
  GROUP BY ALL
)"""

RM_SHORTFALL_BY_MONTH = f"""{_DEMAND_AND_SUPPLY_CTES}
SELECT snapshot_date, campus, item, month_no, CAST(need AS DOUBLE) AS demand,
  CAST(coalesce(held, 0) AS DOUBLE) AS on_hand,
  CAST(sum(need) OVER (PARTITION BY snapshot_date, campus, item ORDER BY month_no)
    - coalesce(held, 0) AS DOUBLE) AS shortfall
FROM needs LEFT JOIN supply USING (snapshot_date, campus, item) QUALIFY shortfall > 0
"""

STOCK_HEALTH_BY_SITE = f"""{_DEMAND_AND_SUPPLY_CTES}, stocks AS (
  SELECT snapshot_date, 'FG' AS kind, location AS site, on_hand AS held,
    greatest(o.cases, f.cases, 0) AS demand
  FROM ({FG_POSITIVE_STOCK})
  LEFT JOIN ({FG_ORDER_TOTALS}) o USING (snapshot_date, location, item)
  LEFT JOIN (
    SELECT snapshot_date, location, item, sum(cases) AS cases FROM ({FORECAST_HORIZON_MONTHS}) GROUP BY ALL
  ) f USING (snapshot_date, location, item)
  UNION ALL
  SELECT snapshot_date, 'RM', campus, held, greatest(sum(need), 0)
  FROM supply LEFT JOIN needs USING (snapshot_date, campus, item)
  WHERE held > 0 AND campus IS NOT NULL AND item IS NOT NULL
  GROUP BY snapshot_date, campus, item, held
)
SELECT snapshot_date, kind, site, count(*) AS stocked_keys, CAST(sum(held) AS DOUBLE) AS stock,
  CAST(sum(least(held, demand)) AS DOUBLE) AS needed,
  CAST(sum(IF(demand > 0, greatest(held - demand, 0), 0)) AS DOUBLE) AS excess,
  CAST(sum(IF(demand > 0, 0, held)) AS DOUBLE) AS idle, needed / stock AS needed_share
FROM stocks GROUP BY 1, 2, 3
"""

TOP_STOCK_WITHOUT_DEMAND = f"""
SELECT snapshot_date, location,
  CAST(row_number() OVER (site ORDER BY s.on_hand DESC, item) AS INT) AS place, item,
  CAST(s.on_hand AS DOUBLE) AS on_hand, s.on_hand / sum(s.on_hand) OVER site AS idle_share
FROM ({FG_POSITIVE_STOCK}) s
ANTI JOIN ({FG_OPEN_ORDERS}) USING (snapshot_date, location, item)
ANTI JOIN ({FG_FORECAST}) USING (snapshot_date, location, item)
WINDOW site AS (PARTITION BY snapshot_date, location) QUALIFY place <= 10
"""

STOCK_HOLD_SHARES = f"""
SELECT snapshot_date, sheet, site, item,
  CAST(sum(if(status = 'usable', balance, 0)) AS DOUBLE) AS usable,
  CAST(sum(if(status = 'soft hold', balance, 0)) AS DOUBLE) AS soft_hold,
  CAST(sum(if(status = 'hard hold', balance, 0)) AS DOUBLE) AS hard_hold,
  CAST(sum(if(status IN ('usable', 'soft hold', 'hard hold'), 0, balance)) AS DOUBLE)
    AS unclassified,
  sum(if(status IN ('soft hold', 'hard hold'), balance, 0)) / sum(balance) AS held_share
FROM (
  SELECT snapshot_date, sheet, {LOT_SITE} AS site, {na("item")} AS item,
    lower(trim(lot_status, ' ')) AS status, coalesce({BALANCE}, 0) AS balance
  FROM stock_lots WHERE sheet IN ('FG', 'RM'))
GROUP BY 1, 2, 3, 4 HAVING sum(balance) > 0
"""

LOTS_ON_LONG_HOLD = f"""
WITH sightings AS (
  SELECT snapshot_date, sheet, {LOT_SITE} AS site, {na("item")} AS item, lot_id,
    coalesce(lower(trim(lot_status, ' ')), '') AS status, {BALANCE} AS cases,
    snapshot_date = (SELECT max(snapshot_date) FROM stock_lots) AS is_latest
  FROM stock_lots WHERE sheet IN ('FG', 'RM') AND lot_id IS NOT NULL
)
SELECT max(s.snapshot_date) AS snapshot_date, sheet, site, item, lot_id,
  bool_or(is_latest AND status = 'hard hold') AS is_hard_hold,
  CAST(sum(cases) FILTER (is_latest) AS DOUBLE) AS balance, min(s.snapshot_date) AS held_since,
  CAST(max(s.snapshot_date) - min(s.snapshot_date) AS INT) AS days_held
FROM sightings s
SEMI JOIN (
  SELECT sheet, {LOT_SITE} AS site, {na("item")} AS item FROM stock_lots
  WHERE snapshot_date = (SELECT max(snapshot_date) FROM stock_lots)
  GROUP BY 1, 2, 3 HAVING count({BALANCE}) = count(*) AND sum({BALANCE}) > 0
) USING (sheet, site, item)
WHERE NOT EXISTS (
  FROM sightings free
  WHERE (free.sheet, free.site, free.item, free.lot_id) = (s.sheet, s.site, s.item, s.lot_id)
    AND free.status NOT IN ('soft hold', 'hard hold') AND free.snapshot_date >= s.snapshot_date)
GROUP BY sheet, site, item, lot_id HAVING balance > 0 AND days_held >= 28
"""

FORECAST_REVISIONS = f"""
WITH months AS ({FORECAST_MONTHS}), runs AS (
  SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
  FROM (SELECT DISTINCT snapshot_date FROM forecast)
)
SELECT later.snapshot_date, later.location, later.item,
  count(*) FILTER (later.cases <> earlier.cases) AS months_changed,
  CAST(sum(earlier.cases) AS DOUBLE) AS previous_cases,
  CAST(sum(later.cases - earlier.cases) AS DOUBLE) AS net_change,
  CAST(sum(abs(later.cases - earlier.cases)) AS DOUBLE) AS gross_change
FROM months later JOIN runs USING (snapshot_date)
JOIN months earlier ON earlier.snapshot_date = previous_date AND earlier.month_id = later.month_id
  AND earlier.location = later.location AND earlier.item = later.item
GROUP BY 1, 2, 3 HAVING months_changed > 0
"""

ORDER_STOCK_ALLOCATION = f"""
WITH lines AS (
  SELECT snapshot_date, {na("location")} AS location, {na(ORDER_ITEM)} AS item, order_line_id,
    min(due_date) AS due_date, sum({ORDER_CASES}) AS cases
  FROM open_orders WHERE order_line_id IS NOT NULL GROUP BY 1, 2, 3, 4 HAVING cases > 0
), served AS (
  SELECT *, least(cases, greatest(0, coalesce(stock, 0) + cases - sum(cases) OVER (
    PARTITION BY snapshot_date, location, item ORDER BY due_date NULLS LAST, order_line_id))) AS got
  FROM lines LEFT JOIN ({FG_NET_STOCK}) USING (snapshot_date, location, item)
)
SELECT snapshot_date, location, item, order_line_id, due_date, CAST(cases AS DOUBLE) AS ordered,
  CAST(got AS DOUBLE) AS allocated, CAST(cases - got AS DOUBLE) AS unfilled
FROM served
"""

CAMPUS_TRANSFER_CANDIDATES = f"""
WITH positions AS (
  SELECT snapshot_date, location, item, coalesce(sum(cases), 0) AS net FROM (
    SELECT snapshot_date, location, item, {BALANCE} AS cases FROM stock_lots WHERE sheet = 'FG'
    UNION ALL SELECT snapshot_date, location, {ORDER_ITEM}, -{ORDER_CASES} FROM open_orders)
  GROUP BY ALL
), neighbours AS (
  SELECT DISTINCT here.location, there.location AS neighbour
  FROM campus_map here JOIN campus_map there USING (campus)
)
SELECT needy.snapshot_date, needy.location, needy.item, CAST(-needy.net AS DOUBLE) AS shortage,
  neighbour AS from_location, CAST(donor.net AS DOUBLE) AS surplus
FROM positions needy JOIN neighbours USING (location)
JOIN positions donor ON donor.snapshot_date = needy.snapshot_date
  AND donor.location = neighbour AND donor.item = needy.item
WHERE needy.net < 0 AND donor.net > 0
QUALIFY row_number() OVER (PARTITION BY needy.snapshot_date, needy.location, needy.item
  ORDER BY donor.net DESC, neighbour) = 1
"""

STOCK_MOVEMENT_LEDGER = f"""
WITH lots AS (
  SELECT snapshot_date, sheet, {LOT_SITE} AS site, {na("item")} AS item, lot_id, {BALANCE} AS held
  FROM stock_lots WHERE sheet IN ('FG', 'RM')
), periods AS (
  SELECT *,
    lag(snapshot_date) OVER (PARTITION BY sheet, site ORDER BY snapshot_date) AS previous_date
  FROM (SELECT DISTINCT snapshot_date, sheet, site FROM lots) QUALIFY previous_date IS NOT NULL
), changes AS (
  SELECT p.snapshot_date, sheet, site, item, previous_date,
    coalesce(sum(held) FILTER (l.snapshot_date = previous_date), 0) AS earlier,
    coalesce(sum(held) FILTER (l.snapshot_date = p.snapshot_date), 0) AS later,
    lot_id IS NOT NULL AND count(held) = count(*) AS traced
  FROM periods p JOIN lots l USING (sheet, site)
  WHERE l.snapshot_date IN (previous_date, p.snapshot_date) GROUP BY 1, 2, 3, 4, 5, lot_id
)
SELECT snapshot_date, sheet, site, item, previous_date, CAST(sum(earlier) AS DOUBLE) AS opening,
  CAST(sum(if(traced, greatest(later - earlier, 0), 0)) AS DOUBLE) AS received,
  CAST(sum(if(traced, greatest(earlier - later, 0), 0)) AS DOUBLE) AS drawn,
  CAST(sum(if(traced, 0, later - earlier)) AS DOUBLE) AS unexplained,
  CAST(sum(later) AS DOUBLE) AS closing
FROM changes GROUP BY ALL
"""

FORECAST_ACCURACY = f"""
WITH judged AS (
  SELECT snapshot_date, CAST(strftime(first, '%Y%m') AS INT) AS month_id FROM (
    SELECT min(snapshot_date) AS low, max(snapshot_date) AS high, unnest(generate_series(
      date_trunc('month', min(snapshot_date)), max(snapshot_date), INTERVAL 1 MONTH)) AS first
    FROM open_orders), (SELECT DISTINCT snapshot_date FROM forecast)
  WHERE first >= low AND last_day(first) BETWEEN snapshot_date AND high
), lines AS (
  SELECT * FROM (
    SELECT snapshot_date AS exported, order_line_id, {quantity("oo_cases")} AS cases, due_date,
      {na(canonical_id_sql("location"))} AS location, {na(ORDER_ITEM)} AS item
    FROM open_orders WHERE order_line_id IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY order_line_id
    ORDER BY exported DESC, cases DESC, due_date DESC NULLS LAST, location DESC, item DESC) = 1
), items AS (
  SELECT snapshot_date, month_id, location, sum(expected) AS expected, sum(ordered) AS ordered
  FROM (
    SELECT snapshot_date, judged.month_id, location, item, cases AS expected, 0 AS ordered
    FROM judged JOIN ({FORECAST_MONTHS}) USING (snapshot_date, month_id)
    UNION ALL
    SELECT snapshot_date, month_id, location, item, 0, cases
    FROM judged JOIN lines ON month_id = CAST(strftime(due_date, '%Y%m') AS INT))
  GROUP BY 1, 2, 3, item
)
SELECT snapshot_date, month_id, location, CAST(sum(expected) AS DOUBLE) AS forecast_cases,
  CAST(sum(ordered) AS DOUBLE) AS ordered_cases,
  CAST(sum(abs(expected - ordered)) AS DOUBLE) AS absolute_error,
  CASE WHEN ordered_cases > 0 THEN absolute_error / ordered_cases END AS error_share
FROM items GROUP BY 1, 2, 3
"""
