"""DuckDB SQL equivalents of the bill-of-materials jobs, using recursive CTEs to traverse paths."""

from stockscope.plans.lists_sql import FG_OPEN_ORDERS, FG_UNIVERSE, RM_UNIVERSE
from stockscope.plans.planning_sql import RM_SHORTFALL_BY_MONTH
from stockscope.plans.sql_terms import ORDER_CASES, ORDER_ITEM, canonical_id_sql, na

_LINKS_SQL = """
SELECT DISTINCT snapshot_date, parent_ref, comp_ref FROM bom_demand
WHERE parent_ref IS NOT NULL AND comp_ref IS NOT NULL
"""

_REACHABILITY_CTE = """reach(snapshot_date, above, below) AS (
  SELECT snapshot_date, parent_ref, comp_ref FROM links
  UNION
  SELECT r.snapshot_date, above, comp_ref
  FROM reach r JOIN links l ON l.snapshot_date = r.snapshot_date AND parent_ref = below
), on_loop AS (
  SELECT snapshot_date, above AS ref FROM reach WHERE above = below
)"""

BOM_WHERE_USED = f"""
WITH RECURSIVE links AS ({_LINKS_SQL}), chains(snapshot_date, above, below, visited) AS (
  SELECT snapshot_date, parent_ref, comp_ref, [comp_ref] FROM links
  UNION ALL
  SELECT c.snapshot_date, above, comp_ref, list_append(visited, comp_ref)
  FROM chains c JOIN links l ON l.snapshot_date = c.snapshot_date AND parent_ref = below
  WHERE NOT list_contains(visited, comp_ref)
)
SELECT snapshot_date, below AS comp_ref, above AS used_in_ref,
  CAST(min(len(visited)) AS INT) AS depth,
  NOT EXISTS (FROM links l WHERE l.snapshot_date = c.snapshot_date AND l.comp_ref = above) AS is_top
FROM chains c GROUP BY snapshot_date, below, above
"""

BOM_LEVELS = f"""
WITH RECURSIVE links AS ({_LINKS_SQL}), {_REACHABILITY_CTE}, states AS (
  SELECT snapshot_date, ref, ['on_loop', 'below_loop', 'ok'][min(rule)] AS state FROM (
    SELECT snapshot_date, ref, 1 AS rule FROM on_loop
    UNION ALL SELECT r.snapshot_date, below, 2
    FROM reach r JOIN on_loop o ON o.snapshot_date = r.snapshot_date AND ref = above
    UNION ALL SELECT snapshot_date, unnest([parent_ref, comp_ref]), 3 FROM links)
  GROUP BY 1, 2
), lengths(snapshot_date, ref, length) AS (
  SELECT snapshot_date, ref, 0 FROM states WHERE state = 'ok'
  UNION
  SELECT n.snapshot_date, comp_ref, length + 1
  FROM lengths n JOIN links l ON l.snapshot_date = n.snapshot_date AND parent_ref = n.ref
  JOIN states s ON s.snapshot_date = n.snapshot_date AND s.ref = comp_ref AND state = 'ok'
)
SELECT snapshot_date, ref, state, max(length) AS level
FROM states LEFT JOIN lengths USING (snapshot_date, ref) GROUP BY ALL
"""

BOM_LOOP_LINKS = f"""
WITH RECURSIVE links AS ({_LINKS_SQL}), {_REACHABILITY_CTE}, loops AS (
  SELECT down.snapshot_date, down.above AS ref, min(down.below) AS loop_ref
  FROM reach down JOIN reach up ON up.snapshot_date = down.snapshot_date
    AND up.above = down.below AND up.below = down.above
  GROUP BY ALL
)
SELECT l.snapshot_date, parent_ref, comp_ref, p.loop_ref
FROM links l JOIN loops p ON p.snapshot_date = l.snapshot_date AND p.ref = parent_ref
JOIN loops c ON c.snapshot_date = l.snapshot_date AND c.ref = comp_ref AND c.loop_ref = p.loop_ref
"""

BOM_TOTAL_QUANTITIES = f"""
WITH RECURSIVE links AS (
  SELECT snapshot_date, parent_ref, comp_ref, max(quantity_per) AS per FROM bom_demand
  WHERE parent_ref IS NOT NULL AND comp_ref IS NOT NULL
    AND isfinite(quantity_per) AND quantity_per > 0
  GROUP BY ALL
), {_REACHABILITY_CTE}, tops AS (
  SELECT snapshot_date, parent_ref AS top_ref FROM links
  EXCEPT SELECT snapshot_date, comp_ref FROM links
  EXCEPT SELECT r.snapshot_date, above
  FROM reach r JOIN on_loop o ON o.snapshot_date = r.snapshot_date AND ref = below
), walks(snapshot_date, top_ref, leaf_ref, units) AS (
  SELECT snapshot_date, top_ref, top_ref, CAST(1 AS DOUBLE) FROM tops
  UNION ALL
  SELECT w.snapshot_date, top_ref, comp_ref, units * per
  FROM walks w JOIN links l ON l.snapshot_date = w.snapshot_date AND parent_ref = leaf_ref
)
SELECT snapshot_date, top_ref, leaf_ref, sum(units) AS quantity, count(*) AS chains
FROM walks w ANTI JOIN links l ON l.snapshot_date = w.snapshot_date AND parent_ref = leaf_ref
GROUP BY ALL
"""

RM_WITHOUT_LIVE_PRODUCT = f"""
WITH RECURSIVE links AS ({_LINKS_SQL}), used(snapshot_date, node) AS (
  SELECT l.snapshot_date, comp_ref
  FROM links l JOIN ({FG_UNIVERSE}) g ON g.snapshot_date = l.snapshot_date
    AND item = substr(parent_ref, instr(parent_ref, '-') + 1)
  WHERE contains(parent_ref, '-')
  UNION
  SELECT u.snapshot_date, comp_ref
  FROM used u JOIN links l ON l.snapshot_date = u.snapshot_date AND parent_ref = node
)
SELECT snapshot_date, location, item,
  EXISTS (FROM links l WHERE l.snapshot_date = m.snapshot_date AND comp_ref = m.node) AS in_bom
FROM (SELECT *, location || '-' || item AS node FROM ({RM_UNIVERSE})) m
ANTI JOIN used USING (snapshot_date, node)
"""

SHORTAGE_IMPACT_ON_ORDERS = f"""
WITH RECURSIVE links AS ({_LINKS_SQL}), {_REACHABILITY_CTE}, uses AS (
  SELECT DISTINCT snapshot_date, {canonical_id_sql("string_split(below, '-')[1]")} AS campus,
    {canonical_id_sql("string_split(below, '-')[2]")} AS item,
    replace(above[strpos(above, '-'):], '-', '') AS product
  FROM reach WHERE contains(above, '-')
), lines AS (
  SELECT snapshot_date, item AS product, cases, customer_id, due_date FROM (
    SELECT snapshot_date, {na("location")} AS location, {na(ORDER_ITEM)} AS item,
      {ORDER_CASES} AS cases, customer_id, due_date
    FROM open_orders)
  JOIN ({FG_OPEN_ORDERS}) USING (snapshot_date, location, item)
)
SELECT snapshot_date, campus, item, first_month, shortfall, count(DISTINCT product) AS products,
  CAST(coalesce(sum(cases), 0) AS DOUBLE) AS open_cases, count(DISTINCT customer_id) AS customers,
  min(due_date) AS first_due
FROM (
  SELECT snapshot_date, campus, item, min(month_no) AS first_month,
    arg_min(shortfall, month_no) AS shortfall
  FROM ({RM_SHORTFALL_BY_MONTH}) GROUP BY ALL)
LEFT JOIN (uses JOIN lines USING (snapshot_date, product)) USING (snapshot_date, campus, item)
GROUP BY ALL
"""
