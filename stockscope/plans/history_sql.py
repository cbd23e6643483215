"""DuckDB SQL equivalents of the multi-week history jobs' results."""

from stockscope.plans.lists_sql import COMBINED_UNIVERSE

_RUNS_CTE = f"""
WITH lists AS MATERIALIZED ({COMBINED_UNIVERSE}), runs AS (
  SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
  FROM (SELECT DISTINCT snapshot_date FROM lists)
), carried AS (
  SELECT runs.snapshot_date, kind, location, item, tier
  FROM lists JOIN runs ON lists.snapshot_date = runs.previous_date
)"""

UNIVERSE_WEEKLY_CHANGES = f"""{_RUNS_CTE}
SELECT snapshot_date, previous_date, kind, location, item,
  CASE WHEN lists.tier IS NULL THEN 'removed' ELSE 'added' END AS movement
FROM lists FULL JOIN carried USING (snapshot_date, kind, location, item)
JOIN runs USING (snapshot_date)
WHERE previous_date IS NOT NULL AND (lists.tier IS NULL OR carried.tier IS NULL)
"""

LIVE_SPELLS = f"""{_RUNS_CTE}
SELECT kind, location, item, CAST(starts AS INT) AS spell_no,
  min(snapshot_date) AS first_date, max(snapshot_date) AS last_date, count(*) AS weeks,
  max(snapshot_date) = (SELECT max(snapshot_date) FROM runs) AS ongoing
FROM (
  SELECT snapshot_date, kind, location, item, count(*) FILTER (carried.tier IS NULL)
    OVER (PARTITION BY kind, location, item ORDER BY snapshot_date) AS starts
  FROM lists LEFT JOIN carried USING (snapshot_date, kind, location, item))
GROUP BY kind, location, item, starts
"""

DORMANT_LISTINGS = f"""{_RUNS_CTE}, marked AS (
  SELECT snapshot_date, kind, location, item, lists.tier,
    max(snapshot_date) FILTER (carried.tier IS DISTINCT FROM 'listed')
      OVER (PARTITION BY kind, location, item) AS dormant_since
  FROM lists LEFT JOIN carried USING (snapshot_date, kind, location, item)
)
SELECT kind, location, item, count(*) FILTER (snapshot_date >= dormant_since) AS dormant_weeks,
  dormant_since, max(snapshot_date) FILTER (tier <> 'listed') AS last_activity
FROM marked GROUP BY kind, location, item, dormant_since
HAVING dormant_weeks >= 4
  AND max(snapshot_date) FILTER (tier = 'listed') = (SELECT max(snapshot_date) FROM runs)
"""

UNIVERSE_BACKFILL = f"""
SELECT snapshot_date, kind, count(*) AS live_keys, count(DISTINCT location) AS locations,
  count(DISTINCT item) AS distinct_items
FROM ({COMBINED_UNIVERSE}) GROUP BY ALL
"""

LIVE_ITEM_MASTER_UPSERT = f"""
SELECT kind, location, item, min(snapshot_date) AS first_live, max(snapshot_date) AS last_live,
  count(*) AS weeks_live, max(snapshot_date) = max(max(snapshot_date)) OVER () AS is_live
FROM ({COMBINED_UNIVERSE}) GROUP BY kind, location, item
"""

ITEM_STATUS_HISTORY = """
WITH weekly AS (
  SELECT kind, replace(status_ref, '-', '_') AS ref, snapshot_date AS valid_from,
    first(status ORDER BY status <> 'ACTIVE', status) AS status
  FROM item_status WHERE status_ref IS NOT NULL AND status IS NOT NULL GROUP BY ALL
), versions AS (
  SELECT * FROM weekly
  QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY kind, ref ORDER BY valid_from)
)
SELECT kind, ref, valid_from, lead(valid_from) OVER by_date AS valid_to, status,
  lead(valid_from) OVER by_date IS NULL AS is_current
FROM versions WINDOW by_date AS (PARTITION BY kind, ref ORDER BY valid_from)
"""

EXPORT_SITE_LISTS = f"""
SELECT snapshot_date, kind, location, item, description
FROM ({COMBINED_UNIVERSE}) LEFT JOIN (
  SELECT snapshot_date, item_number AS item, arg_min(description, row_id) AS description
  FROM item_listing WHERE description <> '' GROUP BY ALL) USING (snapshot_date, item)
"""
