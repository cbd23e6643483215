"""DuckDB SQL equivalents of the raw sheet jobs.

Workbook jobs are omitted because SQL can't read workbook files.
"""

from stockscope.plans.sql_terms import number, quantity
from stockscope.sources.layouts import LAYOUTS

_LAYOUT_ROWS = ",\n".join(
    f"('{feed}', {layout.header_row}, {layout.totals_row or 'NULL'},"
    f" {layout.discarded_column or 'NULL'}, {list(layout.required)}, {list(layout.quantities)})"
    for feed, layout in LAYOUTS.items()
)

_SHEETS_CTE = rf"""
WITH RECURSIVE layouts(feed, header_row, totals_row, discarded, required, quantities) AS (
  VALUES {_LAYOUT_ROWS}
), header_rows AS (
  SELECT * FROM sheet_rows JOIN layouts USING (feed) WHERE row_no = header_row
), data_rows AS (
  SELECT * FROM sheet_rows JOIN layouts USING (feed)
  WHERE row_no > header_row AND row_no IS DISTINCT FROM totals_row AND list_count(cells) > 0
), worded AS (
  SELECT *, strip_accents(replace(replace(
    translate(raw_name, '''"', ''), '%', ' percent '), '#', ' number ')) AS words
  FROM (SELECT *, unnest(cells) AS raw_name, generate_subscripts(cells, 1) AS col_no
        FROM header_rows)
  WHERE col_no IS DISTINCT FROM discarded
), snaked AS (
  SELECT *, lower(trim(regexp_replace(regexp_replace(
    words, '([a-z])([A-Z])', '\1 \2', 'g'), '[^A-Za-z0-9]+', '_', 'g'), '_')) AS snake
  FROM worded
), passes AS (
  SELECT sheet_id, snapshot_date, feed, col_no, raw_name, 0 AS pass,
    CASE WHEN snake IS NULL THEN 'na' WHEN regexp_matches(snake, '^[a-z]') THEN snake
      ELSE 'x' || snake END AS name
  FROM snaked
  UNION ALL
  SELECT sheet_id, snapshot_date, feed, col_no, raw_name, pass + 1,
    CASE WHEN nth > 1 THEN name || '_' || nth ELSE name END
  FROM (SELECT *, row_number() OVER (PARTITION BY sheet_id, feed, name ORDER BY col_no) AS nth
        FROM passes)
  QUALIFY max(nth) OVER (PARTITION BY sheet_id, feed) > 1
), header_names AS (
  SELECT * FROM passes QUALIFY pass = max(pass) OVER (PARTITION BY sheet_id, feed)
), named_cells AS (
  SELECT sheet_id, snapshot_date, feed, row_no, name AS column_name, cells[col_no] AS value,
    list_contains(quantities, name) AS is_quantity
  FROM data_rows JOIN header_names USING (sheet_id, snapshot_date, feed)
), absent AS (
  SELECT sheet_id, snapshot_date, feed, string_agg(name, ',' ORDER BY name) AS missing
  FROM (SELECT *, unnest(required) AS name FROM header_rows)
  ANTI JOIN header_names USING (sheet_id, snapshot_date, feed, name)
  GROUP BY ALL
), verdicts AS (
  SELECT sheet_id, snapshot_date, feed,
    CASE WHEN feed NOT IN (SELECT feed FROM layouts) THEN 'unknown_feed'
      WHEN header_row IS NULL THEN 'no_header' WHEN missing IS NOT NULL THEN 'missing_columns'
      WHEN size IS NULL THEN 'empty' ELSE 'ok' END AS verdict,
    missing, CASE WHEN header_row IS NULL THEN 0 ELSE coalesce(size, 0) END AS data_rows
  FROM (SELECT DISTINCT sheet_id, snapshot_date, feed FROM sheet_rows)
  LEFT JOIN header_rows USING (sheet_id, snapshot_date, feed)
  LEFT JOIN absent USING (sheet_id, snapshot_date, feed)
  LEFT JOIN (SELECT sheet_id, snapshot_date, feed, count(*) AS size FROM data_rows GROUP BY ALL)
    USING (sheet_id, snapshot_date, feed)
)"""

CLEAN_HEADER_NAMES = f"""{_SHEETS_CTE}
SELECT sheet_id, feed, CAST(col_no AS INT) AS col_no, raw_name, name AS clean_name
FROM header_names
"""

REPAIR_SHEETS = f"""{_SHEETS_CTE}
SELECT * EXCLUDE (is_quantity) FROM named_cells WHERE value IS NOT NULL
"""

CHECK_SHEET_COLUMNS = f"{_SHEETS_CTE} SELECT * FROM verdicts"

SHEET_LAYOUT_CENSUS = f"""{_SHEETS_CTE}
SELECT feed, layout, count(*) AS sheets,
  min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
  row_number() OVER (PARTITION BY feed ORDER BY count(*) DESC, layout) = 1 AS is_usual
FROM (SELECT sheet_id, snapshot_date, feed, string_agg(name, ',' ORDER BY col_no) AS layout
      FROM header_names GROUP BY ALL)
GROUP BY feed, layout
"""

ORDER_SHEET_TOTALS_CHECK = f"""{_SHEETS_CTE}
SELECT sheet_id, snapshot_date, name AS column_name, CAST(claimed AS DOUBLE) AS stated,
  CAST(added AS DOUBLE) AS computed, coalesce(claimed = added, false) AS agrees
FROM (
  SELECT sheet_id, snapshot_date, name,
    max({number("cells[col_no]")}) FILTER (row_no = 4) AS claimed,
    coalesce(sum({number("cells[col_no]")}) FILTER (row_no > 4), 0) AS added
  FROM sheet_rows JOIN header_names USING (sheet_id, snapshot_date, feed)
  WHERE feed = 'open_orders' AND name IN ('oo_cases', 'b_t_open_order_cases')
  GROUP BY ALL)
"""

LAND_FEEDS_WITH_QUARANTINE = f"""{_SHEETS_CTE}, judged_rows AS (
  SELECT sheet_id, snapshot_date, feed, row_no,
    bool_or(is_quantity AND value IS NOT NULL AND {number("value")} IS NULL) AS is_bad,
    sum({quantity("value")}) FILTER (is_quantity) AS total
  FROM named_cells JOIN verdicts USING (sheet_id, snapshot_date, feed)
  WHERE verdict = 'ok' GROUP BY ALL
)
SELECT snapshot_date, feed, sheets_accepted, sheets_rejected,
  coalesce(landed, 0) AS rows_landed, coalesce(quarantined, 0) AS rows_quarantined,
  CAST(coalesce(total, 0) AS DOUBLE) AS quantity_total
FROM (
  SELECT snapshot_date, feed, count(*) FILTER (verdict IN ('ok', 'empty')) AS sheets_accepted,
    count(*) FILTER (verdict NOT IN ('ok', 'empty')) AS sheets_rejected
  FROM verdicts GROUP BY ALL)
LEFT JOIN (
  SELECT snapshot_date, feed, count(*) FILTER (NOT is_bad) AS landed,
    count(*) FILTER (is_bad) AS quarantined, sum(total) FILTER (NOT is_bad) AS total
  FROM judged_rows GROUP BY ALL) USING (snapshot_date, feed)
"""
