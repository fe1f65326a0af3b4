"""Reference SQL for tables that keep sales in another form, in DuckDB's dialect."""

from ledgerlake.operators.quality_sql import LATEST_LINE_VERSIONS_SQL
from ledgerlake.operators.store_versions_sql import STORE_HISTORY_SQL
from ledgerlake.plans.layers_sql import LAYERS_CTE_SQL, SILVER_FILTER_SQL, TYPED_SELECT_SQL, sale_day, sum_to_cent


def _gold_from(lines: str) -> str:
    """Gold rows of the period from another table of raw lines."""
    return f"""
SELECT s.invoice_line_no, sale_date, store, city, s.county, category_name, sale_bottles, sale_dollars, sale_liters, Region
FROM (
  SELECT * FROM (SELECT {TYPED_SELECT_SQL} FROM {lines} WHERE {sale_day('date')} BETWEEN DATE '2026-02-01' AND DATE '2026-06-30')
  WHERE {SILVER_FILTER_SQL}) s
LEFT JOIN regions r ON s.county = r.County"""


INCREMENTAL_REFRESH_SQL = LAYERS_CTE_SQL + f"""
, early AS (SELECT * FROM raw_invoice_lines WHERE fetched_at < TIMESTAMP '2026-07-01'),
before AS (SELECT sale_date, count(*) AS lines, {sum_to_cent('sale_dollars')} AS revenue FROM ({_gold_from('early')}) GROUP BY ALL),
after AS (SELECT sale_date, count(*) AS lines, {sum_to_cent('sale_dollars')} AS revenue FROM gold GROUP BY ALL)
SELECT sale_date, coalesce(b.lines, 0) AS lines_before, a.lines AS lines_after, b.revenue AS revenue_before, a.revenue AS revenue_after
FROM after a LEFT JOIN before b USING (sale_date) WHERE a.lines > coalesce(b.lines, 0)"""

MANUAL_LINES_INTO_GOLD_SQL = LAYERS_CTE_SQL + f"""
, keyed AS (
  SELECT * REPLACE (
    upper(invoice_line_no) AS invoice_line_no, upper(county) AS county, regexp_replace(sale_dollars, '^\\$', '') AS sale_dollars,
    CASE WHEN regexp_full_match(substr(date, 1, 10), '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
         THEN substr(date, 7, 4) || '-' || substr(date, 1, 2) || '-' || substr(date, 4, 2) ELSE date END AS date)
  FROM (SELECT DISTINCT * FROM manual_invoice_lines))
SELECT *, 'api' AS origin FROM gold UNION ALL SELECT *, 'manual' FROM ({_gold_from('keyed')})"""

STAR_SCHEMA_SQL = LAYERS_CTE_SQL + f"""
, history AS ({STORE_HISTORY_SQL}),
names AS (SELECT itemno, im_desc FROM silver GROUP BY itemno, im_desc QUALIFY row_number() OVER (PARTITION BY itemno ORDER BY count(*) DESC, im_desc) = 1),
kinds AS (SELECT itemno, category_name FROM silver GROUP BY itemno, category_name QUALIFY row_number() OVER (PARTITION BY itemno ORDER BY count(*) DESC, category_name) = 1),
county_region AS (SELECT County, min(Region) AS Region FROM regions GROUP BY ALL)
SELECT s.invoice_line_no, s.sale_date, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, CAST(isodow(d) AS INTEGER) AS weekday,
       s.store, h.name AS store_name, h.county AS store_county, r.Region AS store_region, s.itemno, n.im_desc AS item_name,
       k.category_name AS item_category, s.sale_bottles, s.sale_dollars, s.sale_liters
FROM (SELECT *, CAST(sale_date AS DATE) AS d FROM silver) s
LEFT JOIN history h ON regexp_replace(s.store, '^\\s+|\\s+$', '', 'g') = h.store AND d >= valid_from AND (valid_to IS NULL OR d <= valid_to)
LEFT JOIN county_region r ON h.county = r.County LEFT JOIN names n USING (itemno) LEFT JOIN kinds k USING (itemno)"""

STORE_STATEMENT_SQL = f"""
WITH lines AS (
  SELECT store, sale_date, CAST(round(sale_dollars * 100) AS HUGEINT) AS cents
  FROM (SELECT {TYPED_SELECT_SQL} FROM ({LATEST_LINE_VERSIONS_SQL}))
  WHERE sale_date LIKE '2026-05-%' AND sale_dollars IS NOT NULL AND NOT isnan(sale_dollars)),
busiest AS (SELECT store FROM lines WHERE store IS NOT NULL GROUP BY store ORDER BY count(*) DESC, store LIMIT 1),
days AS (
  SELECT store, sale_date, count(*) AS lines, sum(greatest(cents, 0)) AS bought, sum(greatest(-cents, 0)) AS returned
  FROM lines WHERE store IN (SELECT store FROM busiest) GROUP BY ALL)
SELECT store, sale_date, lines, CAST(bought / 100.0 AS DOUBLE) AS bought, CAST(returned / 100.0 AS DOUBLE) AS returned,
       CAST(sum(bought - returned) OVER (ORDER BY sale_date) / 100.0 AS DOUBLE) AS balance
FROM days"""
