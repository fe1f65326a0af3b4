"""Reference SQL for the data-quality reports, in DuckDB's dialect.

Each constant states what one report returns for the run date 2026-07-15,
over views named ``raw_invoice_lines``, ``county_regions`` and ``api_pages``.
Tests compare the Spark reports with these rows.
"""

from ledgerlake.plans.layers_sql import (
    BRONZE_SALES_SQL,
    LAYERS_CTE_SQL,
    SILVER_FILTER_SQL,
    TYPED_SELECT_SQL,
    sale_day,
    sum_to_cent,
)

_RAW_COLUMNS = (
    "invoice_line_no, date, store, name, city, zipcode, county, category, category_name, "
    "vendor_no, vendor_name, itemno, im_desc, pack, bottle_volume_ml, state_bottle_retail, "
    "sale_bottles, sale_dollars, sale_liters, sale_gallons"
)

TYPED_LINES_SQL = f"""
SELECT {TYPED_SELECT_SQL}, fetched_at FROM raw_invoice_lines"""

SILVER_REJECTS_QUARANTINE_SQL = LAYERS_CTE_SQL + """
, flagged AS (
  SELECT b.*, CASE
      WHEN t.invoice_line_no IS NULL THEN 'missing_invoice_line_no'
      WHEN t.store IS NULL THEN 'missing_store'
      WHEN t.city IS NULL THEN 'missing_city'
      WHEN t.county IS NULL THEN 'missing_county'
      WHEN t.category IS NULL THEN 'missing_category'
      WHEN t.category_name IS NULL THEN 'missing_category_name'
      WHEN t.itemno IS NULL THEN 'missing_itemno'
      WHEN t.im_desc IS NULL THEN 'missing_im_desc'
      WHEN t.sale_bottles IS NULL OR NOT t.sale_bottles > 0 THEN 'bad_sale_bottles'
      WHEN t.sale_dollars IS NULL OR NOT t.sale_dollars > 0 THEN 'bad_sale_dollars'
      WHEN t.sale_liters IS NULL OR NOT t.sale_liters > 0 THEN 'bad_sale_liters'
    END AS reason
  FROM (SELECT *, row_number() OVER () AS rid FROM bronze) b
  JOIN (SELECT *, row_number() OVER () AS rid FROM typed) t USING (rid))
SELECT invoice_line_no, date, store, city, county, category, category_name, itemno, im_desc,
       sale_bottles, sale_dollars, sale_liters, reason
FROM flagged WHERE reason IS NOT NULL"""

REJECT_REASON_COUNTS_SQL = (
    "SELECT reason, COUNT(*) AS rows FROM (" + SILVER_REJECTS_QUARANTINE_SQL + ") GROUP BY reason"
)

_LONG_RAW_SQL = " UNION ALL ".join(
    f"SELECT '{c.strip()}' AS column_name, {c.strip()} AS value FROM raw_invoice_lines"
    for c in _RAW_COLUMNS.split(",")
)

COLUMN_PROFILE_RAW_SQL = f"""
SELECT column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE value IS NULL) AS nulls,
       COUNT(*) FILTER (WHERE value IS NOT NULL
                        AND regexp_full_match(value, '[\\s\\x{{00A0}}]*')) AS blanks,
       COUNT(DISTINCT value) AS distinct_values
FROM ({_LONG_RAW_SQL})
GROUP BY column_name"""

DUPLICATE_INVOICE_LINES_SQL = f"""
SELECT invoice_line_no, SUM(n) AS rows, COUNT(*) AS versions,
       MIN(f) AS first_fetched_at, MAX(l) AS last_fetched_at
FROM (SELECT {_RAW_COLUMNS}, COUNT(*) AS n, MIN(fetched_at) AS f, MAX(fetched_at) AS l
      FROM raw_invoice_lines WHERE invoice_line_no IS NOT NULL GROUP BY ALL)
GROUP BY invoice_line_no HAVING SUM(n) > 1"""

LATE_LINES_SQL = f"""
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE epoch_us(fetched_at) - CAST(epoch(d) AS BIGINT) * 1000000
                               > 720 * 3600 * CAST(1000000 AS BIGINT)) AS late_lines
FROM (SELECT {sale_day('date')} AS d, fetched_at FROM raw_invoice_lines)
WHERE d IS NOT NULL GROUP BY 1, 2"""

LATEST_LINE_VERSIONS_SQL = f"""
SELECT {_RAW_COLUMNS}, fetched_at FROM raw_invoice_lines
WHERE invoice_line_no IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY invoice_line_no ORDER BY fetched_at DESC NULLS LAST,
  {", ".join(c.strip() + " COLLATE C DESC NULLS LAST" for c in _RAW_COLUMNS.split(","))}) = 1"""

UNMATCHED_COUNTIES_SQL = LAYERS_CTE_SQL + f"""
SELECT county, COUNT(*) AS lines, {sum_to_cent('sale_dollars')} AS revenue
FROM silver WHERE county NOT IN (SELECT County FROM regions)
GROUP BY county"""

COUNTY_MATCH_REPAIR_SQL = LAYERS_CTE_SQL + f"""
, unmatched AS (
  SELECT county, COUNT(*) AS lines FROM silver
  WHERE county NOT IN (SELECT County FROM regions) GROUP BY county),
lookup AS (
  SELECT upper(regexp_replace(County, '^\\s+|\\s+$', '', 'g')) AS normalized,
         COUNT(DISTINCT Region) AS regions
  FROM regions GROUP BY 1)
SELECT u.county, l.normalized, u.lines, l.regions
FROM unmatched u JOIN lookup l
  ON upper(regexp_replace(u.county, '^\\s+|\\s+$', '', 'g')) = l.normalized"""

LOOKUP_KEY_CONFLICTS_SQL = LAYERS_CTE_SQL + """
SELECT County, COUNT(*) AS rows, COUNT(DISTINCT Region) AS regions
FROM regions GROUP BY County HAVING COUNT(*) > 1"""

STORE_ATTRIBUTE_CONFLICTS_SQL = LAYERS_CTE_SQL + """
SELECT store, COUNT(DISTINCT county) AS counties, COUNT(DISTINCT city) AS cities, COUNT(*) AS lines
FROM silver GROUP BY store HAVING COUNT(DISTINCT county) > 1 OR COUNT(DISTINCT city) > 1"""

RETURNS_BY_STORE_SQL = LAYERS_CTE_SQL + """
SELECT store, COUNT(*) AS return_lines, SUM(abs(sale_bottles)) AS bottles_returned,
       SUM(CASE WHEN isnan(sale_dollars) THEN NULL
                ELSE abs(CAST(round(sale_dollars * 100) AS BIGINT)) END) / 100.0 AS dollars_returned
FROM typed WHERE sale_bottles < 0 GROUP BY store"""

_CLEAN_HISTORY_SQL = f"""
WITH history AS (SELECT {TYPED_SELECT_SQL} FROM raw_invoice_lines),
clean AS (SELECT * FROM history WHERE {SILVER_FILTER_SQL} AND sale_date IS NOT NULL)
"""

STORE_ACTIVITY_SPAN_SQL = _CLEAN_HISTORY_SQL + """
SELECT store, MIN(sale_date) AS first_sale_date, MAX(sale_date) AS last_sale_date,
       COUNT(DISTINCT sale_date) AS active_days, COUNT(*) AS lines
FROM clean GROUP BY store"""

NEW_STORES_BY_MONTH_SQL = _CLEAN_HISTORY_SQL + """
SELECT CAST(year(CAST(f AS DATE)) AS INTEGER) AS year, CAST(month(CAST(f AS DATE)) AS INTEGER) AS month,
       COUNT(*) AS new_stores
FROM (SELECT store, MIN(sale_date) AS f FROM clean GROUP BY store) GROUP BY 1, 2"""

TOP_ITEMS_BY_REVENUE_SQL = LAYERS_CTE_SQL + f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, itemno) AS INTEGER) AS rank,
       itemno, revenue, bottles, lines
FROM (SELECT itemno, {sum_to_cent('sale_dollars')} AS revenue, SUM(sale_bottles) AS bottles,
             COUNT(*) AS lines FROM silver GROUP BY itemno)
QUALIFY rank <= 10"""

SORTED_EXTRACT_SQL = f"""
SELECT row_number() OVER (ORDER BY date COLLATE C NULLS FIRST, invoice_line_no COLLATE C NULLS FIRST,
         store COLLATE C NULLS FIRST, city COLLATE C NULLS FIRST, county COLLATE C NULLS FIRST,
         category COLLATE C NULLS FIRST, category_name COLLATE C NULLS FIRST, itemno COLLATE C NULLS FIRST,
         im_desc COLLATE C NULLS FIRST, sale_bottles COLLATE C NULLS FIRST,
         sale_dollars COLLATE C NULLS FIRST, sale_liters COLLATE C NULLS FIRST) AS row_no, *
FROM ({BRONZE_SALES_SQL})"""

CAPPED_EXTRACT_SQL = "SELECT * FROM (" + SORTED_EXTRACT_SQL + ") WHERE row_no <= 10000000"

PERIOD_BOUNDS_SQL = """
SELECT DISTINCT as_of,
       CAST(date_trunc('month', as_of) - INTERVAL 5 MONTH AS DATE) AS period_start,
       CAST(date_trunc('month', as_of) - INTERVAL 1 DAY AS DATE) AS period_end
FROM api_pages"""
