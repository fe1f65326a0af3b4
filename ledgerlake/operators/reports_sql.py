"""Reference SQL for the gold reports, in DuckDB's dialect.

Each constant states what one report returns for the run date 2026-07-15,
over views named ``raw_invoice_lines`` and ``county_regions``.  Tests compare
the Spark reports with these rows.
"""

from ledgerlake.plans.layers_sql import LAYERS_CTE_SQL, sum_to_cent

_REVENUE = sum_to_cent("sale_dollars")
_LITERS = sum_to_cent("sale_liters")
_CENTS = "CASE WHEN isnan(sale_dollars) THEN NULL ELSE CAST(round(sale_dollars * 100) AS BIGINT) END"

TOTAL_REVENUE_SQL = LAYERS_CTE_SQL + f"SELECT {_REVENUE} AS revenue FROM gold"

TOTAL_INVOICES_SQL = LAYERS_CTE_SQL + "SELECT COUNT(DISTINCT invoice_line_no) AS invoices FROM gold"

TOTAL_VOLUME_SQL = LAYERS_CTE_SQL + f"SELECT {_LITERS} AS liters FROM gold"

REVENUE_BY_REGION_SQL = LAYERS_CTE_SQL + f"SELECT Region, {_REVENUE} AS revenue FROM gold GROUP BY Region"

REVENUE_BY_CATEGORY_SQL = (
    LAYERS_CTE_SQL + f"SELECT category_name, {_REVENUE} AS revenue FROM gold GROUP BY category_name"
)

INVOICES_BY_STORE_SQL = (
    LAYERS_CTE_SQL + "SELECT store, COUNT(DISTINCT invoice_line_no) AS invoices FROM gold GROUP BY store"
)

REVENUE_PER_INVOICE_SQL = LAYERS_CTE_SQL + f"""
SELECT store, invoices, revenue, revenue / invoices AS revenue_per_invoice FROM (
  SELECT store, COUNT(DISTINCT invoice_line_no) AS invoices, {_REVENUE} AS revenue
  FROM gold GROUP BY store)"""

REVENUE_DAILY_SQL = LAYERS_CTE_SQL + f"SELECT sale_date, {_REVENUE} AS revenue FROM gold GROUP BY sale_date"

REVENUE_MONTHLY_SQL = LAYERS_CTE_SQL + f"""
SELECT CAST(year(CAST(sale_date AS DATE)) AS INTEGER) AS year,
       CAST(month(CAST(sale_date AS DATE)) AS INTEGER) AS month, {_REVENUE} AS revenue
FROM gold GROUP BY 1, 2"""

REGION_MONTH_SUMMARY_SQL = LAYERS_CTE_SQL + f"""
SELECT Region, CAST(year(CAST(sale_date AS DATE)) AS INTEGER) AS year,
       CAST(month(CAST(sale_date AS DATE)) AS INTEGER) AS month,
       {_LITERS} AS liters, {_REVENUE} AS revenue
FROM gold GROUP BY 1, 2, 3"""

TOP_CATEGORIES_SQL = LAYERS_CTE_SQL + f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, category_name NULLS FIRST) AS INTEGER) AS rank,
       category_name, revenue
FROM (SELECT category_name, {_REVENUE} AS revenue FROM gold GROUP BY category_name)
QUALIFY rank <= 10"""

TOP_STORES_SQL = LAYERS_CTE_SQL + f"""
SELECT CAST(row_number() OVER (ORDER BY invoices DESC, store NULLS FIRST) AS INTEGER) AS rank,
       store, invoices, revenue, revenue / invoices AS revenue_per_invoice
FROM (SELECT store, COUNT(DISTINCT invoice_line_no) AS invoices, {_REVENUE} AS revenue
      FROM gold GROUP BY store)
QUALIFY rank <= 10"""

STORE_MONTHLY_REVENUE_SQL = LAYERS_CTE_SQL + f"""
SELECT store, CAST(year(CAST(sale_date AS DATE)) AS INTEGER) AS year,
       CAST(month(CAST(sale_date AS DATE)) AS INTEGER) AS month,
       COUNT(DISTINCT invoice_line_no) AS invoices, {_REVENUE} AS revenue
FROM gold GROUP BY 1, 2, 3"""

STORE_RANK_IN_REGION_SQL = LAYERS_CTE_SQL + f"""
SELECT Region, store, revenue,
       CAST(rank() OVER (PARTITION BY Region ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS rank,
       COUNT(*) OVER (PARTITION BY Region) AS region_stores
FROM (SELECT Region, store, {_REVENUE} AS revenue FROM gold GROUP BY Region, store)"""

STORE_CATEGORY_MIX_SQL = LAYERS_CTE_SQL + f"""
SELECT store, category_name, c / 100.0 AS revenue, c / SUM(c) OVER (PARTITION BY store) AS share
FROM (SELECT store, category_name, SUM({_CENTS}) AS c
      FROM gold WHERE NOT isnan(sale_dollars) GROUP BY store, category_name)"""

CITY_REVENUE_SQL = LAYERS_CTE_SQL + f"""
SELECT county, city, COUNT(DISTINCT invoice_line_no) AS invoices, {_REVENUE} AS revenue
FROM gold GROUP BY county, city"""

REGION_MOM_GROWTH_SQL = LAYERS_CTE_SQL + f"""
, m AS (
  SELECT Region, CAST(year(CAST(sale_date AS DATE)) AS INTEGER) AS year,
         CAST(month(CAST(sale_date AS DATE)) AS INTEGER) AS month, {_REVENUE} AS revenue
  FROM gold GROUP BY 1, 2, 3)
SELECT a.Region, a.year, a.month, a.revenue, b.revenue AS prev_revenue,
       CASE WHEN b.revenue IS NOT NULL AND b.revenue <> 0
            THEN (a.revenue - b.revenue) / b.revenue END AS growth
FROM m a LEFT JOIN m b
  ON a.Region IS NOT DISTINCT FROM b.Region AND a.year * 12 + a.month = b.year * 12 + b.month + 1"""

CUMULATIVE_REVENUE_DAILY_SQL = LAYERS_CTE_SQL + f"""
SELECT sale_date, c / 100.0 AS revenue,
       SUM(coalesce(c, 0)) OVER (ORDER BY sale_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / 100.0
         AS cumulative_revenue
FROM (SELECT sale_date, SUM({_CENTS}) AS c FROM gold GROUP BY sale_date)"""

REVENUE_7DAY_MOVING_AVG_SQL = LAYERS_CTE_SQL + f"""
, daily AS (SELECT sale_date, SUM({_CENTS}) AS c FROM gold GROUP BY sale_date)
SELECT d.sale_date, d.c / 100.0 AS revenue,
       (SELECT SUM(coalesce(e.c, 0)) FROM daily e
        WHERE CAST(e.sale_date AS DATE) BETWEEN CAST(d.sale_date AS DATE) - 6 AND CAST(d.sale_date AS DATE))
       / 100.0 / 7.0 AS avg_7d
FROM daily d"""

CATEGORY_SHARE_BY_REGION_SQL = LAYERS_CTE_SQL + f"""
SELECT Region, category_name, c / 100.0 AS revenue, c / SUM(c) OVER (PARTITION BY Region) AS share
FROM (SELECT Region, category_name, SUM({_CENTS}) AS c
      FROM gold WHERE NOT isnan(sale_dollars) GROUP BY Region, category_name)"""

REGION_CATEGORY_ROLLUP_SQL = LAYERS_CTE_SQL + f"""
SELECT CASE grouping(Region, category_name) WHEN 0 THEN 'region_category' WHEN 1 THEN 'region'
            ELSE 'total' END AS level,
       Region, category_name, {_REVENUE} AS revenue
FROM gold GROUP BY ROLLUP (Region, category_name)"""

PRICE_PER_LITER_BY_CATEGORY_SQL = LAYERS_CTE_SQL + f"""
SELECT category_name, revenue, liters, revenue / liters AS price_per_liter FROM (
  SELECT category_name, {_REVENUE} AS revenue, {_LITERS} AS liters
  FROM gold WHERE NOT isnan(sale_dollars) AND NOT isnan(sale_liters) GROUP BY category_name)"""

WEEKDAY_REVENUE_PROFILE_SQL = LAYERS_CTE_SQL + f"""
SELECT CAST(isodow(CAST(sale_date AS DATE)) AS INTEGER) AS weekday, SUM(c) / 100.0 AS revenue,
       COUNT(*) AS days, SUM(c) / 100.0 / COUNT(*) AS avg_per_day
FROM (SELECT sale_date, SUM({_CENTS}) AS c FROM gold GROUP BY sale_date) GROUP BY 1"""

DASHBOARD_KPIS_SQL = LAYERS_CTE_SQL + f"""
SELECT DATE '2026-02-01' AS period_start, DATE '2026-06-30' AS period_end,
       {_REVENUE} AS revenue, COUNT(DISTINCT invoice_line_no) AS invoices, {_LITERS} AS liters,
       COUNT(DISTINCT store) AS stores, COUNT(DISTINCT Region) AS regions,
       COUNT(*) FILTER (WHERE Region IS NULL) AS unmatched_lines
FROM gold"""

# The analyst query over stored gold: liters and revenue per region and month.
SQL_OVER_GOLD_SQL = LAYERS_CTE_SQL + f"""
SELECT Region, year(CAST(sale_date AS DATE)) AS year, month(CAST(sale_date AS DATE)) AS month,
       {_LITERS} AS liters, {_REVENUE} AS revenue
FROM gold GROUP BY 1, 2, 3"""

CATEGORY_MOM_GROWTH_SQL = LAYERS_CTE_SQL + f"""
, m AS (
  SELECT category_name, CAST(year(CAST(sale_date AS DATE)) AS INTEGER) AS year,
         CAST(month(CAST(sale_date AS DATE)) AS INTEGER) AS month, {_REVENUE} AS revenue
  FROM gold GROUP BY 1, 2, 3)
SELECT a.category_name, a.year, a.month, a.revenue, b.revenue AS prev_revenue,
       CASE WHEN b.revenue IS NOT NULL AND b.revenue <> 0
            THEN (a.revenue - b.revenue) / b.revenue END AS growth
FROM m a LEFT JOIN m b
  ON a.category_name IS NOT DISTINCT FROM b.category_name
 AND a.year * 12 + a.month = b.year * 12 + b.month + 1"""

STORE_WEEKLY_REVENUE_SQL = LAYERS_CTE_SQL + f"""
SELECT store, CAST(isoyear(CAST(sale_date AS DATE)) AS INTEGER) AS week_year,
       CAST(week(CAST(sale_date AS DATE)) AS INTEGER) AS week,
       COUNT(DISTINCT invoice_line_no) AS invoices, {_REVENUE} AS revenue
FROM gold GROUP BY 1, 2, 3"""

COUNTY_WEEKDAY_REVENUE_SQL = LAYERS_CTE_SQL + f"""
SELECT county, CAST(isodow(CAST(sale_date AS DATE)) AS INTEGER) AS weekday,
       COUNT(*) AS lines, {_REVENUE} AS revenue
FROM gold GROUP BY 1, 2"""
