"""Reference SQL for reports on repaired lines and on all history, in DuckDB's dialect."""

from ledgerlake.plans.layers_sql import LAYERS_CTE_SQL, SILVER_FILTER_SQL, TYPED_SELECT_SQL, sale_day

_SHORT_DAY = "substr(date, 1, 10)"
_PLAIN_AMOUNT = (
    "CASE WHEN regexp_full_match(regexp_replace({c}, '\\$', ''), '\\s*[+-]?[0-9]{{1,3}}(,[0-9]{{3}})+(\\.[0-9]*)?([eE][+-]?[0-9]+)?\\s*') "
    "THEN replace(regexp_replace({c}, '\\$', ''), ',', '') ELSE regexp_replace({c}, '\\$', '') END"
)


def _usual(key: str, label: str) -> str:
    return f"""SELECT {key}, {label} AS usual_{label} FROM silver GROUP BY {key}, {label}
  QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY count(*) DESC, {label}) = 1"""


# Lines are numbered, so that repeated rows stay apart.
RECOVERED_SALES_SQL = LAYERS_CTE_SQL + f"""
, numbered AS (SELECT row_number() OVER () AS id, * FROM raw_invoice_lines),
passed AS (
  SELECT id FROM (SELECT id, {TYPED_SELECT_SQL} FROM numbered WHERE {sale_day('date')} BETWEEN DATE '2026-02-01' AND DATE '2026-06-30')
  WHERE {SILVER_FILTER_SQL}),
repaired AS (
  SELECT n.* REPLACE (
    CASE WHEN regexp_full_match({_SHORT_DAY}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
         THEN substr(date, 7, 4) || '-' || substr(date, 1, 2) || '-' || substr(date, 4, 2) ELSE date END AS date,
    {_PLAIN_AMOUNT.format(c='sale_dollars')} AS sale_dollars, {_PLAIN_AMOUNT.format(c='sale_liters')} AS sale_liters,
    coalesce(city, usual_city) AS city, coalesce(county, usual_county) AS county, coalesce(category, usual_category) AS category,
    coalesce(category_name, usual_category_name) AS category_name, coalesce(im_desc, usual_im_desc) AS im_desc)
  FROM numbered n
  LEFT JOIN ({_usual('store', 'city')}) USING (store) LEFT JOIN ({_usual('store', 'county')}) USING (store)
  LEFT JOIN ({_usual('itemno', 'category')}) USING (itemno) LEFT JOIN ({_usual('itemno', 'category_name')}) USING (itemno)
  LEFT JOIN ({_usual('itemno', 'im_desc')}) USING (itemno)
  WHERE id NOT IN (SELECT id FROM passed))
SELECT * FROM (SELECT {TYPED_SELECT_SQL} FROM repaired WHERE {sale_day('date')} BETWEEN DATE '2026-02-01' AND DATE '2026-06-30')
WHERE {SILVER_FILTER_SQL}"""

_CLEAN_HISTORY_SQL = f"""
WITH clean AS (SELECT * FROM (SELECT {TYPED_SELECT_SQL} FROM raw_invoice_lines) WHERE {SILVER_FILTER_SQL} AND sale_date IS NOT NULL)"""

DISTINCT_COUNTS_BY_SPAN_SQL = _CLEAN_HISTORY_SQL + """
, months AS (SELECT DISTINCT date_trunc('month', CAST(sale_date AS DATE))::DATE AS month FROM clean)
SELECT a.month AS from_month, b.month AS to_month, count(DISTINCT store) AS stores, count(DISTINCT itemno) AS items,
       count(DISTINCT invoice_line_no) AS invoice_lines
FROM months a JOIN months b ON a.month <= b.month
JOIN clean ON CAST(sale_date AS DATE) >= a.month AND CAST(sale_date AS DATE) <= last_day(b.month)
GROUP BY ALL"""

REORDER_DUE_SQL = _CLEAN_HISTORY_SQL + """
, days AS (SELECT DISTINCT store, itemno, CAST(sale_date AS DATE) AS day FROM clean WHERE sale_date < '2026-07-15'),
gaps AS (SELECT *, day - lag(day) OVER (PARTITION BY store, itemno ORDER BY day) AS gap FROM days),
found AS (
  SELECT store, itemno, count(*) AS order_days, CAST(median(gap) AS DOUBLE) AS usual_gap_days,
         CAST(DATE '2026-07-15' - max(day) AS INTEGER) AS days_since_last
  FROM gaps GROUP BY ALL HAVING count(*) >= 3)
SELECT *, days_since_last > usual_gap_days AS overdue FROM found"""
