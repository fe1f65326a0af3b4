"""Reference SQL for the sales layers, in DuckDB's dialect.

These texts state what each layer holds for the run date 2026-07-15 (period
2026-02-01 to 2026-06-30) over views named ``raw_invoice_lines`` and
``county_regions``.  Tests run them in DuckDB and compare the Spark layers
with their rows.  They are composed as common table expressions, so a
report's reference SQL is one of these prefixes plus its final SELECT.
"""

# Sale day: the first ten characters of ``date`` read strictly as yyyy-MM-dd.
SALE_DAY_SQL = (
    "CASE WHEN regexp_full_match(substr({c}, 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
    "THEN try_strptime(substr({c}, 1, 10), '%Y-%m-%d')::DATE END"
)

# Whole-number quantity: the integer part of a plain decimal text.
TRUNCATING_INT_SQL = (
    "TRY_CAST(NULLIF(regexp_extract({c}, '^\\s*([+-]?[0-9]+)(\\.[0-9]*)?\\s*$', 1), '') AS INTEGER)"
)

# Amount: a plain decimal text (or NaN) rounded half-up to two places as
# written, through the shortest decimal form of the double.
ROUNDED_AMOUNT_SQL = (
    "CASE WHEN regexp_full_match({c}, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*') "
    "THEN CAST(ROUND(CAST(CAST(TRY_CAST(trim({c}) AS DOUBLE) AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE) "
    "WHEN lower(trim({c})) = 'nan' THEN 'NaN'::DOUBLE END"
)

# Exact sum of two-decimal amounts as whole cents, NaN skipped.
SUM_TO_CENT_SQL = (
    "CAST(SUM(CASE WHEN isnan({c}) OR isinf({c}) THEN NULL "
    "ELSE CAST(round({c} * 100) AS HUGEINT) END) / 100.0 AS DOUBLE)"
)


def sale_day(c: str) -> str:
    return SALE_DAY_SQL.format(c=c)


def truncating_int(c: str) -> str:
    return TRUNCATING_INT_SQL.format(c=c)


def rounded_amount(c: str) -> str:
    return ROUNDED_AMOUNT_SQL.format(c=c)


def sum_to_cent(c: str) -> str:
    return SUM_TO_CENT_SQL.format(c=c)


TYPED_SELECT_SQL = f"""
  invoice_line_no,
  strftime({sale_day('date')}, '%Y-%m-%d') AS sale_date,
  store, city, county, category, category_name, itemno, im_desc,
  {truncating_int('sale_bottles')} AS sale_bottles,
  {rounded_amount('sale_dollars')} AS sale_dollars,
  {rounded_amount('sale_liters')} AS sale_liters"""

SILVER_FILTER_SQL = """
  sale_bottles > 0 AND sale_dollars > 0 AND sale_liters > 0
  AND invoice_line_no IS NOT NULL AND store IS NOT NULL AND city IS NOT NULL
  AND county IS NOT NULL AND category IS NOT NULL AND category_name IS NOT NULL
  AND itemno IS NOT NULL AND im_desc IS NOT NULL"""

def bronze_sales_sql(start: str, end: str) -> str:
    """Bronze for the period ``start`` to ``end`` (ISO dates, both included)."""
    return f"""
SELECT invoice_line_no, date, store, city, county, category, category_name,
       itemno, im_desc, sale_bottles, sale_dollars, sale_liters
FROM raw_invoice_lines
WHERE {sale_day('date')} BETWEEN DATE '{start}' AND DATE '{end}'
"""


SILVER_REGIONS_SQL = """
SELECT County, Region FROM county_regions WHERE County IS NOT NULL AND County <> ''
"""


def layers_cte_sql(start: str, end: str) -> str:
    """Layers up to gold for one period as common table expressions."""
    return f"""
WITH bronze AS ({bronze_sales_sql(start, end)}),
typed AS (SELECT {TYPED_SELECT_SQL} FROM bronze),
silver AS (SELECT * FROM typed WHERE {SILVER_FILTER_SQL}),
regions AS ({SILVER_REGIONS_SQL}),
gold AS (
  SELECT s.invoice_line_no, s.sale_date, s.store, s.city, s.county, s.category_name,
         s.sale_bottles, s.sale_dollars, s.sale_liters, r.Region
  FROM silver s LEFT JOIN regions r ON s.county = r.County
)
"""


BRONZE_SALES_SQL = bronze_sales_sql("2026-02-01", "2026-06-30")

# Layers up to gold for the run date 2026-07-15.
LAYERS_CTE_SQL = layers_cte_sql("2026-02-01", "2026-06-30")

SILVER_SALES_SQL = LAYERS_CTE_SQL + "SELECT * FROM silver"

GOLD_SALES_SQL = LAYERS_CTE_SQL + "SELECT * FROM gold"
