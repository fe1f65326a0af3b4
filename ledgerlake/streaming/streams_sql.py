"""Reference SQL for the final results of the streams, in DuckDB's dialect.

A stream's final result does not depend on how arrivals are batched, so it
equals a query over the whole landed table.  Views are named
``raw_invoice_lines`` and ``county_regions``.
"""

from ledgerlake.operators.quality_sql import LATEST_LINE_VERSIONS_SQL
from ledgerlake.plans.layers_sql import (
    SILVER_FILTER_SQL,
    TYPED_SELECT_SQL,
    sale_day,
    sum_to_cent,
)

STREAMING_BRONZE_LANDING_SQL = """
SELECT invoice_line_no, date, store, city, county, category, category_name, itemno, im_desc,
       sale_bottles, sale_dollars, sale_liters, fetched_at
FROM raw_invoice_lines"""

STREAMING_SILVER_UPSERT_SQL = f"""
WITH latest AS ({LATEST_LINE_VERSIONS_SQL}),
typed AS (SELECT {TYPED_SELECT_SQL} FROM latest)
SELECT * FROM typed WHERE {SILVER_FILTER_SQL}"""

STREAMING_DAILY_REVENUE_SQL = f"""
SELECT sale_date, COUNT(*) AS lines, {sum_to_cent('sale_dollars')} AS revenue
FROM ({STREAMING_SILVER_UPSERT_SQL}) WHERE sale_date IS NOT NULL GROUP BY sale_date"""

ON_TIME_DAILY_REVENUE_SQL = f"""
WITH flagged AS (
  SELECT {TYPED_SELECT_SQL},
         epoch_us(fetched_at) - CAST(epoch({sale_day('date')}) AS BIGINT) * 1000000
           > 720 * 3600 * CAST(1000000 AS BIGINT) AS late
  FROM raw_invoice_lines),
clean AS (SELECT * FROM flagged WHERE {SILVER_FILTER_SQL} AND sale_date IS NOT NULL)
SELECT sale_date, COUNT(*) FILTER (WHERE NOT late) AS lines,
       CAST(SUM(CASE WHEN late OR isnan(sale_dollars) THEN NULL
                     ELSE CAST(round(sale_dollars * 100) AS BIGINT) END) / 100.0 AS DOUBLE) AS revenue,
       COUNT(*) FILTER (WHERE late) AS late_lines
FROM clean GROUP BY sale_date HAVING COUNT(*) FILTER (WHERE NOT late) > 0"""
