"""Reference SQL for the store dimension, in DuckDB's dialect."""

from ledgerlake.plans.layers_sql import sale_day

STORE_HISTORY_SQL = f"""
WITH lines AS (
  SELECT regexp_replace(store, '^\\s+|\\s+$', '', 'g') AS store, {sale_day("date")} AS day,
         upper(regexp_replace(name, '^\\s+|\\s+$', '', 'g')) AS name, upper(regexp_replace(city, '^\\s+|\\s+$', '', 'g')) AS city,
         upper(regexp_replace(county, '^\\s+|\\s+$', '', 'g')) AS county
  FROM raw_invoice_lines
),
counts AS (
  SELECT store, day, name, city, county, count(*) AS n FROM lines
  WHERE day IS NOT NULL AND store <> '' AND name <> '' AND city <> '' AND county <> '' GROUP BY ALL
),
days AS (
  SELECT *, lag((name, city, county)) OVER (PARTITION BY store ORDER BY day) AS before FROM (
    SELECT * FROM counts QUALIFY row_number() OVER (PARTITION BY store, day ORDER BY n DESC, name, city, county) = 1
  )
)
SELECT store, name, city, county, day AS valid_from,
       CAST(lead(day) OVER (PARTITION BY store ORDER BY day) - INTERVAL 1 DAY AS DATE) AS valid_to
FROM days WHERE before IS NULL OR before <> (name, city, county)
"""
