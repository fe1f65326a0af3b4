"""Reference SQL for refresh runs, in DuckDB's dialect.

A run's stored gold table must equal gold computed fresh for its run date,
so the expected per-run month summary is the union, over run dates, of the
month summary of that date's gold.
"""

from ledgerlake.functions.period import period_end, period_start
from ledgerlake.plans.layers_sql import layers_cte_sql, sum_to_cent
from ledgerlake.plans.refresh import monthly_run_dates


def gold_month_summary_sql(run_dates) -> str:
    """Per run date: lines and revenue per month of that date's gold."""
    parts = []
    for d in run_dates:
        body = layers_cte_sql(period_start(d).isoformat(), period_end(d).isoformat())
        parts.append(
            f"""SELECT * FROM ({body}
SELECT DATE '{d.isoformat()}' AS as_of, CAST(year(CAST(sale_date AS DATE)) AS INTEGER) AS year,
       CAST(month(CAST(sale_date AS DATE)) AS INTEGER) AS month, COUNT(*) AS lines,
       {sum_to_cent('sale_dollars')} AS revenue
FROM gold GROUP BY 1, 2, 3)"""
        )
    return "\nUNION ALL\n".join(parts)


ROLLING_REFRESH_NEXT_MONTH_SQL = gold_month_summary_sql(monthly_run_dates("2026-06-15", "2026-07-15"))

ROLLING_REFRESH_REPLAY_SQL = gold_month_summary_sql(monthly_run_dates("2025-06-15", "2026-07-15"))
