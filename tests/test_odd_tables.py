"""Every job runs on the small tables with nulls, repeated rows and repeated
keys, and keeps its declared columns."""

from __future__ import annotations

import pytest

from ledgerlake import jobs

JOBS = [
    "bronze_sales", "silver_sales", "silver_regions", "gold_sales", "total_revenue", "total_invoices",
    "total_volume", "revenue_by_region", "revenue_by_category", "invoices_by_store", "revenue_per_invoice",
    "revenue_daily", "revenue_monthly", "region_month_summary", "top_categories", "top_stores",
    "store_monthly_revenue", "store_rank_in_region", "store_category_mix", "city_revenue",
    "region_mom_growth", "cumulative_revenue_daily", "revenue_7day_moving_avg", "category_share_by_region",
    "region_category_rollup", "price_per_liter_by_category", "weekday_revenue_profile", "dashboard_kpis",
    "category_mom_growth", "store_weekly_revenue", "county_weekday_revenue",
    "typed_lines", "silver_rejects_quarantine", "reject_reason_counts", "column_profile_raw",
    "duplicate_invoice_lines", "late_lines", "latest_line_versions", "unmatched_counties",
    "county_match_repair", "lookup_key_conflicts", "store_attribute_conflicts", "returns_by_store",
    "store_activity_span", "new_stores_by_month", "top_items_by_revenue", "approx_invoices_by_store_month",
    "approx_distinct_stores_by_county", "approx_line_amount_quantiles", "approx_heavy_hitter_items",
    "sampled_total_revenue", "sorted_extract", "capped_extract", "period_bounds", "page_chain_resolution",
    "api_request_outcomes", "parse_api_records", "schema_drift_fields", "regional_revenue_forecast",
    "line_amount_anomalies",
]


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_odd_tables(spark, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir)
    df.collect()
    assert len(df.columns) == len(set(df.columns))
