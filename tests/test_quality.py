"""Data-quality reports and extracts against their reference SQL at sf0.01."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows
from ledgerlake import jobs
from ledgerlake.operators import quality, quality_sql

CASES = [
    ("typed_lines", quality_sql.TYPED_LINES_SQL),
    ("silver_rejects_quarantine", quality_sql.SILVER_REJECTS_QUARANTINE_SQL),
    ("reject_reason_counts", quality_sql.REJECT_REASON_COUNTS_SQL),
    ("column_profile_raw", quality_sql.COLUMN_PROFILE_RAW_SQL),
    ("duplicate_invoice_lines", quality_sql.DUPLICATE_INVOICE_LINES_SQL),
    ("late_lines", quality_sql.LATE_LINES_SQL),
    ("latest_line_versions", quality_sql.LATEST_LINE_VERSIONS_SQL),
    ("unmatched_counties", quality_sql.UNMATCHED_COUNTIES_SQL),
    ("county_match_repair", quality_sql.COUNTY_MATCH_REPAIR_SQL),
    ("lookup_key_conflicts", quality_sql.LOOKUP_KEY_CONFLICTS_SQL),
    ("store_attribute_conflicts", quality_sql.STORE_ATTRIBUTE_CONFLICTS_SQL),
    ("returns_by_store", quality_sql.RETURNS_BY_STORE_SQL),
    ("store_activity_span", quality_sql.STORE_ACTIVITY_SPAN_SQL),
    ("new_stores_by_month", quality_sql.NEW_STORES_BY_MONTH_SQL),
    ("top_items_by_revenue", quality_sql.TOP_ITEMS_BY_REVENUE_SQL),
    ("sorted_extract", quality_sql.SORTED_EXTRACT_SQL),
    ("capped_extract", quality_sql.CAPPED_EXTRACT_SQL),
    ("period_bounds", quality_sql.PERIOD_BOUNDS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_quality_report_matches_reference_sql(spark, sf001, duck001, name, sql):
    df = getattr(jobs, name)(spark, sf001)
    cur = duck001.execute(sql)
    assert df.columns == [d[0] for d in cur.description]
    assert_same_rows(df, cur.fetchall())


def test_rejects_and_silver_partition_bronze(spark, sf001):
    bronze = jobs.bronze_sales(spark, sf001).count()
    silver = jobs.silver_sales(spark, sf001).count()
    rejects = jobs.silver_rejects_quarantine(spark, sf001).count()
    assert silver + rejects == bronze
    counted = sum(r["rows"] for r in jobs.reject_reason_counts(spark, sf001).collect())
    assert counted == rejects


def test_new_stores_add_up_to_stores(spark, sf001):
    stores = jobs.store_activity_span(spark, sf001).count()
    assert sum(r["new_stores"] for r in jobs.new_stores_by_month(spark, sf001).collect()) == stores


def test_sorted_extract_positions_are_dense(spark, sf001):
    rows = jobs.sorted_extract(spark, sf001).select("row_no").collect()
    assert sorted(r["row_no"] for r in rows) == list(range(1, len(rows) + 1))


def test_latest_versions_are_the_same_with_and_without_a_broadcast(spark):
    # Made up: lines landed once, twice at one time with other values, and repeated exactly.
    lines = spark.createDataFrame(
        [("a", 1, "x", None), ("b", 2, None, "y"), ("b", 2, "w", "a"), ("b", 1, "z", "z"), ("c", 3, "v", "v"), ("c", 3, "v", "v"), (None, 9, "n", "n")],
        "k string, t int, p string, q string",
    )
    want = [("a", "x", None, 1), ("b", "w", "a", 2), ("c", "v", "v", 3)]
    for most in (10, 0):
        found = quality.latest_versions(lines, "k", ["k", "p", "q"], "t", max_broadcast=most)
        assert sorted(tuple(row) for row in found.collect()) == want
