"""Gold reports against their reference SQL run in DuckDB at sf0.01."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows
from ledgerlake import jobs
from ledgerlake.operators import reports_sql

CASES = [
    ("total_revenue", reports_sql.TOTAL_REVENUE_SQL),
    ("total_invoices", reports_sql.TOTAL_INVOICES_SQL),
    ("total_volume", reports_sql.TOTAL_VOLUME_SQL),
    ("revenue_by_region", reports_sql.REVENUE_BY_REGION_SQL),
    ("revenue_by_category", reports_sql.REVENUE_BY_CATEGORY_SQL),
    ("invoices_by_store", reports_sql.INVOICES_BY_STORE_SQL),
    ("revenue_per_invoice", reports_sql.REVENUE_PER_INVOICE_SQL),
    ("revenue_daily", reports_sql.REVENUE_DAILY_SQL),
    ("revenue_monthly", reports_sql.REVENUE_MONTHLY_SQL),
    ("region_month_summary", reports_sql.REGION_MONTH_SUMMARY_SQL),
    ("top_categories", reports_sql.TOP_CATEGORIES_SQL),
    ("top_stores", reports_sql.TOP_STORES_SQL),
    ("store_monthly_revenue", reports_sql.STORE_MONTHLY_REVENUE_SQL),
    ("store_rank_in_region", reports_sql.STORE_RANK_IN_REGION_SQL),
    ("store_category_mix", reports_sql.STORE_CATEGORY_MIX_SQL),
    ("city_revenue", reports_sql.CITY_REVENUE_SQL),
    ("region_mom_growth", reports_sql.REGION_MOM_GROWTH_SQL),
    ("cumulative_revenue_daily", reports_sql.CUMULATIVE_REVENUE_DAILY_SQL),
    ("revenue_7day_moving_avg", reports_sql.REVENUE_7DAY_MOVING_AVG_SQL),
    ("category_share_by_region", reports_sql.CATEGORY_SHARE_BY_REGION_SQL),
    ("region_category_rollup", reports_sql.REGION_CATEGORY_ROLLUP_SQL),
    ("price_per_liter_by_category", reports_sql.PRICE_PER_LITER_BY_CATEGORY_SQL),
    ("weekday_revenue_profile", reports_sql.WEEKDAY_REVENUE_PROFILE_SQL),
    ("dashboard_kpis", reports_sql.DASHBOARD_KPIS_SQL),
    ("category_mom_growth", reports_sql.CATEGORY_MOM_GROWTH_SQL),
    ("store_weekly_revenue", reports_sql.STORE_WEEKLY_REVENUE_SQL),
    ("county_weekday_revenue", reports_sql.COUNTY_WEEKDAY_REVENUE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_reference_sql(spark, sf001, duck001, name, sql):
    df = getattr(jobs, name)(spark, sf001)
    cur = duck001.execute(sql)
    assert df.columns == [d[0] for d in cur.description]
    assert_same_rows(df, cur.fetchall())


def test_breakdowns_add_up_to_total(spark, sf001):
    total = jobs.total_revenue(spark, sf001).collect()[0]["revenue"]
    for name in ("revenue_by_region", "revenue_by_category", "revenue_daily", "revenue_monthly",
                 "region_month_summary"):
        parts = [r["revenue"] for r in getattr(jobs, name)(spark, sf001).collect()]
        assert round(sum(p for p in parts if p is not None), 2) == pytest.approx(total, abs=0.005)


def test_top_lists_are_ordered(spark, sf001):
    cats = jobs.top_categories(spark, sf001).orderBy("rank").collect()
    assert [r["rank"] for r in cats] == list(range(1, len(cats) + 1))
    revenues = [r["revenue"] for r in cats]
    assert revenues == sorted(revenues, reverse=True)
    stores = jobs.top_stores(spark, sf001).orderBy("rank").collect()
    invoices = [r["invoices"] for r in stores]
    assert invoices == sorted(invoices, reverse=True)


def test_distributed_store_ranks_equal_window_ranks(spark, sf001):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from conftest import assert_same_rows
    from ledgerlake.functions.casts import cents
    from ledgerlake.operators import reports

    gold = jobs.gold(spark, sf001)
    region = Window.partitionBy("Region")
    cents_sum = gold.groupBy("Region", "store").agg(F.sum(cents("sale_dollars")).alias("c"))
    window = cents_sum.select(
        "Region", "store", (F.col("c") / 100.0).alias("revenue"),
        F.rank().over(region.orderBy(F.col("c").desc_nulls_last())).alias("rank"), F.count("*").over(region).alias("region_stores"),
    )
    assert_same_rows(reports.store_rank_in_region(gold), [tuple(r) for r in window.collect()])


def test_store_rank_ties_and_nulls(spark):
    from ledgerlake.operators import reports

    # Made-up gold rows: two stores tie, one store's only amount is NaN.
    rows = [("A", "s1", 10.0), ("A", "s2", 10.0), ("A", "s3", 5.0), ("A", "s4", float("nan")), (None, "s5", 1.0)]
    gold = spark.createDataFrame(rows, "Region string, store string, sale_dollars double")
    got = {r["store"]: (r["rank"], r["region_stores"]) for r in reports.store_rank_in_region(gold).collect()}
    assert got == {"s1": (1, 4), "s2": (1, 4), "s3": (3, 4), "s4": (4, 4), "s5": (1, 1)}
