"""Amounts of any size pass through every report that sums money or liters."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from ledgerlake import jobs
from ledgerlake.functions.casts import sum_to_cent
from ledgerlake.sources import tables

MONEY_JOBS = [
    "total_revenue", "total_volume", "revenue_by_region", "revenue_by_category", "revenue_per_invoice", "revenue_daily",
    "revenue_monthly", "region_month_summary", "top_categories", "top_stores", "store_monthly_revenue", "store_rank_in_region",
    "store_category_mix", "city_revenue", "region_mom_growth", "cumulative_revenue_daily", "revenue_7day_moving_avg",
    "category_share_by_region", "region_category_rollup", "price_per_liter_by_category", "weekday_revenue_profile",
    "dashboard_kpis", "category_mom_growth", "store_weekly_revenue", "county_weekday_revenue", "unmatched_counties",
    "returns_by_store", "top_items_by_revenue", "sampled_total_revenue", "rolling_refresh_next_month", "sql_over_gold",
    "streaming_daily_revenue", "on_time_daily_revenue",
]


@pytest.fixture(scope="module")
def large_dir(spark, sf0001, tmp_path_factory):
    """A few landed lines, one sold and one returned for 1e30 dollars (made up)."""
    folder = tmp_path_factory.mktemp("large")
    raw = tables.raw_invoice_lines(spark, sf0001)
    clean = raw.where("sale_bottles = '6' and sale_dollars not like '%$%' and date between '2026-03-01' and '2026-06-30'").limit(20)
    line = clean.limit(1).withColumns({"sale_dollars": F.lit("1e30"), "sale_liters": F.lit(" 1e30 ")})
    returned = line.withColumns({"invoice_line_no": F.lit("INV-returned"), "sale_bottles": F.lit("-1")})
    clean.unionByName(line).unionByName(returned).coalesce(1).write.parquet(str(folder / "raw_invoice_lines.parquet"))
    shutil.copy(tables.table_path(sf0001, "county_regions"), folder / "county_regions.parquet")
    return str(folder)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_every_money_report_takes_a_large_amount(spark, large_dir, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        for name in MONEY_JOBS:
            rows = getattr(jobs, name)(spark, large_dir).collect()
            assert rows, name
            if name in ("total_revenue", "total_volume", "dashboard_kpis", "cumulative_revenue_daily", "returns_by_store", "sql_over_gold"):
                numbers = [v for row in rows for v in row if isinstance(v, float)]
                assert max(numbers) == pytest.approx(1e30), name
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_sums_are_exact_and_skip_what_cannot_be_counted(spark):
    # Made-up amounts: the large ones cancel out, so a floating-point sum would lose the cents.
    amounts = [(1e30,), (0.1,), (0.2,), (-1e30,), (float("nan"),), (float("inf"),), (1e300,), (None,)]
    df = spark.createDataFrame(amounts, "x double")
    assert df.agg(sum_to_cent("x")).first()[0] == 0.3
    assert df.where("x > 1e31 or x is null").agg(sum_to_cent("x")).first()[0] is None
