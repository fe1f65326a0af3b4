"""The regional forecast against a numpy least-squares fit, and store
segments against basic clustering properties."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake import jobs
from ledgerlake.operators import models, reports
from ledgerlake.plans import layers


def test_forecast_matches_least_squares(spark, sf001):
    history = layers.gold_sales(jobs.clean_history(spark, sf001), jobs.regions(spark, sf001))
    monthly = reports.region_month_summary(history.filter(F.col("sale_date").isNotNull())).collect()
    as_of = jobs.run_date(spark)
    end_idx = 2026 * 12 + 5  # June 2026, the last month of the period
    want = {}
    for region in {r["Region"] for r in monthly}:
        pts = sorted((r["year"] * 12 + r["month"] - 1, r["revenue"]) for r in monthly
                     if r["Region"] == region and r["year"] * 12 + r["month"] - 1 <= end_idx)
        x = np.array([p[0] for p in pts], dtype=float)
        y = np.array([p[1] for p in pts], dtype=float)
        if len(pts) >= 2:
            slope, icpt = np.polyfit(x, y, 1)
            value = icpt + slope * (end_idx + 1)
        else:
            value = y.mean()
        want[region] = round(max(value, 0.0), 2)
    got = {r["Region"]: r for r in jobs.regional_revenue_forecast(spark, sf001).collect()}
    assert got.keys() == want.keys()
    for region, value in want.items():
        assert got[region]["forecast_revenue"] == pytest.approx(value, abs=0.02)
        assert (got[region]["year"], got[region]["month"]) == (as_of.year, as_of.month)


def test_segments_cover_every_store_once_and_explain_variance(spark, sf001):
    gold = jobs.gold(spark, sf001)
    segments = jobs.store_segments_kmeans(spark, sf001).collect()
    stores = [r["store"] for r in segments]
    assert len(stores) == len(set(stores))
    assert set(stores) == {r["store"] for r in gold.filter(~F.isnan("sale_dollars")).select("store").distinct().collect()}
    assert {r["segment"] for r in segments} <= set(range(6))
    from pyspark.ml.functions import vector_to_array

    vectors = models.segment_features(gold).select("store", vector_to_array("features").alias("v")).toPandas()
    x = np.vstack(vectors["v"].values)
    labels = np.array([{r["store"]: r["segment"] for r in segments}[s] for s in vectors["store"]])
    within = sum(((x[labels == k] - x[labels == k].mean(axis=0)) ** 2).sum() for k in set(labels))
    total = ((x - x.mean(axis=0)) ** 2).sum()
    assert within < 0.8 * total
    assert np.bincount(labels).max() < 0.8 * len(labels)
