"""Approximate reports against exact counts, within their stated errors."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ledgerlake import jobs
from ledgerlake.functions.casts import cents
from ledgerlake.operators.approx import REPEATS_PER_BLOCK, SAMPLE_FRACTION, sampled_total_revenue


def test_distinct_invoices_within_error(spark, sf001):
    approx = {(r["store"], r["year"], r["month"]): r["invoices_approx"]
              for r in jobs.approx_invoices_by_store_month(spark, sf001).collect()}
    exact = {(r["store"], r["year"], r["month"]): r["invoices"]
             for r in jobs.store_monthly_revenue(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    close = 0
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.15 * n
        close += abs(approx[k] - n) <= 0.05 * n
        if n == 1:
            assert approx[k] == 1
    assert close >= 0.9 * len(exact)


def test_distinct_stores_within_error(spark, sf001):
    silver = jobs.silver(spark, sf001)
    exact = {r["county"]: r["n"] for r in silver.groupBy("county").agg(F.count_distinct("store").alias("n")).collect()}
    approx = {r["county"]: r["stores_approx"] for r in jobs.approx_distinct_stores_by_county(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - n) <= max(0.1 * n, 2) for k, n in exact.items())


def test_heavy_hitters_cover_the_threshold(spark, sf001):
    silver = jobs.silver(spark, sf001)
    total = silver.count()
    exact = {r["itemno"]: r["count"] for r in silver.groupBy("itemno").count().collect()}
    got = {r["itemno"]: r["lines_approx"] for r in jobs.approx_heavy_hitter_items(spark, sf001).collect()}
    assert {k for k, n in exact.items() if n >= 0.01 * total} <= got.keys()
    assert all(exact[k] >= 0.005 * total and abs(v - exact[k]) <= 0.001 * total for k, v in got.items())


def test_quantiles_are_values_near_their_rank(spark, sf001):
    gold = jobs.gold(spark, sf001).filter(~F.isnan("sale_dollars"))
    values = {}
    for r in gold.select("category_name", "sale_dollars").collect():
        values.setdefault(r["category_name"], []).append(r["sale_dollars"])
    for r in jobs.approx_line_amount_quantiles(spark, sf001).collect():
        xs = sorted(values[r["category_name"]])
        n = len(xs)
        assert r["n"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            slack = max(1, int(0.01 * n))
            positions = [i + 1 for i, x in enumerate(xs) if x == got]
            assert positions and min(abs(p - target) for p in positions) <= slack


def test_sample_estimate_within_three_sigma(spark, sf001):
    gold = jobs.gold(spark, sf001).filter(~F.isnan("sale_dollars"))
    stats = gold.agg(F.count(F.lit(1)).alias("n"), (F.sum(cents("sale_dollars")) / 100.0).alias("rev"),
                     F.sum(F.col("sale_dollars") ** 2).alias("sq")).first()
    f = 0.1
    got = jobs.sampled_total_revenue(spark, sf001).first()
    assert abs(got["revenue_estimate"] - stats["rev"]) <= 3 * math.sqrt((1 - f) / f * stats["sq"])
    assert abs(got["sampled_rows"] - stats["n"] * f) <= 3 * math.sqrt(stats["n"] * f * (1 - f))


def test_category_prediction_beats_the_bar(spark, sf001):
    from ledgerlake.operators import models
    from ledgerlake.sources import tables

    predicted = jobs.category_from_description(spark, sf001)
    examples = models.item_examples(tables.raw_invoice_lines(spark, sf001))
    train_labels = {r["label"] for r in examples.filter(~models.is_held_out()).select("label").distinct().collect()}
    scored = predicted.join(examples, "itemno").collect()
    assert all(r["predicted_category"] in train_labels for r in scored)
    labelled = [r for r in scored if r["label"] is not None]
    accuracy = sum(r["label"] == r["predicted_category"] for r in labelled) / len(labelled)
    assert accuracy >= 0.40


def test_sample_does_not_depend_on_where_rows_lie(spark, sf0001):
    gold = jobs.gold(spark, sf0001)
    # Repeated rows are drawn one by one.
    doubled = gold.unionByName(gold)
    once = [sampled_total_revenue(df).first() for df in (doubled, doubled.repartition(7), doubled.orderBy("store"))]
    assert once[0] == once[1] == once[2]
    n, f = doubled.count(), SAMPLE_FRACTION
    assert abs(once[0]["sampled_rows"] - n * f) <= 3 * math.sqrt(n * f * (1 - f))
    assert sampled_total_revenue(gold, seed=1).first() != sampled_total_revenue(gold, seed=2).first()


def test_sample_of_one_row_repeated_more_often_than_a_block(spark):
    n, f = 2 * REPEATS_PER_BLOCK + 500, SAMPLE_FRACTION
    lines = spark.range(n).select(F.lit(2.5).alias("sale_dollars"), F.lit(None).cast("string").alias("store"))
    found = sampled_total_revenue(lines).first()
    assert abs(found["sampled_rows"] - n * f) <= 4 * math.sqrt(n * f * (1 - f))
    assert found["revenue_estimate"] == pytest.approx(found["sampled_rows"] * 2.5 / f)
    assert tuple(sampled_total_revenue(lines.limit(0)).first()) == (0, 0.0)
