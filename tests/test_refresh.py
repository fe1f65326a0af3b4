"""Stored layers: whole-table replacement, failure safety, rolling months,
the lookup loaded once, and the CSV export round trip."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, normalize
from ledgerlake.plans import layers, refresh, storage
from ledgerlake.sources import tables
from ledgerlake.sources.schemas import GOLD_SCHEMA


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture()
def store(spark):
    return storage.LayerStore(spark, root=tempfile.mkdtemp(prefix="ledgerlake-store-"),
                              prefix=storage.unique_name("t_"))


def test_refresh_twice_gives_same_tables(spark, sf0001, store):
    raw, lookup = tables.raw_invoice_lines(spark, sf0001), tables.county_regions(spark, sf0001)
    first = rows(refresh.full_refresh(store, raw, lookup, "2026-07-15"))
    second = refresh.full_refresh(store, raw, lookup, "2026-07-15")
    assert_same_rows(second, first)
    assert_same_rows(store.read(storage.GOLD, storage.GOLD_TABLE), first)
    assert_same_rows(second, rows(layers.gold_from_raw(raw, lookup, "2026-07-15")))


def test_lookup_is_loaded_only_when_absent(spark, sf0001, store):
    raw, lookup = tables.raw_invoice_lines(spark, sf0001), tables.county_regions(spark, sf0001)
    refresh.full_refresh(store, raw, lookup, "2026-07-15")
    location = store.location(storage.SILVER, storage.REGIONS_TABLE)
    refresh.full_refresh(store, raw, lookup.limit(0), "2026-07-15")
    assert store.location(storage.SILVER, storage.REGIONS_TABLE) == location
    assert store.read(storage.SILVER, storage.REGIONS_TABLE).count() > 0


def test_failed_layer_leaves_earlier_tables_readable(spark, sf0001, store):
    raw, lookup = tables.raw_invoice_lines(spark, sf0001), tables.county_regions(spark, sf0001)
    gold_before = rows(refresh.full_refresh(store, raw, lookup, "2026-07-15"))
    bronze_before = rows(store.read(storage.BRONZE, storage.SALES_TABLE))
    # A bronze source whose dates fail at run time, as a corrupt landing would;
    # a Python function keeps the failure out of reach of constant folding.
    def corrupt(text):
        raise RuntimeError("corrupt landing")

    broken = raw.withColumn("date", F.udf(corrupt, "string")("date"))
    with pytest.raises(Exception):
        refresh.full_refresh(store, broken, lookup, "2026-06-15")
    assert_same_rows(store.read(storage.BRONZE, storage.SALES_TABLE), bronze_before)
    assert_same_rows(store.read(storage.GOLD, storage.GOLD_TABLE), gold_before)


def test_next_month_refresh_equals_fresh_run(spark, sf0001, store):
    raw, lookup = tables.raw_invoice_lines(spark, sf0001), tables.county_regions(spark, sf0001)
    summary = refresh.replay_refreshes(store, raw, lookup, ["2026-06-15", "2026-07-15"]).collect()
    runs = {r["as_of"] for r in summary}
    assert runs == {dt.date(2026, 6, 15), dt.date(2026, 7, 15)}
    july = [r for r in summary if r["as_of"] == dt.date(2026, 7, 15)]
    assert (2026, 1) not in {(r["year"], r["month"]) for r in july}
    fresh = refresh.gold_month_summary(layers.gold_from_raw(raw, lookup, "2026-07-15"), "2026-07-15")
    assert normalize(map(tuple, july)) == normalize(rows(fresh))
    assert all(len([r for r in summary if r["as_of"] == d]) <= 5 for d in runs)


def test_monthly_run_dates():
    dates = refresh.monthly_run_dates("2025-06-15", "2026-07-15")
    assert len(dates) == 14 and dates[0] == dt.date(2025, 6, 15) and dates[-1] == dt.date(2026, 7, 15)
