"""Hand-written rows that pin every cleaning rule, with expected layer
counts and report values.  All names and amounts are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import normalize
from ledgerlake.operators import quality, reports
from ledgerlake.plans import layers
from ledgerlake.sources.schemas import RAW_SCHEMA, RAW_SOURCE_COLUMNS

AS_OF = dt.date(2024, 7, 31)

BASE = {
    "date": "2024-03-10T00:00:00.000", "store": "101", "city": "ALPHA", "county": "POLK",
    "category": "100", "category_name": "VODKA", "itemno": "007", "im_desc": "ITEM A",
    "sale_bottles": "2", "sale_dollars": "10.00", "sale_liters": "1.5",
}

CASES = {
    "R01": {},
    "R02": {"date": "2024-02-01T00:00:00.000", "store": "102", "county": "LINN", "category_name": "RUM", "sale_dollars": "20.50"},
    "R03": {"date": "2024-06-30T18:00:00.000", "store": "102", "county": "O'BRIEN", "category_name": "GIN", "sale_dollars": "20.50"},
    "R04": {"date": "2024-01-31T00:00:00.000"},
    "R05": {"date": "2024-07-01T00:00:00.000"},
    "R06": {"date": "2024-02-30T00:00:00.000"},
    "R07": {"sale_dollars": "1.005", "sale_liters": "0.285"},
    "R08": {"sale_bottles": "12.7", "date": "2024-03-11"},
    "R09": {"county": "polk", "store": "103"},
    "R10": {"county": "", "store": "103"},
    "R11": {"invoice_line_no": "R01"},
    "R12": {"sale_dollars": "NaN"},
    "R13": {"sale_dollars": "0.004"},
    "R14": {"sale_bottles": "-2"},
    "R15": {"sale_bottles": "0.9"},
    "R16": {"sale_bottles": "1e2"},
    "R17": {"sale_liters": "0"},
    "R18": {"sale_dollars": "1,234.50"},
    "R19": {"invoice_line_no": None},
    "R20": {"store": None},
    "R21": {"city": None},
    "R22": {"county": None},
    "R23": {"category": None},
    "R24": {"category_name": None},
    "R25": {"itemno": None},
    "R26": {"im_desc": None},
}


def _row(case, override):
    values = dict(BASE, invoice_line_no=case)
    values.update(override)
    fetched = dt.datetime(2024, 7, 31, 12, 0)
    return tuple(values.get(c) for c in RAW_SOURCE_COLUMNS) + (fetched,)


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame([_row(k, v) for k, v in CASES.items()], RAW_SCHEMA)


@pytest.fixture(scope="module")
def lookup(spark):
    rows = [("POLK", "Central"), ("LINN", "Southeast"), ("O'BRIEN", "Northwest"), (None, "Orphan")]
    return spark.createDataFrame(rows, "County string, Region string")


@pytest.fixture(scope="module")
def gold(raw, lookup):
    return layers.gold_from_raw(raw, lookup, AS_OF)


def test_layer_counts(raw, lookup, gold):
    bronze = layers.bronze_sales(raw, AS_OF)
    assert bronze.count() == 23
    assert layers.silver_sales(bronze).count() == 9
    assert gold.count() == 9
    from ledgerlake.operators.transforms import project_bronze
    assert layers.silver_sales(project_bronze(raw)).count() == 12


def test_casts_of_single_rows(raw):
    typed = {r["invoice_line_no"]: r for r in quality.typed_lines(raw).collect()}
    assert typed["R07"]["sale_dollars"] == 1.01 and typed["R07"]["sale_liters"] == 0.29
    assert typed["R08"]["sale_bottles"] == 12 and typed["R08"]["sale_date"] == "2024-03-11"
    assert typed["R06"]["sale_date"] is None
    assert typed["R13"]["sale_dollars"] == 0.0
    assert typed["R16"]["sale_bottles"] is None
    assert typed["R18"]["sale_dollars"] is None
    assert typed["R01"]["itemno"] == "007"


def _as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_headline_reports(gold):
    assert reports.total_revenue(gold).first()["revenue"] == pytest.approx(92.01)
    assert reports.total_invoices(gold).first()["invoices"] == 8
    assert reports.total_volume(gold).first()["liters"] == pytest.approx(12.29)


def test_breakdowns(gold):
    assert _as_dict(reports.revenue_by_region(gold), "Region", "revenue") == pytest.approx(
        {"Central": 31.01, "Northwest": 20.50, "Southeast": 20.50, None: 20.00})
    assert _as_dict(reports.revenue_by_category(gold), "category_name", "revenue") == pytest.approx(
        {"VODKA": 51.01, "GIN": 20.50, "RUM": 20.50})
    per_store = {r["store"]: (r["invoices"], r["revenue"], r["revenue_per_invoice"])
                 for r in reports.revenue_per_invoice(gold).collect()}
    assert per_store == {"101": (4, 31.01, pytest.approx(7.7525)), "102": (2, 41.0, 20.5), "103": (2, 20.0, 10.0)}
    assert _as_dict(reports.revenue_daily(gold), "sale_date", "revenue") == pytest.approx(
        {"2024-02-01": 20.50, "2024-03-10": 41.01, "2024-03-11": 10.00, "2024-06-30": 20.50})
    monthly = {(r["year"], r["month"]): r["revenue"] for r in reports.revenue_monthly(gold).collect()}
    assert monthly == pytest.approx({(2024, 2): 20.50, (2024, 3): 51.01, (2024, 6): 20.50})
    summary = {(r["Region"], r["year"], r["month"]): (r["liters"], r["revenue"])
               for r in reports.region_month_summary(gold).collect()}
    assert summary == {("Southeast", 2024, 2): (1.5, 20.5), ("Central", 2024, 3): (6.29, 31.01),
                       (None, 2024, 3): (3.0, 20.0), ("Northwest", 2024, 6): (1.5, 20.5)}


def test_top_k(gold):
    assert [r["category_name"] for r in reports.top_categories(gold, 2).orderBy("rank").collect()] == ["VODKA", "GIN"]
    assert [r["store"] for r in reports.top_stores(gold, 2).orderBy("rank").collect()] == ["101", "102"]


def test_repeated_lookup_key_fans_out(raw, lookup, spark):
    doubled = lookup.unionByName(spark.createDataFrame([("POLK", "Other")], "County string, Region string"))
    assert layers.gold_from_raw(raw, doubled, AS_OF).count() == 14


def test_rejects_name_first_broken_rule(raw):
    rejects = _as_dict(quality.silver_rejects(layers.bronze_sales(raw, AS_OF)), "invoice_line_no", "reason")
    assert rejects["R13"] == "bad_sale_dollars"
    assert rejects["R14"] == "bad_sale_bottles"
    assert rejects["R16"] == "bad_sale_bottles"
    assert rejects["R17"] == "bad_sale_liters"
    assert rejects["R20"] == "missing_store"
    assert rejects["R26"] == "missing_im_desc"
    assert rejects[None] == "missing_invoice_line_no"


@pytest.mark.parametrize("as_of,start,end", [
    ("2024-07-31", "2024-02-01", "2024-06-30"),
    ("2024-03-01", "2023-10-01", "2024-02-29"),
    ("2024-01-15", "2023-08-01", "2023-12-31"),
])
def test_period_bounds(spark, as_of, start, end):
    from ledgerlake.functions import period

    assert str(period.period_start(as_of)) == start and str(period.period_end(as_of)) == end
    row = spark.createDataFrame([(dt.date.fromisoformat(as_of),)], "as_of date").select(
        period.period_start_col("as_of").alias("s"), period.period_end_col("as_of").alias("e")).first()
    assert (str(row["s"]), str(row["e"])) == (start, end)


def test_casts_hold_with_ansi_mode_on_and_off(spark, raw):
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        results = []
        for ansi in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            results.append(normalize(map(tuple, quality.typed_lines(raw).drop("fetched_at").collect())))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_anomalies_flag_a_mispriced_line(spark):
    # Made-up lines: one item sold at 10.00 a bottle, one line at ten times that.
    rows = [(f"L{i}", "2024-03-10", "101", "7", 2, 20.0) for i in range(9)] + [("L9", "2024-03-10", "101", "7", 2, 200.0)]
    lines = spark.createDataFrame(rows, "invoice_line_no string, sale_date string, store string, itemno string, sale_bottles int, sale_dollars double")
    from ledgerlake.operators import models

    flagged = models.amount_anomalies(lines).collect()
    assert [r["invoice_line_no"] for r in flagged] == ["L9"]
    assert flagged[0]["expected_dollars"] == pytest.approx(20.0)
