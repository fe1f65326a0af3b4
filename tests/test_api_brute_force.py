"""API-fed bronze and the silver merge against plain-Python versions of the
same rules, computed with pandas and the json module only."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import re
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd

from conftest import assert_same_rows
from ledgerlake import jobs
from ledgerlake.sources.schemas import BRONZE_COLUMNS, RAW_SOURCE_COLUMNS
from test_api_pages import brute_force_chains

INT_TEXT = re.compile(r"^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$")
DECIMAL_TEXT = re.compile(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")
ISO_DAY = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def py_day(text):
    if not isinstance(text, str) or not ISO_DAY.match(text[:10]):
        return None
    try:
        return dt.date.fromisoformat(text[:10])
    except ValueError:
        return None


def py_int(text):
    m = INT_TEXT.match(text) if isinstance(text, str) else None
    if not m:
        return None
    v = int(m.group(1))
    return v if -2**31 <= v < 2**31 else None


def py_amount(text):
    if not isinstance(text, str):
        return None
    if DECIMAL_TEXT.match(text):
        return float(Decimal(text.strip()).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
    if text.strip().lower() == "nan":
        return float("nan")
    return None


def period(as_of):
    i = as_of.year * 12 + as_of.month - 1 - 5
    return dt.date(i // 12, i % 12 + 1, 1), as_of.replace(day=1) - dt.timedelta(days=1)


def py_silver_row(rec, start, end):
    """The silver row of a bronze-shaped dict, or None when silver drops it."""
    day = py_day(rec["date"])
    if day is None or not (start <= day <= end):
        return None
    bottles, dollars, liters = py_int(rec["sale_bottles"]), py_amount(rec["sale_dollars"]), py_amount(rec["sale_liters"])
    required = ["invoice_line_no", "store", "city", "county", "category", "category_name", "itemno", "im_desc"]
    if any(rec[c] is None for c in required):
        return None
    for v in (bottles, dollars, liters):
        if v is None or not (v > 0 or (isinstance(v, float) and math.isnan(v))):
            return None
    return (rec["invoice_line_no"], day.isoformat(), rec["store"], rec["city"], rec["county"], rec["category"],
            rec["category_name"], rec["itemno"], rec["im_desc"], bottles, dollars, liters)


def _text(v):
    return None if v is None else str(v)


def api_records(folder, raw_values=False):
    """(request_id, as_of, page_no, record_index, fields) of complete requests;
    with ``raw_values`` the fields are the decoded JSON values of every key."""
    pdf = pd.read_parquet(os.path.join(folder, "api_pages.parquet"))
    chains = brute_force_chains(pdf)
    out = []
    for rid, g in pdf.groupby("request_id"):
        hops = [c for c in chains if c[0] == rid]
        if not hops or not hops[-1][4]:
            continue
        ok = g[g["status"] == 200].sort_values(["fetched_at", "fetch_id"])
        last = ok[ok["url"] == hops[-1][3]].iloc[-1]
        if isinstance(last["next_url"], str):
            continue
        as_of = pd.Timestamp(g["as_of"].iloc[0]).date()
        for _, _, page_no, url, _ in hops:
            body = ok[ok["url"] == url].iloc[-1]["body"]
            if raw_values:
                out.extend((int(rid), as_of, page_no, i, rec) for i, rec in enumerate(json.loads(body)))
                continue
            for i, rec in enumerate(json.loads(body, parse_float=str, parse_int=str)):
                out.append((int(rid), as_of, page_no, i, {c: _text(rec.get(c)) for c in BRONZE_COLUMNS}))
    return out


def test_bronze_from_api_matches_python(spark, sf001):
    records = api_records(sf001)
    last = max((as_of, rid) for rid, as_of, *_ in records)
    start, end = period(last[0])
    want = [tuple(f[c] for c in BRONZE_COLUMNS) for rid, as_of, _, _, f in records
            if (as_of, rid) == last and py_day(f["date"]) is not None and start <= py_day(f["date"]) <= end]
    assert_same_rows(jobs.bronze_from_api(spark, sf001), want)


def _version_key(row):
    return (row["fetched_at"],) + tuple((0, "") if row[c] is None else (1, row[c]) for c in RAW_SOURCE_COLUMNS)


def test_merge_api_into_silver_matches_python(spark, sf001):
    as_of = dt.date(2026, 7, 15)
    start, end = period(as_of)
    raw = pd.read_parquet(os.path.join(sf001, "raw_invoice_lines.parquet"))
    raw = raw.astype(object).where(raw.notna(), None)
    latest = {}
    for row in raw.to_dict("records"):
        key = row["invoice_line_no"]
        if key is not None and (key not in latest or _version_key(row) > _version_key(latest[key])):
            latest[key] = row
    target = {}
    for key, row in latest.items():
        clean = py_silver_row({c: row[c] for c in BRONZE_COLUMNS}, start, end)
        if clean is not None:
            target[key] = clean
    source = {}
    for rid, rec_as_of, page_no, idx, fields in api_records(sf001):
        clean = py_silver_row(fields, start, end)
        if clean is None:
            continue
        rank = (rec_as_of, rid, page_no, idx)
        if clean[0] not in source or rank > source[clean[0]][0]:
            source[clean[0]] = (rank, clean)
    merged = dict(target)
    merged.update({k: v for k, (_, v) in source.items()})
    assert_same_rows(jobs.merge_api_into_silver(spark, sf001), list(merged.values()))


def test_schema_drift_matches_python(spark, sf001):
    records = [r[4] for r in api_records(sf001, raw_values=True)]
    counts = {}
    for rec in records:
        for key, value in rec.items():
            n = counts.setdefault(key, [0, 0, 0])
            n[0] += 1
            n[1] += value is None
            n[2] += value is not None and not isinstance(value, str)
    want = [(k, a, b, c, len(records)) for k, (a, b, c) in counts.items()]
    assert_same_rows(jobs.schema_drift_fields(spark, sf001), want)


def test_request_outcomes_match_python(spark, sf001):
    pdf = pd.read_parquet(os.path.join(sf001, "api_pages.parquet"))
    chains = brute_force_chains(pdf)
    want = []
    for rid, g in pdf.groupby("request_id"):
        hops = [c for c in chains if c[0] == rid]
        ok = g[g["status"] == 200].sort_values(["fetched_at", "fetch_id"])
        complete = False
        stop = 1
        if hops:
            last = hops[-1]
            stop = last[2]
            if last[4]:
                complete = not isinstance(ok[ok["url"] == last[3]].iloc[-1]["next_url"], str)
        attempts = g.groupby("url").size()
        want.append((
            int(rid), pd.Timestamp(g["as_of"].min()).date(), sum(1 for h in hops if h[4]), complete,
            None if complete else int(stop), int((attempts > 1).sum()), int((g["status"] != 200).sum()),
        ))
    assert_same_rows(jobs.api_request_outcomes(spark, sf001), want)
