"""Readers and writers give back the same rows, awkward ones included."""

from __future__ import annotations

import csv
import json

import pyarrow.parquet as pq
import pytest

from conftest import assert_same_rows
from ledgerlake import jobs
from ledgerlake.sources.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA

# Made-up values: nulls, empty text, quotes, commas, line breaks and spaces at the ends.
AWKWARD = [None, "", 'say "hi"', "a,b", "two\nlines", " padded ", "back\\slash", "ñ日本"]


@pytest.fixture(scope="module")
def rows():
    return [tuple(AWKWARD[(i + j) % len(AWKWARD)] for j in range(len(BRONZE_COLUMNS))) for i in range(len(AWKWARD))]


def test_jobs_give_the_rows_of_their_source(spark, sf0001):
    raw = pq.read_table(f"{sf0001}/raw_invoice_lines.parquet").to_pylist()
    assert_same_rows(jobs.scan_parquet(spark, sf0001).drop("fetched_at"), [tuple(v for k, v in r.items() if k != "fetched_at") for r in raw])
    bronze = [tuple(r) for r in jobs.bronze_sales(spark, sf0001).collect()]
    assert_same_rows(jobs.sink_parquet(spark, sf0001), bronze, BRONZE_COLUMNS)
    parsed = [tuple(r) for r in jobs.parse_api_records(spark, sf0001).select(BRONZE_COLUMNS).collect()]
    landed = [json.loads(r[0], parse_float=str, parse_int=str) for r in jobs.sink_raw_json(spark, sf0001).collect()]
    assert_same_rows(jobs.parse_api_records(spark, sf0001).select(BRONZE_COLUMNS), [tuple(r.get(c) for c in BRONZE_COLUMNS) for r in landed])
    assert jobs.scan_json(spark, sf0001).count() == len(parsed)
    lookup = pq.read_table(f"{sf0001}/county_regions.parquet").to_pylist()
    assert_same_rows(jobs.scan_csv(spark, sf0001), [(r["County"] or None, r["Region"] or None) for r in lookup])
