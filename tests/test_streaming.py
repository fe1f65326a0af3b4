"""Streams against their batch equivalents, with arrivals split into files
and the queries stopped and restarted between them."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from ledgerlake import jobs
from ledgerlake.functions.casts import sum_to_cent
from ledgerlake.operators import quality, transforms
from ledgerlake.plans import layers
from ledgerlake.sources import tables
from ledgerlake.sources.schemas import API_PAGES_SCHEMA, RAW_SCHEMA
from ledgerlake.streaming import landing, on_time, pages, sinks, sources, versions


def rows(df):
    return [tuple(r) for r in df.collect()]


def expected_silver_upsert(raw):
    latest = quality.latest_versions(raw)
    return transforms.filter_required(transforms.filter_positive(layers.typed_sales(transforms.project_bronze(latest))))


def test_bronze_landing_lands_every_row_once(spark, sf0001):
    raw = tables.raw_invoice_lines(spark, sf0001)
    assert_same_rows(jobs.streaming_bronze_landing(spark, sf0001), rows(raw.select(*landing.LANDED_COLUMNS)))


def test_silver_upsert_and_daily_revenue_match_batch(spark, sf0001):
    raw = tables.raw_invoice_lines(spark, sf0001)
    silver = expected_silver_upsert(raw)
    assert_same_rows(jobs.streaming_silver_upsert(spark, sf0001), rows(silver))
    daily = silver.filter(F.col("sale_date").isNotNull()).groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("lines"), sum_to_cent("sale_dollars").alias("revenue"))
    assert_same_rows(jobs.streaming_daily_revenue(spark, sf0001), rows(daily))


def test_on_time_revenue_matches_batch(spark, sf0001):
    raw = tables.raw_invoice_lines(spark, sf0001)
    partials = on_time.daily_partials(raw).filter("lines > 0")
    want = partials.select("sale_date", "lines", (F.col("cents") / 100.0).alias("revenue"), "late_lines")
    assert_same_rows(jobs.on_time_daily_revenue(spark, sf0001), rows(want))


def test_page_ingest_matches_parsed_records(spark, sf0001):
    assert_same_rows(jobs.streaming_page_ingest(spark, sf0001), rows(jobs.parse_api_records(spark, sf0001)))


def _split_by_time(df, column, parts, folder):
    """Write ``df`` as ``parts`` files in arrival order of ``column``."""
    ordered = df.withColumn("_t", F.unix_micros(column))
    cuts = ordered.approxQuantile("_t", [i / parts for i in range(1, parts)], 0.0)
    edges = [float("-inf")] + cuts + [float("inf")]
    paths = []
    for i in range(parts):
        chunk = ordered.filter((F.col("_t") > edges[i]) & (F.col("_t") <= edges[i + 1])).drop("_t")
        path = os.path.join(folder, f"part-{i}")
        chunk.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="ledgerlake-stream-")


def _copy_in(spark, src, dest_folder, name):
    df = spark.read.parquet(src)
    df.coalesce(1).write.parquet(os.path.join(dest_folder, name))


def test_restart_between_arrivals_neither_loses_nor_doubles(spark, sf0001, scratch):
    raw = tables.raw_invoice_lines(spark, sf0001)
    staged = os.path.join(scratch, "staged")
    parts = _split_by_time(raw, "fetched_at", 5, staged)
    inbox = os.path.join(scratch, "inbox")
    root = os.path.join(scratch, "upsert")
    land_root = os.path.join(scratch, "landing")
    for i, part in enumerate(parts):
        _copy_in(spark, part, inbox, f"arrival-{i}")
        stream = sources.landed_stream(spark, inbox + "/*", RAW_SCHEMA, max_files_per_trigger=1)
        query, out = versions.start_line_upsert(stream, root, compact_every=2)
        sinks.run_available(query)
        stream = sources.landed_stream(spark, inbox + "/*", RAW_SCHEMA, max_files_per_trigger=1)
        sinks.run_available(landing.start_bronze_landing(stream, land_root + "/bronze", land_root + "/_ck"))
    silver = expected_silver_upsert(raw)
    assert_same_rows(out.silver(spark), rows(silver))
    assert sinks.committed_batches(spark, out.snapshots), "no snapshot was taken"
    daily = silver.filter(F.col("sale_date").isNotNull()).groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("lines"), sum_to_cent("sale_dollars").alias("revenue"))
    assert_same_rows(out.daily_revenue(spark), rows(daily))
    assert_same_rows(landing.read_landed(spark, land_root + "/bronze"), rows(raw.select(*landing.LANDED_COLUMNS)))


def test_upsert_keeps_no_lines_in_memory_between_batches(spark, sf0001, scratch):
    stream = sources.table_stream(spark, sf0001, tables.RAW_INVOICE_LINES, RAW_SCHEMA)
    query, out = versions.start_line_upsert(stream, os.path.join(scratch, "upsert"))
    sinks.run_available(query)
    assert query.recentProgress and all(not p["stateOperators"] for p in query.recentProgress)
    # A batch that runs again after its changes were written adds nothing to them.
    before = rows(out.daily_revenue(spark))
    out.write(versions.versions_stream(tables.raw_invoice_lines(spark, sf0001)), 0)
    out.write(versions.versions_stream(tables.raw_invoice_lines(spark, sf0001)), 1)
    assert sorted(rows(out.daily_revenue(spark))) == sorted(before)


def test_changes_store_the_version_they_replace(spark, sf0001, scratch):
    # Made-up revision: the first line again, on another day.
    first = tables.raw_invoice_lines(spark, sf0001).filter("invoice_line_no is not null").limit(1)
    out = versions.LineVersionSinks(os.path.join(scratch, "upsert"))
    out.write(versions.versions_stream(first), 0)
    later = first.withColumns({"date": F.lit("2026-01-02"), "fetched_at": F.expr("fetched_at + interval 1 day")})
    out.write(versions.versions_stream(later), 1)
    changes = spark.read.parquet(sinks.committed_attempt(spark, sinks.batch_path(out.changes, 1)))
    assert [r[0] for r in changes.select("replaced.date").collect()] == [first.first()["date"]]


def test_on_time_totals_survive_snapshots_and_restarts(spark, sf0001, scratch):
    raw = tables.raw_invoice_lines(spark, sf0001)
    parts = _split_by_time(raw, "fetched_at", 5, os.path.join(scratch, "staged"))
    inbox = os.path.join(scratch, "inbox")
    root = os.path.join(scratch, "on_time")
    for i, part in enumerate(parts):
        _copy_in(spark, part, inbox, f"arrival-{i}")
        stream = sources.landed_stream(spark, inbox + "/*", RAW_SCHEMA, max_files_per_trigger=1)
        query, out = on_time.start_on_time_revenue(stream, root, compact_every=2)
        sinks.run_available(query)
    assert sinks.committed_batches(spark, out.snapshots), "no snapshot was taken"
    partials = on_time.daily_partials(raw).filter("lines > 0")
    want = partials.select("sale_date", "lines", (F.col("cents") / 100.0).alias("revenue"), "late_lines")
    assert_same_rows(out.daily_revenue(spark), rows(want))


def test_page_ingest_holds_unfinished_requests_across_batches(spark, sf0001, scratch):
    api = tables.api_pages(spark, sf0001)
    staged = os.path.join(scratch, "staged")
    parts = _split_by_time(api, "fetched_at", 3, staged)
    inbox = os.path.join(scratch, "inbox")
    root = os.path.join(scratch, "pages")
    for i, part in enumerate(parts):
        _copy_in(spark, part, inbox, f"arrival-{i}")
        stream = sources.landed_stream(spark, inbox + "/*", API_PAGES_SCHEMA, max_files_per_trigger=1)
        query, out = pages.start_page_ingest(stream, root)
        sinks.run_available(query)
    assert_same_rows(out.emitted_records(spark), rows(jobs.parse_api_records(spark, sf0001)))


@pytest.mark.parametrize("name,sql", [
    ("streaming_bronze_landing", "STREAMING_BRONZE_LANDING_SQL"),
    ("streaming_silver_upsert", "STREAMING_SILVER_UPSERT_SQL"),
    ("streaming_daily_revenue", "STREAMING_DAILY_REVENUE_SQL"),
    ("on_time_daily_revenue", "ON_TIME_DAILY_REVENUE_SQL"),
])
def test_stream_results_match_reference_sql(spark, sf001, duck001, name, sql):
    from ledgerlake.streaming import streams_sql

    cur = duck001.execute(getattr(streams_sql, sql))
    df = getattr(jobs, name)(spark, sf001)
    assert df.columns == [d[0] for d in cur.description]
    assert_same_rows(df, cur.fetchall())


def test_merge_reads_only_touched_ranges_of_line_numbers(spark, scratch):
    numbers = spark.range(1000).select(F.format_string("L%05d", "id").alias(versions.KEY))
    folder = os.path.join(scratch, "lines")
    numbers.repartitionByRange(10, versions.KEY).sortWithinPartitions(versions.KEY).write.parquet(folder)
    batch = numbers.where(f"{versions.KEY} in ('L00003', 'L00990', 'L00999')")
    found = spark.read.parquet(folder).where(versions.in_touched_ranges(batch))
    kept = {row[0] for row in found.collect()}
    assert {"L00003", "L00990", "L00999"} <= kept and len(kept) <= 12
    assert "PushedFilters: [Or" in found._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert spark.read.parquet(folder).where(versions.in_touched_ranges(batch.limit(0))).isEmpty()
