"""Unusual inputs: tables stored as folders, writes stopped halfway, month ends,
extreme numbers and empty tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from ledgerlake import jobs
from ledgerlake.operators import approx, models, quality
from ledgerlake.plans import refresh, storage
from ledgerlake.sources import tables
from ledgerlake.streaming import sinks


def test_streams_read_a_table_stored_as_a_folder(spark, sf0001, tmp_path):
    raw = tables.raw_invoice_lines(spark, sf0001)
    raw.repartition(3).write.parquet(str(tmp_path / "raw_invoice_lines.parquet"))
    want = [tuple(r) for r in jobs.streaming_bronze_landing(spark, sf0001).collect()]
    assert_same_rows(jobs.streaming_bronze_landing(spark, str(tmp_path)), want)
    want = [tuple(r) for r in jobs.on_time_daily_revenue(spark, sf0001).collect()]
    assert want
    assert_same_rows(jobs.on_time_daily_revenue(spark, str(tmp_path)), want)


def test_a_batch_stopped_halfway_is_not_counted(spark, tmp_path):
    folder, rows = str(tmp_path / "out"), spark.range(5)
    unfinished = f"{sinks.batch_path(folder, 0)}/attempt=a0"
    rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(unfinished)
    assert sinks.read_batches(spark, folder, rows.schema).count() == 0
    for _ in range(2):
        sinks.write_batch_once(rows, folder, 0)
    assert sinks.read_batches(spark, folder, rows.schema).count() == 5


def test_monthly_runs_from_a_month_end():
    days = refresh.monthly_run_dates("2026-01-31", "2026-04-30")
    assert days == [dt.date(2026, 1, 31), dt.date(2026, 2, 28), dt.date(2026, 3, 31), dt.date(2026, 4, 30)]


def test_smallest_bottle_count_is_summed(spark, sf0001):
    line = tables.raw_invoice_lines(spark, sf0001).limit(1).withColumn("sale_bottles", F.lit("-2147483648"))
    assert quality.returns_by_store(line).first()["bottles_returned"] == 2147483648


def test_profile_lists_the_columns_of_an_empty_table(spark):
    profile = quality.column_profile(spark.createDataFrame([], "a string, b string"), ["a", "b"])
    assert_same_rows(profile, [("a", 0, 0, 0, 0), ("b", 0, 0, 0, 0)])


def test_empty_invoice_number_is_one_invoice(spark):
    gold = spark.createDataFrame([("1", "2026-03-01", "")], "store string, sale_date string, invoice_line_no string")
    assert approx.approx_invoices_by_store_month(gold).first()["invoices_approx"] == 1


def test_every_held_out_item_gets_a_category(spark, odd_dir):
    raw = tables.raw_invoice_lines(spark, odd_dir)
    want = models.item_examples(raw).where(F.col("description").isNotNull() & models.is_held_out())
    assert models.predict_categories(raw).count() == want.count()


def test_a_cluster_needs_a_shared_folder(spark, monkeypatch):
    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()
        conf = spark.conf

    with pytest.raises(ValueError, match="shares"):
        storage.warehouse_root(Session())
