"""Whole refresh runs over stored layer tables.

A refresh for one run date rebuilds bronze from the landed lines, silver
from the stored bronze, the region lookup only if it is not stored yet, and
gold from the stored silver and lookup.  Each layer reads the table the
previous step stored, and each table is replaced whole, so months that have
left the period disappear from every layer and nothing is doubled when a
run is repeated.
"""

from __future__ import annotations

import calendar
import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.casts import sum_to_cent
from ledgerlake.functions.period import as_date, period_end, period_start
from ledgerlake.operators import quality, transforms
from ledgerlake.plans import layers
from ledgerlake.plans.storage import (
    BRONZE,
    GOLD,
    GOLD_TABLE,
    LINE_VERSIONS_TABLE,
    REGIONS_TABLE,
    REJECTS_TABLE,
    SALES_TABLE,
    SILVER,
    LayerStore,
    scratch_path,
)
from ledgerlake.sources.schemas import RAW_SOURCE_COLUMNS


def load_regions(store: LayerStore, regions_source: DataFrame) -> DataFrame:
    """Store the silver lookup if it is absent; return the stored lookup."""
    if not store.exists(SILVER, REGIONS_TABLE):
        store.write(SILVER, REGIONS_TABLE, layers.silver_regions(regions_source))
    return store.read(SILVER, REGIONS_TABLE)


def full_refresh(
    store: LayerStore,
    raw: DataFrame,
    regions_source: DataFrame,
    as_of: dt.date | str,
) -> DataFrame:
    """Refresh bronze, silver, the lookup (if absent) and gold for one run
    date; returns the stored gold table.

    A failure in any step leaves the tables stored by earlier steps, and the
    previous version of the failing table, readable."""
    as_of = as_date(as_of)
    bronze = store.write(BRONZE, SALES_TABLE, layers.bronze_sales(raw, as_of))
    silver = store.write(SILVER, SALES_TABLE, layers.silver_sales(bronze))
    regions = load_regions(store, regions_source)
    return store.write(GOLD, GOLD_TABLE, layers.gold_sales(silver, regions))


def gold_month_summary(gold: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Lines and revenue per calendar month of a stored gold table."""
    day = F.to_date("sale_date")
    return gold.groupBy(F.year(day).alias("year"), F.month(day).alias("month")).agg(
        F.count(F.lit(1)).alias("lines"), sum_to_cent("sale_dollars").alias("revenue")
    ).select(F.lit(as_date(as_of)).alias("as_of"), "year", "month", "lines", "revenue")


def monthly_run_dates(first: dt.date | str, last: dt.date | str) -> list[dt.date]:
    """Run dates one calendar month apart, from ``first`` through ``last``; a
    month without the day of ``first`` runs on its last day."""
    start, end = as_date(first), as_date(last)
    dates = []
    index = start.year * 12 + start.month - 1
    while True:
        year, month = index // 12, index % 12 + 1
        d = dt.date(year, month, min(start.day, calendar.monthrange(year, month)[1]))
        if d > end:
            return dates
        dates.append(d)
        index += 1


def month_before(day: dt.date) -> dt.date:
    """The same day a month earlier, or that month's last day."""
    last = day.replace(day=1) - dt.timedelta(days=1)
    return last.replace(day=min(day.day, last.day))


SALE_MONTH = "_sale_month"


def stage_by_sale_month(raw: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """The bronze fields of landed lines with a sale day from ``start``
    through ``end``, written once to scratch storage partitioned by sale
    month and read back, so later filters on the month read only its
    folders."""
    window = transforms.filter_days(transforms.project_bronze(raw), start, end)
    staged = window.withColumn(SALE_MONTH, F.substring("date", 1, 7))
    path = scratch_path(raw.sparkSession, "lines_by_month")
    staged.write.partitionBy(SALE_MONTH).parquet(path)
    return raw.sparkSession.read.schema(staged.schema).parquet(path)


def months_of(staged: DataFrame, as_of: dt.date) -> DataFrame:
    """The staged lines of the months in ``as_of``'s period (partition-pruned)."""
    first, last = period_start(as_of).strftime("%Y-%m"), period_end(as_of).strftime("%Y-%m")
    return staged.filter(F.col(SALE_MONTH).between(first, last)).drop(SALE_MONTH)


def replay_refreshes(
    store: LayerStore,
    raw: DataFrame,
    regions_source: DataFrame,
    run_dates: Iterable[dt.date | str],
) -> DataFrame:
    """Run the refresh for each run date in order on the same tables and
    report, per run, the months its stored gold table holds.

    The landed lines of all the runs' periods are staged once, partitioned
    by sale month, so each run reads its five months instead of scanning the
    whole landed table again.  Each run's summary reads the gold version
    that run stored, so later runs do not change it."""
    dates = sorted(as_date(d) for d in run_dates)
    if not dates:
        raise ValueError("no run dates given")
    staged = stage_by_sale_month(raw, period_start(dates[0]), period_end(dates[-1]))
    summaries = None
    for as_of in dates:
        gold = full_refresh(store, months_of(staged, as_of), regions_source, as_of)
        summary = gold_month_summary(gold, as_of)
        summaries = summary if summaries is None else summaries.unionByName(summary)
    return summaries


def quarantine_rejects(store: LayerStore, bronze: DataFrame) -> DataFrame:
    """Store the bronze lines silver drops, with their reasons, in a
    quarantine table beside silver.  Silver itself is not touched."""
    return store.write(SILVER, REJECTS_TABLE, quality.silver_rejects(bronze))


def store_line_versions(store: LayerStore, raw: DataFrame, buckets: int | None = None) -> DataFrame:
    """Store the latest landed version of every line as a table bucketed by
    invoice line number.  The result depends only on the landed rows, so a
    rerun on the same input stores the same rows."""
    # Bucketing shuffles every row by its number anyway, so all are compared on that way.
    numbered = raw.filter(F.col("invoice_line_no").isNotNull())
    latest = quality.greatest_version(numbered, "invoice_line_no", RAW_SOURCE_COLUMNS, "fetched_at")
    key = ("invoice_line_no", buckets or store.default_buckets())
    return store.write(SILVER, LINE_VERSIONS_TABLE, latest, bucket_by=key)
