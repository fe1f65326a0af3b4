"""Keep gold current as lines arrive, without building it anew.

Gold is stored by sale day.  Each run takes the lines that were landed since the last
one and rewrites only the days that gain rows.  How far the landed lines have been taken
is stored in the same step as the rows, so a run that stopped, or is started twice,
doubles nothing.

A line's landing time must not lie before a time up to which lines were already taken.
When the run date moves to another reporting period, the table is built anew, since the
period's new month may hold lines of earlier runs.  A changed county lookup applies to
new lines only; a full refresh applies it to all.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.casts import sum_to_cent
from ledgerlake.functions.period import period_end, period_start
from ledgerlake.plans import layers
from ledgerlake.plans.parted import PartedTable
from ledgerlake.plans.storage import GOLD, GOLD_TABLE, LayerStore, materialize
from ledgerlake.sources.schemas import GOLD_SCHEMA


def gold_by_day(store: LayerStore) -> PartedTable:
    """The gold table that is kept by sale day."""
    return PartedTable(store.spark, f"{store.root}/{store.prefix}/{GOLD}/{GOLD_TABLE}_by_day", GOLD_SCHEMA)


def take_arrivals(
    gold: PartedTable, raw: DataFrame, regions: DataFrame, as_of: dt.date | str, until: dt.datetime | None = None
) -> DataFrame:
    """Add the lines landed since the last run, and before ``until`` if given, to gold.

    Returns lines and revenue, before and after, of each sale day that gained rows."""
    notes = gold.notes()
    period = f"{period_start(as_of)} to {period_end(as_of)}"
    goes_on = notes.get("period") == period
    taken = int(notes["taken_until"]) if goes_on else None
    if until is None:
        last = raw.agg(F.max(F.unix_micros("fetched_at"))).first()[0]
        end = (taken or 0) if last is None else max(last + 1, taken or 0)
    else:
        end = int(until.timestamp()) * 1_000_000 + until.microsecond
    new = raw.where(F.col("fetched_at") < F.timestamp_micros(F.lit(end)))
    if taken is not None:
        new = new.where(F.col("fetched_at") >= F.timestamp_micros(F.lit(taken)))
    arrived = materialize(layers.gold_from_raw(new, regions, as_of))
    # At most one row for each day of the period.
    days = [row["sale_date"] for row in arrived.select("sale_date").distinct().collect()]
    before = gold.read(days if goes_on else [])
    if days or not goes_on:
        notes = {"period": period, "taken_until": str(max(end, taken or end))}
        gold.replace(before.unionByName(arrived), "sale_date", notes, keep=goes_on)
    return day_changes(before, arrived)


def day_changes(before: DataFrame, arrived: DataFrame) -> DataFrame:
    """Lines and revenue of each sale day without and with the arrived rows."""
    both = before.select("sale_date", "sale_dollars", F.lit(True).alias("old")).unionByName(
        arrived.select("sale_date", "sale_dollars", F.lit(False).alias("old"))
    )
    return both.groupBy("sale_date").agg(
        F.count_if("old").alias("lines_before"),
        F.count("*").alias("lines_after"),
        sum_to_cent(F.when(F.col("old"), F.col("sale_dollars"))).alias("revenue_before"),
        sum_to_cent("sale_dollars").alias("revenue_after"),
    )
