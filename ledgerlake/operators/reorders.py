"""Which orders of a store are overdue, from how often it orders each item."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reorder_due(clean_lines: DataFrame, as_of: dt.date, least_days: int = 3) -> DataFrame:
    """Items that a store ordered on at least ``least_days`` days before ``as_of``, with
    the median gap between these days and the days since the last one.

    Days are combined in each task first; a group holds each of its days once."""
    days = clean_lines.where(F.col("sale_date") < F.lit(as_of.isoformat())).groupBy("store", "itemno").agg(
        F.array_sort(F.collect_set(F.unix_date(F.to_date("sale_date")))).alias("days")
    ).where(F.size("days") >= least_days)
    later, earlier = F.slice("days", 2, F.size("days") - 1), F.slice("days", 1, F.size("days") - 1)
    gaps = days.withColumn("gaps", F.array_sort(F.zip_with(later, earlier, lambda x, y: x - y)))
    n = F.size("gaps")
    middle = F.get("gaps", F.floor((n - 1) / 2).cast("int")) + F.get("gaps", F.floor(n / 2).cast("int"))
    since = F.unix_date(F.lit(as_of)) - F.element_at("days", -1)
    return gaps.select(
        "store", "itemno", F.size("days").cast("long").alias("order_days"), (middle / 2).cast("double").alias("usual_gap_days"),
        since.cast("int").alias("days_since_last"),
    ).withColumn("overdue", F.col("days_since_last") > F.col("usual_gap_days"))
