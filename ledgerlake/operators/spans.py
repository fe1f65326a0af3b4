"""Exact distinct counts for any span of days, from a small summary.

A value counts in a span if it occurs there.  Each of its days knows the day before on
which it occurred; of its days in a span, just the first has that earlier day outside.
So the summary holds, for every pair of a day and an earlier day, how many values have
these two days in a row.  A span's distinct values are the sum over the days inside it
whose earlier day lies before it.  The summary has at most one row for each pair of
days, however many lines there are, and the lines are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The earlier day of a value's first day.
NEVER = "0001-01-01"

COUNTED = {"stores": "store", "items": "itemno", "invoice_lines": "invoice_line_no"}


def day_pairs(lines: DataFrame, counted: dict[str, str] = COUNTED) -> DataFrame:
    """kind, day, earlier (the value's day before, or ``NEVER``) and the number of values.

    ``counted`` maps each kind to its column in ``lines``, which has ``sale_date``.  A
    value's days are combined in each task first, so a frequent one costs little."""
    named = [F.struct(F.lit(kind).alias("kind"), F.col(c).alias("value")) for kind, c in counted.items()]
    values = lines.where("sale_date is not null").select(F.to_date("sale_date").alias("day"), F.explode(F.array(*named)).alias("v"))
    days = values.where("v.value is not null").groupBy("v").agg(F.array_sort(F.collect_set("day")).alias("days"))
    earlier = F.concat(F.array(F.to_date(F.lit(NEVER))), F.slice("days", 1, F.size("days") - 1))
    pairs = days.select("v.kind", F.explode(F.arrays_zip(F.col("days").alias("day"), earlier.alias("earlier"))).alias("p"))
    return pairs.groupBy("kind", F.col("p.day").alias("day"), F.col("p.earlier").alias("earlier")).agg(F.count("*").alias("n"))


def by_month(pairs: DataFrame) -> DataFrame:
    """The summary for spans of whole months: each day becomes the first of its month."""
    first = {c: F.trunc(c, "month").alias(c) for c in ("day", "earlier")}
    return pairs.groupBy("kind", first["day"], first["earlier"]).agg(F.sum("n").alias("n")).where("earlier < day")


def distinct_in_spans(pairs: DataFrame, spans: DataFrame, counted: dict[str, str] = COUNTED) -> DataFrame:
    """``spans`` (first_day, last_day) with the distinct values of each kind."""
    inside = F.col("day").between(F.col("first_day"), F.col("last_day")) & (F.col("earlier") < F.col("first_day"))
    totals = [F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("n"))), F.lit(0)).alias(kind) for kind in counted]
    return spans.join(pairs, inside, "left").groupBy("first_day", "last_day").agg(*totals)


def month_spans(pairs: DataFrame) -> DataFrame:
    """Every span from one month with sales to the same or a later one."""
    months = pairs.select(F.trunc("day", "month").alias("month")).distinct()
    later = months.agg(F.array_sort(F.collect_set("month")).alias("all"))
    ends = later.select(F.explode("all").alias("first_day"), "all")
    spans = ends.select("first_day", F.explode(F.filter("all", lambda m: m >= F.col("first_day"))).alias("last_month"))
    return spans.select("first_day", F.last_day("last_month").alias("last_day"))
