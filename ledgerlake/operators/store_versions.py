"""The store dimension with validity dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.casts import parse_day

ATTRIBUTES = ["name", "city", "county"]

WHITE_SPACE = " \t\n\r\f\v"


def store_history(raw: DataFrame) -> DataFrame:
    """One row per version of a store: its name, city and county, the first sale
    day they held and the day before the next version (null for the last).

    A store's attributes on a day are the most frequent combination of that day.
    Case and outer white space don't matter; rows with a blank field don't count.
    Lines are counted per day first, so windows see one row per store and day."""
    clean = {c: F.btrim(F.col(c), F.lit(WHITE_SPACE)) for c in ["store", *ATTRIBUTES]}
    rows = raw.select(
        clean["store"].alias("store"), parse_day("date").alias("day"), *[F.upper(clean[c]).alias(c) for c in ATTRIBUTES]
    ).filter("day is not null and store != '' and name != '' and city != '' and county != ''")
    counts = rows.groupBy("store", "day", *ATTRIBUTES).agg(F.count(F.lit(1)).alias("n"))
    days = counts.groupBy("store", "day").agg(F.min(F.struct((-F.col("n")).alias("n"), *ATTRIBUTES)).alias("best"))
    days = days.select("store", "day", F.struct(*[F.col("best")[c].alias(c) for c in ATTRIBUTES]).alias("now"))
    by_day = Window.partitionBy("store").orderBy("day")
    starts = days.withColumn("before", F.lag("now").over(by_day)).filter(~F.col("now").eqNullSafe(F.col("before")))
    return starts.select(
        "store", "now.*", F.col("day").alias("valid_from"), F.date_sub(F.lead("day").over(by_day), 1).alias("valid_to")
    )
