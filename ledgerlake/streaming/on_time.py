"""Daily revenue of lines that arrive on time, as a stream.

Every arriving row is judged on its own: it counts if it passes the silver
casts and filters, has a sale day, and was landed at most 30 days (720
hours) after 00:00 UTC of that day; a row that passes the filters but
arrives later is counted as late instead.  Each micro-batch adds its
per-day partial counts to a partials table, at most once per batch, so the
totals do not depend on how arrivals are batched or on restarts.  Every
``compact_every`` batches the partials so far are summed into one snapshot
row per day, and reads take the snapshot plus the batches after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.casts import cents
from ledgerlake.operators import transforms
from ledgerlake.operators.quality import LATE_AFTER_HOURS, late_flag
from ledgerlake.plans import layers
from ledgerlake.sources.schemas import BRONZE_COLUMNS
from ledgerlake.streaming import sinks

PARTIAL_SCHEMA = T.StructType([
    T.StructField("sale_date", T.StringType()),
    T.StructField("lines", T.LongType()),
    T.StructField("cents", T.DecimalType(38, 0)),
    T.StructField("late_lines", T.LongType()),
])


def daily_partials(rows: DataFrame, hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Per sale day: on-time lines and cents, and late lines, of some rows."""
    flagged = rows.select(*BRONZE_COLUMNS, late_flag("date", hours).alias("_late"))
    typed = layers.typed_sales(flagged, keep=["_late"])
    clean = transforms.filter_required(transforms.filter_positive(typed)).filter(
        F.col("sale_date").isNotNull()
    )
    on_time = ~F.col("_late")
    return clean.groupBy("sale_date").agg(
        F.count(F.when(on_time, 1)).alias("lines"),
        F.try_sum(F.when(on_time, cents("sale_dollars"))).alias("cents"),
        F.count(F.when(F.col("_late"), 1)).alias("late_lines"),
    )


# Batches between snapshots of the daily partial counts.
COMPACT_EVERY = 20


class OnTimeSinks:
    def __init__(self, root: str, compact_every: int = COMPACT_EVERY):
        self.root = root.rstrip("/")
        self.partials = f"{self.root}/daily_partials"
        self.snapshots = f"{self.root}/daily_snapshots"
        self.checkpoint = f"{self.root}/_checkpoint"
        self.compact_every = compact_every

    def partials_before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        return sinks.since_snapshot(spark, self.partials, self.snapshots, PARTIAL_SCHEMA, batch_id)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch_once(daily_partials(batch), self.partials, batch_id)
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            spark = batch.sparkSession
            totals = sinks.summed(
                self.partials_before(spark, batch_id + 1), ["sale_date"], ["lines", "cents", "late_lines"]
            )
            sinks.write_batch_once(totals, self.snapshots, batch_id)

    def daily_revenue(self, spark: SparkSession) -> DataFrame:
        """Current on-time lines, revenue and late lines per sale day, for
        days with at least one on-time line."""
        totals = sinks.summed(
            self.partials_before(spark, 1 << 62), ["sale_date"], ["lines", "cents", "late_lines"]
        )
        return totals.filter(F.col("lines") > 0).select(
            "sale_date", "lines", (F.col("cents") / 100.0).alias("revenue"), "late_lines"
        )


def start_on_time_revenue(raw_stream: DataFrame, root: str, available_now: bool = True,
                          compact_every: int = COMPACT_EVERY):
    """Start the on-time revenue query; returns it and its sinks."""
    out = OnTimeSinks(root, compact_every)
    writer = raw_stream.writeStream.foreachBatch(out.write).option("checkpointLocation", out.checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(), out
