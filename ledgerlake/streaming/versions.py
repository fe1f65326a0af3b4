"""Continuous upsert of invoice lines, latest version winning.

Arriving raw lines are keyed by invoice line number.  Of each micro-batch only
the latest version of a line counts (the greatest ``fetched_at``, ties broken by
the source columns as text with null lowest), and only if it is later than the
version published before.  What was published is read from the output itself, so
the stream keeps no state of its own and its memory does not grow with the number
of lines.

Each batch is merged, at most once, into two append-only outputs:

* silver changes: the lines whose latest version changed, with the new
  version and the one that it replaces.  The newest row per line is the silver
  table (merge on read).
  Every ``compact_every`` batches a snapshot of the newest version per
  line (and of the daily sums) is written, and later reads take that
  snapshot plus only the batches after it.  A snapshot is stored in the order
  of line numbers, and a merge asks only for the ranges of numbers that its
  batch touches, so Parquet passes over the rest: new and lately revised
  lines have high numbers and lie together.
* daily deltas: for each changed line, +1 line and +amount on the new
  version's day, and -1 and -amount on the day of the version replaced.  Their
  sums are the daily totals, so a revision that moves a line's amount or day never
  counts twice.

All of it runs on the JVM: the comparison, the merge join and the sums.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.casts import cents
from ledgerlake.operators import transforms
from ledgerlake.operators.quality import greatest_version, latest_versions
from ledgerlake.plans import layers
from ledgerlake.plans.storage import stored
from ledgerlake.sources.schemas import BRONZE_COLUMNS, RAW_SOURCE_COLUMNS, text_schema
from ledgerlake.streaming import sinks

KEY = "invoice_line_no"
VALUE_COLUMNS = ["fetched_us"] + [c for c in RAW_SOURCE_COLUMNS if c != KEY]

CHANGE_SCHEMA = T.StructType(
    [T.StructField(KEY, T.StringType()), T.StructField("fetched_us", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in RAW_SOURCE_COLUMNS if c != KEY]
)

# Batches between snapshots of the newest version per line.
COMPACT_EVERY = 20

# Ranges of line numbers by which a batch's merge reads earlier versions.
TOUCHED_RANGES = 32

# A change as its batch stores it: also the version replaced, null for a new line.
REPLACED = "replaced"
STORED_SCHEMA = T.StructType([*CHANGE_SCHEMA.fields, T.StructField(REPLACED, text_schema(BRONZE_COLUMNS))])

DELTA_SCHEMA = T.StructType([
    T.StructField("sale_date", T.StringType()),
    T.StructField("lines", T.LongType()),
    T.StructField("amounts", T.LongType()),
    T.StructField("cents", T.DecimalType(38, 0)),
])


def versions_stream(raw_stream: DataFrame) -> DataFrame:
    """Every arriving version of a numbered line, with its time in microseconds."""
    return raw_stream.filter(F.col(KEY).isNotNull()).select(
        KEY, F.unix_micros("fetched_at").alias("fetched_us"), *[c for c in RAW_SOURCE_COLUMNS if c != KEY]
    )


def newest(changes: DataFrame) -> DataFrame:
    """The newest version per line among change rows."""
    return latest_versions(changes, KEY, RAW_SOURCE_COLUMNS, "fetched_us").select(KEY, *VALUE_COLUMNS)


def in_touched_ranges(batch: DataFrame, ranges: int = TOUCHED_RANGES) -> Column:
    """A condition that holds for every line number of ``batch`` and for few others.

    The numbers are cut into ranges of about equal size; each gives its least and
    greatest, which a scan can compare with the limits that Parquet files record."""
    dealt = batch.select(KEY).repartitionByRange(ranges, KEY)
    limits = dealt.groupBy(F.spark_partition_id()).agg(F.min(KEY).alias("least"), F.max(KEY).alias("greatest"))
    inside = [F.col(KEY).between(F.lit(row["least"]), F.lit(row["greatest"])) for row in limits.collect()]
    return reduce(or_, inside, F.lit(False))


def clean_with_sign(versions: DataFrame, sign: int) -> DataFrame:
    """Versions typed and filtered by the silver rules (no period), dated,
    with a +1 or -1 sign."""
    typed = layers.typed_sales(versions.select(*BRONZE_COLUMNS))
    clean = transforms.filter_required(transforms.filter_positive(typed))
    return clean.filter(F.col("sale_date").isNotNull()).select(
        "sale_date", "sale_dollars", F.lit(sign).alias("sign")
    )


def daily_deltas(new_versions: DataFrame, old_versions: DataFrame) -> DataFrame:
    """Per sale day, the change in lines and cents from replacing the old
    versions by the new ones."""
    signed = clean_with_sign(new_versions, 1).unionByName(clean_with_sign(old_versions, -1))
    return signed.groupBy("sale_date").agg(
        F.sum("sign").cast("long").alias("lines"),
        F.sum(F.when(cents("sale_dollars").isNotNull(), F.col("sign"))).cast("long").alias("amounts"),
        F.try_sum(F.col("sign") * cents("sale_dollars")).cast("decimal(38,0)").alias("cents"),
    )


class LineVersionSinks:
    """Folders of the silver changes and daily deltas of one upsert stream."""

    def __init__(self, root: str, compact_every: int = COMPACT_EVERY):
        self.root = root.rstrip("/")
        self.changes = f"{self.root}/silver_changes"
        self.snapshots = f"{self.root}/silver_snapshots"
        self.deltas = f"{self.root}/daily_deltas"
        self.delta_snapshots = f"{self.root}/daily_snapshots"
        self.checkpoint = f"{self.root}/_checkpoint"
        self.compact_every = compact_every

    def published_before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Every version published by batches before ``batch_id``: the latest
        snapshot taken before it, plus the change batches after that
        snapshot (selected by pruning batch folders)."""
        return sinks.since_snapshot(spark, self.changes, self.snapshots, CHANGE_SCHEMA, batch_id)

    def deltas_before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Daily deltas of batches before ``batch_id``, snapshot included."""
        return sinks.since_snapshot(spark, self.deltas, self.delta_snapshots, DELTA_SCHEMA, batch_id)

    def compact(self, spark: SparkSession, upto: int) -> None:
        """Snapshot the newest version per line, and the daily sums, through
        batch ``upto``."""
        lines = newest(self.published_before(spark, upto + 1))
        sinks.write_batch_once(lines.repartitionByRange(KEY).sortWithinPartitions(KEY), self.snapshots, upto)
        daily = sinks.summed(self.deltas_before(spark, upto + 1), ["sale_date"], ["lines", "amounts", "cents"])
        sinks.write_batch_once(daily, self.delta_snapshots, upto)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        self.merge(newest(batch), batch_id)
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.compact(batch.sparkSession, batch_id)

    def changed(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The versions of ``batch`` (one per line) later than those published before,
        each with the version that it replaces."""
        spark = batch.sparkSession
        if not any(b < batch_id for b in sinks.committed_batches(spark, self.changes)):
            return batch.withColumn(REPLACED, F.lit(None).cast(STORED_SCHEMA[REPLACED].dataType))
        # Stored, since the ranges, the lookup and the comparison each read it.
        batch = stored(batch)
        touched = batch.select(F.col(KEY).alias("_touched"))
        earlier = self.published_before(spark, batch_id).where(in_touched_ranges(batch))
        touched_before = earlier.join(touched, earlier[KEY] == touched["_touched"], "left_semi")
        before = greatest_version(touched_before, KEY, RAW_SOURCE_COLUMNS, "fetched_us")
        before = before.select(
            KEY, F.struct(*VALUE_COLUMNS).alias("_old"), F.struct(*BRONZE_COLUMNS).alias(REPLACED)
        )
        later = F.col("_old").isNull() | (F.struct(*VALUE_COLUMNS) > F.col("_old"))
        return batch.join(before, KEY, "left").filter(later).drop("_old")

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Write what a batch (one version per line) changes in silver and in the daily sums."""
        spark = batch.sparkSession
        path = sinks.batch_path(self.changes, batch_id)
        if not sinks.committed_attempt(spark, path):
            sinks.write_batch_once(self.changed(batch, batch_id), self.changes, batch_id)
        changes = spark.read.schema(STORED_SCHEMA).parquet(sinks.committed_attempt(spark, path))
        replaced = changes.filter(F.col(REPLACED).isNotNull()).select(f"{REPLACED}.*")
        sinks.write_batch_once(daily_deltas(changes, replaced), self.deltas, batch_id)

    def silver(self, spark: SparkSession) -> DataFrame:
        """The silver table: newest version per line, cleaned, no period."""
        latest = newest(self.published_before(spark, 1 << 62))
        typed = layers.typed_sales(latest.select(*BRONZE_COLUMNS))
        return transforms.filter_required(transforms.filter_positive(typed))

    def daily_revenue(self, spark: SparkSession) -> DataFrame:
        """Current lines and revenue per sale day."""
        totals = sinks.summed(self.deltas_before(spark, 1 << 62), ["sale_date"], ["lines", "amounts", "cents"])
        return totals.filter(F.col("lines") > 0).select(
            "sale_date", "lines", F.when(F.col("amounts") > 0, F.col("cents") / 100.0).alias("revenue")
        )


def start_line_upsert(raw_stream: DataFrame, root: str, available_now: bool = True,
                      compact_every: int = COMPACT_EVERY):
    """Start the upsert query; returns it and its sinks."""
    out = LineVersionSinks(root, compact_every)
    writer = (
        versions_stream(raw_stream)
        .writeStream.foreachBatch(out.write)
        .option("checkpointLocation", out.checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(), out
