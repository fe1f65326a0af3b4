"""Approximate and sampled reports for fast dashboard tiles.

Sketches keep a bounded state per group, so their partial aggregation cost
does not grow with the number of lines in a group:

* distinct counts use Apache DataSketches HLL sketches (``hll_sketch_agg``),
  which keep exact coupons while a group is small and switch to registers
  as it grows, so a group of a few invoices is counted exactly and a large
  one within about 1.6% (``lg_config_k`` 12).  The sketches are mergeable,
  so daily sketches can be unioned into months without rereading lines.
* percentiles use Spark's quantile summaries (``percentile_approx``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.casts import cents
from ledgerlake.plans.storage import materialize

# Log2 of the number of registers of the distinct-count sketches.
DISTINCT_LG_K = 12

# Accuracy parameter of the percentile summaries: rank error is about
# 1 / accuracy of the group's row count.
QUANTILE_ACCURACY = 10_000

# Share of all lines an item must reach to be reported as a heavy hitter.
HEAVY_HITTER_SHARE = 0.01

# Fraction and seed of the repeatable Bernoulli sample of gold lines.
SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 20260715

# Equal rows are drawn in blocks of this many, so that no task lists all repeats of a row.
REPEATS_PER_BLOCK = 100_000


def approx_distinct(column: str, lg_k: int = DISTINCT_LG_K):
    """Aggregate: estimated number of distinct non-null values."""
    # Sketches pass over empty text, which counts as a value here.
    value = F.when(F.col(column) == "", "\0").otherwise(F.col(column))
    return F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k))


def approx_invoices_by_store_month(gold: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Approximate distinct invoices per store, year and month."""
    day = F.to_date("sale_date")
    return gold.groupBy(
        "store", F.year(day).alias("year"), F.month(day).alias("month")
    ).agg(approx_distinct("invoice_line_no", lg_k).alias("invoices_approx"))


def approx_distinct_stores_by_county(silver: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Approximate distinct stores per county value."""
    return silver.groupBy("county").agg(approx_distinct("store", lg_k).alias("stores_approx"))


def approx_line_amount_quantiles(gold: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line amounts per
    category, over lines with a non-NaN amount."""
    lines = gold.filter(~F.isnan("sale_dollars"))
    q = F.percentile_approx("sale_dollars", [0.5, 0.9, 0.99], accuracy)
    per = lines.groupBy("category_name").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return per.select(
        "category_name", "n",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def heavy_hitter_items(silver: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Items holding at least ``share`` of all cleaned lines, with their line
    counts.

    Counts are combined inside each task before the shuffle, so the shuffle
    carries one row per item and task.  The total line count is a scalar
    subquery compared against each item's count."""
    per_item = materialize(silver.groupBy("itemno").agg(F.count(F.lit(1)).alias("lines_approx")))
    total = F.coalesce(per_item.agg(F.sum("lines_approx")).scalar(), F.lit(0))
    return per_item.filter(F.col("lines_approx") >= total * share)


def sampled_total_revenue(
    gold: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Total revenue estimated from a Bernoulli sample of non-NaN lines.

    A row is drawn by a hash of its values and of its number among equal rows.  So the
    same rows give the same sample, whichever files and partitions they lie in."""
    lines = gold.filter(~F.isnan("sale_dollars"))
    equal = lines.groupBy(
        F.xxhash64(F.lit(seed), *[F.col(c) for c in gold.columns]).alias("row"), cents("sale_dollars").alias("cents")
    ).agg(F.count("*").alias("n"))
    firsts = F.sequence(F.lit(1).cast("long"), F.col("n"), F.lit(REPEATS_PER_BLOCK).cast("long"))
    blocks = equal.withColumn("first", F.explode(firsts))
    repeats = F.sequence("first", F.least(F.col("n"), F.col("first") + REPEATS_PER_BLOCK - 1))
    share = F.lit(round(fraction * 1_000_000_000))
    drawn = F.filter(repeats, lambda repeat: F.pmod(F.xxhash64("row", repeat), F.lit(1_000_000_000)) < share)
    sample = blocks.select("cents", F.size(drawn).cast("long").alias("drawn"))
    return sample.agg(
        F.coalesce(F.sum("drawn"), F.lit(0)).alias("sampled_rows"),
        (F.coalesce(F.try_sum(F.try_multiply("cents", "drawn")), F.lit(0)) / 100.0 / fraction).alias("revenue_estimate"),
    )
