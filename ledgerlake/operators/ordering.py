"""Global positions of rows in a sort order, computed without a single task.

A window function with no partition would move every row into one task to
number them.  Instead the rows are range-partitioned and sorted by Spark,
each task numbers its own rows, and a small table of per-partition row
counts (one row per partition) turns local numbers into global ones.  Equal
sort keys always land in the same range partition, so the numbering follows
the sort order exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.plans.storage import materialize


def up_to_row(df: DataFrame, group: Column, n: int) -> DataFrame:
    """The rows that can be among the first ``n`` in an order that starts with ``group``.

    Rows are counted per group first; those of groups after the one in which row ``n``
    lies are left out, so they needn't be sorted.  Null groups come first."""
    counts = df.groupBy(group.alias("_group")).agg(F.count("*").alias("_rows"))
    so_far = F.sum("_rows").over(Window.orderBy(F.col("_group").asc_nulls_first()))
    # Groups are few, such as the days of a period.
    last = counts.withColumn("_so_far", so_far).where(F.col("_so_far") >= n).orderBy("_so_far").first()
    return df if last is None else df.where(group.isNull() | (group <= F.lit(last["_group"])))


def with_positions(df: DataFrame, order: Sequence[Column], name: str = "row_no") -> DataFrame:
    """``df`` with a 1-based position column following ``order``.

    The sorted, tagged rows are materialized once, so the per-partition
    counts and the rows they number come from the same computation."""
    columns = df.columns
    tagged = materialize(
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
    )
    counts = tagged.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_base")
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", "_base", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")
    )
    # One row per partition of the sort, so the offsets table is small by
    # construction whatever the size of the data.
    numbered = tagged.join(F.broadcast(offsets), "_part")
    position = (F.col("_mono") - F.col("_base") + F.col("_start") + 1).alias(name)
    return numbered.select(position, *columns)
