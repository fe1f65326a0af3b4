"""Statements of single stores, read from a small part of the stored lines.

Lines are stored by month, and within a month in the order of store and day, cut into
files of about equal size.  So one store's month lies in few files, next to each other;
the others are passed over by the least and greatest store that each file records.  A
store with many lines takes several files, never one long task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.casts import cents, dollars
from ledgerlake.plans.storage import LayerStore, unique_name

MONTH = "sale_month"


def lay_out_by_store(store: LayerStore, lines: DataFrame, ranges: int | None = None) -> DataFrame:
    """Write typed lines so that any store and month is quick to read; returns them.

    Without ``ranges``, Spark cuts the order into as many as the size asks for."""
    folder = f"{store.root}/{store.prefix}/silver/lines_by_store/{unique_name('v')}"
    named = lines.select("store", "sale_date", "sale_dollars", F.substring("sale_date", 1, 7).alias(MONTH))
    order = [MONTH, "store", "sale_date"]
    keys = [*order, F.xxhash64("sale_dollars")]
    dealt = named.repartitionByRange(ranges, *keys) if ranges else named.repartitionByRange(*keys)
    dealt.sortWithinPartitions(*order).write.partitionBy(MONTH).parquet(folder)
    return store.spark.read.schema(named.schema).parquet(folder)


def busiest_store(lines: DataFrame, month: str) -> str | None:
    """The store with the most lines of a month; ties go to the least number."""
    counts = lines.where((F.col(MONTH) == month) & F.col("store").isNotNull()).groupBy("store").count()
    first = counts.orderBy(F.desc("count"), "store").first()
    return first["store"] if first else None


def store_statement(lines: DataFrame, store: str | None, month: str) -> DataFrame:
    """What a store bought and returned on each day of a month, and the balance so far.

    The running sum goes over the days of one month."""
    own = lines.where((F.col(MONTH) == month) & (F.col("store") == F.lit(store)))
    amount = cents("sale_dollars")
    days = own.groupBy("store", "sale_date").agg(
        F.count("*").alias("lines"),
        F.coalesce(F.try_sum(F.when(amount > 0, amount)), F.lit(0)).alias("bought"),
        F.coalesce(F.try_sum(F.when(amount < 0, -amount)), F.lit(0)).alias("returned"),
    )
    so_far = F.expr("sum(bought - returned) over (partition by store order by sale_date)")
    return days.select("store", "sale_date", "lines", dollars("bought").alias("bought"), dollars("returned").alias("returned"), dollars(so_far).alias("balance"))
