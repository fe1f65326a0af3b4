"""Idempotent micro-batch output and running queries to completion.

``foreachBatch`` may run a batch again after a failure.  Every batch writes
its output under a folder named by its batch id, each attempt in a folder of
its own, and skips the write when a committed attempt (with Spark's
``_SUCCESS`` marker) is already there.  Readers take committed attempts only,
so neither a replayed batch nor one stopped halfway doubles its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.plans.storage import unique_name


def batch_path(folder: str, batch_id: int) -> str:
    return f"{folder.rstrip('/')}/batch_id={batch_id:012d}"


def committed_attempt(spark: SparkSession, path: str) -> str | None:
    """The first attempt folder in a batch folder that holds a finished write."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    fs = hadoop_path(path).getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path(path)):
        return None
    attempts = sorted(str(status.getPath()) for status in fs.listStatus(hadoop_path(path)))
    return next((a for a in attempts if fs.exists(hadoop_path(a + "/_SUCCESS"))), None)


def committed_batches(spark: SparkSession, folder: str) -> list[int]:
    """Ids of the batch folders under ``folder`` that hold a committed write."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return []
    ids = []
    for status in fs.listStatus(jvm_path):
        name = status.getPath().getName()
        if name.startswith("batch_id=") and committed_attempt(spark, f"{folder.rstrip('/')}/{name}"):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def write_batch_once(df: DataFrame, folder: str, batch_id: int, partition_by: str | None = None) -> None:
    """Write one micro-batch's rows under its batch folder, at most once.

    ``partition_by`` splits the batch folder by a column, so later readers
    that filter on it read only the matching folders."""
    path = batch_path(folder, batch_id)
    if committed_attempt(df.sparkSession, path):
        return
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(f"{path}/{unique_name('attempt=a')}")


def read_batches(spark: SparkSession, folder: str, schema, keep_batch_id: bool = False) -> DataFrame:
    """Every committed batch written by :func:`write_batch_once`.

    With ``keep_batch_id`` the batch id is kept as a column, so filters on
    it prune whole batch folders.  An empty or missing folder gives an empty
    DataFrame with the schema."""
    paths = [committed_attempt(spark, batch_path(folder, b)) for b in committed_batches(spark, folder)]
    if paths:
        df = spark.read.schema(schema).option("basePath", folder).parquet(*paths).drop("attempt")
    else:
        df = spark.createDataFrame([], schema).withColumn("batch_id", F.lit(None).cast("long"))
    return df if keep_batch_id else df.drop("batch_id")


def since_snapshot(
    spark: SparkSession, folder: str, snapshots: str, schema, before_batch: int
) -> DataFrame:
    """Rows of batches before ``before_batch``: the latest snapshot taken
    before it plus the batches after that snapshot (folders pruned by id)."""
    snaps = [b for b in committed_batches(spark, snapshots) if b < before_batch]
    first = snaps[-1] + 1 if snaps else 0
    batches = read_batches(spark, folder, schema, keep_batch_id=True)
    recent = batches.filter(
        (F.col("batch_id") >= first) & (F.col("batch_id") < before_batch)
    ).drop("batch_id")
    if not snaps:
        return recent
    snapshot = spark.read.schema(schema).parquet(committed_attempt(spark, batch_path(snapshots, snaps[-1])))
    return recent.unionByName(snapshot)


def summed(df: DataFrame, keys: list[str], totals: list[str]) -> DataFrame:
    """Per key, the sums of the total columns."""
    return df.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in totals])


def run_available(query: StreamingQuery) -> None:
    """Wait for a query started with ``trigger(availableNow=True)`` and raise
    its error, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
