"""Session settings for running the jobs on a large cluster.

The jobs build plain DataFrame plans and leave physical choices to Spark, so
these settings are where scale is tuned:

* adaptive execution re-plans at run time: it coalesces small shuffle
  partitions, turns a join into a broadcast when one side proves small, and
  splits skewed partitions of a join (a store or county holding a third of
  all lines);
* the initial shuffle partition count is sized for the largest shuffle (the
  latest-version and duplicate checks shuffle roughly the projected landed
  table): about its bytes divided by the 256 MB target, then coalesced;
* file splits of 256 MB keep scan tasks large enough to amortise their
  start-up and small enough to fit executor memory;
* streaming state lives in RocksDB, so state larger than memory spills to
  local disk and is checkpointed incrementally;
* timestamps are shown in UTC, the zone of the landed data.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "200000",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
}


def with_cluster_settings(builder: SparkSession.Builder, overrides: dict | None = None) -> SparkSession.Builder:
    """A session builder carrying :data:`CLUSTER_SETTINGS` (and overrides)."""
    for key, value in {**CLUSTER_SETTINGS, **(overrides or {})}.items():
        builder = builder.config(key, value)
    return builder
