"""Continuous landing of invoice lines into an append-only bronze table.

The file sink commits each micro-batch's files together with an entry in
its own metadata log, and the query checkpoint records which source files
were read; together they make the landing exactly-once across restarts.
Readers of the bronze folder see only committed batches, while the stream
keeps running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.sources.schemas import BRONZE_COLUMNS

LANDED_COLUMNS = BRONZE_COLUMNS + ["fetched_at"]


def start_bronze_landing(raw_stream: DataFrame, bronze_folder: str, checkpoint: str,
                         available_now: bool = True):
    """Start appending arriving lines (twelve bronze fields and
    ``fetched_at``) to the bronze folder."""
    writer = (
        raw_stream.select(*LANDED_COLUMNS)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(bronze_folder)


def read_landed(spark: SparkSession, bronze_folder: str) -> DataFrame:
    """The bronze rows committed so far."""
    return spark.read.parquet(bronze_folder).select(*LANDED_COLUMNS)
