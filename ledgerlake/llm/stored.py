"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerlake.plans.storage import scratch_path


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table once and read it back.

    Later steps start from the files, so a lost executor costs only the tasks
    that it was running, and no step is computed twice."""
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
