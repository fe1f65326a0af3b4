"""Streaming sources over folders where landed tables arrive as files.

New Parquet files dropped into a landing folder become micro-batches.  The
file source records which files each batch read in the query's checkpoint,
so a restarted query neither re-reads nor skips a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerlake.sources.schemas import API_PAGES_SCHEMA, RAW_SCHEMA

# Files that one micro-batch reads at most.
FILES_PER_BATCH = 1000


def landed_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files arriving in ``folder`` as a stream with a fixed schema.

    ``file_glob`` picks the table's files when the folder holds several
    tables; ``max_files_per_trigger`` bounds the size of one micro-batch."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, data_dir: str, table: str, schema: T.StructType) -> DataFrame:
    """A landed table as a stream, in batches of ``FILES_PER_BATCH`` files.

    A table that Spark wrote is a folder of part files; one delivered as a
    single file is picked by its name."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{data_dir}/{table}.parquet")
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return landed_stream(spark, str(path), schema, max_files_per_trigger=FILES_PER_BATCH)
    return landed_stream(spark, data_dir, schema, f"{table}.parquet", FILES_PER_BATCH)


def raw_lines_stream(spark: SparkSession, folder: str, file_glob: str | None = None, **kw) -> DataFrame:
    """Landed invoice-line files as a stream."""
    return landed_stream(spark, folder, RAW_SCHEMA, file_glob, **kw)


def api_pages_stream(spark: SparkSession, folder: str, file_glob: str | None = None, **kw) -> DataFrame:
    """Landed API page fetches as a stream."""
    return landed_stream(spark, folder, API_PAGES_SCHEMA, file_glob, **kw)
