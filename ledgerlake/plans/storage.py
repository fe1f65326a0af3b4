"""Layer tables in the Spark catalog, replaced whole and safely.

Each layer is a catalog database (``<prefix>_bronze``, ``<prefix>_silver``,
``<prefix>_gold``) holding external Parquet tables.  Replacing a table
writes a complete new version to a fresh folder first and only then points
the catalog entry at it, so a failed write leaves the previous version in
place and readable.  Readers always see one whole version.

Older version folders are left in place; retiring them is a retention
decision for whoever operates the warehouse.

Where the files go is decided by :func:`warehouse_root`.
"""

from __future__ import annotations

import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

WAREHOUSE_SETTING = "ledgerlake.warehouse"

# Layer names and the table each layer holds for a sales refresh.
BRONZE, SILVER, GOLD = "bronze", "silver", "gold"
SALES_TABLE = "invoice_lines"
REGIONS_TABLE = "county_regions"
GOLD_TABLE = "regional_invoice_lines"
REJECTS_TABLE = "rejected_lines"
LINE_VERSIONS_TABLE = "line_versions"


def warehouse_root(spark: SparkSession) -> str:
    """Folder for stored tables: the ``ledgerlake.warehouse`` setting, else a
    folder inside the session's checkpoint directory (``spark.checkpoint.dir``,
    which a cluster points at shared storage), else inside Spark's warehouse
    directory.

    The last fallback suits a single machine only, since Spark's default
    warehouse directory is local to the driver; a cluster without one of the
    first two is refused."""
    configured = spark.conf.get(WAREHOUSE_SETTING, None)
    if configured:
        return configured.rstrip("/")
    checkpoint = spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return checkpoint.rstrip("/") + "/ledgerlake"
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError(f"set {WAREHOUSE_SETTING} or spark.checkpoint.dir to a folder that the whole cluster shares")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/ledgerlake"


def unique_name(prefix: str) -> str:
    """A name that sorts by creation time and never repeats."""
    return f"{prefix}{time.time_ns():020d}_{uuid.uuid4().hex[:8]}"


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the warehouse for intermediate data."""
    return f"{warehouse_root(spark)}/_scratch/{unique_name(purpose + '_')}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and cut its lineage.

    Uses a reliable checkpoint when the session has a checkpoint directory,
    otherwise :func:`stored`.  Either way the data lives on shared storage, so
    losing an executor does not lose it."""
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return stored(df)


def stored(df: DataFrame) -> DataFrame:
    """Write a DataFrame as Parquet to a fresh scratch folder and read it back.

    For tables as long as the landed lines: a checkpoint keeps whole rows
    uncompressed, about ten times as large, and later steps can't skip columns."""
    path = scratch_path(df.sparkSession, "materialized")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def finished_folders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the folders inside ``folder`` that hold a finished write."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    fs = path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path(folder)):
        return []
    names = sorted(status.getPath().getName() for status in fs.listStatus(path(folder)))
    return [name for name in names if fs.exists(path(f"{folder}/{name}/_SUCCESS"))]


class LayerStore:
    """Layer tables registered in the catalog under ``<prefix>_<layer>``.

    ``table_format`` and ``options`` name the Spark data source that stores every
    table, and its options."""

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        prefix: str = "sales",
        table_format: str = "parquet",
        options: dict[str, str] | None = None,
    ):
        self.table_format = table_format
        self.options = options or {}
        self.spark = spark
        self.root = (root or warehouse_root(spark)).rstrip("/")
        self.prefix = prefix

    def database(self, layer: str) -> str:
        return f"{self.prefix}_{layer}"

    def table_name(self, layer: str, table: str) -> str:
        return f"{self.database(layer)}.{table}"

    def exists(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(self.table_name(layer, table))

    def read(self, layer: str, table: str) -> DataFrame:
        return self.spark.table(self.table_name(layer, table))

    def write(
        self,
        layer: str,
        table: str,
        df: DataFrame,
        bucket_by: tuple[str, int] | None = None,
    ) -> DataFrame:
        """Replace a table whole: write a new version, then switch to it.

        ``bucket_by`` (column, buckets) stores the table hash-bucketed and
        sorted by that column, so later joins and merges on it read
        co-located buckets instead of shuffling the table."""
        name = self.table_name(layer, table)
        location = f"{self.root}/{self.prefix}/{layer}/{table}/{unique_name('v')}"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database(layer)}")
        exists = self.spark.catalog.tableExists(name)
        if bucket_by is None:
            df.write.format(self.table_format).options(**self.options).mode("errorifexists").save(location)
        else:
            column, buckets = bucket_by
            target = name if not exists else f"{name}__{unique_name('stage')}"
            # Hash-partitioning by the same column and count first gives each
            # write task exactly one bucket, so a bucket is one file rather
            # than one file per task.
            (
                df.repartition(buckets, column)
                .write.format(self.table_format)
                .options(**self.options)
                .mode("errorifexists")
                .bucketBy(buckets, column)
                .sortBy(column)
                .option("path", location)
                .saveAsTable(target)
            )
            if exists:
                # The staging entry only names the new version; dropping an
                # external table keeps its files.
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
                self.spark.sql(f"DROP TABLE {target}")
                self.spark.catalog.refreshTable(name)
            return self.spark.table(name)
        self.publish(layer, table, location, df.schema, self.table_format, self.options)
        # Pinned to the version just written, so later replacements of the
        # table do not change what this DataFrame reads.
        return self.spark.read.format(self.table_format).options(**self.options).schema(df.schema).load(location)

    def publish(self, layer: str, table: str, location: str, schema: StructType, source: str, options: dict[str, str]) -> None:
        """Make the files in ``location`` the current version of a table."""
        name = self.table_name(layer, table)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database(layer)}")
        if self.spark.catalog.tableExists(name):
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
            self.spark.catalog.refreshTable(name)
        else:
            self.spark.catalog.createTable(name, path=location, source=source, schema=schema, **options)

    def default_buckets(self) -> int:
        """Buckets for key-bucketed tables: the session's shuffle partitions,
        so a bucketed side lines up with a shuffled one."""
        return int(self.spark.conf.get("spark.sql.shuffle.partitions"))

    def location(self, layer: str, table: str) -> str:
        """Folder of the version a table currently points at."""
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.table_name(layer, table)}").collect()
        for r in rows:
            if r["col_name"] == "Location":
                return r["data_type"]
        raise KeyError(self.table_name(layer, table))
