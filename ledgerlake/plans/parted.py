"""Tables kept in parts, of which a write replaces only those that change.

A part is a set of rows that change together, such as those of one sale day or of one
bucket of keys, and lies in a folder of its own.  An index says which folder holds each
part now.  A write first stores its parts in new folders and then a new index; so
readers see either all of a write or nothing of it, a write that stopped is simply
repeated, and the files of all other parts stay as they are.

One writer at a time changes a table.  Folders that no index names any more are left in
place, like the earlier versions of layer tables.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlake.plans.storage import unique_name

PART = "_part"


class Index:
    """Named texts that change together: the newest finished write counts."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def load(self) -> dict[str, str]:
        path = self.spark._jvm.org.apache.hadoop.fs.Path
        fs = path(self.folder).getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not fs.exists(path(self.folder)):
            return {}
        names = sorted((status.getPath().getName() for status in fs.listStatus(path(self.folder))), reverse=True)
        newest = next((name for name in names if fs.exists(path(f"{self.folder}/{name}/_SUCCESS"))), None)
        if newest is None:
            return {}
        rows = self.spark.read.schema("name string, value string").parquet(f"{self.folder}/{newest}").collect()
        return {row["name"]: row["value"] for row in rows}

    def save(self, entries: Mapping[str, str]) -> None:
        rows = self.spark.createDataFrame(sorted(entries.items()), "name string, value string")
        rows.coalesce(1).write.parquet(f"{self.folder}/{unique_name('i')}")


class PartedTable:
    """A table in ``folder`` with one folder for each part, and notes about what it holds."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.schema = schema
        self.index = Index(spark, f"{self.folder}/_index")

    def parts(self) -> dict[str, str]:
        """Folder of each part."""
        start = f"{PART}="
        return {name.removeprefix(start): path for name, path in self.index.load().items() if name.startswith(start)}

    def notes(self) -> dict[str, str]:
        return {name: text for name, text in self.index.load().items() if not name.startswith(f"{PART}=")}

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """The rows of some parts, or of all.  Later writes don't change what it reads."""
        folders = self.parts()
        paths = [folders[part] for part in (folders if parts is None else parts) if part in folders]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def replace(self, rows: DataFrame, part: str, notes: Mapping[str, str], keep: bool = True) -> None:
        """Replace the parts that ``rows`` belong to, and the notes.

        ``part`` is an SQL expression that names a row's part and is never null.
        Without ``keep``, all other parts go."""
        folder = f"{self.folder}/{unique_name('v')}"
        # Rebalancing writes few files for small parts and splits large ones.
        named = rows.select(*self.schema.names, F.expr(part).cast("string").alias(PART)).hint("rebalance", F.col(PART))
        named.write.partitionBy(PART).parquet(folder)
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        found = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).listStatus(path)
        names = [status.getPath().getName() for status in found if status.isDirectory()]
        kept = {name: at for name, at in self.index.load().items() if keep and name.startswith(f"{PART}=")}
        self.index.save(kept | {name: f"{folder}/{name}" for name in names} | dict(notes))
