"""Make all layer tables of a refresh visible together.

A run writes its tables where no reader looks.  When it has finished, one index that
names the folders of all tables makes them current at once; a run that fails leaves the
tables of the last finished one.  A reader asks for the current release first and then
reads any number of its tables, which stay the same while new runs finish.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.plans import refresh
from ledgerlake.plans.parted import Index
from ledgerlake.plans.storage import unique_name, warehouse_root


class Release:
    """The tables of one finished run, by layer and name."""

    def __init__(self, spark: SparkSession, folders: dict[str, str]):
        self.spark = spark
        self.folders = folders

    def exists(self, layer: str, table: str) -> bool:
        return f"{layer}.{table}" in self.folders

    def read(self, layer: str, table: str) -> DataFrame:
        return self.spark.read.parquet(self.folders[f"{layer}.{table}"])

    def create_views(self) -> None:
        """Name every table ``<layer>_<table>`` in this session's SQL."""
        for name in self.folders:
            self.read(*name.split(".")).createOrReplaceTempView(name.replace(".", "_"))


class Run(Release):
    """Tables of a run that has not finished, over those of the release before it.

    Takes the place of a layer store in a refresh."""

    def __init__(self, releases: Releases):
        super().__init__(releases.spark, releases.current().folders)
        self.releases = releases

    def write(self, layer: str, table: str, df: DataFrame) -> DataFrame:
        folder = f"{self.releases.folder}/{layer}/{table}/{unique_name('v')}"
        df.write.parquet(folder)
        self.folders[f"{layer}.{table}"] = folder
        return self.read(layer, table)

    def finish(self) -> Release:
        """Make the run's tables current, all at once."""
        self.releases.index.save(self.folders)
        return self.releases.current()


class Releases:
    """All finished runs of the layers named ``prefix``."""

    def __init__(self, spark: SparkSession, root: str | None = None, prefix: str = "sales"):
        self.spark = spark
        self.folder = f"{(root or warehouse_root(spark)).rstrip('/')}/{prefix}_releases"
        self.index = Index(spark, f"{self.folder}/_index")

    def current(self) -> Release:
        return Release(self.spark, self.index.load())

    def start(self) -> Run:
        return Run(self)


def refresh_all_layers(releases: Releases, raw: DataFrame, regions_source: DataFrame, as_of: dt.date | str) -> Release:
    """Refresh every layer for one run date, then make them all visible."""
    run = releases.start()
    refresh.full_refresh(run, raw, regions_source, as_of)
    return run.finish()
