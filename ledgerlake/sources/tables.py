"""Readers for the landed source tables.

Each landed table is a Parquet dataset named after the table inside a data
folder.  Reading goes through ``spark.read.parquet`` so that Catalyst prunes
columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.sources.schemas import RAW_SCHEMA

RAW_INVOICE_LINES = "raw_invoice_lines"
API_PAGES = "api_pages"
COUNTY_REGIONS = "county_regions"
MANUAL_INVOICE_LINES = "manual_invoice_lines"


def table_path(data_dir: str, name: str) -> str:
    """Location of the named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landed Parquet table by name."""
    return spark.read.parquet(table_path(data_dir, name))


def raw_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed invoice-line records: twenty text fields plus ``fetched_at``,
    read with an explicit schema so every source field stays text."""
    return spark.read.schema(RAW_SCHEMA).parquet(table_path(data_dir, RAW_INVOICE_LINES))


def manual_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice lines keyed by hand, in the columns of the landed records."""
    return spark.read.schema(RAW_SCHEMA).parquet(table_path(data_dir, MANUAL_INVOICE_LINES))


def api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw responses of the paged sales API, one row per page fetch."""
    return read_table(spark, data_dir, API_PAGES)


def county_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The county-to-region lookup as delivered (``County``, ``Region``)."""
    return read_table(spark, data_dir, COUNTY_REGIONS)
