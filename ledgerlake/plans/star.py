"""Sales as facts with store, item and day dimensions, stored as four tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.repairs import usual_labels
from ledgerlake.operators.store_versions import WHITE_SPACE
from ledgerlake.operators.transforms import lookup_fits_broadcast
from ledgerlake.plans.storage import GOLD, LayerStore

FACTS, STORES, ITEMS, DAYS = "sales_facts", "store_versions", "items", "days"
FACT_COLUMNS = ["invoice_line_no", "sale_date", "store", "itemno", "sale_bottles", "sale_dollars", "sale_liters"]


def store_dimension(history: DataFrame, regions: DataFrame) -> DataFrame:
    """Store versions with the region of their county (the least, if several)."""
    region = regions.groupBy(F.col("County").alias("store_county")).agg(F.min("Region").alias("store_region"))
    versions = history.select(
        F.col("store").alias("store_key"), F.col("name").alias("store_name"), F.col("county").alias("store_county"), "valid_from", "valid_to"
    )
    return versions.join(region, "store_county", "left")


def item_dimension(silver: DataFrame) -> DataFrame:
    """The usual description and category of every item."""
    usual = usual_labels(silver, "itemno", ["im_desc", "category_name"])
    return usual.select(
        F.col("_key").alias("item_key"), F.col("_usual_im_desc").alias("item_name"), F.col("_usual_category_name").alias("item_category")
    )


def day_dimension(silver: DataFrame) -> DataFrame:
    """Year, month and weekday (1 for Monday) of every day with sales."""
    day = F.to_date("day_key")
    return silver.select(F.col("sale_date").alias("day_key")).distinct().select(
        "day_key", F.year(day).alias("year"), F.month(day).alias("month"), (F.weekday(day) + 1).alias("weekday")
    )


def write_star(store: LayerStore, silver: DataFrame, history: DataFrame, regions: DataFrame) -> None:
    """Store the facts and their dimensions."""
    store.write(GOLD, FACTS, silver.select(FACT_COLUMNS))
    store.write(GOLD, STORES, store_dimension(history, regions))
    store.write(GOLD, ITEMS, item_dimension(silver))
    store.write(GOLD, DAYS, day_dimension(silver))


def read_star(store: LayerStore) -> DataFrame:
    """The facts joined to their dimensions, one row for each fact.

    A fact has the store version that was valid on its day."""
    facts, stores, items, days = (store.read(GOLD, table) for table in (FACTS, STORES, ITEMS, DAYS))
    stores, items, days = (F.broadcast(d) if lookup_fits_broadcast(d) else d for d in (stores, items, days))
    valid = (
        (F.btrim("store", F.lit(WHITE_SPACE)) == F.col("store_key"))
        & (F.to_date("sale_date") >= F.col("valid_from"))
        & (F.col("valid_to").isNull() | (F.to_date("sale_date") <= F.col("valid_to")))
    )
    joined = facts.join(stores, valid, "left").join(items, F.col("itemno") == F.col("item_key"), "left")
    return joined.join(days, F.col("sale_date") == F.col("day_key"), "left").select(
        "invoice_line_no", "sale_date", "year", "month", "weekday", "store", "store_name", "store_county", "store_region",
        "itemno", "item_name", "item_category", "sale_bottles", "sale_dollars", "sale_liters",
    )
