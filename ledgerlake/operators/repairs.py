"""Recover sales that the refresh drops only because of how a value is written.

A day written as ``03/11/2026``, an amount written as ``$1,234.50`` and a missing label
keep a line out of bronze or silver although what it says is clear.  The repairs here
rewrite such values; the rules of the refresh then decide as for any other line.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.casts import iso_day_text, parse_day
from ledgerlake.functions.period import period_end, period_start
from ledgerlake.operators import transforms
from ledgerlake.plans import layers
from ledgerlake.sources.schemas import BRONZE_COLUMNS

# A number whose digits before the point are grouped by commas.
GROUPED_TEXT = r"^\s*[+-]?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]*)?([eE][+-]?[0-9]+)?\s*$"

# Labels that a line's store or item tells, if the line lacks them.
KNOWN_BY = {"store": ["city", "county"], "itemno": ["category", "category_name", "im_desc"]}


def plain_amount_text(c: Column | str) -> Column:
    """An amount text without one ``$`` and without commas between groups of three
    digits; other commas stay."""
    text = F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"^([^$]*)\$", "$1")
    return F.when(text.rlike(GROUPED_TEXT), F.replace(text, F.lit(","), F.lit(""))).otherwise(text)


def usual_labels(silver: DataFrame, key: str, labels: list[str]) -> DataFrame:
    """The most frequent value of each label per ``key``, ties to the least text; missing
    values don't count.

    All labels are counted in one pass; tasks combine their counts first."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("label"), F.col(c).alias("value")) for c in labels]))
    counts = silver.select(F.col(key).alias("_key"), pairs.alias("_l")).where("_key is not null and _l.value is not null").groupBy("_key", "_l").agg(F.count("*").alias("n"))
    best = [
        F.min(F.when(F.col("_l.label") == c, F.struct(-F.col("n"), F.col("_l.value").alias("value"))))["value"].alias(f"_usual_{c}")
        for c in labels
    ]
    return counts.groupBy("_key").agg(*best)


def fill_labels(lines: DataFrame, silver: DataFrame) -> DataFrame:
    """Lines whose missing labels are those that their store or item usually has."""
    for key, labels in KNOWN_BY.items():
        usual = usual_labels(silver, key, labels)
        if transforms.lookup_fits_broadcast(usual):
            usual = F.broadcast(usual)
        filled = {c: F.coalesce(F.col(c), F.col(f"_usual_{c}")) for c in labels}
        lines = lines.join(usual, lines[key] == usual["_key"], "left").withColumns(filled).drop(*usual.columns)
    return lines


def passes_refresh(as_of: dt.date | str) -> Column:
    """Whether a raw line as it stands gets into silver."""
    typed = transforms.silver_expressions()
    measures = [typed[c] > 0 for c in ("sale_bottles", "sale_dollars", "sale_liters")]
    passes = parse_day("date").between(F.lit(period_start(as_of)), F.lit(period_end(as_of))) & transforms.required_condition()
    for positive in measures:
        passes &= positive
    return F.coalesce(passes, F.lit(False))


def recovered_sales(raw: DataFrame, as_of: dt.date | str) -> DataFrame:
    """The lines of the period that silver gains by the repairs, as silver rows."""
    silver = layers.silver_sales(layers.bronze_sales(raw, as_of))
    repaired = raw.where(~passes_refresh(as_of)).select(BRONZE_COLUMNS).withColumns({
        "date": iso_day_text("date"), "sale_dollars": plain_amount_text("sale_dollars"), "sale_liters": plain_amount_text("sale_liters"),
    })
    # Only lines that can still pass are matched with the usual labels.
    hopeful = transforms.filter_period(repaired, as_of).where("invoice_line_no is not null and store is not null and itemno is not null")
    return layers.silver_sales(fill_labels(hopeful, silver).select(BRONZE_COLUMNS))
