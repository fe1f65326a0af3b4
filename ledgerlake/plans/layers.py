"""The medallion layers of a sales refresh, as DataFrame builders.

* bronze: the twelve source fields of every landed line whose sale day lies
  in the reporting period, untouched text.
* silver: bronze typed (dates, whole bottles, amounts rounded to the cent)
  and cleaned (identifiers present, measures above zero).
* silver regions: the county-to-region lookup without keyless rows.
* gold: nine silver columns with each line's region attached.

Every builder is lazy; storing a layer is the job of
:mod:`ledgerlake.plans.storage`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.casts import iso_day_text
from ledgerlake.operators import transforms as T
from ledgerlake.sources.schemas import (
    BRONZE_COLUMNS,
    MEASURE_COLUMNS,
    REQUIRED_COLUMNS,
    SILVER_COLUMNS,
)


def bronze_sales(raw: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Bronze: raw lines of the reporting period, twelve text fields.

    Repeats stay; nothing is trimmed, re-cased or cast."""
    return T.project_bronze(T.filter_period(raw, as_of), BRONZE_COLUMNS)


def typed_sales(bronze: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Bronze columns with silver's casts applied and nothing dropped.

    ``date`` becomes ``sale_date``.  Extra columns named in ``keep`` are
    carried through unchanged after the silver columns."""
    typed = T.rename_column(T.retype_columns(bronze), "date", "sale_date")
    return typed.select(*SILVER_COLUMNS, *(keep or []))


def silver_sales(bronze: DataFrame) -> DataFrame:
    """Silver: typed bronze lines that have every identifier and positive
    measures.  A null sale date does not drop a line."""
    typed = typed_sales(bronze)
    return T.filter_required(T.filter_positive(typed))


def silver_regions(regions: DataFrame) -> DataFrame:
    """Silver lookup: rows with a county key, copied unchanged."""
    return T.filter_lookup_key(regions.select("County", "Region"))


def gold_sales(silver: DataFrame, regions: DataFrame) -> DataFrame:
    """Gold: nine silver columns and the line's region (null when the county
    has no lookup row)."""
    return T.join_region(T.project_gold(silver), regions)


def gold_from_raw(raw: DataFrame, regions: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Gold computed straight from the landed lines and the raw lookup."""
    return gold_sales(silver_sales(bronze_sales(raw, as_of)), silver_regions(regions))


def manual_lines(keyed: DataFrame) -> DataFrame:
    """Lines keyed by hand in the form of landed ones: repeats once, numbers and counties
    in upper case, days as ``yyyy-MM-dd`` and amounts without a leading ``$``."""
    return keyed.distinct().withColumns({
        "invoice_line_no": F.upper("invoice_line_no"), "county": F.upper("county"),
        "date": iso_day_text("date"), "sale_dollars": F.regexp_replace("sale_dollars", r"^\$", ""),
    })


def gold_with_manual_lines(raw: DataFrame, keyed: DataFrame, regions: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Gold of the landed lines and of those keyed by hand, told apart by ``origin``."""
    landed = gold_from_raw(raw, regions, as_of).withColumn("origin", F.lit("api"))
    return landed.unionByName(gold_from_raw(manual_lines(keyed), regions, as_of).withColumn("origin", F.lit("manual")))


def reject_reason(typed: DataFrame) -> DataFrame:
    """Typed lines with the first silver rule each one breaks, or null.

    Checks run in the order: required identifiers and labels, then bottles,
    dollars and liters (null or not above zero)."""
    reason = None
    for c in REQUIRED_COLUMNS:
        cond = F.col(c).isNull()
        reason = F.when(cond, F.lit(f"missing_{c}")) if reason is None else reason.when(cond, F.lit(f"missing_{c}"))
    for c in MEASURE_COLUMNS:
        cond = F.col(c).isNull() | ~(F.col(c) > 0)
        reason = reason.when(cond, F.lit(f"bad_{c}"))
    return typed.withColumn("reason", reason)
