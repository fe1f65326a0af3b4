"""Row-level transforms of the sales layers: projections, filters, the
region join and ordering of an extract.

Every function takes and returns a DataFrame and builds only a logical plan,
so Catalyst can collapse the projections, prune columns and push null checks
into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.casts import (
    as_text,
    parse_day,
    rounded_amount,
    sale_date_text,
    truncating_int,
)
from ledgerlake.functions.period import period_end, period_start
from ledgerlake.sources.schemas import (
    BRONZE_COLUMNS,
    GOLD_SALES_COLUMNS,
    MEASURE_COLUMNS,
    REQUIRED_COLUMNS,
)

# Largest lookup, in rows, that is shipped whole to every task of the join.
# A larger lookup is joined by shuffling both sides on the key instead.
BROADCAST_LOOKUP_ROWS = 100_000


def project(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the named columns, in the given order."""
    return df.select(*columns)


def project_bronze(raw: DataFrame, columns: Sequence[str] = BRONZE_COLUMNS) -> DataFrame:
    """Keep the twelve bronze source fields, untouched."""
    return project(raw, columns)


def project_gold(silver: DataFrame, columns: Sequence[str] = GOLD_SALES_COLUMNS) -> DataFrame:
    """Keep the nine silver columns that gold reports on."""
    return project(silver, columns)


def silver_expressions(date_column: str = "date") -> dict[str, Column]:
    """The typed silver value of every bronze column, keyed by bronze name."""
    exprs: dict[str, Column] = {c: as_text(c) for c in REQUIRED_COLUMNS}
    exprs[date_column] = sale_date_text(date_column)
    exprs["sale_bottles"] = truncating_int("sale_bottles")
    exprs["sale_dollars"] = rounded_amount("sale_dollars")
    exprs["sale_liters"] = rounded_amount("sale_liters")
    return exprs


def retype_columns(df: DataFrame, mapping: Mapping[str, Column] | None = None) -> DataFrame:
    """Replace columns in place with typed expressions (one projection)."""
    return df.withColumns(dict(mapping if mapping is not None else silver_expressions()))


def rename_column(df: DataFrame, old: str = "date", new: str = "sale_date") -> DataFrame:
    """Rename one column."""
    return df.withColumnRenamed(old, new)


def positive_condition(columns: Sequence[str] = MEASURE_COLUMNS) -> Column:
    """All measures above zero.  Null fails; NaN counts as above zero.

    Null is settled by the default value: a bare comparison would make Spark add a null
    check, which reads the measure's text a second time."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.coalesce(F.col(c) > 0, F.lit(False))
    return cond


def required_condition(columns: Sequence[str] = REQUIRED_COLUMNS) -> Column:
    """All identifier and label columns non-null; empty text passes."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def filter_positive(df: DataFrame, columns: Sequence[str] = MEASURE_COLUMNS) -> DataFrame:
    """Keep rows whose measures are all above zero."""
    return df.filter(positive_condition(columns))


def filter_required(df: DataFrame, columns: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Keep rows whose identifier and label columns are all non-null."""
    return df.filter(required_condition(columns))


def filter_lookup_key(regions: DataFrame, key: str = "County") -> DataFrame:
    """Drop lookup rows without a key.  An empty CSV field reads as null, so
    empty text counts as missing too; a key of spaces is kept."""
    return regions.filter(F.col(key).isNotNull() & (F.col(key) != ""))


def filter_period(
    df: DataFrame,
    as_of: dt.date | str,
    date_column: str = "date",
) -> DataFrame:
    """Keep rows whose sale day lies in the reporting period of ``as_of``.

    The sale day is the first ten characters of the date read strictly as
    ``yyyy-MM-dd``; rows without one are out.  Every such in-period text
    also lies in a plain text range on the raw column, which is added as a
    second condition: it drops nothing the exact test keeps, and Parquet
    can check it against row-group statistics to skip data."""
    return filter_days(df, period_start(as_of), period_end(as_of), date_column)


def filter_days(df: DataFrame, start: dt.date, end: dt.date, date_column: str = "date") -> DataFrame:
    """Keep rows whose sale day lies from ``start`` through ``end``, with
    the same pushable text range as :func:`filter_period`.

    ISO days sort as text, so the range is exact for every text that has a sale
    day, and the day is parsed once per row, only to see that there is one."""
    text = F.col(date_column)
    text_range = (text >= F.lit(start.isoformat())) & (
        text < F.lit((end + dt.timedelta(days=1)).isoformat())
    )
    return df.filter(text_range & parse_day(date_column).isNotNull())


def lookup_fits_broadcast(lookup: DataFrame, max_rows: int = BROADCAST_LOOKUP_ROWS) -> bool:
    """Whether a lookup is small enough to ship to every task.

    Counts at most ``max_rows + 1`` rows, so the check stays cheap even when
    the lookup turns out to be large."""
    return lookup.limit(max_rows + 1).count() <= max_rows


def join_region(
    sales: DataFrame,
    regions: DataFrame,
    sales_key: str = "county",
    lookup_key: str = "County",
    max_broadcast_rows: int = BROADCAST_LOOKUP_ROWS,
) -> DataFrame:
    """Left outer equi-join of sales to the region lookup.

    Each sales row gets one output row per lookup row whose key equals its
    county exactly, or one row with a null ``Region`` when none does.  The
    lookup's key column is not output.  A lookup within the row bound is
    broadcast; a larger one is shuffle-joined, where adaptive execution
    splits a hot county's partition."""
    lookup = regions.select(F.col(lookup_key).alias("_lookup_key"), F.col("Region"))
    if lookup_fits_broadcast(lookup, max_broadcast_rows):
        lookup = F.broadcast(lookup)
    joined = sales.join(lookup, sales[sales_key] == lookup["_lookup_key"], "left")
    return joined.select(*[sales[c] for c in sales.columns], lookup["Region"])


def project_joined(joined: DataFrame, sales_columns: Sequence[str] = GOLD_SALES_COLUMNS) -> DataFrame:
    """The sales columns plus ``Region``, in gold order."""
    return joined.select(*sales_columns, "Region")


def bronze_order_keys() -> list[Column]:
    """Sort keys of the source's order: date text, invoice line, then the other
    columns, ascending with nulls first."""
    rest = [c for c in BRONZE_COLUMNS if c not in ("date", "invoice_line_no")]
    return [F.col(c).asc_nulls_first() for c in ["date", "invoice_line_no"] + rest]

