"""Data-quality checks over the landed, bronze and silver sales lines.

These reports explain what the refresh drops or doubts: lines the silver
rules reject, columns full of nulls or blanks, invoice lines landed more than
once, late arrivals, counties without a region and stores reported under
several names.  All of them are grouped aggregations that combine partial
results inside each task before shuffling, so a hot key (one store with a
large share of the lines) costs one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.casts import cents, parse_day, sum_to_cent
from ledgerlake.operators.reports import ranked_top
from ledgerlake.operators.transforms import lookup_fits_broadcast
from ledgerlake.plans.layers import reject_reason, typed_sales
from ledgerlake.plans.storage import materialize
from ledgerlake.sources.schemas import BRONZE_COLUMNS, RAW_SOURCE_COLUMNS

# Blank text: empty, or only spaces, tabs, line breaks and no-break spaces.
BLANK_TEXT = "^[\\s\\u00A0]*$"

# Leading or trailing white space in the Unicode sense.
EDGE_SPACE = "(?U)^\\s+|\\s+$"

# Hours after 00:00 UTC of the sale day beyond which a line counts as late.
LATE_AFTER_HOURS = 720


def typed_lines(raw: DataFrame) -> DataFrame:
    """Every landed line with silver's casts applied and nothing dropped,
    plus ``fetched_at``."""
    return typed_sales(raw.select(*BRONZE_COLUMNS, "fetched_at"), keep=["fetched_at"])


def silver_rejects(bronze: DataFrame) -> DataFrame:
    """Bronze lines that silver drops, unchanged, with the first rule each
    breaks as ``reason``."""
    typed = typed_sales(bronze.withColumn("_row", F.struct(*BRONZE_COLUMNS)), keep=["_row"])
    flagged = reject_reason(typed).filter(F.col("reason").isNotNull())
    return flagged.select(*[F.col("_row")[c].alias(c) for c in BRONZE_COLUMNS], "reason")


def reject_reason_counts(rejects: DataFrame) -> DataFrame:
    """Number of quarantined lines per reason that occurs."""
    return rejects.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


def column_profile(df: DataFrame, columns: Sequence[str] = RAW_SOURCE_COLUMNS) -> DataFrame:
    """Nulls, blank values and distinct values of every text column.

    The table is unpivoted to (column, value) pairs and grouped twice: first
    by pair, which removes repeated values inside each task before the
    shuffle, then by column over the distinct pairs."""
    long = df.select(*columns).unpivot([], list(columns), "column_name", "value")
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    blank = F.col("value").isNotNull() & F.col("value").rlike(BLANK_TEXT)
    profile = per_value.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("nulls"),
        F.coalesce(F.sum(F.when(blank, F.col("n"))), F.lit(0)).cast("long").alias("blanks"),
        F.count("value").alias("distinct_values"),
    )
    # An empty table has no pairs, yet each of its columns is listed.
    listed = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return listed.join(profile, "column_name", "left").na.fill(0)


def duplicate_invoice_lines(raw: DataFrame, columns: Sequence[str] = RAW_SOURCE_COLUMNS) -> DataFrame:
    """Invoice line numbers landed more than once, with how many distinct
    versions (source columns compared with nulls equal) they have.

    A version is told by a digest of its columns, so whole rows are never shuffled.
    Rows are first grouped by line number and digest, so exact repeats collapse
    before the second grouping by line number.  That second grouping is
    pre-aggregated inside each task too, so even a line number held by a
    third of all rows reaches its reducer as one partial row per task; a
    single shuffle by line number would instead send all of them to one
    task."""
    # As JSON, since that tells nulls from empty text and one column from the next.
    digest = F.unhex(F.md5(F.to_json(F.struct(*columns))))
    versions = (
        raw.filter(F.col("invoice_line_no").isNotNull())
        .groupBy("invoice_line_no", digest.alias("_version"))
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.min("fetched_at").alias("_first"),
            F.max("fetched_at").alias("_last"),
        )
    )
    return (
        versions.groupBy("invoice_line_no")
        .agg(
            F.sum("_n").alias("rows"),
            F.count(F.lit(1)).alias("versions"),
            F.min("_first").alias("first_fetched_at"),
            F.max("_last").alias("last_fetched_at"),
        )
        .filter(F.col("rows") > 1)
    )


def late_flag(date_column: str = "date", hours: int = LATE_AFTER_HOURS) -> Column:
    """Whether ``fetched_at`` is more than ``hours`` after 00:00 UTC of the
    sale day.  Computed on epoch microseconds, so the session time zone does
    not matter."""
    day_start = F.unix_date(parse_day(date_column)).cast("long") * 86_400_000_000
    return (F.unix_micros(F.col("fetched_at")) - day_start) > F.lit(hours * 3_600_000_000)


def late_lines(raw: DataFrame, hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Lines and late lines per calendar month of the sale day."""
    day = parse_day("date")
    dated = raw.select(
        day.alias("_day"), late_flag("date", hours).alias("_late")
    ).filter(F.col("_day").isNotNull())
    return dated.groupBy(
        F.year("_day").alias("year"), F.month("_day").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("_late"), 1)).alias("late_lines"),
    )


# Most hashes of repeated line numbers that are shipped whole to every task (eight
# bytes each).  Beyond it, rows meet them by a shuffle.
BROADCAST_REPEATED = 10_000_000


def greatest_version(rows: DataFrame, key: str, columns: Sequence[str], order_column: str) -> DataFrame:
    """Per key, the row that is greatest by ``order_column`` and then ``columns``.

    ``max`` over a struct is a partial aggregate, so a line landed many times
    is reduced inside each task before the shuffle instead of being gathered
    into one task as a window would."""
    # The key is equal within a group, so it is left out of the compared
    # struct; the other columns keep their table order.
    ordered = [order_column] + [c for c in columns if c != key]
    best = rows.groupBy(key).agg(F.max(F.struct(*[F.col(c) for c in ordered])).alias("_best"))
    return best.select(
        *[F.col(key) if c == key else F.col("_best")[c].alias(c) for c in list(columns) + [order_column]]
    )


def latest_versions(
    raw: DataFrame,
    key: str = "invoice_line_no",
    columns: Sequence[str] = RAW_SOURCE_COLUMNS,
    order_column: str = "fetched_at",
    max_broadcast: int = BROADCAST_REPEATED,
) -> DataFrame:
    """The latest landed version of each line: greatest ``fetched_at``, ties
    broken by the source columns compared as text, null lowest.

    Most lines land once and need no comparison.  A first pass over hashes of the
    keys finds those that may repeat; only their rows are shuffled and compared, and
    all others stay where they are read.  Two keys with one hash count as repeated,
    which costs a comparison and changes nothing."""
    keyed = raw.filter(F.col(key).isNotNull())
    hashed = keyed.select(F.xxhash64(key).alias("_hash"))
    repeated = materialize(hashed.groupBy("_hash").count().where("count > 1").select("_hash"))
    if repeated.limit(max_broadcast + 1).count() <= max_broadcast:
        repeated = F.broadcast(repeated)
    same = F.xxhash64(key) == F.col("_hash")
    once = keyed.join(repeated, same, "left_anti").select(*columns, order_column)
    return once.unionByName(greatest_version(keyed.join(repeated, same, "left_semi"), key, columns, order_column))


def unmatched_counties(silver: DataFrame, regions: DataFrame) -> DataFrame:
    """Silver county values with no lookup row, with their lines and revenue.

    Lines are aggregated per county before the anti-join, so the join sees
    one row per county value."""
    per_county = silver.groupBy("county").agg(
        F.count(F.lit(1)).alias("lines"), sum_to_cent("sale_dollars").alias("revenue")
    )
    keys = regions.select(F.col("County").alias("_key")).distinct()
    if lookup_fits_broadcast(keys):
        keys = F.broadcast(keys)
    return per_county.join(keys, per_county["county"] == keys["_key"], "left_anti")


def normal_form(c: Column | str) -> Column:
    """Text with Unicode white space trimmed at both ends, upper-cased."""
    col = F.col(c) if isinstance(c, str) else c
    return F.upper(F.regexp_replace(col, EDGE_SPACE, ""))


def county_match_repair(unmatched: DataFrame, regions: DataFrame) -> DataFrame:
    """Unmatched counties that would match the lookup after trimming and
    upper-casing, with how many distinct regions that normal form maps to."""
    lookup = regions.groupBy(normal_form("County").alias("normalized")).agg(
        F.count_distinct("Region").alias("regions")
    )
    if lookup_fits_broadcast(lookup):
        lookup = F.broadcast(lookup)
    candidates = unmatched.select("county", "lines", normal_form("county").alias("normalized"))
    return candidates.join(lookup, "normalized").select("county", "normalized", "lines", "regions")


def lookup_key_conflicts(regions: DataFrame) -> DataFrame:
    """Lookup keys listed more than once, with their distinct regions."""
    return (
        regions.groupBy("County")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("Region").alias("regions"))
        .filter(F.col("rows") > 1)
    )


def store_attribute_conflicts(silver: DataFrame) -> DataFrame:
    """Stores reported under more than one county or city."""
    return (
        silver.groupBy("store")
        .agg(
            F.count_distinct("county").alias("counties"),
            F.count_distinct("city").alias("cities"),
            F.count(F.lit(1)).alias("lines"),
        )
        .filter((F.col("counties") > 1) | (F.col("cities") > 1))
    )


def returns_by_store(bronze: DataFrame) -> DataFrame:
    """Return lines (negative bottles) per store, with bottles and dollars
    returned as positive totals."""
    typed = typed_sales(bronze).filter(F.col("sale_bottles") < 0)
    return typed.groupBy("store").agg(
        F.count(F.lit(1)).alias("return_lines"),
        F.sum(F.abs(F.col("sale_bottles").cast("long"))).alias("bottles_returned"),
        (F.try_sum(F.abs(cents("sale_dollars"))) / 100.0).alias("dollars_returned"),
    )


def store_activity_span(clean_lines: DataFrame) -> DataFrame:
    """First and last sale day, active days and lines per store."""
    dated = clean_lines.filter(F.col("sale_date").isNotNull())
    return dated.groupBy("store").agg(
        F.min("sale_date").alias("first_sale_date"),
        F.max("sale_date").alias("last_sale_date"),
        F.count_distinct("sale_date").alias("active_days"),
        F.count(F.lit(1)).alias("lines"),
    )


def new_stores_by_month(spans: DataFrame) -> DataFrame:
    """Stores whose first sale falls in each calendar month."""
    first = F.to_date("first_sale_date")
    return spans.groupBy(F.year(first).alias("year"), F.month(first).alias("month")).agg(
        F.count(F.lit(1)).alias("new_stores")
    )


def top_items_by_revenue(silver: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` items with the highest revenue, with bottles and lines."""
    per_item = silver.groupBy("itemno").agg(
        sum_to_cent("sale_dollars").alias("revenue"),
        F.sum(F.col("sale_bottles").cast("long")).alias("bottles"),
        F.count(F.lit(1)).alias("lines"),
    )
    order = [F.col("revenue").desc_nulls_last(), F.col("itemno").asc_nulls_first()]
    return ranked_top(per_item, order, k, ["itemno", "revenue", "bottles", "lines"])
