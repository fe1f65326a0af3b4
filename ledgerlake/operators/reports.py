"""Dashboard reports over the gold sales table.

Revenue and volume are summed as whole cents in wide decimals, so totals
are exact and do not depend on partitioning; NaN amounts are skipped.  An
invoice is a distinct ``invoice_line_no``.  Groups keep a null key as their
own group.

Every aggregate is a two-phase hash aggregation: partial sums are combined
inside each task before the shuffle, so a hot store or county sends one
partial row per task rather than all of its lines.  Top-k lists use
``orderBy(...).limit(k)``, which plans as a per-task top-k followed by a
merge of at most ``k`` rows per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.casts import cents, dollars, sum_to_cent
from ledgerlake.functions.period import period_end, period_start
from ledgerlake.operators.ordering import with_positions
from ledgerlake.operators.transforms import lookup_fits_broadcast

DEFAULT_TOP_K = 10


def _revenue(column: str = "sale_dollars") -> Column:
    return sum_to_cent(column)


def _invoices(column: str = "invoice_line_no") -> Column:
    return F.count_distinct(F.col(column))


def _day() -> Column:
    return F.to_date(F.col("sale_date"))


def _year_month(df: DataFrame) -> DataFrame:
    day = _day()
    return df.withColumns({"year": F.year(day), "month": F.month(day)})


def _not_nan(*columns: str) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & ~F.isnan(F.col(c))
    return cond


def _not_nan_or_null(*columns: str) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & (F.col(c).isNull() | ~F.isnan(F.col(c)))
    return cond


def total_revenue(gold: DataFrame) -> DataFrame:
    """Revenue of the period: every gold line counts, repeats included."""
    return gold.agg(_revenue().alias("revenue"))


def total_invoices(gold: DataFrame) -> DataFrame:
    """Invoices of the period: distinct invoice line numbers, compared exactly."""
    return gold.agg(_invoices().alias("invoices"))


def total_volume(gold: DataFrame) -> DataFrame:
    """Liters sold in the period."""
    return gold.agg(_revenue("sale_liters").alias("liters"))


def revenue_by_region(gold: DataFrame) -> DataFrame:
    """Revenue per region; lines without a region form one group."""
    return gold.groupBy("Region").agg(_revenue().alias("revenue"))


def revenue_by_category(gold: DataFrame) -> DataFrame:
    """Revenue per product category name, compared exactly."""
    return gold.groupBy("category_name").agg(_revenue().alias("revenue"))


def invoices_by_store(gold: DataFrame) -> DataFrame:
    """Invoices per store text."""
    return gold.groupBy("store").agg(_invoices().alias("invoices"))


def revenue_per_invoice(gold: DataFrame) -> DataFrame:
    """Per store: invoices, revenue and their unrounded ratio."""
    return (
        gold.groupBy("store")
        .agg(_invoices().alias("invoices"), _revenue().alias("revenue"))
        .withColumn("revenue_per_invoice", F.col("revenue") / F.col("invoices"))
    )


def revenue_daily(gold: DataFrame) -> DataFrame:
    """Revenue per sale day; days without lines have no row."""
    return gold.groupBy("sale_date").agg(_revenue().alias("revenue"))


def revenue_monthly(gold: DataFrame) -> DataFrame:
    """Revenue per calendar month, the drill-up of the daily series."""
    return _year_month(gold).groupBy("year", "month").agg(_revenue().alias("revenue"))


def region_month_summary(gold: DataFrame) -> DataFrame:
    """Liters and revenue per region, year and month."""
    return (
        _year_month(gold)
        .groupBy("Region", "year", "month")
        .agg(_revenue("sale_liters").alias("liters"), _revenue().alias("revenue"))
    )


def ranked_top(df: DataFrame, order: list[Column], k: int, columns: list[str]) -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based position.

    The limit runs before the window, so the global ordering that assigns
    positions sees at most ``k`` rows."""
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).alias("rank"), *columns)


def top_categories(gold: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The ``k`` categories with the highest revenue; ties by name, a null
    revenue last."""
    order = [F.col("revenue").desc_nulls_last(), F.col("category_name").asc_nulls_first()]
    return ranked_top(revenue_by_category(gold), order, k, ["category_name", "revenue"])


def top_stores(gold: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The ``k`` stores with the most invoices, with revenue per invoice."""
    order = [F.col("invoices").desc(), F.col("store").asc_nulls_first()]
    return ranked_top(
        revenue_per_invoice(gold), order, k,
        ["store", "invoices", "revenue", "revenue_per_invoice"],
    )


def store_monthly_revenue(gold: DataFrame) -> DataFrame:
    """Invoices and revenue per store, year and month."""
    return (
        _year_month(gold)
        .groupBy("store", "year", "month")
        .agg(_invoices().alias("invoices"), _revenue().alias("revenue"))
    )


def store_rank_in_region(gold: DataFrame) -> DataFrame:
    """Every store ranked by revenue within its region.

    Ties share a rank; a null revenue ranks after all others.  No region's
    stores gather in one task (see :func:`ranks_by_sort`)."""
    return ranks_by_sort(gold.groupBy("Region", "store").agg(F.try_sum(cents("sale_dollars")).alias("_cents")))


def ranks_by_sort(per_store: DataFrame) -> DataFrame:
    """Ranks from one global sort by region, then revenue descending.

    Positions come from :func:`ordering.with_positions` (range partitioning
    plus per-partition counts).  A store's rank is the first position of its
    (region, revenue) tie group minus the region's first position, plus one;
    both firsts are grouped minimums, so a hot region is spread over many
    tasks."""
    order = [F.col("Region").asc_nulls_first(), F.col("_cents").desc_nulls_last()]
    placed = with_positions(per_store, order, "_pos")
    regions = placed.groupBy("Region").agg(
        F.min("_pos").alias("_region_first"), F.count(F.lit(1)).alias("region_stores")
    ).withColumnRenamed("Region", "_r")
    ties = placed.groupBy("Region", "_cents").agg(F.min("_pos").alias("_tie_first")).select(
        F.col("Region").alias("_tr"), F.col("_cents").alias("_tc"), "_tie_first"
    )
    if lookup_fits_broadcast(regions):
        regions = F.broadcast(regions)
    joined = placed.join(regions, placed["Region"].eqNullSafe(F.col("_r"))).join(
        ties, F.col("Region").eqNullSafe(F.col("_tr")) & F.col("_cents").eqNullSafe(F.col("_tc"))
    )
    return joined.select(
        "Region",
        "store",
        dollars("_cents").alias("revenue"),
        (F.col("_tie_first") - F.col("_region_first") + 1).cast("int").alias("rank"),
        "region_stores",
    )


def store_category_mix(gold: DataFrame) -> DataFrame:
    """Each store's revenue per category and the category's share of it.

    The store total is a window over the aggregated rows, one per store and
    category, so no line-level data is regrouped."""
    per = (
        gold.filter(_not_nan_or_null("sale_dollars"))
        .groupBy("store", "category_name")
        .agg(F.try_sum(cents("sale_dollars")).alias("_cents"))
    )
    store_total = F.try_sum("_cents").over(Window.partitionBy("store"))
    return per.select(
        "store",
        "category_name",
        dollars("_cents").alias("revenue"),
        (F.col("_cents").cast("double") / store_total).alias("share"),
    )


def city_revenue(gold: DataFrame) -> DataFrame:
    """Invoices and revenue per county and city pair, compared exactly."""
    return gold.groupBy("county", "city").agg(
        _invoices().alias("invoices"), _revenue().alias("revenue")
    )


def region_mom_growth(gold: DataFrame) -> DataFrame:
    """Month-over-month revenue change per region.

    The previous value is the same region's revenue in the calendar month
    just before, found by an equi-join on the month index, so a missing
    month gives null instead of the revenue of an older month."""
    monthly = region_month_summary(gold).select(
        "Region", "year", "month", "revenue",
        (F.col("year") * 12 + F.col("month") - 1).alias("_idx"),
    )
    prev = monthly.select(
        F.col("Region").alias("_p_region"),
        (F.col("_idx") + 1).alias("_p_idx"),
        F.col("revenue").alias("prev_revenue"),
    )
    joined = monthly.join(
        prev,
        F.col("Region").eqNullSafe(F.col("_p_region")) & (F.col("_idx") == F.col("_p_idx")),
        "left",
    )
    growth = F.when(
        F.col("prev_revenue").isNotNull() & (F.col("prev_revenue") != 0),
        (F.col("revenue") - F.col("prev_revenue")) / F.col("prev_revenue"),
    )
    return joined.select("Region", "year", "month", "revenue", "prev_revenue", growth.alias("growth"))


def category_mom_growth(gold: DataFrame) -> DataFrame:
    """Month-over-month revenue change per category name, like
    :func:`region_mom_growth` but per category."""
    monthly = revenue_monthly_by(gold, "category_name").select(
        "category_name", "year", "month", "revenue",
        (F.col("year") * 12 + F.col("month") - 1).alias("_idx"),
    )
    prev = monthly.select(
        F.col("category_name").alias("_p_cat"),
        (F.col("_idx") + 1).alias("_p_idx"),
        F.col("revenue").alias("prev_revenue"),
    )
    joined = monthly.join(
        prev,
        F.col("category_name").eqNullSafe(F.col("_p_cat")) & (F.col("_idx") == F.col("_p_idx")),
        "left",
    )
    growth = F.when(
        F.col("prev_revenue").isNotNull() & (F.col("prev_revenue") != 0),
        (F.col("revenue") - F.col("prev_revenue")) / F.col("prev_revenue"),
    )
    return joined.select("category_name", "year", "month", "revenue", "prev_revenue", growth.alias("growth"))


def revenue_monthly_by(gold: DataFrame, key: str) -> DataFrame:
    """Revenue per ``key``, year and month."""
    return _year_month(gold).groupBy(key, "year", "month").agg(_revenue().alias("revenue"))


def store_weekly_revenue(gold: DataFrame) -> DataFrame:
    """Invoices and revenue per store and ISO week (the year the week
    belongs to, and its number)."""
    day = _day()
    monday = F.date_sub(day, F.weekday(day))
    thursday = F.date_add(monday, 3)
    return (
        gold.withColumns({"week_year": F.year(thursday), "week": F.weekofyear(day)})
        .groupBy("store", "week_year", "week")
        .agg(_invoices().alias("invoices"), _revenue().alias("revenue"))
    )


def county_weekday_revenue(gold: DataFrame) -> DataFrame:
    """Lines and revenue per county and day of week (1 = Monday), the
    figures behind a county-by-weekday heat map."""
    weekday = (F.weekday(_day()) + 1).cast("int")
    return gold.groupBy("county", weekday.alias("weekday")).agg(
        F.count(F.lit(1)).alias("lines"), _revenue().alias("revenue")
    )


def _daily_cents(gold: DataFrame) -> DataFrame:
    return gold.groupBy("sale_date").agg(F.try_sum(cents("sale_dollars")).alias("_cents"))


def cumulative_revenue_daily(gold: DataFrame) -> DataFrame:
    """Running revenue total through each sale day.

    The window orders the daily series, one row per calendar day, so its
    size is bounded by the length of the period, not by the lines."""
    w = Window.orderBy("sale_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    daily = _daily_cents(gold)
    return daily.select(
        "sale_date",
        dollars("_cents").alias("revenue"),
        (F.try_sum(F.coalesce("_cents", F.lit(0))).over(w) / 100.0).alias("cumulative_revenue"),
    )


def revenue_7day_moving_avg(gold: DataFrame) -> DataFrame:
    """Seven-day moving average of daily revenue; missing days count as zero.

    A range frame over the day number covers exactly the seven calendar days
    ending on each day, whichever of them have rows."""
    daily = _daily_cents(gold).withColumn("_day", F.unix_date(F.to_date("sale_date")))
    w = Window.orderBy("_day").rangeBetween(-6, 0)
    return daily.select(
        "sale_date",
        dollars("_cents").alias("revenue"),
        (F.try_sum(F.coalesce("_cents", F.lit(0))).over(w) / 100.0 / 7.0).alias("avg_7d"),
    )


def category_share_by_region(gold: DataFrame) -> DataFrame:
    """Revenue per category within each region and its share of the region.

    The region total is a window over one row per region and category."""
    per = (
        gold.filter(_not_nan_or_null("sale_dollars"))
        .groupBy("Region", "category_name")
        .agg(F.try_sum(cents("sale_dollars")).alias("_cents"))
    )
    region_total = F.try_sum("_cents").over(Window.partitionBy("Region"))
    return per.select(
        "Region",
        "category_name",
        dollars("_cents").alias("revenue"),
        (F.col("_cents").cast("double") / region_total).alias("share"),
    )


def region_category_rollup(gold: DataFrame) -> DataFrame:
    """Revenue by region and category, with region subtotals and a total.

    ``grouping_id`` tells a subtotal from a group whose key is null."""
    rolled = gold.rollup("Region", "category_name").agg(
        _revenue().alias("revenue"), F.grouping_id().alias("_gid")
    )
    level = (
        F.when(F.col("_gid") == 0, "region_category")
        .when(F.col("_gid") == 1, "region")
        .otherwise("total")
    )
    return rolled.select(level.alias("level"), "Region", "category_name", "revenue")


def price_per_liter_by_category(gold: DataFrame) -> DataFrame:
    """Average price per liter per category, over lines with both amounts."""
    per = (
        gold.filter(_not_nan_or_null("sale_dollars", "sale_liters"))
        .groupBy("category_name")
        .agg(_revenue().alias("revenue"), _revenue("sale_liters").alias("liters"))
    )
    return per.withColumn("price_per_liter", F.col("revenue") / F.col("liters"))


def weekday_revenue_profile(gold: DataFrame) -> DataFrame:
    """Revenue by day of week (1 = Monday) with the average per active day."""
    daily = _daily_cents(gold).withColumn(
        "weekday", (F.weekday(F.to_date("sale_date")) + 1).cast("int")
    )
    return (
        daily.groupBy("weekday")
        .agg((F.try_sum("_cents") / 100.0).alias("revenue"), F.count(F.lit(1)).alias("days"))
        .withColumn("avg_per_day", F.col("revenue") / F.col("days"))
    )


def dashboard_kpis(gold: DataFrame, as_of: dt.date | str) -> DataFrame:
    """The dashboard's headline figures in one row."""
    return gold.agg(
        F.lit(period_start(as_of)).alias("period_start"),
        F.lit(period_end(as_of)).alias("period_end"),
        _revenue().alias("revenue"),
        _invoices().alias("invoices"),
        _revenue("sale_liters").alias("liters"),
        F.count_distinct("store").alias("stores"),
        F.count_distinct("Region").alias("regions"),
        F.count(F.when(F.col("Region").isNull(), 1)).alias("unmatched_lines"),
    )
