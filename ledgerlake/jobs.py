"""Ready-to-run jobs over a folder of landed tables.

Each job takes a session and the folder holding the landed Parquet tables
(``raw_invoice_lines``, ``api_pages``, ``county_regions``) and returns a
DataFrame.  Jobs that store layer tables write under the warehouse folder
named by :func:`ledgerlake.plans.storage.warehouse_root`.

The run date comes from the ``as_of`` argument, else the session setting
``ledgerlake.as_of``, else :data:`DEFAULT_RUN_DATE`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions import casts, period
from ledgerlake.functions.period import as_date
from ledgerlake.operators import (
    approx,
    baskets,
    models,
    near_text,
    ordering,
    quality,
    reconciliation,
    reorders,
    repairs,
    reports,
    spans,
    store_versions,
    transforms,
)
from ledgerlake.plans import api_refresh, incremental, layers, refresh, sql_access, star, statements, storage
from ledgerlake.sources import api_pages, files, schemas, tables
from ledgerlake.streaming import landing as stream_landing
from ledgerlake.streaming import on_time as stream_on_time
from ledgerlake.streaming import pages as stream_pages
from ledgerlake.streaming import sinks as stream_sinks
from ledgerlake.streaming import sources as stream_sources
from ledgerlake.streaming import versions as stream_versions

# Run date of the reports when neither an argument nor the session names one.
DEFAULT_RUN_DATE = dt.date(2026, 7, 15)

RUN_DATE_SETTING = "ledgerlake.as_of"


def run_date(spark: SparkSession, as_of: dt.date | str | None = None) -> dt.date:
    """The run date: the argument, else the session setting, else the default."""
    if as_of is not None:
        return as_date(as_of)
    configured = spark.conf.get(RUN_DATE_SETTING, None)
    return as_date(configured) if configured else DEFAULT_RUN_DATE


def bronze(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Bronze lines of the reporting period."""
    return layers.bronze_sales(tables.raw_invoice_lines(spark, data_dir), run_date(spark, as_of))


def silver(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Silver lines of the reporting period."""
    return layers.silver_sales(bronze(spark, data_dir, as_of))


def regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver region lookup."""
    return layers.silver_regions(tables.county_regions(spark, data_dir))


def gold(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Gold lines of the reporting period."""
    return layers.gold_sales(silver(spark, data_dir, as_of), regions(spark, data_dir))


# Layer tables ---------------------------------------------------------------

def bronze_sales(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The twelve untouched source fields of the period's landed lines."""
    return bronze(spark, data_dir, as_of)


def silver_sales(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Typed and cleaned lines of the period."""
    return silver(spark, data_dir, as_of)


def silver_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The county-to-region lookup without keyless rows."""
    return regions(spark, data_dir)


def gold_sales(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Nine reporting columns of silver with each line's region."""
    return gold(spark, data_dir, as_of)


# Reports ---------------------------------------------------------------------

def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue of the reporting period."""
    return reports.total_revenue(gold(spark, data_dir))


def total_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices of the reporting period."""
    return reports.total_invoices(gold(spark, data_dir))


def total_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Liters sold in the reporting period."""
    return reports.total_volume(gold(spark, data_dir))


def revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per region."""
    return reports.revenue_by_region(gold(spark, data_dir))


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per category name."""
    return reports.revenue_by_category(gold(spark, data_dir))


def invoices_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices per store."""
    return reports.invoices_by_store(gold(spark, data_dir))


def revenue_per_invoice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices, revenue and revenue per invoice per store."""
    return reports.revenue_per_invoice(gold(spark, data_dir))


def revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue series."""
    return reports.revenue_daily(gold(spark, data_dir))


def revenue_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue series."""
    return reports.revenue_monthly(gold(spark, data_dir))


def region_month_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Liters and revenue per region and month."""
    return reports.region_month_summary(gold(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten categories with the highest revenue."""
    return reports.top_categories(gold(spark, data_dir))


def top_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten stores with the most invoices."""
    return reports.top_stores(gold(spark, data_dir))


def store_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices and revenue per store and month."""
    return reports.store_monthly_revenue(gold(spark, data_dir))


def store_rank_in_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores ranked by revenue within their region."""
    return reports.store_rank_in_region(gold(spark, data_dir))


def store_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each store's revenue per category and its share."""
    return reports.store_category_mix(gold(spark, data_dir))


def city_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices and revenue per county and city."""
    return reports.city_revenue(gold(spark, data_dir))


def region_mom_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month revenue change per region."""
    return reports.region_mom_growth(gold(spark, data_dir))


def cumulative_revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running revenue total per day."""
    return reports.cumulative_revenue_daily(gold(spark, data_dir))


def revenue_7day_moving_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day moving average of daily revenue."""
    return reports.revenue_7day_moving_avg(gold(spark, data_dir))


def category_share_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category revenue and share within each region."""
    return reports.category_share_by_region(gold(spark, data_dir))


def region_category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by region and category with subtotals and a total."""
    return reports.region_category_rollup(gold(spark, data_dir))


def price_per_liter_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average price per liter per category."""
    return reports.price_per_liter_by_category(gold(spark, data_dir))


def weekday_revenue_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per day of week with the average per active day."""
    return reports.weekday_revenue_profile(gold(spark, data_dir))


def category_mom_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month revenue change per category."""
    return reports.category_mom_growth(gold(spark, data_dir))


def store_weekly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices and revenue per store and ISO week."""
    return reports.store_weekly_revenue(gold(spark, data_dir))


def county_weekday_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and revenue per county and day of week."""
    return reports.county_weekday_revenue(gold(spark, data_dir))


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's headline figures."""
    return reports.dashboard_kpis(gold(spark, data_dir), run_date(spark))


# Data quality ------------------------------------------------------------------

def typed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed line typed as in silver, nothing dropped."""
    return quality.typed_lines(tables.raw_invoice_lines(spark, data_dir))


def clean_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines typed and cleaned as in silver, over all history."""
    raw = tables.raw_invoice_lines(spark, data_dir)
    return layers.silver_sales(transforms.project_bronze(raw))


def silver_rejects_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze lines that silver drops, with the first rule each breaks,
    stored in a quarantine table beside silver and read back."""
    return refresh.quarantine_rejects(fresh_store(spark), bronze(spark, data_dir))


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze lines dropped by the silver rules, per reason."""
    return quality.reject_reason_counts(quality.silver_rejects(bronze(spark, data_dir)))


def column_profile_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, blanks and distinct values of every landed source column."""
    return quality.column_profile(tables.raw_invoice_lines(spark, data_dir))


def duplicate_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice line numbers landed more than once."""
    return quality.duplicate_invoice_lines(tables.raw_invoice_lines(spark, data_dir))


def late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines landed more than 30 days after their sale day, per sale month."""
    return quality.late_lines(tables.raw_invoice_lines(spark, data_dir))


def latest_line_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest landed version of every invoice line, stored as a table
    bucketed by line number and read back."""
    return refresh.store_line_versions(fresh_store(spark), tables.raw_invoice_lines(spark, data_dir))


def unmatched_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver counties without a region, with their lines and revenue."""
    return quality.unmatched_counties(silver(spark, data_dir), regions(spark, data_dir))


def county_match_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unmatched counties that match the lookup after trimming and upper-casing."""
    lookup = regions(spark, data_dir)
    unmatched = quality.unmatched_counties(silver(spark, data_dir), lookup)
    return quality.county_match_repair(unmatched, lookup)


def lookup_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup keys listed more than once."""
    return quality.lookup_key_conflicts(regions(spark, data_dir))


def store_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores reported under several counties or cities in the period."""
    return quality.store_attribute_conflicts(silver(spark, data_dir))


def returns_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returned bottles and dollars per store in the period."""
    return quality.returns_by_store(bronze(spark, data_dir))


def store_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last sale day, active days and lines per store, all history."""
    return quality.store_activity_span(clean_history(spark, data_dir))


def new_stores_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores making their first recorded sale per month."""
    return quality.new_stores_by_month(store_activity_span(spark, data_dir))


def top_items_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten items with the highest revenue in the period."""
    return quality.top_items_by_revenue(silver(spark, data_dir))


def recovered_sales(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Sales that the refresh drops only because a value is badly written or a label missing."""
    return repairs.recovered_sales(tables.raw_invoice_lines(spark, data_dir), run_date(spark, as_of))


def reorder_due(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Items that each store orders regularly, how often, and whether an order is overdue."""
    return reorders.reorder_due(clean_history(spark, data_dir), run_date(spark, as_of))


def item_catalog_doubles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of item numbers that seem to be one product."""
    usual = repairs.usual_labels(tables.raw_invoice_lines(spark, data_dir), "itemno", ["im_desc", "bottle_volume_ml"])
    return near_text.catalog_doubles(usual.toDF("itemno", "description", "size"))


def distinct_counts_by_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact numbers of stores, items and invoice lines for every span of whole months,
    from a stored summary of the days."""
    pairs = fresh_store(spark).write(storage.GOLD, "value_days", spans.day_pairs(clean_history(spark, data_dir)))
    counts = spans.distinct_in_spans(spans.by_month(pairs), spans.month_spans(pairs))
    return counts.select(
        F.col("first_day").alias("from_month"), F.trunc("last_day", "month").alias("to_month"), *spans.COUNTED
    )


# Approximate reports -------------------------------------------------------------

def approx_invoices_by_store_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct invoices per store and month."""
    return approx.approx_invoices_by_store_month(gold(spark, data_dir))


def approx_distinct_stores_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct stores per county."""
    return approx.approx_distinct_stores_by_county(silver(spark, data_dir))


def approx_line_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate line-amount percentiles per category."""
    return approx.approx_line_amount_quantiles(gold(spark, data_dir))


def approx_heavy_hitter_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items holding a large share of cleaned lines."""
    return approx.heavy_hitter_items(silver(spark, data_dir))


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of items that stores order on one invoice, with their lift."""
    return baskets.items_bought_together(silver(spark, data_dir))


def store_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, city and county of every store with the days they held."""
    return store_versions.store_history(tables.raw_invoice_lines(spark, data_dir))


def sampled_total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total revenue estimated from a 10% sample of gold lines."""
    return approx.sampled_total_revenue(gold(spark, data_dir))


# Extracts ---------------------------------------------------------------------------

# Row cap of one extract request to the source API.
EXTRACT_ROW_CAP = 10_000_000


def sorted_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze in the source's date order with each row's position."""
    return ordering.with_positions(bronze(spark, data_dir), transforms.bronze_order_keys())


def capped_extract(spark: SparkSession, data_dir: str, n: int = EXTRACT_ROW_CAP) -> DataFrame:
    """The first ``n`` rows of the sorted extract; later days are not sorted."""
    rows = ordering.up_to_row(bronze(spark, data_dir), casts.date_prefix("date"), n)
    return ordering.with_positions(rows, transforms.bronze_order_keys()).filter(F.col("row_no") <= n)


def period_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting-period bounds of every run date among the API requests."""
    dates = tables.api_pages(spark, data_dir).select("as_of").distinct()
    return dates.select(
        "as_of",
        period.period_start_col("as_of").alias("period_start"),
        period.period_end_col("as_of").alias("period_end"),
    )


# Landing time from which lines count as new arrivals in the incremental refresh.
ARRIVALS_FROM = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)

STATEMENT_MONTH = "2026-05"


# Stored layers and refresh runs -------------------------------------------------

def fresh_store(spark: SparkSession) -> storage.LayerStore:
    """A layer store with its own namespaces, for one self-contained run."""
    return storage.LayerStore(spark, prefix=storage.unique_name("run_"))


def full_refresh(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Refresh every layer for the run date and return the stored gold table."""
    return refresh.full_refresh(
        fresh_store(spark),
        tables.raw_invoice_lines(spark, data_dir),
        tables.county_regions(spark, data_dir),
        run_date(spark, as_of),
    )


def incremental_refresh(spark: SparkSession, data_dir: str, as_of=None, arrivals_from: dt.datetime = ARRIVALS_FROM) -> DataFrame:
    """Store gold of the lines landed before ``arrivals_from``, then add the later ones;
    returns how the figures of the touched days changed."""
    gold_table = incremental.gold_by_day(fresh_store(spark))
    raw, lookup = tables.raw_invoice_lines(spark, data_dir), tables.county_regions(spark, data_dir)
    day = run_date(spark, as_of)
    incremental.take_arrivals(gold_table, raw, lookup, day, until=arrivals_from)
    return incremental.take_arrivals(gold_table, raw, lookup, day)


def manual_lines_into_gold(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The stored gold table with the invoice lines keyed by hand beside the landed ones."""
    rows = layers.gold_with_manual_lines(
        tables.raw_invoice_lines(spark, data_dir),
        tables.manual_invoice_lines(spark, data_dir),
        tables.county_regions(spark, data_dir),
        run_date(spark, as_of),
    )
    return fresh_store(spark).write(storage.GOLD, storage.GOLD_TABLE, rows)


def star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales stored as facts with store, item and day dimensions, and joined again."""
    store = fresh_store(spark)
    star.write_star(store, silver(spark, data_dir), store_history(spark, data_dir), regions(spark, data_dir))
    return star.read_star(store)


def store_statement(spark: SparkSession, data_dir: str, month: str = STATEMENT_MONTH, store: str | None = None) -> DataFrame:
    """What a store (by default the one with the most lines) bought and returned on each
    day of a month, with its balance."""
    latest = quality.latest_versions(tables.raw_invoice_lines(spark, data_dir))
    amounts = quality.typed_lines(latest).where("sale_dollars is not null and not isnan(sale_dollars)")
    lines = statements.lay_out_by_store(fresh_store(spark), amounts)
    return statements.store_statement(lines, store or statements.busiest_store(lines, month), month)


def rolling_refresh_next_month(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Refresh a month before the run date, then on the run date, on the same
    tables; per run, the months its gold table holds."""
    last = run_date(spark, as_of)
    return refresh.replay_refreshes(
        fresh_store(spark),
        tables.raw_invoice_lines(spark, data_dir),
        tables.county_regions(spark, data_dir),
        [refresh.month_before(last), last],
    )


# First run date of the monthly replay of the landed history.
REPLAY_FIRST_RUN_DATE = dt.date(2025, 6, 15)


def rolling_refresh_replay(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Replay the monthly refresh from the first replay date through the run
    date; per run, the months its gold table holds."""
    return refresh.replay_refreshes(
        fresh_store(spark),
        tables.raw_invoice_lines(spark, data_dir),
        tables.county_regions(spark, data_dir),
        refresh.monthly_run_dates(REPLAY_FIRST_RUN_DATE, run_date(spark, as_of)),
    )


def export_gold_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export gold as CSV files with a header and read the export back.

    Each export is a new folder; the catalog table ``sales_exports.gold_csv``
    then names it, in place of the earlier one."""
    store = storage.LayerStore(spark)
    path = files.write_csv(gold(spark, data_dir), f"{store.root}/exports/gold_csv")
    store.publish("exports", "gold_csv", path, schemas.GOLD_SCHEMA, "csv", files.CSV_WRITE_OPTIONS)
    return files.read_csv_export(spark, path, schemas.GOLD_SCHEMA)


def warehouse_refresh(
    spark: SparkSession, data_dir: str, table_format: str = "orc", options: dict[str, str] | None = None, as_of=None
) -> DataFrame:
    """Gold after refreshes a month apart, with every layer table kept in the
    given table format."""
    store = storage.LayerStore(spark, prefix=storage.unique_name("run_"), table_format=table_format, options=options)
    last = run_date(spark, as_of)
    raw, lookup = tables.raw_invoice_lines(spark, data_dir), tables.county_regions(spark, data_dir)
    refresh.full_refresh(store, raw, lookup, refresh.month_before(last))
    return refresh.full_refresh(store, raw, lookup, last)


# Liters and revenue per region, year and month: the analyst query run over
# the stored gold table.
REGION_MONTH_ANALYST_SQL = """
SELECT Region,
       year(to_date(sale_date)) AS year,
       month(to_date(sale_date)) AS month,
       CAST(SUM(try_cast(sale_liters AS DECIMAL(38, 2))) AS DOUBLE) AS liters,
       CAST(SUM(try_cast(sale_dollars AS DECIMAL(38, 2))) AS DOUBLE) AS revenue
FROM {gold}
GROUP BY Region, year(to_date(sale_date)), month(to_date(sale_date))
"""


def sql_over_gold(spark: SparkSession, data_dir: str, query: str = REGION_MONTH_ANALYST_SQL) -> DataFrame:
    """Refresh the layers, then answer an analyst's SQL over the stored gold
    table (``{gold}`` in the text names it)."""
    store = fresh_store(spark)
    refresh.full_refresh(
        store,
        tables.raw_invoice_lines(spark, data_dir),
        tables.county_regions(spark, data_dir),
        run_date(spark),
    )
    return sql_access.run_sql(store, query)


# Paged API ---------------------------------------------------------------------------

def page_chain_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each extract request's pages in link order from its first page."""
    chains = api_pages.page_chains(tables.api_pages(spark, data_dir))
    return chains.select("request_id", "hop", "page_no", "url", "fetched")


def api_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract request: completeness, stop page, retries and failures."""
    return api_pages.request_outcomes(tables.api_pages(spark, data_dir))


def land_api_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of complete requests landed as JSON lines, listed back."""
    landed = api_refresh.land_complete_requests(fresh_store(spark), tables.api_pages(spark, data_dir))
    return api_refresh.read_landed(landed)


def parse_api_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of complete requests as the twelve bronze text fields."""
    return api_pages.parsed_records(tables.api_pages(spark, data_dir))


def schema_drift_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON keys of the API records and how often their values are not text."""
    return api_pages.schema_drift(api_pages.chain_records(tables.api_pages(spark, data_dir)))


def bronze_from_api(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze after applying every extract request as a refresh run."""
    store = fresh_store(spark)
    result = api_refresh.bronze_from_api(store, tables.api_pages(spark, data_dir))
    if result is None:
        return spark.createDataFrame([], schemas.BRONZE_SCHEMA)
    return result


def merge_api_into_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-row-per-line silver table after upserting API records."""
    as_of = run_date(spark)
    latest = quality.latest_versions(tables.raw_invoice_lines(spark, data_dir))
    target = api_refresh.clean_records(transforms.project_bronze(latest), as_of)
    return api_refresh.merge_api_into_silver(
        fresh_store(spark), target, tables.api_pages(spark, data_dir), as_of
    )


def extract_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of complete API extracts that never landed, or landed with other values."""
    landed = quality.latest_versions(tables.raw_invoice_lines(spark, data_dir))
    return reconciliation.reconcile(api_refresh.newest_extracted(tables.api_pages(spark, data_dir)), landed)


# Streams -------------------------------------------------------------------------------
#
# Each job reads a landed table as a file stream, runs the streaming query
# until everything available has arrived, and returns the table the stream
# maintains.

def _stream_root(spark: SparkSession, purpose: str) -> str:
    return f"{storage.warehouse_root(spark)}/streams/{storage.unique_name(purpose + '_')}"


def _raw_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_sources.table_stream(spark, data_dir, tables.RAW_INVOICE_LINES, schemas.RAW_SCHEMA)


def streaming_bronze_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land arriving lines into an append-only bronze table."""
    root = _stream_root(spark, "bronze_landing")
    query = stream_landing.start_bronze_landing(
        _raw_stream(spark, data_dir), f"{root}/bronze", f"{root}/_checkpoint"
    )
    stream_sinks.run_available(query)
    return stream_landing.read_landed(spark, f"{root}/bronze")


def streaming_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-row-per-line silver table maintained from arriving lines."""
    query, out = stream_versions.start_line_upsert(
        _raw_stream(spark, data_dir), _stream_root(spark, "silver_upsert")
    )
    stream_sinks.run_available(query)
    return out.silver(spark)


def streaming_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily lines and revenue kept current as lines arrive and are revised."""
    query, out = stream_versions.start_line_upsert(
        _raw_stream(spark, data_dir), _stream_root(spark, "daily_revenue")
    )
    stream_sinks.run_available(query)
    return out.daily_revenue(spark)


def on_time_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue of lines arriving within 30 days of their sale day."""
    query, out = stream_on_time.start_on_time_revenue(
        _raw_stream(spark, data_dir), _stream_root(spark, "on_time")
    )
    stream_sinks.run_available(query)
    return out.daily_revenue(spark)


def streaming_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of each API request, emitted once its page chain completes."""
    pages = stream_sources.table_stream(spark, data_dir, tables.API_PAGES, schemas.API_PAGES_SCHEMA)
    query, out = stream_pages.start_page_ingest(pages, _stream_root(spark, "page_ingest"))
    stream_sinks.run_available(query)
    return out.emitted_records(spark)


# Models and statistics ---------------------------------------------------------------

def category_from_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted category of held-out items from their descriptions."""
    return models.predict_categories(tables.raw_invoice_lines(spark, data_dir))


def store_segments_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores grouped into segments by category mix and size."""
    return models.segment_stores(gold(spark, data_dir))


def regional_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's revenue per region from the monthly history."""
    history = layers.gold_sales(clean_history(spark, data_dir), regions(spark, data_dir))
    monthly = reports.region_month_summary(history.filter(F.col("sale_date").isNotNull()))
    return models.forecast_next_month(monthly, run_date(spark))


def line_amount_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned lines of all history whose price or bottle count is unusual for
    their item and store."""
    return models.amount_anomalies(clean_history(spark, data_dir))


# Single operators over whole tables ----------------------------------------------------
#
# Each of these applies one building block of the refresh to a whole landed
# table, so the block can be run, timed and checked on its own.

def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.raw_invoice_lines(spark, data_dir)


def project_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve bronze source fields of every landed line."""
    return transforms.project_bronze(_raw(spark, data_dir))


def retype_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed line's bronze fields replaced in place by silver's casts."""
    return transforms.retype_columns(transforms.project_bronze(_raw(spark, data_dir)))


def rename_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze fields of every landed line with ``date`` renamed ``sale_date``."""
    return transforms.rename_column(transforms.project_bronze(_raw(spark, data_dir)))


def filter_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed landed lines whose bottles, dollars and liters are above zero."""
    return transforms.filter_positive(quality.typed_lines(_raw(spark, data_dir)))


def filter_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed landed lines whose identifiers and labels are all present."""
    return transforms.filter_required(quality.typed_lines(_raw(spark, data_dir)))


def filter_lookup_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup rows that have a county key."""
    return transforms.filter_lookup_key(tables.county_regions(spark, data_dir))


def filter_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines whose sale day lies in the reporting period."""
    return transforms.filter_period(_raw(spark, data_dir), run_date(spark))


def project_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine gold columns of the period's silver lines."""
    return transforms.project_gold(silver(spark, data_dir))


def join_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned lines of all history with their region attached."""
    return transforms.join_region(
        transforms.project_gold(clean_history(spark, data_dir)), regions(spark, data_dir)
    )


def project_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold columns of the region join of all cleaned history."""
    return transforms.project_joined(join_region(spark, data_dir))


def date_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """First ten characters of every landed date."""
    return _raw(spark, data_dir).select("date", casts.date_prefix("date").alias("date_prefix"))


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale day of every landed date, null when unreadable."""
    return _raw(spark, data_dir).select("date", casts.parse_day("date").alias("sale_day"))


def format_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale day of every landed date written back as ``yyyy-MM-dd``."""
    return _raw(spark, data_dir).select("date", casts.sale_date_text("date").alias("sale_date"))


def cast_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole bottles of every landed line, null when not a plain number."""
    return _raw(spark, data_dir).select(
        "sale_bottles", casts.truncating_int("sale_bottles").alias("bottles")
    )


def cast_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dollars and liters of every landed line read as doubles."""
    return _raw(spark, data_dir).select(
        "sale_dollars", casts.decimal_double("sale_dollars").alias("dollars"),
        "sale_liters", casts.decimal_double("sale_liters").alias("liters"),
    )


def round_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dollars and liters of every landed line rounded half-up to the cent."""
    return _raw(spark, data_dir).select(
        "sale_dollars", casts.rounded_amount("sale_dollars").alias("dollars"),
        "sale_liters", casts.rounded_amount("sale_liters").alias("liters"),
    )


def cast_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight identifier and label columns of every landed line as text."""
    raw = _raw(spark, data_dir)
    return raw.select(*[casts.as_text(c).alias(c) for c in schemas.REQUIRED_COLUMNS])


def period_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """First day of the reporting period of every request's run date."""
    return period_bounds(spark, data_dir).select("as_of", "period_start")


def period_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last day of the reporting period of every request's run date."""
    return period_bounds(spark, data_dir).select("as_of", "period_end")


# Sources and sinks ------------------------------------------------------------------

def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed lines read from Parquet."""
    return files.scan_parquet(spark, tables.table_path(data_dir, tables.RAW_INVOICE_LINES))


def sink_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze written to a fresh Parquet version folder and read back."""
    folder = f"{storage.warehouse_root(spark)}/parquet/{storage.unique_name('bronze_')}"
    return files.scan_parquet(spark, files.write_parquet(bronze(spark, data_dir), folder))


def sink_layer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze stored as a layer table and read back by name."""
    store = fresh_store(spark)
    store.write(storage.BRONZE, storage.SALES_TABLE, bronze(spark, data_dir))
    return store.read(storage.BRONZE, storage.SALES_TABLE)


def scan_layer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver and the lookup read from stored layer tables after a refresh."""
    store = fresh_store(spark)
    refresh.full_refresh(store, _raw(spark, data_dir), tables.county_regions(spark, data_dir), run_date(spark))
    return store.read(storage.SILVER, storage.SALES_TABLE)


def sink_raw_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of complete API requests landed as JSON lines, read back as text."""
    records = api_pages.chain_records(tables.api_pages(spark, data_dir))
    folder = f"{storage.warehouse_root(spark)}/landing/{storage.unique_name('records_')}"
    path = files.write_json_lines(records.select(F.col("record").alias("value")), folder)
    return spark.read.text(path)


def scan_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed JSON-line records read with the explicit twelve-field text schema."""
    records = api_pages.chain_records(tables.api_pages(spark, data_dir))
    folder = f"{storage.warehouse_root(spark)}/landing/{storage.unique_name('records_')}"
    path = files.write_json_lines(records.select(F.col("record").alias("value")), folder)
    return files.scan_json(spark, path)


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lookup exported as CSV and read back with a header, all text."""
    folder = f"{storage.warehouse_root(spark)}/exports/{storage.unique_name('regions_csv_')}"
    path = files.write_csv(tables.county_regions(spark, data_dir), folder)
    return files.scan_csv(spark, path)
