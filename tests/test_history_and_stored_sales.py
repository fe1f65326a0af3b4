"""Repaired lines, reports on all history and other forms of stored sales, against
reference SQL and plain Python."""

from __future__ import annotations

import datetime as dt
import re
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck_connection, scale_dir
from ledgerlake import jobs
from ledgerlake.functions.casts import iso_day_text
from ledgerlake.operators import history_sql, near_text, ordering, repairs, spans
from ledgerlake.plans import incremental, layers, releases, statements, storage
from ledgerlake.plans import stored_sales_sql as stored
from ledgerlake.sources import tables
from ledgerlake.sources.schemas import SILVER_COLUMNS

CASES = {
    "recovered_sales": history_sql.RECOVERED_SALES_SQL,
    "distinct_counts_by_span": history_sql.DISTINCT_COUNTS_BY_SPAN_SQL,
    "reorder_due": history_sql.REORDER_DUE_SQL,
    "incremental_refresh": stored.INCREMENTAL_REFRESH_SQL,
    "manual_lines_into_gold": stored.MANUAL_LINES_INTO_GOLD_SQL,
    "star_schema": stored.STAR_SCHEMA_SQL,
    "store_statement": stored.STORE_STATEMENT_SQL,
}


@pytest.fixture()
def store(spark):
    return storage.LayerStore(spark, root=tempfile.mkdtemp(prefix="ledgerlake-store-"), prefix=storage.unique_name("t_"))


@pytest.fixture(scope="module")
def sources(spark, sf0001):
    return tables.raw_invoice_lines(spark, sf0001), tables.county_regions(spark, sf0001)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", CASES)
def test_job_matches_sql(spark, job, scale):
    folder = scale_dir(scale)
    found = duck_connection(folder).execute(CASES[job])
    names = [column[0] for column in found.description]
    assert_same_rows(getattr(jobs, job)(spark, folder), found.fetchall(), names)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_arrivals_touch_only_their_days(spark, sources, store):
    raw, lookup = sources
    gold = incremental.gold_by_day(store)
    start = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
    incremental.take_arrivals(gold, raw, lookup, "2026-07-15", until=start)
    before = gold.parts()
    # A run that stops after it wrote its rows changes nothing, and can be repeated.
    index, gold.index.save = gold.index, None
    with pytest.raises(TypeError):
        incremental.take_arrivals(gold, raw, lookup, "2026-07-15")
    del index.save
    assert gold.parts() == before
    changed = {row["sale_date"]: row for row in incremental.take_arrivals(gold, raw, lookup, "2026-07-15").collect()}
    after = gold.parts()
    assert changed and {day for day in after if after[day] != before.get(day)} == set(changed)
    assert len(changed) < len(after)
    assert_same_rows(gold.read(), rows(layers.gold_from_raw(raw, lookup, "2026-07-15")))
    assert incremental.take_arrivals(gold, raw, lookup, "2026-07-15").count() == 0
    assert gold.parts() == after
    # The next month's period is built anew.
    incremental.take_arrivals(gold, raw, lookup, "2026-06-15")
    assert_same_rows(gold.read(), rows(layers.gold_from_raw(raw, lookup, "2026-06-15")))


def test_readers_meet_the_layers_of_one_run(spark, sources, store):
    raw, lookup = sources
    runs = releases.Releases(spark, root=store.root)
    assert not runs.current().exists(storage.GOLD, storage.GOLD_TABLE)
    reader = releases.refresh_all_layers(runs, raw, lookup, "2026-06-15")
    first = {layer: rows(reader.read(layer, storage.SALES_TABLE)) for layer in (storage.BRONZE, storage.SILVER)}
    run = runs.start()
    bronze = run.write(storage.BRONZE, storage.SALES_TABLE, layers.bronze_sales(raw, "2026-07-15"))
    run.write(storage.SILVER, storage.SALES_TABLE, layers.silver_sales(bronze))
    for layer, want in first.items():  # the run ended before gold
        assert_same_rows(runs.current().read(layer, storage.SALES_TABLE), want)
    releases.refresh_all_layers(runs, raw, lookup, "2026-07-15")
    assert_same_rows(reader.read(storage.BRONZE, storage.SALES_TABLE), first[storage.BRONZE])
    runs.current().create_views()
    assert_same_rows(spark.sql("SELECT * FROM gold_regional_invoice_lines"), rows(layers.gold_from_raw(raw, lookup, "2026-07-15")))


def test_repaired_texts(spark):
    # Made-up texts, most of them not to be repaired.
    days = {"03/11/2026": "2026-03-11", "03/11/2026 x": "2026-03-11", "3/11/2026": "3/11/2026", "2026-03-11T00": "2026-03-11T00", None: None}
    df = spark.createDataFrame([(d,) for d in days], "d string")
    assert [r[0] for r in df.select(iso_day_text("d")).collect()] == list(days.values())
    amounts = {"$1,234.50": "1234.50", "1,234,567": "1234567", "12,34.5": "12,34.5", "$$5": "$5", "1234,567": "1234,567", "7": "7", "-$1,000": "-1000", None: None}
    df = spark.createDataFrame([(a,) for a in amounts], "a string")
    assert [r[0] for r in df.select(repairs.plain_amount_text("a")).collect()] == list(amounts.values())


def test_distinct_counts_of_any_days(spark):
    # Made-up values that come back after breaks.
    lines = [(f"s{i * j % 5}", f"2026-03-{1 + i * 7 % 28:02d}") for i in range(40) for j in range(3)]
    pairs = spans.day_pairs(spark.createDataFrame(lines, "store string, sale_date string"), {"stores": "store"}).cache()
    asked = [(dt.date(2026, 3, a), dt.date(2026, 3, b)) for a in (1, 8, 15) for b in (15, 20, 31)]
    found = spans.distinct_in_spans(pairs, spark.createDataFrame(asked, "first_day date, last_day date"), {"stores": "store"})
    assert_same_rows(found, [(a, b, len({s for s, day in lines if str(a) <= day <= str(b)})) for a, b in asked])


def test_only_rows_up_to_the_cut_are_sorted(spark, sources):
    bronze = layers.bronze_sales(sources[0], "2026-07-15")
    day, total = F.substring("date", 1, 10), bronze.count()
    for n in (1, 100, total, total + 5):
        kept = ordering.up_to_row(bronze, day, n)
        days = Counter(row[0] for row in bronze.select(day).collect())
        last, so_far = None, 0
        for last in sorted(days):
            so_far += days[last]
            if so_far >= n:
                break
        assert kept.count() == so_far and kept.select(F.max(day)).first()[0] == last
    whole = jobs.sorted_extract(spark, scale_dir("sf0.001")).where("row_no <= 150")
    assert_same_rows(jobs.capped_extract(spark, scale_dir("sf0.001"), 150), rows(whole))


def one_edit(a: str, b: str) -> bool:
    if a == b:
        return True
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(b) - len(a) <= 1 and a[at + (len(a) == len(b)) :] == b[at + 1 :]


def test_texts_within_one_edit(spark):
    texts = ["", "a", "b", "ab", "ba", "abc", "abcd", "acbd", "añejo", "anejo", "aejo", "日本", "日", "aab", "aabb", "abab", "x" * 300, "x" * 299, "x" * 298]
    table = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, a int")
    found = near_text.within_one_edit(table, table.withColumnRenamed("a", "b"), [])
    want = [(i, j, int(s != t)) for i, s in enumerate(texts) for j, t in enumerate(texts) if one_edit(s, t)]
    assert_same_rows(found, want)


def test_catalog_doubles(spark, sf0001):
    usual = defaultdict(lambda: (Counter(), Counter()))
    for item, text, size in tables.raw_invoice_lines(spark, sf0001).select("itemno", "im_desc", "bottle_volume_ml").collect():
        if item is not None:
            usual[item][0].update([text] if text is not None else [])
            usual[item][1].update([size] if size is not None else [])
    items = [(item, *(min(c, key=lambda v: (-c[v], v)) if c else None for c in both)) for item, both in usual.items()]
    named = [(i, t, s, re.sub(r"\s+", " ", t).strip(" ").upper()) for i, t, s in items if t and s is not None and t.strip()]
    want = [
        (a, b, int(x != y), s, t) for a, s, size, x in named for b, t, other, y in named if a < b and size == other and one_edit(x, y)
    ]
    assert want
    assert_same_rows(jobs.item_catalog_doubles(spark, sf0001), want, ["item_a", "item_b", "edits", "description_a", "description_b"])


def test_extract_reconciliation(spark, sf0001):
    newest = {}
    order = ["as_of", "request_id", "page_no", "record_index"]
    outcomes = {r["request_id"]: r["as_of"] for r in jobs.api_request_outcomes(spark, sf0001).collect()}
    typed = layers.typed_sales(jobs.parse_api_records(spark, sf0001), keep=order[1:])
    for row in typed.where("invoice_line_no is not null").collect():
        key = (outcomes[row["request_id"]], *(row[c] for c in order[1:]))
        newest[row[0]] = max(newest.get(row[0], ((dt.date.min,), None)), (key, row), key=lambda pair: pair[0])
    landed = {row[0]: row for row in layers.typed_sales(jobs.latest_line_versions(spark, sf0001).drop("fetched_at")).collect()}
    want = []
    for number, (_, row) in newest.items():
        other = landed.get(number)
        differ = [c for c in SILVER_COLUMNS if other and str(row[c]) != str(other[c])]
        if not other or differ:
            want.append((number, row["request_id"], "differs" if other else "missing", ",".join(differ) if other else None))
    found = jobs.extract_reconciliation(spark, sf0001)
    assert found.columns == ["invoice_line_no", "request_id", "outcome", "differing_fields"]
    assert want
    assert_same_rows(found.withColumn("differing_fields", F.array_join("differing_fields", ",")), want)


def test_a_statement_reads_few_files(spark, store):
    import pyarrow.parquet as pq

    # Made-up sales of 400 stores in two months, one of which has a third of all lines.
    n = F.col("id")
    lines = spark.range(60_000).select(
        F.when(n % 3 == 0, "s100").otherwise(F.concat(F.lit("s"), 200 + n % 400)).alias("store"),
        F.concat(F.lit("2026-0"), 4 + n % 2, F.lit("-"), 10 + n % 19).alias("sale_date"), (n % 50 - 10).cast("double").alias("sale_dollars"),
    )
    stored_lines = statements.lay_out_by_store(store, lines, ranges=16)
    want = lines.where("store = 's333' and sale_date like '2026-05%'")
    found = statements.store_statement(stored_lines, "s333", "2026-05").collect()
    assert sum(r["lines"] for r in found) == want.count() > 0
    files = [f.removeprefix("file://") for f in stored_lines.inputFiles()]
    holding = 0
    for file in files:
        meta = pq.ParquetFile(file).metadata.row_group(0)
        store_range = next(meta.column(i).statistics for i in range(meta.num_columns) if meta.column(i).path_in_schema == "store")
        holding += "sale_month=2026-05" in file and store_range.min <= "s333" <= store_range.max
    assert 1 <= holding <= 2 < len(files)
