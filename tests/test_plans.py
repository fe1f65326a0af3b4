"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io

from ledgerlake import jobs
from ledgerlake.operators import quality
from ledgerlake.plans import layers
from ledgerlake.sources import tables


def plan(df, mode="formatted") -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode)
    return buffer.getvalue()


def test_gold_broadcasts_the_lookup(spark, sf001):
    text = plan(jobs.gold(spark, sf001))
    assert "BroadcastHashJoin LeftOuter" in text
    assert "SortMergeJoin" not in text


def test_silver_runs_without_a_shuffle(spark, sf001):
    text = plan(jobs.silver(spark, sf001))
    assert "Exchange" not in text


def test_layers_use_no_python(spark, sf001):
    for df in (jobs.bronze(spark, sf001), jobs.silver(spark, sf001), jobs.gold(spark, sf001)):
        text = plan(df)
        assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_scan_prunes_columns_and_pushes_filters(spark, sf001):
    text = plan(jobs.silver(spark, sf001))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")][0]
    assert "IsNotNull(invoice_line_no)" in pushed and "IsNotNull(im_desc)" in pushed
    assert "GreaterThanOrEqual(date,2026-02-01)" in pushed and "LessThan(date,2026-07-01)" in pushed
    read_schema = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    assert "vendor_name" not in read_schema and "fetched_at" not in read_schema


def test_text_is_matched_once_to_filter_and_once_to_type_it(spark, sf001):
    def matches(df) -> int:
        # The scan lists the filters above it once more.
        steps = [line for line in plan(df, "simple").splitlines() if "FileScan" not in line]
        return sum(line.count("RLIKE") + line.count("regexp_extract") for line in steps)

    assert matches(jobs.bronze(spark, sf001)) == 1
    # The sale day is only typed; each of the three measures is also filtered by.
    assert matches(layers.silver_sales(tables.raw_invoice_lines(spark, sf001))) == 7


def test_totals_aggregate_partially_before_the_shuffle(spark, sf001):
    text = plan(jobs.total_revenue(spark, sf001))
    assert "partial_try_sum" in text
    assert text.index("partial_try_sum") > text.index("Exchange")


def test_latest_versions_pre_aggregate_before_the_shuffle(spark, sf001):
    text = plan(quality.latest_versions(tables.raw_invoice_lines(spark, sf001)))
    assert "partial_max" in text and "Window" not in text


def test_lines_landed_once_are_not_shuffled_for_their_latest_version(spark, sf001):
    text = plan(quality.latest_versions(tables.raw_invoice_lines(spark, sf001)), "simple")
    once = text[text.index("LeftAnti"):text.index("LeftSemi")]
    assert "BroadcastHashJoin" in next(line for line in text.splitlines() if "LeftAnti" in line)
    assert "Exchange hashpartitioning" not in once.split("SortAggregate")[0]


def test_duplicate_lines_shuffle_digests_instead_of_rows(spark, sf001):
    text = plan(quality.duplicate_invoice_lines(tables.raw_invoice_lines(spark, sf001)), "simple")
    shuffles = [line for line in text.splitlines() if "Exchange hashpartitioning" in line]
    assert len(shuffles) == 2 and not any("vendor_name" in line for line in shuffles)


def test_anomalies_compare_stored_lines_instead_of_typing_them_again(spark, sf001):
    text = plan(jobs.line_amount_anomalies(spark, sf001))
    assert "raw_invoice_lines" not in text


def test_top_k_needs_no_full_sort(spark, sf001):
    text = plan(jobs.top_categories(spark, sf001))
    assert "TakeOrderedAndProject" in text
