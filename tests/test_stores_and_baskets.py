"""Item pairs, store versions and other table formats against reference SQL."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, duck_connection, scale_dir

from ledgerlake import jobs
from ledgerlake.operators.baskets_sql import ITEMS_BOUGHT_TOGETHER_SQL
from ledgerlake.operators.store_versions_sql import STORE_HISTORY_SQL
from ledgerlake.plans.layers_sql import GOLD_SALES_SQL

CASES = {
    "items_bought_together": ITEMS_BOUGHT_TOGETHER_SQL,
    "store_history": STORE_HISTORY_SQL,
    "warehouse_refresh": GOLD_SALES_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", CASES)
def test_job_matches_sql(spark, job, scale):
    folder = scale_dir(scale)
    want = duck_connection(folder).execute(CASES[job]).fetchall()
    assert_same_rows(getattr(jobs, job)(spark, folder), want)


def test_next_export_takes_the_place_of_the_earlier_one(spark, sf0001):
    from ledgerlake.plans import storage

    jobs.export_gold_csv(spark, sf0001)
    store = storage.LayerStore(spark)
    first = store.location("exports", "gold_csv")
    rows = jobs.export_gold_csv(spark, sf0001).count()
    assert store.location("exports", "gold_csv") != first
    assert store.read("exports", "gold_csv").count() == rows
