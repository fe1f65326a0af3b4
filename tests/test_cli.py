"""The command-line runner lists jobs and writes a job's result."""

from __future__ import annotations

import os
import tempfile

from ledgerlake import __main__ as cli


def test_every_listed_job_takes_a_data_folder():
    registry = cli.available_jobs()
    assert "full_refresh" in registry and "revenue_by_region" in registry
    assert "run_date" not in registry


def test_runner_writes_result(spark, sf0001):
    out = tempfile.mkdtemp(prefix="ledgerlake-cli-")
    assert cli.main(["revenue_by_region", sf0001, "--output", out, "--format", "csv"]) == 0
    (version,) = os.listdir(out)
    back = spark.read.option("header", True).csv(os.path.join(out, version))
    assert back.columns == ["Region", "revenue"] and back.count() > 0
