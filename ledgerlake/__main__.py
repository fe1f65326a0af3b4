"""Run one job from the command line and store or show its result.

    python -m ledgerlake revenue_by_region /data/landed
    python -m ledgerlake full_refresh /data/landed --as-of 2026-07-15
    python -m ledgerlake gold_sales /data/landed --output /data/out/gold --format parquet
    python -m ledgerlake --list

Without ``--output`` the first rows are printed.  ``--cluster`` applies
:data:`ledgerlake.session.CLUSTER_SETTINGS` to the session.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from ledgerlake import jobs, session
from ledgerlake.plans.storage import unique_name


def available_jobs() -> dict:
    """Public job functions of :mod:`ledgerlake.jobs` taking (spark, data_dir)."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if not name.startswith("_") and fn.__module__ == jobs.__name__ and params[:2] == ["spark", "data_dir"]:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerlake", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the landed tables")
    parser.add_argument("--as-of", help="run date, yyyy-MM-dd")
    parser.add_argument("--output", help="folder to write the result to (a new version folder inside it)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--cluster", action="store_true", help="apply the cluster session settings")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    registry = available_jobs()
    if args.list:
        lines = [f"{name:34s} {(fn.__doc__ or '').strip().splitlines()[0]}" for name, fn in sorted(registry.items())]
        sys.stdout.write("\n".join(lines) + "\n")
        return 0
    if args.job not in registry or not args.data_dir:
        parser.error("give a job from --list and a data folder")

    builder = SparkSession.builder.appName(f"ledgerlake-{args.job}").config("spark.ui.enabled", "false")
    if args.cluster:
        builder = session.with_cluster_settings(builder)
    spark = builder.getOrCreate()
    if args.as_of:
        spark.conf.set(jobs.RUN_DATE_SETTING, args.as_of)
    result = registry[args.job](spark, args.data_dir)
    if args.output:
        path = f"{args.output.rstrip('/')}/{unique_name('v')}"
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.format(args.format).save(path)
        print(path)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
