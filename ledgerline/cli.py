"""Run one job from the command line, e.g. with spark-submit:

    spark-submit ledgerline/cli.py warehouse_load --data s3://bucket/landing --out s3://bucket/results/load
    spark-submit ledgerline/cli.py --list

``--data`` is the folder holding the landed ``<table>.parquet`` inputs. The
job's result is written as Parquet to ``--out`` (or shown with ``--show N``).
Jobs that keep tables keep them under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from pathlib import Path

if __package__ in (None, ""):
    sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from ledgerline.plans import (
    backfill,
    buyouts,
    consolidation,
    dashboards,
    forecasting,
    hiring_funnel,
    item_sales,
    leftovers,
    marts,
    orders,
    profiling,
    recruiting,
    reports,
    sales_analysis,
    staging,
    stock_transfers,
    vendor_a,
    vendor_b,
    warehouse,
)
from ledgerline.streaming import jobs as streams

MODULES = [
    warehouse, marts, dashboards, reports, staging, consolidation, leftovers,
    vendor_a, vendor_b, recruiting, orders, forecasting, streams,
    backfill, buyouts, hiring_funnel, item_sales, profiling, sales_analysis, stock_transfers,
]


def jobs() -> dict:
    """Every ``run_<name>(spark, data_dir)`` of the plan and stream modules, by name."""
    found = {}
    for module in MODULES:
        for attr, fn in inspect.getmembers(module, inspect.isfunction):
            if attr.startswith("run_") and fn.__module__ == module.__name__:
                found[attr[len("run_"):]] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Run one ledgerline job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("--data", help="folder holding the landed <table>.parquet inputs")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print the first N result rows")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            doc = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:36s} {doc}")
        return 0
    if args.job not in registry or not args.data:
        parser.error("give a known job name and --data")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"ledgerline-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.data)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
