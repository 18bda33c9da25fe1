"""Run one job from the command line.

    python -m shoplens list
    python -m shoplens run top_purchased_brands /data/shop --show 10
    python -m shoplens run daily_revenue /data/shop --output /data/out/daily_revenue

With ``spark-submit``, pass this module's file and the same arguments. The session comes
from ``SparkSession.builder.getOrCreate()``, so the cluster settings of the launcher
apply. ``--output`` writes the result as Parquet into a folder that must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from shoplens import jobs
from shoplens.plans import (
    approximate,
    basics,
    breakdowns,
    customers,
    journeys,
    patterns,
    predictions,
    quality,
    reports,
    sequences,
    timing,
)

ANALYSES = (reports, breakdowns, journeys, customers, predictions, quality, approximate, basics, patterns, sequences, timing)


def available_jobs() -> dict[str, object]:
    """Public functions of ``shoplens.jobs`` that take ``(spark, data_dir)``."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "data_dir"]:
            found[name] = fn
    return found


def describe(name: str, fn: object) -> str:
    """First line of the job's docstring, or of the analysis of the same name."""
    doc = inspect.getdoc(fn)
    if not doc:
        for module in ANALYSES:
            analysis = getattr(module, name, None)
            if analysis is not None and inspect.getdoc(analysis):
                doc = inspect.getdoc(analysis)
                break
    return (doc or "").split("\n")[0]


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shoplens", description="Run a shoplens job over a folder of tables.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir", help="folder holding <table>.parquet")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    run.add_argument("--output", help="new folder to write the result to, as Parquet")
    args = parser.parse_args(argv)

    registry = available_jobs()
    if args.command == "list":
        for name, fn in sorted(registry.items()):
            print(f"{name}\t{describe(name, fn)}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'python -m shoplens list'")
    spark = SparkSession.builder.appName(f"shoplens {args.job}").getOrCreate()
    result = registry[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.output and not args.show:
        print(f"{args.job}: {result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
