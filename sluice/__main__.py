"""Run a job from the command line.

    python -m sluice JOB ROOT [--out PATH] [--show N]

JOB is a job name from ``sluice.plans`` (``daily_op_summary``, ``ingest_op_log``,
``infer_schema``, ...) and ROOT the folder holding ``<table>.parquet`` inputs.
With ``--out`` the result is written there as Parquet; otherwise the first rows
are shown.  ``python -m sluice --list`` lists the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from sluice.plans import (change_jobs, document_jobs, ingest_jobs, keyed_jobs, routing_jobs, rule_jobs,
                          table_jobs)

MODULES = [ingest_jobs, routing_jobs, change_jobs, keyed_jobs, document_jobs, table_jobs, rule_jobs]


def jobs() -> dict:
    """Public functions of the job modules taking ``(spark, root)``."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "root"]:
                found[name.removesuffix("_job")] = fn
    return dict(sorted(found.items()))


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m sluice", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in available.items():
            print(f"{name:28s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in available or not args.root:
        parser.error(f"unknown job {args.job!r} or missing ROOT; see --list")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"sluice-{args.job}").getOrCreate()
    result = available[args.job](spark, args.root)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
