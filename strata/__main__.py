"""Run one job from the command line.

    python -m strata <job> <base_dir> [--show N] [--out PATH] [--at TIME] [--as-of DATE]
                           [--run-id ID] [--catalog]

``base_dir`` holds the landed feeds (``<base_dir>/<feed>.parquet``).  The
result is shown (``--show``, default 20 rows) or written as Parquet to
``--out``.  ``python -m strata --list`` names every job.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyspark.sql import SparkSession

from strata.plans import jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m strata", description="Run one strata job.")
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("base_dir", nargs="?", help="folder holding the landed feeds")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--out", help="write the result as Parquet to this folder instead of showing it")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--at", help="pin the run clock (ISO time) for jobs that stamp rows")
    parser.add_argument("--run-id", help="run id of a stopped full refresh to complete")
    parser.add_argument("--as-of", help="run date of the rate jobs: a date, or today")
    parser.add_argument("--catalog", action="store_true", help="keep written tables in the catalog under their names")
    args = parser.parse_args(argv)

    available = jobs()
    if args.list:
        print("\n".join(sorted(available)))
        return 0
    if not args.job or not args.base_dir:
        parser.error("a job and a base_dir are required")
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see --list")

    job = available[args.job]
    accepted = inspect.signature(job).parameters
    options = {}
    if args.at:
        if "at" not in accepted:
            parser.error(f"{args.job} takes no pinned clock")
        options["at"] = dt.datetime.fromisoformat(args.at)
    if args.run_id:
        if "run_id" not in accepted:
            parser.error(f"{args.job} takes no run id")
        options["run_id"] = args.run_id
    if args.as_of:
        if "as_of" not in accepted:
            parser.error(f"{args.job} takes no run date")
        options["as_of"] = None if args.as_of == "today" else dt.date.fromisoformat(args.as_of)

    spark = SparkSession.builder.appName(f"strata-{args.job}").getOrCreate()
    if args.catalog:
        spark.conf.set("spark.strata.catalog", "true")
    result = job(spark, args.base_dir, **options)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
