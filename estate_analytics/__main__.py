"""Run one job from the command line and write (or show) its result.

    spark-submit --py-files estate_analytics.zip estate_analytics/__main__.py \\
        below_district_ppm /data/agency --out /data/reports/below_district_ppm

    python -m estate_analytics count_by_floor /data/agency --show 20
    python -m estate_analytics --list

The job runs with its default parameters over the tables in the input folder;
``--out`` writes the result as Parquet to a new location, ``--show`` prints
the first rows.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from estate_analytics import jobs


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if list(inspect.signature(fn).parameters) == ["spark", "path"]
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="estate_analytics", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", help="job name, e.g. below_district_ppm")
    parser.add_argument("path", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result as Parquet to this new location")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)

    known = available_jobs()
    if args.list:
        print("\n".join(sorted(known)))
        return 0
    if not args.job or not args.path:
        parser.error("a job name and an input folder are required")
    if args.job not in known:
        parser.error(f"unknown job {args.job!r}; use --list")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"estate_analytics {args.job}").getOrCreate()
    result = known[args.job](spark, args.path)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        print(result.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
