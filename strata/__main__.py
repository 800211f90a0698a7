"""Command line: run one job of the warehouse and show or store its result.

    python -m strata warehouse_refresh --data /lake/raw
    python -m strata report_customers --data /lake/raw --as-of 2025-01-01 --output /lake/out/report
    python -m strata --list
"""

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from strata import jobs


def job_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and f.__module__ == jobs.__name__ and not n.startswith("_"))


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="strata", description="Run a job of the sales warehouse.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("--data", help="folder holding the raw tables (or landed CSV files)")
    parser.add_argument("--as-of", help="reference date for ages and recency (yyyy-MM-dd)")
    parser.add_argument("--output", help="write the result as Parquet to this folder instead of showing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to show (default 20)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in job_names():
            print(f"{name:32s} {(getattr(jobs, name).__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}")
    fn = getattr(jobs, args.job)
    kwargs = {"as_of": args.as_of} if args.as_of and "as_of" in inspect.signature(fn).parameters else {}
    spark = SparkSession.builder.appName(f"strata-{args.job}").getOrCreate()
    result = fn(spark, args.data, **kwargs)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
