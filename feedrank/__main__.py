"""Run one job from the command line and write its result as Parquet.

    python -m feedrank --list
    python -m feedrank rerank_search_results /data/tables /data/out/ranked
    spark-submit --py-files feedrank.zip feedrank/__main__.py rerank_search_results <tables> <output>
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from feedrank.jobs import available


def main(argv: list[str] | None = None) -> int:
    jobs = available()
    parser = argparse.ArgumentParser(prog="feedrank", description="Run a feedrank job over a tables folder.")
    parser.add_argument("job", nargs="?", choices=sorted(jobs), help="job to run")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", nargs="?", help="folder to write the result to (Parquet); omit to print a sample")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name, fn in sorted(jobs.items()):
            summary = (fn.__doc__ or "").strip().splitlines()[0] if fn.__doc__ else ""
            print(f"{name:36s} {summary}")
        return 0
    if not args.tables:
        parser.error("the tables folder is required")
    spark = SparkSession.builder.appName(f"feedrank-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.tables)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(20, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
