"""Run one job from the command line.

    python -m campus_analytics <job> <tables_dir> [--out PATH] [--format parquet|csv|show]

The job's result is shown, or written to PATH (Parquet by default). Spark
settings come from spark-submit or the environment as usual.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from campus_analytics import jobs


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> None:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="campus_analytics", description="Run an academic-records job.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("tables_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "show"])
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"campus-analytics-{args.job}").getOrCreate()
    result = known[args.job](spark, args.tables_dir)
    if args.format == "show" or not args.out:
        result.show(50, truncate=False)
    elif args.format == "csv":
        result.write.mode("errorifexists").option("header", "true").csv(args.out)
    else:
        result.write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
