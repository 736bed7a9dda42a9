"""Run one cycle on a data lake: ingest, curated refresh and reports.

    python -m campus_analytics.cycle <topic_log> <lake> [--course-list PATH] [--as-of YYYY-MM-DD]

Schedule it as often as reports are wanted; each run lands only new messages.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from campus_analytics.plans.lake import run_cycle


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="campus_analytics.cycle", description="Run one cycle on a data lake.")
    parser.add_argument("topic_log", help="folder of Parquet message files")
    parser.add_argument("lake", help="folder kept between cycles")
    parser.add_argument("--course-list", help="new course list, as Parquet")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, default=dt.date.today(), help="reporting date (today)")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("campus-analytics-cycle").getOrCreate()
    courses = spark.read.parquet(args.course_list) if args.course_list else None
    run_cycle(spark, args.topic_log, args.lake, args.as_of, courses).show(truncate=False)


if __name__ == "__main__":
    main()
