"""Refreshing the curated zone and running the report set over it."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campus_analytics.concurrency import run_concurrently
from campus_analytics.operators import reports
from campus_analytics.sources.curated_zone import export_report, register_tables, write_curated
from campus_analytics.sources.tables import distinct_records

CURATED_TABLES = ("courses", "students", "subjects", "enrolments", "activities")


def merge_sources(*sources: DataFrame) -> DataFrame:
    """Union of a table's sources, one row per distinct record."""
    return reduce(lambda a, b: a.unionByName(b), [distinct_records(s) for s in sources]).distinct()


def refresh_curated_tables(
    spark: SparkSession, sources: dict[str, list[DataFrame]], curated_root: str
) -> DataFrame:
    """Write each curated table as a full snapshot and register it for SQL.

    ``sources`` maps a curated table name to the DataFrames it is built from.
    Returns one row per table with its row count, read from the snapshot.
    """
    counts = []
    write_curated({table: merge_sources(*parts) for table, parts in sources.items()}, curated_root)
    frames = register_tables(spark, curated_root, list(sources))
    for table, df in frames.items():
        counts.append(df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(table).alias("table"), "rows"))
    return reduce(DataFrame.unionByName, counts)


REPORTS = (
    "student_count",
    "unique_student_count",
    "pass_rate_by_course",
    "completion_years_by_course",
    "subjects_highest_failure_rate",
    "subjects_lowest_failure_rate",
    "grade_levels_by_age_band",
    "top_students",
    "failures_by_attendance",
    "failures_by_grade",
    "courses_most_passes",
    "courses_fewest_passes",
    "subjects_most_above_mean",
    "subjects_least_above_mean",
    "subjects_most_below_mean",
    "subjects_least_below_mean",
)


def build_reports(students: DataFrame, enrolments: DataFrame, activities: DataFrame, as_of: dt.date, mean: float | None) -> dict[str, DataFrame]:
    return {
        "student_count": reports.student_count(students),
        "unique_student_count": reports.unique_student_count(students),
        "pass_rate_by_course": reports.pass_rate_by_course(enrolments),
        "completion_years_by_course": reports.completion_years_by_course(students),
        "subjects_highest_failure_rate": reports.subjects_highest_failure_rate(enrolments),
        "subjects_lowest_failure_rate": reports.subjects_lowest_failure_rate(enrolments),
        "grade_levels_by_age_band": reports.grade_levels_by_age_band(students, activities, as_of, mean),
        "top_students": reports.top_students(enrolments),
        "failures_by_attendance": reports.failures_by_attendance(enrolments),
        "failures_by_grade": reports.failures_by_grade(enrolments),
        "courses_most_passes": reports.courses_most_passes(enrolments),
        "courses_fewest_passes": reports.courses_fewest_passes(enrolments),
        "subjects_most_above_mean": reports.subjects_most_above_mean(activities, mean),
        "subjects_least_above_mean": reports.subjects_least_above_mean(activities, mean),
        "subjects_most_below_mean": reports.subjects_most_below_mean(activities, mean),
        "subjects_least_below_mean": reports.subjects_least_below_mean(activities, mean),
    }


def run_all_reports(
    spark: SparkSession,
    students: DataFrame,
    enrolments: DataFrame,
    activities: DataFrame,
    export_root: str,
    as_of: dt.date,
    export_threads: int = 4,
) -> DataFrame:
    """Run the sixteen reports and export each as one headed CSV in its row order.

    The overall activity mean and the totals that several reports rank are
    computed once and shared. Reports are small, so their export jobs are
    submitted from a few driver threads at once and share the cluster instead
    of queueing one behind another. Returns one row per report with its row
    count, read back from the exported file.
    """
    for name, df in (("students", students), ("enrolments", enrolments), ("activities", activities)):
        df.createOrReplaceTempView(name)
    mean = activities.agg(F.avg("Nota_Obtida")).first()[0]
    built = build_reports(students, enrolments, activities, as_of, mean)
    paths = {name: f"{export_root.rstrip('/')}/{name}" for name in REPORTS}
    # Eight reports only rank the rows of these three, one per subject or course. Spark recognises them in their plans.
    shared = [
        df.persist()
        for df in (
            reports.failure_rate_by_subject(enrolments),
            reports.passes_by_course(enrolments),
            reports.score_shares_by_subject(activities, mean),
        )
    ]
    try:
        run_concurrently(
            [lambda name=name: export_report(built[name], paths[name]) for name in REPORTS], export_threads
        )
    finally:
        for df in shared:
            df.unpersist()
    counts = []
    for name in REPORTS:
        back = spark.read.schema(built[name].schema).option("header", "true").csv(paths[name])
        counts.append(back.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report"), "rows"))
    return reduce(DataFrame.unionByName, counts)
