"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

A job reads the Parquet tables it needs from ``tables_dir`` (one
``<table>.parquet`` per table), applies the record identity of
``sources.tables`` and runs one operator. Jobs that write (landing,
checkpoints, curated snapshots, exports) do so in a fresh run folder under the
session's shared checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campus_analytics.operators import (
    audits,
    joins,
    normalize,
    planning,
    prediction,
    reports,
    routing,
    rules,
    sketches,
    students,
    subjects,
    summaries,
    windows,
)
from campus_analytics.plans import curate, erasure, lake, publish, recovery
from campus_analytics.schemas import KINDS, TABLE_OF_KIND
from campus_analytics.sources.curated_zone import read_curated, write_curated
from campus_analytics.sources.tables import curated, distinct_records, read_table, table_path
from campus_analytics.sources.topic import decode_messages, either_file_or_folder, in_small_parts, read_topic, stream_topic
from campus_analytics.streaming import ingest, live
from campus_analytics.workspace import new_run_dir

# Reporting date of the delivered tables: the end of their landing window.
REPORT_DATE = dt.date(2026, 6, 30)
EMAIL_DOMAIN = "aluno.faculdade.example"


def _topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_topic(spark, table_path(tables_dir, "topic_log"))


def _topic_log(tables_dir: str) -> str:
    """The message log of a tables folder as a streaming source, be it one file or a folder of part files."""
    return either_file_or_folder(table_path(tables_dir, "topic_log"))


# --- topic ---------------------------------------------------------------

def read_topic_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_messages(_topic(spark, tables_dir))


def validate_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routing.validate_messages(_topic(spark, tables_dir))


def quarantine_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the messages that cannot be landed to a quarantine table and read it back."""
    table = f"{new_run_dir(spark, 'quarantine')}/messages"
    routing.quarantine_messages(_topic(spark, tables_dir)).write.parquet(table)
    return spark.read.parquet(table)


def route_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routing.route_students(_topic(spark, tables_dir))


def route_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routing.route_subjects(_topic(spark, tables_dir))


def route_enrolments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routing.route_enrolments(_topic(spark, tables_dir))


def route_activities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routing.route_activities(_topic(spark, tables_dir))


# --- normalisers ---------------------------------------------------------

def normalize_course_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type the course sheet and write it as the curated courses snapshot."""
    run = new_run_dir(spark, "courses")
    courses = normalize.normalize_course_sheet(read_table(spark, tables_dir, "course_sheet"))
    write_curated({"courses": courses}, f"{run}/curated")
    return read_curated(spark, f"{run}/curated", "courses")


def _land_topic(spark: SparkSession, tables_dir: str, run: str, kinds: Iterable[str] = tuple(KINDS)) -> str:
    """Drain the topic into a raw zone under ``run`` that holds the given kinds; returns the raw root."""
    lander = ingest.BatchLander(f"{run}/raw", f"{run}/quarantine", f"{run}/checkpoint", kinds)
    ingest.ingest_available(
        spark, _topic_log(tables_dir), lander.raw_root, lander.quarantine_root, lander.checkpoint, lander=lander
    )
    return lander.raw_root


def _normalize_via_raw_zone(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    run = new_run_dir(spark, f"normalize-{kind}")
    raw = _land_topic(spark, tables_dir, run, [kind])
    return lake.rebuild_curated(spark, raw, f"{run}/curated", kind)


def normalize_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _normalize_via_raw_zone(spark, tables_dir, "student")


def normalize_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _normalize_via_raw_zone(spark, tables_dir, "subject")


def normalize_enrolments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _normalize_via_raw_zone(spark, tables_dir, "enrolment")


def normalize_activities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _normalize_via_raw_zone(spark, tables_dir, "activity")


def dedupe_enrolment_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_records(read_table(spark, tables_dir, "enrolments"))


# --- joins -----------------------------------------------------------------

def build_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    return joins.build_roster(
        curated(spark, tables_dir, "students"),
        normalize.normalize_course_sheet(read_table(spark, tables_dir, "course_sheet")),
        curated(spark, tables_dir, "subjects"),
    )


def student_activities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return joins.student_activities(curated(spark, tables_dir, "students"), curated(spark, tables_dir, "activities"))


def compare_to_global_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return joins.compare_to_global_mean(curated(spark, tables_dir, "activities"))


# --- reports ---------------------------------------------------------------

def student_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.student_count(curated(spark, tables_dir, "students"))


def unique_student_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.unique_student_count(curated(spark, tables_dir, "students"))


def distinct_student_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.distinct_student_ids(read_table(spark, tables_dir, "students"))


def pass_rate_by_course(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.pass_rate_by_course(curated(spark, tables_dir, "enrolments"))


def completion_years_by_course(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.completion_years_by_course(curated(spark, tables_dir, "students"))


def subjects_highest_failure_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.subjects_highest_failure_rate(curated(spark, tables_dir, "enrolments"))


def subjects_lowest_failure_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.subjects_lowest_failure_rate(curated(spark, tables_dir, "enrolments"))


def grade_levels_by_age_band(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    return reports.grade_levels_by_age_band(
        curated(spark, tables_dir, "students"), curated(spark, tables_dir, "activities"), as_of
    )


def top_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_students(curated(spark, tables_dir, "enrolments"))


def failures_by_attendance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.failures_by_attendance(curated(spark, tables_dir, "enrolments"))


def failures_by_grade(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.failures_by_grade(curated(spark, tables_dir, "enrolments"))


def courses_most_passes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.courses_most_passes(curated(spark, tables_dir, "enrolments"))


def courses_fewest_passes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.courses_fewest_passes(curated(spark, tables_dir, "enrolments"))


def subjects_most_above_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.subjects_most_above_mean(curated(spark, tables_dir, "activities"))


def subjects_least_above_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.subjects_least_above_mean(curated(spark, tables_dir, "activities"))


def subjects_most_below_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.subjects_most_below_mean(curated(spark, tables_dir, "activities"))


def subjects_least_below_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.subjects_least_below_mean(curated(spark, tables_dir, "activities"))


def resit_rate_by_subject(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.resit_rate_by_subject(curated(spark, tables_dir, "enrolments"))


def student_progress_by_term(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.student_progress_by_term(curated(spark, tables_dir, "enrolments"))


def course_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.course_summary(curated(spark, tables_dir, "students"), curated(spark, tables_dir, "enrolments"))


def subject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.subject_summary(curated(spark, tables_dir, "enrolments"), curated(spark, tables_dir, "activities"))


def cohort_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return students.cohort_outcomes(read_table(spark, tables_dir, "students"))


def degree_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    return students.degree_progress(
        read_table(spark, tables_dir, "students"),
        read_table(spark, tables_dir, "subjects"),
        curated(spark, tables_dir, "enrolments"),
    )


def plan_next_term(spark: SparkSession, tables_dir: str) -> DataFrame:
    return planning.plan_next_term(
        *(read_table(spark, tables_dir, table) for table in ("students", "subjects", "enrolments")),
        normalize.normalize_course_sheet(read_table(spark, tables_dir, "course_sheet")),
    )


def subject_dependencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return subjects.subject_dependencies(read_table(spark, tables_dir, "enrolments"))


def subject_difficulty(spark: SparkSession, tables_dir: str) -> DataFrame:
    return subjects.subject_difficulty(curated(spark, tables_dir, "enrolments"))


def student_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return students.student_history(read_table(spark, tables_dir, "students"), _topic(spark, tables_dir))


# --- rules and audits ------------------------------------------------------

def classify_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.classify_outcomes(read_table(spark, tables_dir, "enrolments"))


def outcome_consistency_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.outcome_consistency_audit(curated(spark, tables_dir, "enrolments"))


def derive_completion(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    return rules.derive_completion(curated(spark, tables_dir, "students"), as_of)


def completion_consistency_audit(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    return rules.completion_consistency_audit(curated(spark, tables_dir, "students"), as_of)


def derive_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.derive_contacts(curated(spark, tables_dir, "students"), EMAIL_DOMAIN)


def derive_subject_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.derive_subject_thresholds(curated(spark, tables_dir, "subjects"))


def assign_activity_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.assign_activity_points(curated(spark, tables_dir, "activities"))


def unique_subject_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.unique_subject_names(read_table(spark, tables_dir, "subjects"))


def cap_activity_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.cap_activity_points(read_table(spark, tables_dir, "activities"))


def assign_activity_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.assign_activity_ids(curated(spark, tables_dir, "activities"))


def duplicate_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.duplicate_key_report(
        curated(spark, tables_dir, "students"),
        curated(spark, tables_dir, "subjects"),
        curated(spark, tables_dir, "activities"),
    )


def orphan_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.orphan_references(
        curated(spark, tables_dir, "enrolments"),
        curated(spark, tables_dir, "activities"),
        read_table(spark, tables_dir, "students"),
        read_table(spark, tables_dir, "subjects"),
    )


def approx_distinct_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_students(read_table(spark, tables_dir, "enrolments"))


def approx_distinct_students_by_course(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_students_by_course(read_table(spark, tables_dir, "enrolments"))


# --- publishing, streaming and pipelines -------------------------------------

TOPIC_NAME = "registros-academicos"


def publish_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "publish")
    publish.publish_records(
        read_table(spark, tables_dir, "enrolments"), "enrolment", topic=TOPIC_NAME, file_log=f"{run}/topic"
    )
    return spark.read.parquet(f"{run}/topic").select(F.col("value").cast("string").alias("value"))


def ingest_topic_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.read_landed(spark, _land_topic(spark, tables_dir, new_run_dir(spark, "ingest")))


def recover_misspelt_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the topic, then land the quarantined records whose keys are misspelt; returns their fields."""
    run = new_run_dir(spark, "recovery")
    return recovery.recover_misspelt_messages(spark, _land_topic(spark, tables_dir, run), f"{run}/quarantine")


def erase_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill a lake, then erase every student with a cancelled enrolment from all its zones."""
    run = new_run_dir(spark, "erasure")
    raw = _land_topic(spark, tables_dir, run)
    tables = {table: kind for kind, table in TABLE_OF_KIND.items() if kind != "subject"}
    loaded = {table: [read_table(spark, tables_dir, table), lake.landed_records(spark, raw, kind)] for table, kind in tables.items()}
    curate.refresh_curated_tables(spark, loaded, f"{run}/curated")
    requests = read_table(spark, tables_dir, "students").where(F.col("Status_Matricula") == "Cancelado")
    return erasure.erase_students(spark, requests, raw, f"{run}/quarantine", f"{run}/curated", f"{run}/erased")


def _live(spark: SparkSession, tables_dir: str, build, *keys: str) -> DataFrame:
    run = new_run_dir(spark, "live")
    stream = stream_topic(spark, _topic_log(tables_dir))
    return live.run_until_drained(spark, build(stream), list(keys), f"{run}/live", f"{run}/checkpoint")


def live_pass_rate_by_course(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _live(spark, tables_dir, live.live_pass_rate_by_course, "Curso")


def live_failure_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _live(spark, tables_dir, live.live_failure_reasons, "Motivo_Reprovacao")


def live_grade_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _live(spark, tables_dir, live.live_grade_averages, "Nivel", "Codigo")


def live_message_kind_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _live(spark, tables_dir, live.live_message_kind_counts, "category")


def _curation_sources(spark: SparkSession, tables_dir: str, topic_records: dict[str, DataFrame]) -> dict[str, list[DataFrame]]:
    sources: dict[str, list[DataFrame]] = {
        "courses": [normalize.normalize_course_sheet(read_table(spark, tables_dir, "course_sheet"))]
    }
    for kind, table in TABLE_OF_KIND.items():
        sources[table] = [read_table(spark, tables_dir, table), topic_records[kind]]
    return sources


def refresh_curated_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "curate")
    judged = routing.judge_for_reuse(in_small_parts(_topic(spark, tables_dir))).persist()
    try:
        topic_records = {kind: normalize.normalize_kind(routing.routed_fields(judged, kind), kind) for kind in KINDS}
        return curate.refresh_curated_tables(
            spark, _curation_sources(spark, tables_dir, topic_records), f"{run}/curated"
        )
    finally:
        judged.unpersist()


def run_all_reports(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Deduplicate the three tables once into curated snapshots, then run and export the reports."""
    run = new_run_dir(spark, "reports")
    tables = ("students", "enrolments", "activities")
    write_curated({t: curated(spark, tables_dir, t) for t in tables}, f"{run}/curated")
    snapshots = {t: read_curated(spark, f"{run}/curated", t) for t in tables}
    return curate.run_all_reports(
        spark, snapshots["students"], snapshots["enrolments"], snapshots["activities"], f"{run}/reports", as_of
    )


def topic_to_reports(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Ingest the topic, normalise the raw zone, merge the curated tables, run and export the reports."""
    run = new_run_dir(spark, "end-to-end")
    raw = _land_topic(spark, tables_dir, run)
    topic_records = {kind: lake.landed_records(spark, raw, kind) for kind in KINDS}
    curate.refresh_curated_tables(spark, _curation_sources(spark, tables_dir, topic_records), f"{run}/curated")
    return curate.run_all_reports(
        spark,
        read_curated(spark, f"{run}/curated", "students"),
        read_curated(spark, f"{run}/curated", "enrolments"),
        read_curated(spark, f"{run}/curated", "activities"),
        f"{run}/reports",
        as_of,
    )


def predict_enrolment_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prediction.predict_enrolment_outcome(
        curated(spark, tables_dir, "enrolments"), curated(spark, tables_dir, "term_activities")
    )
