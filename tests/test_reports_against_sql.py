"""Every report, rule, join and audit against its reference SQL, in DuckDB."""

import collections
import math
import os

import pytest

from campus_analytics import jobs
from campus_analytics.operators import audits, joins, normalize, reports, rules, summaries, windows
from conftest import duckdb_over

CASES = {
    "build_roster": (jobs.build_roster, joins.BUILD_ROSTER_SQL),
    "student_activities": (jobs.student_activities, joins.STUDENT_ACTIVITIES_SQL),
    "compare_to_global_mean": (jobs.compare_to_global_mean, joins.COMPARE_TO_GLOBAL_MEAN_SQL),
    "student_count": (jobs.student_count, reports.STUDENT_COUNT_SQL),
    "unique_student_count": (jobs.unique_student_count, reports.UNIQUE_STUDENT_COUNT_SQL),
    "distinct_student_ids": (jobs.distinct_student_ids, reports.DISTINCT_STUDENT_IDS_SQL),
    "pass_rate_by_course": (jobs.pass_rate_by_course, reports.PASS_RATE_BY_COURSE_SQL),
    "completion_years_by_course": (jobs.completion_years_by_course, reports.COMPLETION_YEARS_BY_COURSE_SQL),
    "subjects_highest_failure_rate": (jobs.subjects_highest_failure_rate, reports.SUBJECTS_HIGHEST_FAILURE_RATE_SQL),
    "subjects_lowest_failure_rate": (jobs.subjects_lowest_failure_rate, reports.SUBJECTS_LOWEST_FAILURE_RATE_SQL),
    "normalize_course_sheet": (jobs.normalize_course_sheet, joins.NORMALIZE_COURSE_SHEET_SQL),
    "dedupe_enrolment_rows": (jobs.dedupe_enrolment_rows, normalize.DEDUPE_ENROLMENT_ROWS_SQL),
    "duplicate_key_report": (jobs.duplicate_key_report, audits.DUPLICATE_KEY_REPORT_SQL),
    "orphan_references": (jobs.orphan_references, audits.ORPHAN_REFERENCES_SQL),
    "grade_levels_by_age_band": (jobs.grade_levels_by_age_band, reports.GRADE_LEVELS_BY_AGE_BAND_SQL),
    "top_students": (jobs.top_students, reports.TOP_STUDENTS_SQL),
    "failures_by_attendance": (jobs.failures_by_attendance, reports.FAILURES_BY_ATTENDANCE_SQL),
    "failures_by_grade": (jobs.failures_by_grade, reports.FAILURES_BY_GRADE_SQL),
    "courses_most_passes": (jobs.courses_most_passes, reports.COURSES_MOST_PASSES_SQL),
    "courses_fewest_passes": (jobs.courses_fewest_passes, reports.COURSES_FEWEST_PASSES_SQL),
    "subjects_most_above_mean": (jobs.subjects_most_above_mean, reports.SUBJECTS_MOST_ABOVE_MEAN_SQL),
    "subjects_least_above_mean": (jobs.subjects_least_above_mean, reports.SUBJECTS_LEAST_ABOVE_MEAN_SQL),
    "subjects_most_below_mean": (jobs.subjects_most_below_mean, reports.SUBJECTS_MOST_BELOW_MEAN_SQL),
    "subjects_least_below_mean": (jobs.subjects_least_below_mean, reports.SUBJECTS_LEAST_BELOW_MEAN_SQL),
    "classify_outcomes": (jobs.classify_outcomes, rules.CLASSIFY_OUTCOMES_SQL),
    "outcome_consistency_audit": (jobs.outcome_consistency_audit, rules.OUTCOME_CONSISTENCY_AUDIT_SQL),
    "derive_completion": (jobs.derive_completion, rules.DERIVE_COMPLETION_SQL),
    "completion_consistency_audit": (jobs.completion_consistency_audit, rules.COMPLETION_CONSISTENCY_AUDIT_SQL),
    "derive_contacts": (jobs.derive_contacts, rules.DERIVE_CONTACTS_SQL),
    "derive_subject_thresholds": (jobs.derive_subject_thresholds, rules.DERIVE_SUBJECT_THRESHOLDS_SQL),
    "assign_activity_points": (jobs.assign_activity_points, rules.ASSIGN_ACTIVITY_POINTS_SQL),
    "cap_activity_points": (jobs.cap_activity_points, windows.CAP_ACTIVITY_POINTS_SQL),
    "assign_activity_ids": (jobs.assign_activity_ids, windows.ASSIGN_ACTIVITY_IDS_SQL),
    "unique_subject_names": (jobs.unique_subject_names, rules.UNIQUE_SUBJECT_NAMES_SQL),
    "course_summary": (jobs.course_summary, summaries.COURSE_SUMMARY_SQL),
    "subject_summary": (jobs.subject_summary, summaries.SUBJECT_SUMMARY_SQL),
    "student_progress_by_term": (jobs.student_progress_by_term, reports.STUDENT_PROGRESS_BY_TERM_SQL),
    "resit_rate_by_subject": (jobs.resit_rate_by_subject, reports.RESIT_RATE_BY_SUBJECT_SQL),
}

# Reports whose row order is part of their definition.
ORDERED = {
    "pass_rate_by_course", "completion_years_by_course", "subjects_highest_failure_rate",
    "subjects_lowest_failure_rate", "grade_levels_by_age_band", "top_students", "courses_most_passes",
    "courses_fewest_passes", "subjects_most_above_mean", "subjects_least_above_mean",
    "subjects_most_below_mean", "subjects_least_below_mean", "resit_rate_by_subject",
}


def _norm(row):
    return tuple(round(v, 9) if isinstance(v, float) and not math.isnan(v) else v for v in row)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, folder, name):
    tables = os.path.join(data_root, folder)
    job, sql = CASES[name]
    got = [_norm(r) for r in job(spark, tables).collect()]
    expected = [_norm(r) for r in duckdb_over(tables).execute(sql).fetchall()]
    if name in ORDERED:
        assert got == expected
    else:
        assert collections.Counter(got) == collections.Counter(expected)


@pytest.mark.parametrize("name", ["pass_rate_by_course", "grade_levels_by_age_band", "cap_activity_points", "top_students"])
def test_results_do_not_depend_on_partitioning(spark, data_root, name):
    tables = os.path.join(data_root, "odd")
    job = CASES[name][0]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = [_norm(r) for r in job(spark, tables).collect()]
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = [_norm(r) for r in job(spark, tables).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    if name in ORDERED:
        assert one == many
    else:
        assert collections.Counter(one) == collections.Counter(many)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_summaries_agree_with_the_reports(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    course = {r.Curso: r for r in jobs.course_summary(spark, tables).collect()}
    for r in jobs.pass_rate_by_course(spark, tables).collect():
        if r.Curso is not None:
            assert course[r.Curso].MediaAprovacao == r.MediaAprovacao
    for r in jobs.courses_most_passes(spark, tables).collect():
        if r.Curso is not None:
            assert course[r.Curso].Aprovados == r.Status
    for r in jobs.completion_years_by_course(spark, tables).collect():
        if r.Curso is not None and r.TempoMedioConclusaoAnos is not None:
            assert course[r.Curso].TempoMedioConclusaoAnos == pytest.approx(r.TempoMedioConclusaoAnos)
    subject = {r.Codigo_Disciplina: r for r in jobs.subject_summary(spark, tables).collect()}
    for r in jobs.subjects_most_above_mean(spark, tables).collect():
        assert subject[r.Codigo_Disciplina].PercentualAcimaDaMedia == pytest.approx(r.PercentualAcimaDaMedia)
    rates = jobs.subjects_highest_failure_rate(spark, tables).collect()
    for r in rates:
        assert subject[r.Codigo_Disciplina].MediaReprovacao == r.MediaReprovacao


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_count_laws(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    records = jobs.student_count(spark, tables).first()[0]
    assert jobs.unique_student_count(spark, tables).first()[0] == records
    assert jobs.distinct_student_ids(spark, tables).first()[0] <= records
    enrolments = spark.read.parquet(os.path.join(tables, "enrolments.parquet"))
    assert jobs.classify_outcomes(spark, tables).count() == enrolments.count()
    assert jobs.dedupe_enrolment_rows(spark, tables).count() == enrolments.drop("landed_at").distinct().count()
