"""Physical plans: pushed filters, pruned scans, broadcasts, top-k and no Python UDFs."""

import contextlib
import io

import pytest

from campus_analytics import jobs


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_reason_filter_reaches_the_scan(spark, small_tables):
    plan = plan_of(jobs.failures_by_attendance(spark, small_tables))
    assert "PushedFilters: [IsNotNull(Motivo_Reprovacao), EqualTo(Motivo_Reprovacao,frequência)]" in plan


def test_single_column_count_reads_one_column(spark, small_tables):
    plan = plan_of(jobs.distinct_student_ids(spark, small_tables))
    assert "ReadSchema: struct<Matricula:bigint>" in plan


def test_roster_broadcasts_its_dimensions(spark, small_tables):
    plan = plan_of(jobs.build_roster(spark, small_tables))
    assert plan.count("BroadcastHashJoin") >= 2


def test_top_k_avoids_a_full_sort(spark, small_tables):
    plan = plan_of(jobs.top_students(spark, small_tables))
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize(
    "job",
    [jobs.pass_rate_by_course, jobs.grade_levels_by_age_band, jobs.route_enrolments, jobs.normalize_students,
     jobs.cap_activity_points, jobs.assign_activity_ids, jobs.orphan_references, jobs.predict_enrolment_outcome],
)
def test_no_python_in_the_plan(spark, small_tables, job):
    plan = plan_of(job(spark, small_tables))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
