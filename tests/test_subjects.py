"""Next term's plan, dependencies between subjects and their difficulty."""

import collections
import math

import numpy as np
import pytest
from conftest import duckdb_over

from campus_analytics import jobs
from campus_analytics.operators import planning, subjects


@pytest.mark.parametrize(
    "job, sql",
    [(jobs.plan_next_term, planning.PLAN_NEXT_TERM_SQL), (jobs.subject_dependencies, subjects.SUBJECT_DEPENDENCIES_SQL)],
)
@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_results_match_their_sql(spark, data_root, job, sql, tables):
    folder = f"{data_root}/{tables}"
    # The last of six decimals may be rounded either way.
    found = {tuple(r)[:3]: r[3] for r in job(spark, folder).collect()}
    expected = {r[:3]: r[3] for r in duckdb_over(folder).execute(sql).fetchall()}
    assert found.keys() == expected.keys() and found
    assert all(a == b if None in (a, b := expected[k]) else math.isclose(a, b, abs_tol=2e-6) for k, a in found.items())


def test_classes_are_few_and_even(spark, small_tables):
    sheet = jobs.normalize_course_sheet(spark, small_tables)
    limits = {r.Curso: r.most_students for r in planning.course_limits(sheet).collect()}
    classes = collections.defaultdict(collections.Counter)
    for row in jobs.plan_next_term(spark, small_tables).collect():
        classes[row.Curso, row.Codigo_Disciplina][row.Turma] += 1
    for (course, _), sizes in classes.items():
        assert sorted(sizes) == list(range(1, len(sizes) + 1)) and max(sizes.values()) - min(sizes.values()) <= 1
        most = limits.get(course)
        assert len(sizes) == (math.ceil(sum(sizes.values()) / most) if most else 1)


def test_difficulty_is_the_smallest_sum_of_squares(spark, small_tables):
    rows = duckdb_over(small_tables).execute(
        "SELECT Matricula_Aluno, Codigo_Disciplina, Nota_Aluno FROM (SELECT DISTINCT * EXCLUDE (landed_at) FROM enrolments) "
        "WHERE isfinite(Nota_Aluno)"
    ).fetchall()
    who, what = (sorted({r[k] for r in rows}) for k in (0, 1))
    grades, size = np.array([r[2] for r in rows]), len(who) + len(what)
    design = np.zeros((len(rows), size))
    for i, (student, subject, _) in enumerate(rows):
        design[i, who.index(student)] = design[i, len(who) + what.index(subject)] = 1
    effects = np.linalg.solve(design.T @ design + np.eye(size), design.T @ (grades - grades.mean()))
    found = {r.Codigo_Disciplina: r for r in jobs.subject_difficulty(spark, small_tables).collect()}
    assert list(sorted(found)) == what
    for subject, effect in zip(what, effects[len(who):]):
        own = [r[2] for r in rows if r[1] == subject]
        assert (found[subject].Registros, found[subject].Media_Nota) == (len(own), pytest.approx(np.mean(own)))
        assert found[subject].Nota_Ajustada == pytest.approx(grades.mean() + effect, abs=1e-8)


def test_difficulty_of_few_records(spark):
    columns = "Matricula_Aluno long, Codigo_Disciplina long, Nota_Aluno float"
    assert subjects.subject_difficulty(spark.createDataFrame([(1, 1, None), (1, 2, math.nan)], columns)).isEmpty()
    same = subjects.subject_difficulty(spark.createDataFrame([(1, 1, 50.0), (2, 2, 50.0), (None, 2, math.inf)], columns))
    assert sorted(map(tuple, same.collect())) == [(1, 1, 50.0, 50.0), (2, 1, 50.0, 50.0)]
