"""Cohorts, degree progress, record history and live grade averages."""

import collections
import itertools

import pytest
from conftest import duckdb_over
from pyspark.sql import functions as F

from campus_analytics import jobs
from campus_analytics.operators import students


@pytest.mark.parametrize(
    "job, sql",
    [(jobs.cohort_outcomes, students.COHORT_OUTCOMES_SQL), (jobs.degree_progress, students.DEGREE_PROGRESS_SQL)],
)
@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_reports_match_their_sql(spark, data_root, job, sql, tables):
    folder = f"{data_root}/{tables}"
    found = collections.Counter(tuple(r) for r in job(spark, folder).collect())
    assert found == collections.Counter(duckdb_over(folder).execute(sql).fetchall())


def test_history_follows_the_records_in_time(spark, small_tables):
    loaded = spark.read.parquet(f"{small_tables}/students.parquet")
    names = [c for c in loaded.columns if c != "landed_at"]
    history = jobs.student_history(spark, small_tables)
    assert history.columns == [*names, "Versao", "Valido_De", "Valido_Ate"]
    rows = sorted(history.collect(), key=lambda r: (r.Matricula, r.Versao))
    for _, versions in itertools.groupby(rows, key=lambda r: r.Matricula):
        versions = list(versions)
        assert [v.Versao for v in versions] == list(range(1, len(versions) + 1))
        assert [v.Valido_Ate for v in versions] == [v.Valido_De for v in versions[1:]] + [None]
        assert all(a[:13] != b[:13] for a, b in itertools.pairwise(versions))
    seen = {tuple(r[:13]) for r in rows}
    assert {tuple(r) for r in loaded.select(*names).collect()} <= seen


def test_live_averages_equal_the_batch_result(spark, small_tables):
    records = jobs.normalize_enrolments(spark, small_tables)
    expected = set()
    for level, column in (("aluno", "Matricula_Aluno"), ("curso", "Curso")):
        grouped = records.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*"), F.avg("Nota_Aluno"))
        expected |= {(level, code, n, mean and round(mean, 6)) for code, n, mean in grouped.collect()}
    found = jobs.live_grade_averages(spark, small_tables).collect()
    assert {(r[0], r[1], r[2], r[3] and round(r[3], 6)) for r in found} == expected
