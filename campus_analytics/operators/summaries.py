"""Per-course and per-subject summaries that combine several reports in one plan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campus_analytics.operators.reports import FAILED, PASSED, score_shares_by_subject


def course_summary(students: DataFrame, enrolments: DataFrame) -> DataFrame:
    """Student count, enrolments, passes, pass rate and mean completion years per course."""
    years = F.year("Data_Conclusao") - F.year("Data_Ingresso")
    per_students = (
        students.where(F.col("Curso").isNotNull())
        .groupBy("Curso")
        .agg(
            F.count_distinct("Matricula").alias("Alunos"),
            F.avg(F.when(F.col("Data_Conclusao").isNotNull() & F.col("Data_Ingresso").isNotNull(), years)).alias(
                "TempoMedioConclusaoAnos"
            ),
        )
    )
    per_enrolments = (
        enrolments.where(F.col("Curso").isNotNull())
        .groupBy("Curso")
        .agg(F.count(F.lit(1)).alias("Matriculas"), F.count_if(F.col("Status") == PASSED).alias("Aprovados"))
    )
    joined = per_students.join(per_enrolments, "Curso", "full")
    matriculas = F.coalesce(F.col("Matriculas"), F.lit(0)).cast("bigint")
    aprovados = F.coalesce(F.col("Aprovados"), F.lit(0)).cast("bigint")
    return joined.select(
        "Curso",
        F.coalesce(F.col("Alunos"), F.lit(0)).cast("bigint").alias("Alunos"),
        matriculas.alias("Matriculas"),
        aprovados.alias("Aprovados"),
        F.when(matriculas > 0, F.expr("(coalesce(Aprovados, 0) * 100) div Matriculas")).alias("MediaAprovacao"),
        "TempoMedioConclusaoAnos",
    )


def subject_summary(enrolments: DataFrame, activities: DataFrame, mean: float | Column | None = None) -> DataFrame:
    """Failure rate and shares of scores above and below the overall mean per subject."""
    per_enrolments = (
        enrolments.where(F.col("Codigo_Disciplina").isNotNull())
        .groupBy("Codigo_Disciplina")
        .agg(F.count(F.lit(1)).alias("Matriculas"), F.count_if(F.col("Status") == FAILED).alias("_failed"))
    )
    shares = score_shares_by_subject(activities, mean).where(F.col("Codigo_Disciplina").isNotNull())
    joined = per_enrolments.join(shares, "Codigo_Disciplina", "full")
    matriculas = F.coalesce(F.col("Matriculas"), F.lit(0)).cast("bigint")
    return joined.select(
        "Codigo_Disciplina",
        matriculas.alias("Matriculas"),
        F.when(matriculas > 0, F.expr("(_failed * 100) div Matriculas")).alias("MediaReprovacao"),
        F.coalesce(F.col("Atividades"), F.lit(0)).cast("bigint").alias("Atividades"),
        "PercentualAcimaDaMedia",
        "PercentualAbaixoDaMedia",
    )


# Reference SQL (DuckDB dialect) for the summaries, over the landed tables.
COURSE_SUMMARY_SQL = """
WITH s AS (SELECT DISTINCT * EXCLUDE (landed_at) FROM students),
     e AS (SELECT DISTINCT * EXCLUDE (landed_at) FROM enrolments),
     ps AS (SELECT Curso, count(DISTINCT Matricula) AS alunos,
                   avg(CASE WHEN Data_Conclusao IS NOT NULL AND Data_Ingresso IS NOT NULL
                            THEN year(Data_Conclusao) - year(Data_Ingresso) END)::DOUBLE AS anos
            FROM s WHERE Curso IS NOT NULL GROUP BY Curso),
     pe AS (SELECT Curso, count(*) AS n, count(*) FILTER (WHERE Status = 'Aprovado') AS k
            FROM e WHERE Curso IS NOT NULL GROUP BY Curso)
SELECT coalesce(ps.Curso, pe.Curso) AS Curso,
       coalesce(alunos, 0)::BIGINT AS Alunos,
       coalesce(n, 0)::BIGINT AS Matriculas,
       coalesce(k, 0)::BIGINT AS Aprovados,
       CASE WHEN coalesce(n, 0) > 0 THEN (k * 100 // n)::BIGINT END AS MediaAprovacao,
       anos AS TempoMedioConclusaoAnos
FROM ps FULL JOIN pe ON ps.Curso = pe.Curso
"""

SUBJECT_SUMMARY_SQL = """
WITH e AS (SELECT DISTINCT * EXCLUDE (landed_at) FROM enrolments),
     a AS (SELECT DISTINCT * EXCLUDE (landed_at) FROM activities),
     m AS (SELECT avg(Nota_Obtida) AS mu FROM a),
     pe AS (SELECT Codigo_Disciplina, count(*) AS n, count(*) FILTER (WHERE Status = 'Reprovado') AS k
            FROM e WHERE Codigo_Disciplina IS NOT NULL GROUP BY Codigo_Disciplina),
     pa AS (SELECT Codigo_Disciplina, count(*) AS t,
                   count(*) FILTER (WHERE Nota_Obtida > (SELECT mu FROM m)) AS hi,
                   count(*) FILTER (WHERE Nota_Obtida < (SELECT mu FROM m)) AS lo
            FROM a WHERE Codigo_Disciplina IS NOT NULL GROUP BY Codigo_Disciplina)
SELECT coalesce(pe.Codigo_Disciplina, pa.Codigo_Disciplina) AS Codigo_Disciplina,
       coalesce(n, 0)::BIGINT AS Matriculas,
       CASE WHEN coalesce(n, 0) > 0 THEN (k * 100 // n)::BIGINT END AS MediaReprovacao,
       coalesce(t, 0)::BIGINT AS Atividades,
       CASE WHEN coalesce(t, 0) > 0 THEN hi::DOUBLE / t * 100 END AS PercentualAcimaDaMedia,
       CASE WHEN coalesce(t, 0) > 0 THEN lo::DOUBLE / t * 100 END AS PercentualAbaixoDaMedia
FROM pe FULL JOIN pa ON pe.Codigo_Disciplina = pa.Codigo_Disciplina
"""
