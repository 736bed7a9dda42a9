"""The sixteen academic reports.

Every function takes curated DataFrames (one row per distinct record) and
returns a small, ordered report. Rates use integer division after scaling by
100, so 2 passes out of 3 give 66; resits count in the denominator only.
Shares of activity scores divide before multiplying by 100, as doubles.
Each ranking breaks ties on its group key, nulls last, so top-k membership is
deterministic. Reports that compare scores with the overall activity mean
accept that mean from the caller, so a batch of reports can share one value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PASSED = "Aprovado"
FAILED = "Reprovado"
RESIT = "Exame Especial"
REASON_ATTENDANCE = "frequência"
REASON_GRADE = "nota"


def _count_rows() -> Column:
    return F.count(F.lit(1))


def _truncated_rate(hits: str, total: str) -> Column:
    return F.expr(f"({hits} * 100) div {total}")


def student_count(students: DataFrame) -> DataFrame:
    return students.agg(_count_rows().alias("Total_Alunos"))


def unique_student_count(students: DataFrame, by_key: bool = False) -> DataFrame:
    """Titled 'unique students', but the distinctness applies to the single count row.

    With ``by_key`` it counts distinct student ids instead, what the title means.
    """
    if by_key:
        return students.agg(F.count_distinct("Matricula").alias("Total_Alunos_Unicos"))
    return students.agg(_count_rows().alias("Total_Alunos_Unicos")).distinct()


def distinct_student_ids(students: DataFrame) -> DataFrame:
    """What the unique-students title means: distinct non-null ids."""
    return students.agg(F.count_distinct("Matricula").alias("Total_Matriculas"))


def pass_rate_by_course(enrolments: DataFrame) -> DataFrame:
    return (
        enrolments.groupBy("Curso")
        .agg(_count_rows().alias("n"), F.count_if(F.col("Status") == PASSED).alias("k"))
        .select("Curso", _truncated_rate("k", "n").alias("MediaAprovacao"))
        .orderBy(F.desc("MediaAprovacao"), F.asc_nulls_last("Curso"))
    )


def completion_years_by_course(students: DataFrame) -> DataFrame:
    years = F.year("Data_Conclusao") - F.year("Data_Ingresso")
    return (
        students.where(F.col("Data_Conclusao").isNotNull())
        .groupBy("Curso")
        .agg(F.avg(years).alias("TempoMedioConclusaoAnos"))
        .orderBy(F.asc_nulls_last("TempoMedioConclusaoAnos"), F.asc_nulls_last("Curso"))
    )


def failure_rate_by_subject(enrolments: DataFrame) -> DataFrame:
    return (
        enrolments.groupBy("Codigo_Disciplina")
        .agg(_count_rows().alias("n"), F.count_if(F.col("Status") == FAILED).alias("k"))
        .select("Codigo_Disciplina", _truncated_rate("k", "n").alias("MediaReprovacao"))
    )


def subjects_highest_failure_rate(enrolments: DataFrame, k: int = 10) -> DataFrame:
    return (
        failure_rate_by_subject(enrolments)
        .orderBy(F.desc("MediaReprovacao"), F.asc_nulls_last("Codigo_Disciplina"))
        .limit(k)
    )


def subjects_lowest_failure_rate(enrolments: DataFrame, k: int = 10) -> DataFrame:
    return (
        failure_rate_by_subject(enrolments)
        .orderBy(F.asc("MediaReprovacao"), F.asc_nulls_last("Codigo_Disciplina"))
        .limit(k)
    )


def mean_score(activities: DataFrame) -> Column:
    """Mean of the non-null scores over all activity records, as a scalar subquery."""
    return activities.agg(F.avg("Nota_Obtida")).scalar()


def _mean_column(activities: DataFrame, mean: float | Column | None) -> Column:
    if mean is None:
        return mean_score(activities)
    if isinstance(mean, Column):
        return mean
    return F.lit(mean).cast("double")


# Age bands: inclusive bounds of the year difference and their exact labels.
AGE_BANDS = [
    (18, 25, "18 a 25 anos (pré-adulto)"),
    (26, 30, "26 a 30 anos (jovem adulto I)"),
    (31, 35, "31 a 35 anos (jovem adulto II)"),
    (36, 40, "36 a 40 anos (adulto médio I)"),
    (41, 50, "41 a 50 anos (adulto médio II)"),
    (51, 60, "51 a 60 anos (adulto médio III)"),
]
# Label for every other age, under 18 and unknown included.
AGE_BAND_OTHER = "Acima de 61 anos (adulto idoso)"


def age_band(birth_date: Column, as_of: dt.date) -> Column:
    age = F.lit(as_of.year) - F.year(birth_date)
    expr = None
    for low, high, label in AGE_BANDS:
        cond = age.between(low, high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(AGE_BAND_OTHER)


def grade_levels_by_age_band(
    students: DataFrame,
    activities: DataFrame,
    as_of: dt.date,
    mean: float | Column | None = None,
) -> DataFrame:
    """Per age band, students with a score above the mean and with one at or below it.

    Activities are first reduced to one row per student id holding the two
    flags, so only that small relation meets the students in the join; the
    flags are then folded per (band, id) before counting, which replaces two
    distinct counts over the join.
    """
    avg = _mean_column(activities, mean)
    score = F.col("Nota_Obtida")
    flags = activities.groupBy("Matricula_Aluno").agg(
        F.max((score > avg).cast("int")).alias("high"),
        F.max(F.coalesce(score <= avg, F.lit(True)).cast("int")).alias("low"),
    )
    banded = students.select(
        "Matricula", age_band(F.col("Data_Nascimento"), as_of).alias("FaixaEtaria")
    ).join(flags, F.col("Matricula") == F.col("Matricula_Aluno"), "inner")
    per_student = banded.groupBy("FaixaEtaria", "Matricula").agg(
        F.max("high").alias("high"), F.max("low").alias("low")
    )
    return (
        per_student.groupBy("FaixaEtaria")
        .agg(
            F.count_if(F.col("high") == 1).alias("TotalNotasAltas"),
            F.count_if(F.col("low") == 1).alias("TotalNotasBaixas"),
        )
        .orderBy("FaixaEtaria")
    )


def top_students(enrolments: DataFrame, k: int = 10) -> DataFrame:
    """Students with the largest sum (not mean) of grades."""
    return (
        enrolments.groupBy("Matricula_Aluno")
        .agg(F.sum(F.col("Nota_Aluno").cast("double")).alias("Notas"))
        .orderBy(F.desc_nulls_last("Notas"), F.asc_nulls_last("Matricula_Aluno"))
        .limit(k)
    )


def _failures_for(enrolments: DataFrame, reason: str) -> DataFrame:
    return (
        enrolments.where(F.col("Motivo_Reprovacao") == reason)
        .groupBy("Motivo_Reprovacao")
        .agg(_count_rows().alias("Qtde_Reprovados"))
    )


def failures_by_attendance(enrolments: DataFrame) -> DataFrame:
    return _failures_for(enrolments, REASON_ATTENDANCE)


def failures_by_grade(enrolments: DataFrame) -> DataFrame:
    return _failures_for(enrolments, REASON_GRADE)


def passes_by_course(enrolments: DataFrame) -> DataFrame:
    return (
        enrolments.where(F.col("Status") == PASSED)
        .groupBy("Curso")
        .agg(_count_rows().alias("Status"))
    )


def courses_most_passes(enrolments: DataFrame) -> DataFrame:
    return passes_by_course(enrolments).orderBy(F.desc("Status"), F.asc_nulls_last("Curso"))


def courses_fewest_passes(enrolments: DataFrame) -> DataFrame:
    return passes_by_course(enrolments).orderBy(F.asc("Status"), F.asc_nulls_last("Curso"))


def score_shares_by_subject(activities: DataFrame, mean: float | Column | None = None) -> DataFrame:
    """Per subject, records, and percentages strictly above and strictly below the mean.

    Equal and null scores count in the denominator only.
    """
    avg = _mean_column(activities, mean)
    score = F.col("Nota_Obtida")
    return (
        activities.groupBy("Codigo_Disciplina")
        .agg(
            _count_rows().alias("n"),
            F.count_if(score > avg).alias("above"),
            F.count_if(score < avg).alias("below"),
        )
        .select(
            "Codigo_Disciplina",
            F.col("n").alias("Atividades"),
            ((F.col("above") / F.col("n")) * 100).alias("PercentualAcimaDaMedia"),
            ((F.col("below") / F.col("n")) * 100).alias("PercentualAbaixoDaMedia"),
        )
    )


def _share_report(activities, mean, column: str, descending: bool) -> DataFrame:
    shares = score_shares_by_subject(activities, mean).select("Codigo_Disciplina", column)
    order = F.desc(column) if descending else F.asc(column)
    return shares.orderBy(order, F.asc_nulls_last("Codigo_Disciplina"))


def subjects_most_above_mean(activities: DataFrame, mean=None) -> DataFrame:
    return _share_report(activities, mean, "PercentualAcimaDaMedia", True)


def subjects_least_above_mean(activities: DataFrame, mean=None) -> DataFrame:
    return _share_report(activities, mean, "PercentualAcimaDaMedia", False)


def subjects_most_below_mean(activities: DataFrame, mean=None) -> DataFrame:
    return _share_report(activities, mean, "PercentualAbaixoDaMedia", True)


def subjects_least_below_mean(activities: DataFrame, mean=None) -> DataFrame:
    return _share_report(activities, mean, "PercentualAbaixoDaMedia", False)


def resit_rate_by_subject(enrolments: DataFrame) -> DataFrame:
    """Per subject, records, resits ('Exame Especial') and the truncated resit percentage, highest first."""
    return (
        enrolments.groupBy("Codigo_Disciplina")
        .agg(_count_rows().alias("Matriculas"), F.count_if(F.col("Status") == RESIT).alias("Exames_Especiais"))
        .withColumn("MediaExameEspecial", _truncated_rate("Exames_Especiais", "Matriculas"))
        .orderBy(F.desc("MediaExameEspecial"), F.asc_nulls_last("Codigo_Disciplina"))
    )


def student_progress_by_term(enrolments: DataFrame) -> DataFrame:
    """Per student and term date, enrolments, passes and failures so far.

    Records are first counted per (student, term), so the running window over
    a student's terms holds one row per term date however many records the
    student has.
    """
    per_term = (
        enrolments.where(F.col("Matricula_Aluno").isNotNull() & F.col("Periodo").isNotNull())
        .groupBy("Matricula_Aluno", "Periodo")
        .agg(
            _count_rows().alias("n"),
            F.count_if(F.col("Status") == PASSED).alias("k"),
            F.count_if(F.col("Status") == FAILED).alias("f"),
        )
    )
    so_far = (
        Window.partitionBy("Matricula_Aluno")
        .orderBy("Periodo")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return per_term.select(
        "Matricula_Aluno",
        "Periodo",
        F.sum("n").over(so_far).cast("bigint").alias("Matriculas_Acumuladas"),
        F.sum("k").over(so_far).cast("bigint").alias("Aprovados_Acumulados"),
        F.sum("f").over(so_far).cast("bigint").alias("Reprovados_Acumulados"),
    )


# Reference SQL (DuckDB dialect) for the reports, over the landed tables
# registered as views under their own names. Each states the report from its
# definition, independently of the DataFrame plan above.
_DISTINCT_STUDENTS = "SELECT DISTINCT * EXCLUDE (landed_at) FROM students"
_DISTINCT_ENROLMENTS = "SELECT DISTINCT * EXCLUDE (landed_at) FROM enrolments"
_DISTINCT_ACTIVITIES = "SELECT DISTINCT * EXCLUDE (landed_at) FROM activities"

STUDENT_COUNT_SQL = f"SELECT count(*)::BIGINT AS Total_Alunos FROM ({_DISTINCT_STUDENTS})"

UNIQUE_STUDENT_COUNT_SQL = f"SELECT DISTINCT count(*)::BIGINT AS Total_Alunos_Unicos FROM ({_DISTINCT_STUDENTS})"

DISTINCT_STUDENT_IDS_SQL = "SELECT count(DISTINCT Matricula)::BIGINT AS Total_Matriculas FROM students"

PASS_RATE_BY_COURSE_SQL = f"""
WITH e AS ({_DISTINCT_ENROLMENTS})
SELECT Curso, ((count(*) FILTER (WHERE Status = 'Aprovado')) * 100 // count(*))::BIGINT AS MediaAprovacao
FROM e GROUP BY Curso
ORDER BY MediaAprovacao DESC, Curso ASC NULLS LAST
"""

COMPLETION_YEARS_BY_COURSE_SQL = f"""
WITH s AS ({_DISTINCT_STUDENTS})
SELECT Curso, avg(year(Data_Conclusao) - year(Data_Ingresso))::DOUBLE AS TempoMedioConclusaoAnos
FROM s WHERE Data_Conclusao IS NOT NULL GROUP BY Curso
ORDER BY TempoMedioConclusaoAnos ASC NULLS LAST, Curso ASC NULLS LAST
"""

_FAILURE_RATE = f"""
WITH e AS ({_DISTINCT_ENROLMENTS})
SELECT Codigo_Disciplina,
       ((count(*) FILTER (WHERE Status = 'Reprovado')) * 100 // count(*))::BIGINT AS MediaReprovacao
FROM e GROUP BY Codigo_Disciplina
"""

SUBJECTS_HIGHEST_FAILURE_RATE_SQL = (
    _FAILURE_RATE + "ORDER BY MediaReprovacao DESC, Codigo_Disciplina ASC NULLS LAST LIMIT 10"
)

SUBJECTS_LOWEST_FAILURE_RATE_SQL = (
    _FAILURE_RATE + "ORDER BY MediaReprovacao ASC, Codigo_Disciplina ASC NULLS LAST LIMIT 10"
)

GRADE_LEVELS_BY_AGE_BAND_SQL = f"""
WITH s AS ({_DISTINCT_STUDENTS}),
     a AS ({_DISTINCT_ACTIVITIES}),
     m AS (SELECT avg(Nota_Obtida) AS mu FROM a),
     j AS (SELECT s.Matricula, 2026 - year(s.Data_Nascimento) AS age, a.Nota_Obtida
           FROM s JOIN a ON s.Matricula = a.Matricula_Aluno),
     b AS (SELECT CASE WHEN age BETWEEN 18 AND 25 THEN '18 a 25 anos (pré-adulto)'
                       WHEN age BETWEEN 26 AND 30 THEN '26 a 30 anos (jovem adulto I)'
                       WHEN age BETWEEN 31 AND 35 THEN '31 a 35 anos (jovem adulto II)'
                       WHEN age BETWEEN 36 AND 40 THEN '36 a 40 anos (adulto médio I)'
                       WHEN age BETWEEN 41 AND 50 THEN '41 a 50 anos (adulto médio II)'
                       WHEN age BETWEEN 51 AND 60 THEN '51 a 60 anos (adulto médio III)'
                       ELSE 'Acima de 61 anos (adulto idoso)' END AS FaixaEtaria,
                  Matricula, Nota_Obtida
           FROM j)
SELECT FaixaEtaria,
       count(DISTINCT CASE WHEN Nota_Obtida > (SELECT mu FROM m) THEN Matricula END)::BIGINT AS TotalNotasAltas,
       count(DISTINCT CASE WHEN Nota_Obtida <= (SELECT mu FROM m) OR Nota_Obtida IS NULL THEN Matricula END)::BIGINT
           AS TotalNotasBaixas
FROM b GROUP BY FaixaEtaria ORDER BY FaixaEtaria
"""

TOP_STUDENTS_SQL = f"""
WITH e AS ({_DISTINCT_ENROLMENTS})
SELECT Matricula_Aluno, sum(Nota_Aluno::DOUBLE) AS Notas
FROM e GROUP BY Matricula_Aluno
ORDER BY Notas DESC NULLS LAST, Matricula_Aluno ASC NULLS LAST LIMIT 10
"""

FAILURES_BY_ATTENDANCE_SQL = f"""
WITH e AS ({_DISTINCT_ENROLMENTS})
SELECT Motivo_Reprovacao, count(*)::BIGINT AS Qtde_Reprovados
FROM e WHERE Motivo_Reprovacao = 'frequência' GROUP BY Motivo_Reprovacao
"""

FAILURES_BY_GRADE_SQL = f"""
WITH e AS ({_DISTINCT_ENROLMENTS})
SELECT Motivo_Reprovacao, count(*)::BIGINT AS Qtde_Reprovados
FROM e WHERE Motivo_Reprovacao = 'nota' GROUP BY Motivo_Reprovacao
"""

_PASSES_BY_COURSE = f"""
WITH e AS ({_DISTINCT_ENROLMENTS})
SELECT Curso, count(*)::BIGINT AS Status FROM e WHERE Status = 'Aprovado' GROUP BY Curso
"""

COURSES_MOST_PASSES_SQL = _PASSES_BY_COURSE + "ORDER BY 2 DESC, 1 ASC NULLS LAST"

COURSES_FEWEST_PASSES_SQL = _PASSES_BY_COURSE + "ORDER BY 2 ASC, 1 ASC NULLS LAST"

_SHARES = f"""
WITH a AS ({_DISTINCT_ACTIVITIES}),
     m AS (SELECT avg(Nota_Obtida) AS mu FROM a)
SELECT Codigo_Disciplina,
       (count(*) FILTER (WHERE Nota_Obtida > (SELECT mu FROM m)))::DOUBLE / count(*) * 100 AS PercentualAcimaDaMedia,
       (count(*) FILTER (WHERE Nota_Obtida < (SELECT mu FROM m)))::DOUBLE / count(*) * 100 AS PercentualAbaixoDaMedia
FROM a GROUP BY Codigo_Disciplina
"""

SUBJECTS_MOST_ABOVE_MEAN_SQL = (
    f"SELECT Codigo_Disciplina, PercentualAcimaDaMedia FROM ({_SHARES}) "
    "ORDER BY 2 DESC, 1 ASC NULLS LAST"
)
SUBJECTS_LEAST_ABOVE_MEAN_SQL = (
    f"SELECT Codigo_Disciplina, PercentualAcimaDaMedia FROM ({_SHARES}) "
    "ORDER BY 2 ASC, 1 ASC NULLS LAST"
)
SUBJECTS_MOST_BELOW_MEAN_SQL = (
    f"SELECT Codigo_Disciplina, PercentualAbaixoDaMedia FROM ({_SHARES}) "
    "ORDER BY 2 DESC, 1 ASC NULLS LAST"
)
SUBJECTS_LEAST_BELOW_MEAN_SQL = (
    f"SELECT Codigo_Disciplina, PercentualAbaixoDaMedia FROM ({_SHARES}) "
    "ORDER BY 2 ASC, 1 ASC NULLS LAST"
)

STUDENT_PROGRESS_BY_TERM_SQL = f"""
WITH e AS ({_DISTINCT_ENROLMENTS}),
     t AS (SELECT Matricula_Aluno, Periodo, count(*) AS n,
                  count(*) FILTER (WHERE Status = 'Aprovado') AS k,
                  count(*) FILTER (WHERE Status = 'Reprovado') AS f
           FROM e WHERE Matricula_Aluno IS NOT NULL AND Periodo IS NOT NULL
           GROUP BY Matricula_Aluno, Periodo)
SELECT Matricula_Aluno, Periodo,
       sum(n) OVER w::BIGINT AS Matriculas_Acumuladas,
       sum(k) OVER w::BIGINT AS Aprovados_Acumulados,
       sum(f) OVER w::BIGINT AS Reprovados_Acumulados
FROM t
WINDOW w AS (PARTITION BY Matricula_Aluno ORDER BY Periodo ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

RESIT_RATE_BY_SUBJECT_SQL = f"""
WITH e AS ({_DISTINCT_ENROLMENTS})
SELECT Codigo_Disciplina, count(*)::BIGINT AS Matriculas,
       (count(*) FILTER (WHERE Status = 'Exame Especial'))::BIGINT AS Exames_Especiais,
       ((count(*) FILTER (WHERE Status = 'Exame Especial')) * 100 // count(*))::BIGINT AS MediaExameEspecial
FROM e GROUP BY Codigo_Disciplina
ORDER BY MediaExameEspecial DESC, Codigo_Disciplina ASC NULLS LAST
"""
