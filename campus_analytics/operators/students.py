"""What became of students: their current record, its history, their cohort and their degree.

A student has several records where status, course or contact data changed. The
latest one counts as current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campus_analytics.functions.casting import typed_columns
from campus_analytics.operators.joins import broadcast_if_small
from campus_analytics.operators.reports import PASSED
from campus_analytics.operators.routing import judge_messages, routed_fields
from campus_analytics.schemas import STUDENT

# Column of the cohort report for each enrolment status.
COHORT_STATUSES = {
    "Ativo": "Ativos", "Trancado": "Trancados", "Cancelado": "Cancelados", "Finalizado": "Finalizados",
}


def current_values(students: DataFrame, *columns: str) -> DataFrame:
    """Per student id, the named columns of the latest landed record.

    Of records landed at the same time the one with the greatest values counts,
    null being the lowest. One aggregation with partial results, without a sort.
    """
    latest = F.max(F.struct("landed_at", *columns)).alias("latest")
    return students.groupBy("Matricula").agg(latest).select("Matricula", *[F.col(f"latest.{c}") for c in columns])


def cohort_outcomes(students: DataFrame) -> DataFrame:
    """Per course and admission year, the number of students by current status."""
    current = current_values(students, "Curso", "Data_Ingresso", "Status_Matricula")
    return current.groupBy("Curso", F.year("Data_Ingresso").alias("Ano_Ingresso")).agg(
        F.count("*").alias("Alunos"),
        *[F.count_if(F.col("Status_Matricula") == status).alias(name) for status, name in COHORT_STATUSES.items()],
    )


COHORT_OUTCOMES_SQL = """
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY Matricula
        ORDER BY landed_at DESC, Curso DESC NULLS LAST, Data_Ingresso DESC NULLS LAST, Status_Matricula DESC NULLS LAST
    ) AS place
    FROM students
)
SELECT Curso, CAST(year(Data_Ingresso) AS INT) AS Ano_Ingresso, count(*) AS Alunos,
       count(*) FILTER (Status_Matricula = 'Ativo') AS Ativos,
       count(*) FILTER (Status_Matricula = 'Trancado') AS Trancados,
       count(*) FILTER (Status_Matricula = 'Cancelado') AS Cancelados,
       count(*) FILTER (Status_Matricula = 'Finalizado') AS Finalizados
FROM ranked WHERE place = 1 GROUP BY ALL
"""


def degree_progress(students: DataFrame, subjects: DataFrame, enrolments: DataFrame) -> DataFrame:
    """Every subject of each student's current course with attempts, best grade and date of passing.

    ``enrolments`` holds distinct records. They are reduced to one row per
    student and subject before they meet the course plan.
    """
    grade = F.when(~F.isnan("Nota_Aluno"), F.col("Nota_Aluno"))
    tried = enrolments.groupBy(F.col("Matricula_Aluno").alias("Matricula"), "Codigo_Disciplina").agg(
        F.count("*").alias("Tentativas"),
        F.max(grade).alias("Melhor_Nota"),
        F.min(F.when(F.col("Status") == PASSED, F.col("Periodo"))).alias("Data_Aprovacao"),
    )
    plan = subjects.where("Codigo_Disciplina IS NOT NULL").select("Curso", "Codigo_Disciplina").distinct()
    return (
        current_values(students, "Curso").join(broadcast_if_small(plan), "Curso")
        .join(tried, ["Matricula", "Codigo_Disciplina"], "left")
        .select(
            "Matricula", "Curso", "Codigo_Disciplina",
            F.coalesce("Tentativas", F.lit(0)).alias("Tentativas"), "Melhor_Nota", "Data_Aprovacao",
        )
    )


DEGREE_PROGRESS_SQL = """
WITH current_course AS (
    SELECT Matricula, Curso FROM (
        SELECT *, row_number() OVER (PARTITION BY Matricula ORDER BY landed_at DESC, Curso DESC NULLS LAST) AS place
        FROM students
    ) WHERE place = 1
), plan AS (
    SELECT DISTINCT Curso, Codigo_Disciplina FROM subjects WHERE Codigo_Disciplina IS NOT NULL
), records AS (
    SELECT DISTINCT * EXCLUDE (landed_at) FROM enrolments
)
SELECT s.Matricula, s.Curso, p.Codigo_Disciplina, count(r.Matricula_Aluno) AS Tentativas,
       max(r.Nota_Aluno) FILTER (NOT isnan(r.Nota_Aluno)) AS Melhor_Nota,
       min(r.Periodo) FILTER (r.Status = 'Aprovado') AS Data_Aprovacao
FROM current_course s JOIN plan p USING (Curso)
LEFT JOIN records r ON r.Matricula_Aluno = s.Matricula AND r.Codigo_Disciplina = p.Codigo_Disciplina
GROUP BY ALL
"""


def student_history(students: DataFrame, messages: DataFrame) -> DataFrame:
    """Versions of each student's record with the time from which and until which they held.

    Records come from earlier loads, timed by ``landed_at``, and from the topic,
    timed by their message. One that repeats the content before it opens no version.
    """
    names = [field.name for field in STUDENT]
    routed = routed_fields(judge_messages(messages), "student", position=("timestamp",))
    records = students.select(*names, F.col("landed_at").alias("Valido_De")).unionByName(
        routed.select(*typed_columns(STUDENT), F.col("timestamp").alias("Valido_De"))
    )
    in_time = Window.partitionBy("Matricula").orderBy("Valido_De", *names)
    content = F.struct(*names)
    return (
        records.where("Matricula IS NOT NULL")
        .withColumn("_before", F.lag(content).over(in_time))
        .where(~F.col("_before").eqNullSafe(content))
        .select(
            *names,
            F.row_number().over(in_time).alias("Versao"),
            "Valido_De",
            F.lead("Valido_De").over(in_time).alias("Valido_Ate"),
        )
    )
