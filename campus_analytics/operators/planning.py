"""Planning the next term: which subjects every active student takes, and in which class."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campus_analytics.operators.joins import NORMALIZE_COURSE_SHEET_SQL, broadcast_if_small
from campus_analytics.operators.reports import PASSED
from campus_analytics.operators.students import current_values
from campus_analytics.operators.windows import sequential_ids

ACTIVE = "Ativo"


def course_limits(courses: DataFrame) -> DataFrame:
    """Per course, how many subjects a student takes in a term and how many students fit a class.

    The greatest positive value counts; without one there is no limit (null).
    """
    limits = {"Disciplinas_Por_Periodo": "most_subjects", "Media_Alunos_Disciplina": "most_students"}
    return courses.where(F.col("Curso").isNotNull()).groupBy("Curso").agg(
        *[F.max(F.when(F.col(column) > 0, F.col(column))).alias(name) for column, name in limits.items()]
    )


def plan_next_term(students: DataFrame, subjects: DataFrame, enrolments: DataFrame, courses: DataFrame) -> DataFrame:
    """The first open subjects of each active student's course, by code, and the class for each.

    Open are the subjects of the current course that the student never passed. A student's
    passed subjects are held as one short list, so nothing is paired before the subjects
    are chosen. A subject has as few classes as its size allows, and these are filled evenly.
    """
    current = current_values(students, "Curso", "Data_Ingresso", "Status_Matricula")
    active = current.where(F.col("Status_Matricula") == ACTIVE).select("Matricula", "Curso")
    listed = subjects.where("Codigo_Disciplina IS NOT NULL").groupBy("Curso").agg(
        F.array_sort(F.collect_set("Codigo_Disciplina")).alias("listed")
    )
    courses = broadcast_if_small(listed.join(course_limits(courses), "Curso", "left"))
    passed = enrolments.where(F.col("Status") == PASSED).groupBy(F.col("Matricula_Aluno").alias("Matricula")).agg(
        F.collect_set("Codigo_Disciplina").alias("passed")
    )
    nothing = F.array().cast("array<bigint>")
    open_ = F.array_except("listed", F.coalesce("passed", nothing))
    taken = F.slice(open_, F.lit(1), F.coalesce("most_subjects", F.greatest(F.size(open_), F.lit(1))))
    chosen = active.join(courses, "Curso").join(passed, "Matricula", "left").select(
        "Matricula", "Curso", "most_students", F.explode(taken).alias("Codigo_Disciplina")
    )
    # Places within a subject are given out in many tasks, however many students it has.
    placed = sequential_ids(chosen, ["Matricula"], start=0, id_col="place", groups=["Curso", "Codigo_Disciplina"])
    sizes = placed.groupBy("Curso", "Codigo_Disciplina").agg(F.count("*").alias("students"))
    classes = F.coalesce(F.ceil(F.col("students") / F.col("most_students")), F.lit(1))
    return placed.join(broadcast_if_small(sizes), ["Curso", "Codigo_Disciplina"]).select(
        "Matricula", "Curso", "Codigo_Disciplina", (F.col("place") % classes + 1).cast("int").alias("Turma")
    )


PLAN_NEXT_TERM_SQL = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY Matricula
        ORDER BY landed_at DESC, Curso DESC NULLS LAST, Data_Ingresso DESC NULLS LAST, Status_Matricula DESC NULLS LAST
    ) AS place
    FROM students
), limits AS (
    SELECT Curso, max(Disciplinas_Por_Periodo) FILTER (Disciplinas_Por_Periodo > 0) AS most_subjects,
           max(Media_Alunos_Disciplina) FILTER (Media_Alunos_Disciplina > 0) AS most_students
    FROM ({NORMALIZE_COURSE_SHEET_SQL}) GROUP BY Curso
), open_subjects AS (
    SELECT s.Matricula, s.Curso, p.Codigo_Disciplina,
           row_number() OVER (PARTITION BY s.Matricula ORDER BY p.Codigo_Disciplina) AS nth
    FROM ranked s JOIN (SELECT DISTINCT Curso, Codigo_Disciplina FROM subjects) p USING (Curso)
    WHERE s.place = 1 AND s.Status_Matricula = 'Ativo' AND NOT EXISTS (
        FROM enrolments e
        WHERE e.Matricula_Aluno = s.Matricula AND e.Codigo_Disciplina = p.Codigo_Disciplina AND e.Status = 'Aprovado'
    )
), taken AS (
    SELECT o.*, most_students, row_number() OVER w - 1 AS place, count(*) OVER (PARTITION BY Curso, Codigo_Disciplina) AS students
    FROM open_subjects o LEFT JOIN limits USING (Curso) WHERE nth <= coalesce(most_subjects, nth)
    WINDOW w AS (PARTITION BY Curso, Codigo_Disciplina ORDER BY Matricula)
)
SELECT Matricula, Curso, Codigo_Disciplina, CAST(place % coalesce(ceil(students / most_students), 1) + 1 AS INT) AS Turma
FROM taken
"""
