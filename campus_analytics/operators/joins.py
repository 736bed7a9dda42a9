"""Joins between students, courses, subjects and activities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campus_analytics.operators.reports import mean_score

# A dimension side is broadcast only when it is proven to hold at most this
# many rows; otherwise the join shuffles and adaptive execution handles skew.
BROADCAST_ROW_LIMIT = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast after checking, with a bounded scan, that it is small."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def build_roster(students: DataFrame, courses: DataFrame, subjects: DataFrame) -> DataFrame:
    """Every student paired with every subject of the student's course.

    Course and subject tables are small dimensions. Broadcasting them keeps the
    students where they are: no shuffle on the course id, whose few values
    would put a whole popular course into one task.
    """
    course_side = broadcast_if_small(
        courses.select(
            F.col("Curso").alias("c_Curso"),
            "Nome_Curso",
            F.col("Carga_Horaria_Prevista").alias("Carga_Horaria_Curso"),
        )
    )
    subject_side = broadcast_if_small(
        subjects.select(
            F.col("Curso").alias("s_Curso"),
            "Codigo_Disciplina",
            "Nome_Disciplina",
            "Carga_Horaria_Prevista",
        )
    )
    return (
        students.select("Matricula", "Curso")
        .join(course_side, F.col("Curso") == F.col("c_Curso"), "inner")
        .join(subject_side, F.col("Curso") == F.col("s_Curso"), "inner")
        .select(
            "Matricula", "Curso", "Nome_Curso", "Codigo_Disciplina", "Nome_Disciplina",
            "Carga_Horaria_Curso", "Carga_Horaria_Prevista",
        )
    )


def student_activities(students: DataFrame, activities: DataFrame) -> DataFrame:
    """Each graded activity with the student record it belongs to (inner equi-join)."""
    return students.join(
        activities, F.col("Matricula") == F.col("Matricula_Aluno"), "inner"
    ).select("Matricula", "Nome", "Data_Nascimento", "Codigo_Atividade", "Codigo_Disciplina", "Nota_Obtida")


def compare_to_global_mean(activities: DataFrame, mean: Column | float | None = None) -> DataFrame:
    """Label each score 'Alta' if strictly above the mean of all scores, else 'Baixa'."""
    avg = mean_score(activities) if mean is None else (mean if isinstance(mean, Column) else F.lit(mean))
    with_mean = activities.withColumn("Media_Geral", avg.cast("double"))
    return with_mean.select(
        "Codigo_Atividade",
        "Matricula_Aluno",
        "Codigo_Disciplina",
        "Nota_Obtida",
        "Media_Geral",
        F.when(F.col("Nota_Obtida") > F.col("Media_Geral"), "Alta").otherwise("Baixa").alias("Classificacao"),
    )


# Reference SQL (DuckDB dialect) for the joins, over the landed tables.
_COURSE_INT = (
    "CASE WHEN regexp_full_match({c}, '\\s*[+-]?[0-9]+(\\.[0-9]*)?\\s*') "
    "THEN TRY_CAST(regexp_extract({c}, '^\\s*([+-]?[0-9]+)', 1) AS INTEGER) END"
)

NORMALIZE_COURSE_SHEET_SQL = f"""
SELECT DISTINCT
  {_COURSE_INT.format(c="nullif(Curso, '')")} AS Curso,
  nullif(Nome_do_Curso, '') AS Nome_Curso,
  {_COURSE_INT.format(c="nullif(Periodos, '')")} AS Periodos,
  {_COURSE_INT.format(c="nullif(Carga_Horaria_Prevista_Por_Disciplina_horas, '')")} AS Carga_Horaria_Prevista,
  {_COURSE_INT.format(c="nullif(Disciplinas_Por_Periodo, '')")} AS Disciplinas_Por_Periodo,
  {_COURSE_INT.format(c="nullif(Media_de_alunos_por_disciplinas, '')")} AS Media_Alunos_Disciplina
FROM course_sheet
"""

BUILD_ROSTER_SQL = f"""
WITH s AS (SELECT DISTINCT * EXCLUDE (landed_at) FROM students),
     c AS ({NORMALIZE_COURSE_SHEET_SQL}),
     sb AS (SELECT DISTINCT * FROM subjects)
SELECT s.Matricula, s.Curso, c.Nome_Curso, sb.Codigo_Disciplina, sb.Nome_Disciplina,
       c.Carga_Horaria_Prevista AS Carga_Horaria_Curso, sb.Carga_Horaria_Prevista
FROM s JOIN c ON s.Curso = c.Curso JOIN sb ON s.Curso = sb.Curso
"""

STUDENT_ACTIVITIES_SQL = """
WITH s AS (SELECT DISTINCT * EXCLUDE (landed_at) FROM students),
     a AS (SELECT DISTINCT * EXCLUDE (landed_at) FROM activities)
SELECT s.Matricula, s.Nome, s.Data_Nascimento, a.Codigo_Atividade, a.Codigo_Disciplina, a.Nota_Obtida
FROM s JOIN a ON s.Matricula = a.Matricula_Aluno
"""

COMPARE_TO_GLOBAL_MEAN_SQL = """
WITH a AS (SELECT DISTINCT * EXCLUDE (landed_at) FROM activities),
     m AS (SELECT avg(Nota_Obtida) AS mu FROM a)
SELECT Codigo_Atividade, Matricula_Aluno, Codigo_Disciplina, Nota_Obtida, (SELECT mu FROM m) AS Media_Geral,
       CASE WHEN Nota_Obtida > (SELECT mu FROM m) THEN 'Alta' ELSE 'Baixa' END AS Classificacao
FROM a
"""
