"""Academic rules as deterministic column operators.

The college decides outcomes, completion dates, contact addresses, subject
thresholds and activity points by fixed rules. Each rule is a built-in
expression, so it runs inside whole-stage code generation, and each has an
audit that finds stored records disagreeing with it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campus_analytics.operators.reports import FAILED, PASSED, REASON_ATTENDANCE, REASON_GRADE, RESIT

FINISHED = "Finalizado"


def outcome_status(grade: Column, attendance: Column, pass_grade=70, resit_grade=30, min_attendance=75) -> Column:
    """Resit if resit_grade <= grade < pass_grade with enough attendance; failed if
    grade < resit_grade or attendance too low; else passed. Null input gives null."""
    known = grade.isNotNull() & attendance.isNotNull()
    return F.when(
        known,
        F.when((grade >= resit_grade) & (grade < pass_grade) & (attendance >= min_attendance), RESIT)
        .when((grade < resit_grade) | (attendance < min_attendance), FAILED)
        .otherwise(PASSED),
    )


def outcome_reason(grade: Column, attendance: Column, resit_grade=30, min_attendance=75) -> Column:
    """Attendance wins when both fail; null when nothing failed or an input is null."""
    known = grade.isNotNull() & attendance.isNotNull()
    return F.when(
        known,
        F.when(attendance < min_attendance, REASON_ATTENDANCE).when(grade < resit_grade, REASON_GRADE),
    )


def classify_outcomes(enrolments: DataFrame, pass_grade=70, resit_grade=30, min_attendance=75) -> DataFrame:
    grade, attendance = F.col("Nota_Aluno"), F.col("Frequencia_Aluno")
    return enrolments.select(
        "Matricula_Aluno",
        "Codigo_Disciplina",
        "Periodo",
        "Nota_Aluno",
        "Frequencia_Aluno",
        outcome_status(grade, attendance, pass_grade, resit_grade, min_attendance).alias("Status_Calculado"),
        outcome_reason(grade, attendance, resit_grade, min_attendance).alias("Motivo_Calculado"),
    )


def outcome_consistency_audit(enrolments: DataFrame, pass_grade=70, resit_grade=30, min_attendance=75) -> DataFrame:
    """Records whose stored status or reason disagrees with the rule, compared exactly."""
    grade, attendance = F.col("Nota_Aluno"), F.col("Frequencia_Aluno")
    judged = enrolments.where(grade.isNotNull() & attendance.isNotNull()).withColumns(
        {
            "Status_Calculado": outcome_status(grade, attendance, pass_grade, resit_grade, min_attendance),
            "Motivo_Calculado": outcome_reason(grade, attendance, resit_grade, min_attendance),
        }
    )
    stored_reason = F.nullif(F.col("Motivo_Reprovacao"), F.lit(""))
    return judged.where(
        ~F.col("Status").eqNullSafe(F.col("Status_Calculado"))
        | ~stored_reason.eqNullSafe(F.col("Motivo_Calculado"))
    ).select(
        "Curso", "Codigo_Disciplina", "Periodo", "Matricula_Aluno", "Nota_Aluno",
        "Frequencia_Aluno", "Status", "Motivo_Reprovacao", "Status_Calculado", "Motivo_Calculado",
    )


def course_length_years(course: Column) -> Column:
    """Course 1 lasts five years, courses 2 and 3 four, course 4 three, any other two."""
    return (
        F.when(course == 1, 5)
        .when(course.isin(2, 3), 4)
        .when(course == 4, 3)
        .otherwise(2)
    )


def expected_completion(admitted: Column, course: Column) -> Column:
    """Admission plus the course length; 29 February lands on 28 February."""
    return F.add_months(admitted, course_length_years(course) * 12)


def derive_completion(students: DataFrame, as_of: dt.date) -> DataFrame:
    expected = expected_completion(F.col("Data_Ingresso"), F.col("Curso"))
    finished = F.coalesce(expected <= F.lit(as_of), F.lit(False))
    return students.select(
        "Matricula",
        "Curso",
        "Data_Ingresso",
        expected.alias("Data_Prevista_Calculada"),
        F.when(finished, expected).alias("Data_Conclusao_Calculada"),
        F.when(finished, F.lit(FINISHED)).otherwise(F.col("Status_Matricula")).alias("Status_Calculado"),
    )


def completion_consistency_audit(students: DataFrame, as_of: dt.date) -> DataFrame:
    expected = expected_completion(F.col("Data_Ingresso"), F.col("Curso"))
    finished = F.coalesce(expected <= F.lit(as_of), F.lit(False))
    derived = students.withColumns(
        {
            "Data_Prevista_Calculada": expected,
            "Data_Conclusao_Calculada": F.when(finished, expected),
            "_finished": finished,
        }
    )
    stored_finished = F.coalesce(F.col("Status_Matricula") == FINISHED, F.lit(False))
    return derived.where(
        ~F.col("Data_Prevista_Conclusao").eqNullSafe(F.col("Data_Prevista_Calculada"))
        | ~F.col("Data_Conclusao").eqNullSafe(F.col("Data_Conclusao_Calculada"))
        | (stored_finished != F.col("_finished"))
    ).select(
        "Matricula", "Curso", "Data_Ingresso", "Data_Prevista_Conclusao", "Data_Conclusao",
        "Status_Matricula", "Data_Prevista_Calculada", "Data_Conclusao_Calculada",
    )


def institutional_email(name: Column, domain: str) -> Column:
    """Lower-cased name, spaces turned into dots, accents kept, nothing trimmed."""
    return F.concat(F.replace(F.lower(name), F.lit(" "), F.lit(".")), F.lit("@" + domain))


def derive_contacts(students: DataFrame, domain: str = "aluno.faculdade.example") -> DataFrame:
    return students.select("Matricula", "Nome", institutional_email(F.col("Nome"), domain).alias("Email_Calculado"))


def full_name(first: Column, last: Column) -> Column:
    """'first last', as student names are recorded."""
    return F.concat_ws(" ", first, last)


def postal_address(city: Column, state: Column) -> Column:
    """'city, state', as student addresses are recorded."""
    return F.concat(city, F.lit(", "), state)


def contacts_from_parts(people: DataFrame, domain: str) -> DataFrame:
    """Name, e-mail and address of people given first and last names, city and state."""
    name = full_name(F.col("first_name"), F.col("last_name"))
    return people.withColumns(
        {
            "Nome": name,
            "Email": institutional_email(name, domain),
            "Endereco": postal_address(F.col("city"), F.col("state")),
        }
    )


def derive_subject_thresholds(subjects: DataFrame, cutoff: float = 70.0, ratio: float = 0.75) -> DataFrame:
    hours = F.col("Carga_Horaria_Prevista")
    return subjects.select(
        "Codigo_Disciplina",
        "Curso",
        "Carga_Horaria_Prevista",
        F.lit(cutoff).cast("float").alias("Nota_Corte_Calculada"),
        (hours.cast("double") * F.lit(ratio)).alias("Frequencia_Minima_Calculada"),
    )


# Points of each activity kind; any other kind is worth the remaining 50.
ACTIVITY_POINTS = {"Exercício": 20.0, "Trabalho": 30.0}
OTHER_ACTIVITY_POINTS = 50.0


def activity_kind(name: Column) -> Column:
    """Text before the first space, or the whole text."""
    return F.substring_index(name, " ", 1)


def activity_points(kind: Column) -> Column:
    expr = None
    for k, pts in ACTIVITY_POINTS.items():
        expr = F.when(kind == k, pts) if expr is None else expr.when(kind == k, pts)
    return expr.otherwise(OTHER_ACTIVITY_POINTS).cast("float")


def assign_activity_points(activities: DataFrame) -> DataFrame:
    kind = activity_kind(F.col("Nome_Atividade"))
    return activities.select(
        "Codigo_Atividade",
        "Nome_Atividade",
        kind.alias("Tipo_Atividade"),
        activity_points(kind).alias("Valor_Calculado"),
        F.concat(kind, F.lit(" "), F.col("Codigo_Atividade").cast("string")).alias("Nome_Calculado"),
    )


def normalized_subject_name(name: Column) -> Column:
    """First character upper-cased and the rest lower-cased; nothing trimmed."""
    return F.concat(F.upper(F.substring(name, 1, 1)), F.lower(F.substr(name, F.lit(2))))


def unique_subject_names(subjects: DataFrame) -> DataFrame:
    """One subject per (course, normalised name): the one with the smallest code."""
    return (
        subjects.where(F.col("Nome_Disciplina").isNotNull())
        .groupBy("Curso", normalized_subject_name(F.col("Nome_Disciplina")).alias("Nome_Normalizado"))
        .agg(F.min("Codigo_Disciplina").alias("Codigo_Disciplina"))
    )


# Reference SQL (DuckDB dialect) for the rules, over the landed tables.
_OUTCOME_STATUS = """CASE WHEN Nota_Aluno IS NULL OR Frequencia_Aluno IS NULL THEN NULL
     WHEN Nota_Aluno >= 30 AND Nota_Aluno < 70 AND Frequencia_Aluno >= 75 THEN 'Exame Especial'
     WHEN Nota_Aluno < 30 OR Frequencia_Aluno < 75 THEN 'Reprovado'
     ELSE 'Aprovado' END"""
_OUTCOME_REASON = """CASE WHEN Nota_Aluno IS NULL OR Frequencia_Aluno IS NULL THEN NULL
     WHEN Frequencia_Aluno < 75 THEN 'frequência'
     WHEN Nota_Aluno < 30 THEN 'nota' END"""

CLASSIFY_OUTCOMES_SQL = f"""
SELECT Matricula_Aluno, Codigo_Disciplina, Periodo, Nota_Aluno, Frequencia_Aluno,
       {_OUTCOME_STATUS} AS Status_Calculado,
       {_OUTCOME_REASON} AS Motivo_Calculado
FROM enrolments
"""

OUTCOME_CONSISTENCY_AUDIT_SQL = f"""
WITH e AS (SELECT DISTINCT * EXCLUDE (landed_at) FROM enrolments),
     c AS (SELECT *, {_OUTCOME_STATUS} AS Status_Calculado, {_OUTCOME_REASON} AS Motivo_Calculado
           FROM e WHERE Nota_Aluno IS NOT NULL AND Frequencia_Aluno IS NOT NULL)
SELECT Curso, Codigo_Disciplina, Periodo, Matricula_Aluno, Nota_Aluno, Frequencia_Aluno, Status,
       Motivo_Reprovacao, Status_Calculado, Motivo_Calculado
FROM c
WHERE Status IS DISTINCT FROM Status_Calculado
   OR nullif(Motivo_Reprovacao, '') IS DISTINCT FROM Motivo_Calculado
"""

_EXPECTED = """CAST(Data_Ingresso + to_years(CASE WHEN Curso = 1 THEN 5 WHEN Curso IN (2, 3) THEN 4
                                             WHEN Curso = 4 THEN 3 ELSE 2 END) AS DATE)"""

DERIVE_COMPLETION_SQL = f"""
WITH s AS (SELECT DISTINCT * EXCLUDE (landed_at) FROM students),
     d AS (SELECT *, {_EXPECTED} AS expected FROM s)
SELECT Matricula, Curso, Data_Ingresso, expected AS Data_Prevista_Calculada,
       CASE WHEN expected <= DATE '2026-06-30' THEN expected END AS Data_Conclusao_Calculada,
       CASE WHEN expected <= DATE '2026-06-30' THEN 'Finalizado' ELSE Status_Matricula END AS Status_Calculado
FROM d
"""

COMPLETION_CONSISTENCY_AUDIT_SQL = f"""
WITH s AS (SELECT DISTINCT * EXCLUDE (landed_at) FROM students),
     d AS (SELECT *, {_EXPECTED} AS expected FROM s),
     f AS (SELECT *, coalesce(expected <= DATE '2026-06-30', false) AS finished FROM d)
SELECT Matricula, Curso, Data_Ingresso, Data_Prevista_Conclusao, Data_Conclusao, Status_Matricula,
       expected AS Data_Prevista_Calculada, CASE WHEN finished THEN expected END AS Data_Conclusao_Calculada
FROM f
WHERE Data_Prevista_Conclusao IS DISTINCT FROM expected
   OR Data_Conclusao IS DISTINCT FROM (CASE WHEN finished THEN expected END)
   OR coalesce(Status_Matricula = 'Finalizado', false) <> finished
"""

DERIVE_CONTACTS_SQL = """
SELECT Matricula, Nome, replace(lower(Nome), ' ', '.') || '@aluno.faculdade.example' AS Email_Calculado
FROM (SELECT DISTINCT * EXCLUDE (landed_at) FROM students)
"""

DERIVE_SUBJECT_THRESHOLDS_SQL = """
SELECT Codigo_Disciplina, Curso, Carga_Horaria_Prevista, 70::FLOAT AS Nota_Corte_Calculada,
       Carga_Horaria_Prevista::DOUBLE * 0.75 AS Frequencia_Minima_Calculada
FROM (SELECT DISTINCT * FROM subjects)
"""

ASSIGN_ACTIVITY_POINTS_SQL = """
WITH a AS (SELECT DISTINCT * EXCLUDE (landed_at) FROM activities),
     k AS (SELECT *, split_part(Nome_Atividade, ' ', 1) AS kind FROM a)
SELECT Codigo_Atividade, Nome_Atividade, kind AS Tipo_Atividade,
       (CASE WHEN kind = 'Exercício' THEN 20 WHEN kind = 'Trabalho' THEN 30 ELSE 50 END)::FLOAT AS Valor_Calculado,
       kind || ' ' || Codigo_Atividade::VARCHAR AS Nome_Calculado
FROM k
"""

UNIQUE_SUBJECT_NAMES_SQL = """
SELECT Curso, upper(substr(Nome_Disciplina, 1, 1)) || lower(substr(Nome_Disciplina, 2)) AS Nome_Normalizado,
       min(Codigo_Disciplina) AS Codigo_Disciplina
FROM subjects WHERE Nome_Disciplina IS NOT NULL
GROUP BY 1, 2
"""
