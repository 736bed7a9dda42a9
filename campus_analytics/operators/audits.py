"""Data-quality audits: ids with several records and dangling references."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campus_analytics.operators.joins import broadcast_if_small


def duplicate_keys(records: DataFrame, table: str, key: str) -> DataFrame:
    """Ids carrying two or more distinct records of one table."""
    return (
        records.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("versions"))
        .where(F.col("versions") > 1)
        .select(F.lit(table).alias("table"), F.col(key).cast("bigint").alias("id"), "versions")
    )


def duplicate_key_report(students: DataFrame, subjects: DataFrame, activities: DataFrame) -> DataFrame:
    return reduce(
        DataFrame.unionByName,
        [
            duplicate_keys(students, "students", "Matricula"),
            duplicate_keys(subjects, "subjects", "Codigo_Disciplina"),
            duplicate_keys(activities, "activities", "Codigo_Atividade"),
        ],
    )


PROBLEMS = ("unknown_student", "unknown_subject", "subject_not_in_course")


def _reference_flags(records: DataFrame, student_ids: DataFrame, subject_codes: DataFrame, subject_pairs: DataFrame) -> DataFrame:
    # Records collapse to their distinct references first, with counts, so a
    # student or subject with a huge share of records is one row in the joins.
    references = records.groupBy("Matricula_Aluno", "Codigo_Disciplina", "Curso").agg(
        F.count(F.lit(1)).alias("_records")
    )
    flagged = (
        references.join(student_ids, F.col("Matricula_Aluno") == F.col("_student"), "left")
        .join(subject_codes, F.col("Codigo_Disciplina") == F.col("_code"), "left")
        .join(
            subject_pairs,
            (F.col("Codigo_Disciplina") == F.col("_pair_code")) & (F.col("Curso") == F.col("_pair_course")),
            "left",
        )
    )
    def records_where(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("_records"))), F.lit(0)).cast("bigint")

    return flagged.agg(
        records_where(F.col("_student").isNull()).alias("unknown_student"),
        records_where(F.col("_code").isNull()).alias("unknown_subject"),
        records_where(
            F.col("_code").isNotNull() & F.col("Curso").isNotNull() & F.col("_pair_code").isNull()
        ).alias("subject_not_in_course"),
    )


def orphan_references(enrolments: DataFrame, activities: DataFrame, students: DataFrame, subjects: DataFrame) -> DataFrame:
    """Per table and problem, distinct records pointing at unknown students or subjects.

    Left joins against the distinct key sets flag every problem in one pass;
    the subject sets are small and broadcast after a size check, the student
    ids shuffle like any large key set.
    """
    student_ids = students.select(F.col("Matricula").alias("_student")).where("_student IS NOT NULL").distinct()
    subject_codes = broadcast_if_small(
        subjects.select(F.col("Codigo_Disciplina").alias("_code")).where("_code IS NOT NULL").distinct()
    )
    subject_pairs = broadcast_if_small(
        subjects.select(
            F.col("Codigo_Disciplina").alias("_pair_code"), F.col("Curso").alias("_pair_course")
        ).where("_pair_code IS NOT NULL AND _pair_course IS NOT NULL").distinct()
    )
    stack = "stack(3, 'unknown_student', unknown_student, 'unknown_subject', unknown_subject, " \
            "'subject_not_in_course', subject_not_in_course) AS (problem, rows)"
    parts = []
    for table, records in (("enrolments", enrolments), ("activities", activities)):
        counts = _reference_flags(records, student_ids, subject_codes, subject_pairs)
        parts.append(counts.select(F.lit(table).alias("table"), F.expr(stack)))
    return parts[0].unionByName(parts[1])


# Reference SQL (DuckDB dialect) for the audits, over the landed tables.
DUPLICATE_KEY_REPORT_SQL = """
WITH s AS (SELECT DISTINCT * EXCLUDE (landed_at) FROM students),
     sb AS (SELECT DISTINCT * FROM subjects),
     a AS (SELECT DISTINCT * EXCLUDE (landed_at) FROM activities)
SELECT 'students' AS "table", Matricula::BIGINT AS id, count(*)::BIGINT AS versions
FROM s WHERE Matricula IS NOT NULL GROUP BY Matricula HAVING count(*) > 1
UNION ALL
SELECT 'subjects', Codigo_Disciplina::BIGINT, count(*)::BIGINT
FROM sb WHERE Codigo_Disciplina IS NOT NULL GROUP BY Codigo_Disciplina HAVING count(*) > 1
UNION ALL
SELECT 'activities', Codigo_Atividade::BIGINT, count(*)::BIGINT
FROM a WHERE Codigo_Atividade IS NOT NULL GROUP BY Codigo_Atividade HAVING count(*) > 1
"""

_ORPHANS_OF = """
SELECT '{table}' AS "table", 'unknown_student' AS problem,
       count(*) FILTER (WHERE Matricula_Aluno IS NULL
                        OR Matricula_Aluno NOT IN (SELECT Matricula FROM students WHERE Matricula IS NOT NULL))::BIGINT
       AS "rows" FROM {alias}
UNION ALL
SELECT '{table}', 'unknown_subject',
       count(*) FILTER (WHERE Codigo_Disciplina IS NULL
                        OR Codigo_Disciplina NOT IN (SELECT Codigo_Disciplina FROM subjects
                                                     WHERE Codigo_Disciplina IS NOT NULL))::BIGINT
FROM {alias}
UNION ALL
SELECT '{table}', 'subject_not_in_course',
       count(*) FILTER (WHERE Curso IS NOT NULL
                        AND Codigo_Disciplina IN (SELECT Codigo_Disciplina FROM subjects
                                                  WHERE Codigo_Disciplina IS NOT NULL)
                        AND NOT EXISTS (SELECT 1 FROM subjects sb
                                        WHERE sb.Codigo_Disciplina = {alias}.Codigo_Disciplina
                                          AND sb.Curso = {alias}.Curso))::BIGINT
FROM {alias}
"""

ORPHAN_REFERENCES_SQL = (
    "WITH e AS (SELECT DISTINCT * EXCLUDE (landed_at) FROM enrolments), "
    "a AS (SELECT DISTINCT * EXCLUDE (landed_at) FROM activities) "
    + _ORPHANS_OF.format(table="enrolments", alias="e")
    + " UNION ALL "
    + _ORPHANS_OF.format(table="activities", alias="a")
)
