"""What grades tell about subjects: how hard each is, and which foretell results in later ones."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campus_analytics.workspace import saved

# The effects are found to this part of the size of what they explain.
PRECISION = 1e-13


def _has_grade() -> Column:
    grade = F.col("Nota_Aluno")
    return grade.isNotNull() & ~F.isnan(grade) & (F.abs(grade) < float("inf"))


def subject_dependencies(enrolments: DataFrame) -> DataFrame:
    """Correlation between the first grades of students in one subject and in one taken later, per pair of subjects.

    Rows are first reduced to one per student and subject. Pairs are then made per student, of
    whom each has at most as many rows as there are subjects, and summed up before any shuffle.
    """
    # The smallest pair is the earliest date with its highest grade.
    attempt = F.min(F.struct("Periodo", (-F.col("Nota_Aluno").cast("double")).alias("below"))).alias("first")
    graded = enrolments.where(_has_grade() & F.col("Matricula_Aluno").isNotNull())
    first = graded.groupBy("Matricula_Aluno", "Codigo_Disciplina").agg(attempt)
    taken = F.struct(
        F.col("first.Periodo").alias("date"), F.col("Codigo_Disciplina").alias("subject"), (-F.col("first.below")).alias("grade")
    )
    students = first.groupBy("Matricula_Aluno").agg(F.collect_list(taken).alias("taken"))
    earlier = students.select("taken", F.explode("taken").alias("a"))
    pairs = earlier.select("a", F.explode(F.filter("taken", lambda b: b["date"] > F.col("a.date"))).alias("b"))
    # The built-in correlation fails where all grades are the same.
    varied, spread = F.lit(True), F.stddev_pop("a.grade") * F.stddev_pop("b.grade")
    for side in ("a", "b"):
        varied &= F.min(f"{side}.grade") < F.max(f"{side}.grade")
    return pairs.groupBy(
        F.col("a.subject").alias("Disciplina_Anterior"), F.col("b.subject").alias("Disciplina_Posterior")
    ).agg(
        F.count("*").alias("Alunos"),
        F.when(varied, F.round(F.try_divide(F.covar_pop("a.grade", "b.grade"), spread), 6)).alias("Correlacao"),
    )


SUBJECT_DEPENDENCIES_SQL = """
WITH graded AS (
    SELECT Matricula_Aluno, Codigo_Disciplina, Periodo, Nota_Aluno::DOUBLE AS grade FROM enrolments WHERE isfinite(Nota_Aluno)
), first AS (
    SELECT DISTINCT ON (Matricula_Aluno, Codigo_Disciplina) * FROM graded
    ORDER BY Matricula_Aluno, Codigo_Disciplina, Periodo, grade DESC
)
SELECT a.Codigo_Disciplina AS Disciplina_Anterior, b.Codigo_Disciplina AS Disciplina_Posterior, count(*) AS Alunos,
       CASE WHEN min(a.grade) < max(a.grade) AND min(b.grade) < max(b.grade) THEN round(corr(a.grade, b.grade), 6) END AS Correlacao
FROM first a JOIN first b ON a.Matricula_Aluno = b.Matricula_Aluno AND a.Periodo < b.Periodo
GROUP BY ALL
"""


def _solved(product: Callable[[np.ndarray], np.ndarray], diagonal: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """``x`` with ``product(x) = wanted`` by conjugate gradients, for a symmetric positive product."""
    x, left = np.zeros_like(wanted), wanted.copy()
    scaled = left / diagonal
    direction, size = scaled.copy(), left @ scaled
    least = PRECISION**2 * size
    # In exact arithmetic there are at most as many steps as unknowns.
    for _ in range(len(wanted)):
        if size <= least:
            break
        image = product(direction)
        step = size / (direction @ image)
        x, left = x + step * direction, left - step * image
        scaled = left / diagonal
        size, before = left @ scaled, size
        direction = scaled + size / before * direction
    return x


def subject_difficulty(records: DataFrame) -> DataFrame:
    """The grade to expect of an average student in each subject, beside the mean of those who took it.

    Every grade is taken as the overall mean plus an effect of the student plus one of the subject;
    the effects are the ones that leave the smallest sum of squared rests and squared effects.
    Given the subjects' effects, those of the students follow one by one. Only the subjects' are
    therefore solved for, in some ten passes over one row per student. The driver holds one
    number per subject. ``records`` are distinct.
    """
    spark = records.sparkSession
    graded = records.where(_has_grade()).withColumn("grade", F.col("Nota_Aluno").cast("double"))
    cells = saved(graded.groupBy("Matricula_Aluno", "Codigo_Disciplina").agg(F.count("*").alias("n"), F.sum("grade").alias("total")))
    subjects = cells.groupBy("Codigo_Disciplina").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).toPandas()
    schema = "Codigo_Disciplina bigint, Registros bigint, Media_Nota double, Nota_Ajustada double"
    if subjects.empty:
        return spark.createDataFrame([], schema)
    codes = [None if code != code else int(code) for code in subjects["Codigo_Disciplina"]]
    n, total = subjects["n"].to_numpy(float), subjects["total"].to_numpy(float)
    mean = total.sum() / n.sum()

    places = F.broadcast(spark.createDataFrame(list(zip(codes, range(len(codes)))), "code bigint, place int"))
    students = saved(
        cells.join(places, F.col("Codigo_Disciplina").eqNullSafe(F.col("code"))).groupBy("Matricula_Aluno").agg(
            F.collect_list("place").alias("places"), F.collect_list(F.col("n").cast("double")).alias("counts"),
            F.sum("n").cast("double").alias("n"), (F.sum("total") - mean * F.sum("n")).alias("rest"),
        ).select("places", "counts", "n", "rest")
    )

    def explained_by_students(effects: np.ndarray | None) -> np.ndarray:
        """Per subject, the sum over its records of what students' effects take up of their rests or of ``effects``."""

        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            out = np.zeros(len(codes))
            for batch in batches:
                places, counts = (batch[c].flatten().to_numpy() for c in ("places", "counts"))
                student = np.repeat(np.arange(len(batch)), batch["places"].value_lengths().to_numpy())
                if effects is None:
                    taken = batch["rest"].to_numpy()
                else:
                    taken = np.bincount(student, counts * effects[places], len(batch))
                out += np.bincount(places, counts * (taken / (batch["n"].to_numpy() + 1))[student], len(out))
            yield pa.RecordBatch.from_pydict({"place": np.arange(len(out)), "value": out})

        summed = students.mapInArrow(sums, "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
        found = summed.toPandas()
        out = np.zeros(len(codes))
        out[found["place"]] = found["value"]
        return out

    wanted = total - mean * n - explained_by_students(None)
    effects = _solved(lambda b: (n + 1) * b - explained_by_students(b), n + 1, wanted)
    rows = zip(codes, n.astype(int).tolist(), (total / n).tolist(), (mean + effects).tolist())
    return spark.createDataFrame(list(rows), schema)
