"""Approximate distinct counts for inputs too large to count exactly.

Sketches merge map-side, so only one small sketch per task and group crosses the
network, whatever the number of rows or the skew of a course. With 2^17 registers
the standard error is about 0.3%, so an error of 2% is more than six standard
deviations away. Small groups are held as plain lists and take little room.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOG2_REGISTERS = 17


def _students(log2_registers: int) -> Column:
    sketch = F.hll_sketch_agg("Matricula_Aluno", log2_registers)
    return F.hll_sketch_estimate(sketch).cast("double").alias("Alunos_Aprox")


def approx_distinct_students(enrolments: DataFrame, log2_registers: int = LOG2_REGISTERS) -> DataFrame:
    return enrolments.agg(_students(log2_registers))


def approx_distinct_students_by_course(enrolments: DataFrame, log2_registers: int = LOG2_REGISTERS) -> DataFrame:
    return enrolments.where(F.col("Curso").isNotNull()).groupBy("Curso").agg(_students(log2_registers))
