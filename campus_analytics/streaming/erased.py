"""Telling what belongs to students who were erased on request.

Their ids are kept as digests, so that the list names nobody openly.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campus_analytics.functions.casting import cast_text
from campus_analytics.schemas import KINDS
from campus_analytics.sources.raw_zone import is_missing_folder

# Where each kind of record names its student.
STUDENT_ID = {"student": "Matricula", "enrolment": "Matricula_Aluno", "activity": "Matricula_Aluno"}


def id_digest(student_id: Column) -> Column:
    return F.sha2(student_id.cast("string"), 256)


def raw_digest(kind: str) -> Column:
    """Digest of the student id of a raw record, however the number is spelt."""
    wire = next(f.wire for f in KINDS[kind] if f.name == STUDENT_ID[kind])
    return id_digest(cast_text(F.col(f"`{wire}`"), "bigint"))


def erased_students(spark: SparkSession, erased_root: str) -> DataFrame:
    """``digest`` of the id of everyone erased so far."""
    try:
        return spark.read.schema("digest string").parquet(erased_root)
    except AnalysisException as error:
        if not is_missing_folder(error):
            raise
        return spark.createDataFrame([], "digest string")


def mentions(messages: DataFrame, erased: DataFrame) -> DataFrame:
    """Positions of the messages whose bytes hold the digits of an erased id, with no digit before or after."""
    numbers = F.array_distinct(F.regexp_extract_all(F.decode("value", "ISO-8859-1"), F.lit("[0-9]+"), F.lit(0)))
    found = messages.select("partition", "offset", F.explode(numbers).alias("number"))
    return found.join(erased, id_digest(F.col("number")) == F.col("digest"), "left_semi").select("partition", "offset").distinct()
