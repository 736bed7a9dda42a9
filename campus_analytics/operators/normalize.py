"""Normalisers: text records under curated names to typed, deduplicated tables.

Casting never fails: a cell that does not hold its type becomes null (see
``functions.casting``). Deduplication is by whole typed row, so re-delivered
messages and copies that differ only in number spelling ('1' and '1.0')
collapse, while records that share an id but differ anywhere are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from campus_analytics.functions.casting import typed_columns
from campus_analytics.schemas import ACTIVITY, COURSE_SHEET, ENROLMENT, KINDS, STUDENT, SUBJECT, Field


def normalize(records: DataFrame, spec: tuple[Field, ...], source: str = "name") -> DataFrame:
    return records.select(*typed_columns(spec, source)).distinct()


def normalize_kind(records: DataFrame, kind: str, source: str = "name") -> DataFrame:
    return normalize(records, KINDS[kind], source)


def normalize_students(records: DataFrame) -> DataFrame:
    return normalize(records, STUDENT)


def normalize_subjects(records: DataFrame) -> DataFrame:
    return normalize(records, SUBJECT)


def normalize_enrolments(records: DataFrame) -> DataFrame:
    return normalize(records, ENROLMENT)


def normalize_activities(records: DataFrame) -> DataFrame:
    return normalize(records, ACTIVITY)


def normalize_course_sheet(sheet: DataFrame) -> DataFrame:
    """The course spreadsheet, every cell text under its raw header, typed and deduplicated."""
    return normalize(sheet, COURSE_SHEET, source="wire")


# Reference SQL (DuckDB dialect): the delivered enrolment rows, one per distinct record.
DEDUPE_ENROLMENT_ROWS_SQL = "SELECT DISTINCT * EXCLUDE (landed_at) FROM enrolments"
