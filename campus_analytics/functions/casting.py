"""Text-to-type casts for raw and routed records.

Raw values are text. Empty text is missing. Integers accept a decimal number
with optional sign and fraction and surrounding white space, truncated toward
zero ('12.75' -> 12, ' 7 ' -> 7, '7.0' -> 7). Floats accept the same shapes.
Dates accept exactly dd/MM/yyyy naming a real day. Anything else is null,
never an error, so one bad cell cannot stop a batch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from campus_analytics.schemas import Field

DECIMAL_TEXT = r"^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$"
NUMBER_PART = r"^\s*([+-]?[0-9]+(\.[0-9]*)?)\s*$"
DAY_MONTH_YEAR = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"


def blank_to_null(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def text_to_integer(c: Column, type_name: str = "bigint") -> Column:
    """Integer part of a decimal number; null when the text is not one or overflows."""
    whole = F.regexp_extract(c, DECIMAL_TEXT, 1)
    return F.when(c.rlike(DECIMAL_TEXT), whole.try_cast(type_name))


def text_to_float(c: Column) -> Column:
    number = F.regexp_extract(c, NUMBER_PART, 1)
    return F.when(c.rlike(NUMBER_PART), number.try_cast("float"))


def text_to_date(c: Column) -> Column:
    return F.when(c.rlike(DAY_MONTH_YEAR), F.try_to_date(c, "dd/MM/yyyy"))


def cast_text(c: Column, type_name: str) -> Column:
    c = blank_to_null(c)
    if type_name in ("bigint", "int"):
        return text_to_integer(c, type_name)
    if type_name == "float":
        return text_to_float(c)
    if type_name == "date":
        return text_to_date(c)
    return c


def typed_columns(spec: tuple[Field, ...], source: str = "name") -> list[Column]:
    """Cast each text column of a spec to its curated type and name.

    ``source`` says whether the text sits under the curated ('name') or the
    wire ('wire') column name.
    """
    cols = []
    for f in spec:
        src = F.col(f"`{getattr(f, source)}`")
        cols.append(cast_text(src, f.type).alias(f.name))
    return cols
