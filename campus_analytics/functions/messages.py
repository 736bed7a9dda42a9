"""Expressions that judge topic messages.

A value is valid when it is UTF-8 and, apart from surrounding white space,
holds exactly one JSON text with double-quoted strings. Spark's JSON reader
stops after the first complete value, so validity is tested on two wrappings:
``[v]`` must parse as an array of exactly one element, and ``{"v": v}`` must
parse without a corrupt record. Text trailing a complete value breaks at least
one of the two, and two values break the first. The second is only tried on values
with a closing bracket, as no others can end the array early. The bare numbers NaN,
Infinity and -Infinity are accepted; +Infinity, +INF and -INF, which the reader also
takes, are rejected by a check outside string literals.

A record's kind is known only by which keys it has, compared exactly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from campus_analytics.schemas import KINDS

# Numbers may be of any length.
_STRICT = {"allowSingleQuotes": "false", "maxNumLen": str(2**31 - 1)}


def decoded_text(value: Column) -> Column:
    """UTF-8 text of a binary value; null if the bytes are not valid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


# A JSON string literal, matched without backtracking.
STRING_LITERAL = r'"(?:[^"\\]++|\\.)*+"'


def has_foreign_number(text: Column) -> Column:
    """True for '+Infinity', '+INF' or '-INF' outside string literals: Spark's reader takes them, JSON does not."""
    outside_strings = F.regexp_replace(text, STRING_LITERAL, '""')
    anywhere = text.contains("+Infinity") | text.contains("+INF") | text.contains("-INF")
    return F.when(anywhere, outside_strings.rlike(r"\+Infinity|[+-]INF")).otherwise(F.lit(False))


def is_valid_json(text: Column) -> Column:
    as_array = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", _STRICT)
    as_member = F.from_json(
        F.concat(F.lit('{"v":'), text, F.lit("}")),
        "struct<v:string,_corrupt:string>",
        {**_STRICT, "columnNameOfCorruptRecord": "_corrupt"},
    )
    return F.coalesce(
        text.isNotNull()
        & (F.size(as_array) == 1)
        & (~text.contains("]") | as_member["_corrupt"].isNull())
        & ~has_foreign_number(text),
        F.lit(False),
    )


def has_keys(keys: Column, required: list[str]) -> Column:
    """True when every required key is among the object's keys."""
    return F.coalesce(reduce(Column.__and__, [F.array_contains(keys, k) for k in required]), F.lit(False))


def object_keys(text: Column) -> Column:
    """Keys of a JSON object, null for other values.

    The key scan gives up on objects holding a bare NaN or Infinity, which are
    valid here; a map parse, tried only then, reads their keys.
    """
    return F.coalesce(F.json_object_keys(text), F.map_keys(F.from_json(text, "map<string,string>")))


# A number or non-finite value outside string literals, with all that stands before it.
_BARE_NUMBER = (
    r'\G((?:[^"0-9NI-]++|"(?:[^"\\]++|\\.)*+"|-(?![0-9I]))*+)(-?(?:[0-9][0-9.eE+-]*+|NaN|Infinity))'
)


# While a message is parsed, its strings start with one mark and its numbers, as strings, with another.
_STRING_MARK, _NUMBER_MARK = "s", "n"
_MARKED = rf'"{_NUMBER_MARK}([^"]*+)"|("){_STRING_MARK}((?:[^"\\]++|\\.)*+")'


def _with_marks(text: Column) -> Column:
    strings = F.regexp_replace(text, r'"((?:[^"\\]++|\\.)*+")', f'"{_STRING_MARK}$1')
    return F.regexp_replace(strings, _BARE_NUMBER, f'$1"{_NUMBER_MARK}$2"')


def _without_marks(value: Column) -> Column:
    return (
        F.when(value.rlike(r"^[\[{]"), F.regexp_replace(value, _MARKED, "$1$2$3"))
        .when(value.rlike(f"^[{_STRING_MARK}{_NUMBER_MARK}]"), F.substring(value, 2, 2**31 - 1))
        .otherwise(value)
    )


# Where a value follows that may be a number the parser would rewrite, as it does with all but plain whole numbers.
_REWRITTEN_NUMBER = r"[:,\[]\s*(?:[-NI]|[0-9]++[.eE])"


def needs_marks(text: Column) -> Column:
    """Whether a valid JSON text may hold numbers that only keep their spelling under marks."""
    return text.rlike(_REWRITTEN_NUMBER)


def json_fields(text: Column, names: list[str], marked: Column) -> Column:
    """Struct of the named members of a valid JSON object, each as text.

    A string gives its decoded content, any other value its JSON text, in which numbers keep
    their spelling at any depth: where ``marked``, the parser, which would rewrite them, is given strings.
    """
    plain = StructType([StructField(name, StringType()) for name in names])
    with_marks = StructType([StructField(_STRING_MARK + name, StringType()) for name in names])
    return F.when(marked, F.from_json(_with_marks(text), with_marks).cast(plain)).otherwise(F.from_json(text, plain, _STRICT))


def field_text(fields: Column, name: str, marked: Column) -> Column:
    """Text of one member of ``json_fields``."""
    value = fields.getField(name)
    return F.when(marked, _without_marks(value)).otherwise(value)


def json_members(text: Column) -> Column:
    """Every member of a valid JSON object as ``key`` and ``value``, the latter as text like in ``json_fields``."""
    members = F.map_entries(F.from_json(_with_marks(text), "map<string,string>"))
    return F.transform(members, lambda m: F.struct(
        F.substring(m["key"], 2, 2**31 - 1).alias("key"), _without_marks(m["value"]).alias("value")
    ))


def kind_flags(keys: Column) -> dict[str, Column]:
    return {kind: has_keys(keys, [f.wire for f in spec]) for kind, spec in KINDS.items()}
