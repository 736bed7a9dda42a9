"""Format-preserving pseudonyms for personal data in texts, with built-in functions only.

Numbers and dates that pass the check of their kind go through a keyed Feistel
permutation of all values of the same format, so equal values keep equal
pseudonyms in all documents and different values different ones. Names in e-mail
addresses and secrets get characters of the same classes drawn from a keyed
digest of the whole value.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
# Telephone numbers have at most 15 digits. Country codes are those of one and two digits, then all others.
PHONE_DIGITS = 15
COUNTRY_CODE = "1|7|20|27|3[0-469]|4[013-9]|5[1-8]|6[0-6]|81|82|84|86|9[0-58]|[0-9]{3}"
_FIRST_DAY = "1900-01-01"
_DAYS = (184, 397)  # factors of 73,048, the days up to 2099-12-30

_NOT_IN_NUMBER = r"(?<![\w.+-])"
_AFTER_NUMBER = r"(?![\w-]|\.[0-9])"
# Between the name of a secret and its value; quotes may be escaped, as in JSON within a string.
_ASSIGNED = r"(?:\\?[\"'])?\s{0,3}(?:=>|[=:])\s{0,3}(?:\\?[\"'])?"
# North American, Brazilian, then numbers with a leading zero. A year in brackets before page numbers is none.
_NATIONAL_PHONE = (
    r"(?:(?:1[ .-]?)?\([2-9][0-9]{2}\)[ .-]?[0-9]{3}[ .-]?[0-9]{4}|(?:1[ .-])?[2-9][0-9]{2}[ .-][0-9]{3}[ .-][0-9]{4}"
    r"|\([1-9][0-9]\)[ .-]?9?[0-9]{4}[ .-]?[0-9]{4}|\(0[0-9]{1,4}\)[ .-]?[0-9]{3,4}[ .-]?[0-9]{3,4}"
    r"|0[0-9](?:[ .-][0-9]{2}){4}|0[0-9]{2,4}[ -][0-9]{3,4}[ -]?[0-9]{3,4})"
)


def _below(limit: Column, key: str, *parts: Column) -> Column:
    """A number below ``limit`` (at most 10^9) drawn from a keyed digest of ``parts``."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), *parts), 256)
    return F.pmod(F.conv(F.substring(digest, 1, 15), 16, 10).cast("long"), limit)


def permuted_pair(a: Column, b: Column, size_a: Column, size_b: Column, domain: str, key: str) -> Column:
    """A keyed permutation of all pairs with 0 <= a < size_a and 0 <= b < size_b.

    A Feistel network: in turn each half is shifted by a keyed function of the
    other, modulo its own size, which can be undone and so never joins two pairs.
    """

    def turn(s: Column, n: Column) -> Column:
        shift_a = _below(size_a, key, F.lit(domain), size_a.cast("string"), n.cast("string"), s["b"].cast("string"))
        shift_b = _below(size_b, key, F.lit(domain), size_b.cast("string"), n.cast("string"), s["a"].cast("string"))
        return F.when(
            n % 2 == 0, F.struct(F.pmod(s["a"] + shift_a, size_a).alias("a"), s["b"].alias("b"))
        ).otherwise(F.struct(s["a"].alias("a"), F.pmod(s["b"] + shift_b, size_b).alias("b")))

    start = F.struct(a.cast("long").alias("a"), b.cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn)


def permuted_digits(digits: Column, key: str) -> Column:
    """A keyed permutation of the digit strings of each length from 2 to 18."""
    size = F.length(digits)
    left = F.floor(size / 2).cast("int")
    powers = F.array(*[F.lit(10**n).cast("long") for n in range(10)])
    pair = permuted_pair(
        F.substring(digits, F.lit(1), left), F.substring(digits, left + 1, size),
        F.element_at(powers, left + 1), F.element_at(powers, size - left + 1), "digits", key,
    )
    # The pair is used twice; an array of one element makes Spark compute it once.
    return F.transform(
        F.array(pair),
        lambda p: F.concat(F.lpad(p["a"].cast("string"), left, "0"), F.lpad(p["b"].cast("string"), size - left, "0")),
    )[0]


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _with_digits(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced in turn by ``digits``."""
    between = F.split(shape, "[0-9]", -1)
    return F.transform(
        F.array(digits),
        lambda d: F.array_join(F.transform(between, lambda part, i: F.concat(part, F.substring(d, i + 1, F.lit(1)))), ""),
    )[0]


def _luhn_sum(digits: Column) -> Column:
    """Sum of the digits, every second one from the right doubled and brought back to one digit."""
    values = F.transform(F.sequence(F.lit(1), F.length(digits)), lambda i: F.substring(F.reverse(digits), i, F.lit(1)).cast("int"))
    weighted = F.transform(values, lambda v, i: F.when(i % 2 == 0, v).when(v > 4, 2 * v - 9).otherwise(2 * v))
    return F.aggregate(weighted, F.lit(0), lambda total, v: total + v)


def _card(match: Column, key: str) -> Column:
    """All digits but the last are permuted; the last is the new check digit."""
    digits = _digits(match)
    body = permuted_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key)
    checked = F.transform(
        F.array(body),
        lambda b: F.concat(b, F.pmod(-_luhn_sum(F.concat(b, F.lit("0"))), F.lit(10)).cast("string")),
    )[0]
    return _with_digits(match, checked)


def _is_phone(match: Column) -> Column:
    return F.length(_digits(match)) <= PHONE_DIGITS


def _phone(match: Column, key: str) -> Column:
    """The country code stays, so a number has one pseudonym with and without spaces."""
    code = F.regexp_extract(match, f"^(?:\\+(?:{COUNTRY_CODE})|1)", 0)
    rest = F.substring(match, F.length(code) + 1, F.length(match))
    return F.concat(code, _with_digits(rest, permuted_digits(_digits(rest), key)))


def _number(match: Column, key: str) -> Column:
    return _with_digits(match, permuted_digits(_digits(match), key))


def _address(match: Column, key: str) -> Column:
    octets = F.transform(F.split(match, r"\."), lambda o: o.cast("long"))
    size = F.lit(65536)
    pair = permuted_pair(octets[0] * 256 + octets[1], octets[2] * 256 + octets[3], size, size, "address", key)
    return F.transform(
        F.array(pair),
        lambda p: F.concat_ws(".", *[x.cast("string") for h in ("a", "b") for x in (F.floor(p[h] / 256), p[h] % 256)]),
    )[0]


def _date(format_: str) -> Callable[[Column, str], Column]:
    def permuted(match: Column, key: str) -> Column:
        day = F.datediff(F.try_to_date(match, format_), F.lit(_FIRST_DAY).cast("date"))
        size, low = (F.lit(n) for n in _DAYS)
        pair = permuted_pair(F.floor(day / low), day % low, size, low, "date", key)
        days = F.transform(F.array(pair), lambda p: (p["a"] * low + p["b"]).cast("int"))[0]
        return F.date_format(F.date_add(F.lit(_FIRST_DAY).cast("date"), days), format_)

    return permuted


def _is_date(format_: str) -> Callable[[Column], Column]:
    def valid(match: Column) -> Column:
        day = F.datediff(F.try_to_date(match, format_), F.lit(_FIRST_DAY).cast("date"))
        return F.coalesce(day.between(0, _DAYS[0] * _DAYS[1] - 1), F.lit(False))

    return valid


def _drawn(text: Column, key: str) -> Column:
    """Each ASCII letter and digit of ``text`` replaced by one of its class; digits a-f in hexadecimal text stay so."""
    is_hex = text.rlike("^[0-9a-f]+$")

    def draw(i: Column) -> Column:
        c = F.substring(text, i, F.lit(1))
        n = _below(F.lit(780), key, F.lit("text"), text, i.cast("string"))

        def pick(alphabet: str) -> Column:
            return F.substring(F.lit(alphabet), (n % len(alphabet) + 1).cast("int"), F.lit(1))

        return (
            F.when(is_hex, pick("0123456789abcdef")).when(c.rlike("[0-9]"), pick("0123456789"))
            .when(c.rlike("[a-z]"), pick("abcdefghijklmnopqrstuvwxyz")).when(c.rlike("[A-Z]"), pick("ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
            .otherwise(c)
        )

    return F.when(F.length(text) == 0, text).otherwise(
        F.array_join(F.transform(F.sequence(F.lit(1), F.length(text)), draw), "")
    )


def _mail(match: Column, key: str) -> Column:
    """The part before the @ and the host's name change; the top-level domain stays."""
    name, host = F.substring_index(match, "@", 1), F.substring_index(match, "@", -1)
    top = F.substring_index(host, ".", -1)
    inner = F.substring(host, F.lit(1), F.length(host) - F.length(top))
    return F.concat(_drawn(F.lower(name), key), F.lit("@"), _drawn(F.lower(inner), key), top)


def _secret(match: Column, key: str) -> Column:
    """Everything up to the value's first character stays, and so does a closing quote."""
    head = F.regexp_extract(match, f"^(?:AKIA|ASIA|[A-Za-z0-9_-]+{_ASSIGNED})", 0)
    return F.concat(head, _drawn(F.substring(match, F.length(head) + 1, F.length(match)), key))


class Kind(NamedTuple):
    name: str
    pattern: str  # without capturing groups
    valid: Callable[[Column], Column]
    replace: Callable[[Column, str], Column]


def _any(match: Column) -> Column:
    return F.lit(True)


# Quantifiers are bounded or possessive, so that a very long word costs no more than its length.
KINDS = (
    Kind("secret", r"(?<![A-Za-z0-9])(?:AKIA|ASIA)[A-Z0-9]{16}(?![A-Za-z0-9])"
         r"|(?i:(?:password|passwd|secret|token|api[_-]?key)(?:[_-]?key|[_-][a-z0-9]{1,20}+){0,3}+)"
         + _ASSIGNED + r"[A-Za-z0-9_./+-]{8,128}+", _any, _secret),
    Kind("mail", r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}+\.){1,8}[A-Za-z]{2,24}", _any, _mail),
    Kind("phone", r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)[ .-]?)?[0-9]{2,4}(?:[ .-]?[0-9]{2,4}){1,3}(?![0-9])"
         r"|" + _NOT_IN_NUMBER + _NATIONAL_PHONE + _AFTER_NUMBER, _is_phone, _phone),
    Kind("date", _NOT_IN_NUMBER + r"[0-9]{4}-[0-9]{2}-[0-9]{2}(?:(?=[Tt][0-9]{2})|" + _AFTER_NUMBER + ")", _is_date("yyyy-MM-dd"), _date("yyyy-MM-dd")),
    Kind("date", _NOT_IN_NUMBER + r"[0-9]{2}/[0-9]{2}/[0-9]{4}" + _AFTER_NUMBER, _is_date("dd/MM/yyyy"), _date("dd/MM/yyyy")),
    Kind("social security number", _NOT_IN_NUMBER + r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}" + _AFTER_NUMBER,
         _any, _number),
    Kind("address", _NOT_IN_NUMBER + r"(?:(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])\.){3}"
         r"(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])" + _AFTER_NUMBER, _any, _address),
)
_PATTERN = "|".join(kind.pattern for kind in KINDS)

# Digits grouped in any way, and the groups that cards are printed in. The latter are tried at every
# group of digits, as an expiry date, a security code or another number may stand right beside a card.
_CARD = r"[0-9](?:[ -]?[0-9]){12,18}"
_ANY_CARD = _NOT_IN_NUMBER + _CARD + _AFTER_NUMBER
_PRINTED_CARD = (
    r"(?=[3-6]|2[2-7])(?<![\w.+])(?<![^0-9]-)(?<!^-)(?=([0-9]{13,19}+|[0-9]{4}[ -](?:[0-9]{4}[ -][0-9]{4}[ -][0-9]{4}"
    r"|[0-9]{6}[ -][0-9]{4,5}+|[0-9]{3}[ -][0-9]{3}[ -][0-9]{3}))(?!\w|\.[0-9]|-(?![0-9])))"
)


def _passes_luhn(match: Column) -> Column:
    return _luhn_sum(_digits(match)) % 10 == 0


def _one_of(cards: Column) -> Column:
    return F.concat(F.lit("(?<![0-9])(?:"), F.array_join(cards, "|"), F.lit(")(?![0-9])"))


def _cards(text: Column, printed: Column) -> Column:
    """The ``printed`` card numbers of a text and those grouped otherwise in what is left of it."""
    rest = F.when(F.size(printed) > 0, F.regexp_replace(text, _one_of(printed), "#")).otherwise(text)
    others = F.filter(F.regexp_extract_all(rest, F.lit(_ANY_CARD), F.lit(0)), _passes_luhn)
    return F.array_distinct(F.concat(printed, others))


def _pseudonym(match: Column, key: str) -> Column:
    out = F.when(match.rlike(f"^{_CARD}$") & _passes_luhn(match), _card(match, key))
    for kind in KINDS:
        out = out.when(match.rlike(f"^(?:{kind.pattern})$") & kind.valid(match), kind.replace(match, key))
    return out.otherwise(match)


def pseudonymize(docs: DataFrame, key: str, text_column: str = "text", count_column: str | None = None) -> DataFrame:
    """``docs`` with personal data and secrets in the texts replaced; all rows and other columns stay.

    Numbers that fail the check of their kind, or are too long for it, are no personal data and stay.
    Null texts stay null. ``count_column``, if given, gets the number of changed
    values per text, 0 for null; a column of that name is replaced.
    """
    text, found, cards, pattern = F.col(text_column), "_personal_data", "_personal_cards", "_personal_pattern"
    # No pattern can tell a card number by its check digit, so each text's own cards are looked up first.
    printed = F.filter(F.regexp_extract_all(text, F.lit(_PRINTED_CARD), F.lit(1)), _passes_luhn)
    docs = docs.withColumn(cards, printed).withColumn(cards, _cards(text, F.col(cards)))
    with_cards = F.concat(_one_of(F.col(cards)), F.lit(f"|{_PATTERN}"))
    docs = docs.withColumn(pattern, F.when(F.size(cards) > 0, with_cards).otherwise(_PATTERN))
    matches = F.regexp_extract_all(text, F.col(pattern), F.lit(0))
    replaced = F.transform(matches, lambda m: F.struct(m.alias("old"), _pseudonym(m, key).alias("new")))
    # The texts between the matches, one more than there are matches.
    between = F.split(text, F.col(pattern), -1)
    new = F.concat(F.transform(F.col(found), lambda m: m["new"]), F.array(F.lit("")))
    joined = F.array_join(F.zip_with(between, new, lambda a, b: F.concat(a, b)), "")
    out = docs.withColumn(found, replaced)
    if count_column:
        changed = F.filter(F.col(found), lambda m: m["old"] != m["new"])
        out = out.withColumn(count_column, F.coalesce(F.size(changed), F.lit(0)).cast("long"))
    return out.withColumn(text_column, F.when(F.size(found) > 0, joined).otherwise(text)).drop(found, cards, pattern)
