"""Comparing names regardless of accents, case and surrounding white space."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

_LATIN = [chr(c) for first, last in ((0xC0, 0x24F), (0x1E00, 0x1EFF)) for c in range(first, last + 1)]
# Letters written as one character with their accents, and the letter each has without them.
_ACCENTED = {c: unicodedata.normalize("NFD", c)[0] for c in _LATIN if unicodedata.normalize("NFD", c) != c}


def plain_name(name: Column) -> Column:
    """``name`` in lower case without accents, composed or not, and without white space around it."""
    letters = F.translate(F.regexp_replace(name, r"\p{Mn}+", ""), "".join(_ACCENTED), "".join(_ACCENTED.values()))
    return F.lower(F.regexp_replace(letters, r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))
