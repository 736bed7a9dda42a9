"""URL rules looked up in a cascade of Bloom filters, with built-in functions only.

A rule names a host and the start of a path. For a URL, every ending of its host
joined with every start of its path that has the length of some rule's path is a
key that may be listed. A Bloom filter of the listed keys answers for most keys of the corpus; the keys that
it wrongly takes for listed go into a second filter, the listed keys that this
one takes for them into a third, and so on until no key is wrong. As all keys of
the corpus took part, the answer for each of them is exact, and no join is
needed. The filters' size follows from the number of rules: the first is made so
fine that it errs on about as many keys as there are rules.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campus_analytics.llm.components import saved

_HASHES = 3
_WORD_BITS = 63


class Rule(NamedTuple):
    verdict: str
    name: str  # host and path, as in example.org/en/

    @property
    def path(self) -> str:
        return self.name[self.name.index("/"):]


class BloomFilter(NamedTuple):
    """Bits in words of 63, so that every word is a plain positive number."""

    level: int
    words: list[int]

    def may_hold(self, key: Column) -> Column:
        words = F.array(*[F.lit(w).cast("long") for w in self.words])
        found = F.lit(True)
        for bit in _bits(key, self.level, len(self.words)):
            found = found & (F.getbit(words[F.floor(bit / _WORD_BITS).cast("int")], (bit % _WORD_BITS).cast("int")) == 1)
        return found


def _bits(key: Column, level: int, n_words: int) -> list[Column]:
    return [F.pmod(F.xxhash64(F.lit(level * _HASHES + k), key), F.lit(n_words * _WORD_BITS)) for k in range(_HASHES)]


def bloom_filter(keys: DataFrame, level: int, error: float, n_keys: int) -> BloomFilter:
    """A filter of the column ``key`` of ``keys`` that errs on about this share of other keys."""
    bits = math.ceil(-_HASHES * n_keys / math.log(1 - error ** (1 / _HASHES)))
    n_words = max(1, math.ceil(bits / _WORD_BITS))
    set_bits = keys.select(F.explode(F.array(*_bits(F.col("key"), level, n_words))).alias("bit"))
    rows = (
        set_bits.groupBy(F.floor(F.col("bit") / _WORD_BITS).alias("word"))
        .agg(F.expr(f"bit_or(shiftleft(1L, cast(bit % {_WORD_BITS} as int)))").alias("bits")).collect()
    )
    words = {row["word"]: row["bits"] for row in rows}
    return BloomFilter(level, [words.get(i, 0) for i in range(n_words)])


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[BloomFilter]:
    """Filters that tell the keys of ``universe`` that are in ``listed`` from all its others.

    Both have a column ``key``. ``listed`` must be small: the filters, a few bits
    per listed key, end up in the query itself.
    """
    inside = saved(universe.join(F.broadcast(listed), "key", "left_semi").distinct())
    outside = universe.join(F.broadcast(listed), "key", "left_anti").distinct()
    n_inside, n_outside = inside.count(), universe.count()
    cascade: list[BloomFilter] = []
    while n_inside:
        error = min(0.5, max(n_inside, 1) / max(n_outside, 1))
        cascade.append(bloom_filter(inside, len(cascade), error, n_inside))
        # What this level wrongly takes in is what the next level has to list.
        wrong = saved(outside.where(cascade[-1].may_hold(F.col("key"))))
        inside, outside, n_inside, n_outside = wrong, inside, wrong.count(), n_inside
    return cascade


def is_listed(key: Column, cascade: list[BloomFilter]) -> Column:
    """Whether a key of the universe is listed: the first level that denies a key decides by its number."""
    answer = F.lit(len(cascade) % 2 == 1)
    for level in reversed(cascade):
        answer = F.when(level.may_hold(key), answer).otherwise(F.lit(level.level % 2 == 1))
    return answer


def host_of(url: Column) -> Column:
    """Between the first :// and the next /, ? or #, with A-Z in lower case; empty without ://."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """From the end of the host to the next ? or #; empty without ://."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _keys(host: Column, path: Column, lengths: list[int]) -> Column:
    """All keys under which a URL may be listed, longest first."""
    labels = F.split(host, r"\.", -1)
    endings = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    starts = F.filter(
        F.array(*[F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in lengths]), lambda p: p.isNotNull()
    )
    keys = F.flatten(F.transform(endings, lambda e: F.transform(starts, lambda s: F.concat(e, s))))
    return F.reverse(F.array_sort(F.transform(keys, lambda k: F.struct(F.length(k).alias("size"), k.alias("key")))))


def judge_urls(
    pages: DataFrame, rules: list[Rule], default: str = "allow", id_column: str = "page_id", url_column: str = "url"
) -> DataFrame:
    """Host, path, fitting rule and verdict per row of ``pages``.

    A rule fits its host and all subdomains if the path starts with the rule's;
    the longest fitting rule decides. Where none fits, ``rule`` is null and the
    verdict is ``default``. A null URL and one without :// have an empty host and
    path. Repeated rows are judged alike; other columns are not read.
    """
    spark: SparkSession = pages.sparkSession
    lengths = sorted({len(rule.path) for rule in rules})
    url = F.col(url_column)
    parts = pages.select(F.col(id_column), host_of(url).alias("host"), path_of(url).alias("path"))
    candidates = parts.withColumn("keys", _keys(F.col("host"), F.col("path"), lengths))
    listed = spark.createDataFrame([(rule.name,) for rule in rules], "key string")
    universe = saved(candidates.select(F.explode("keys.key").alias("key")).distinct())
    cascade = build_cascade(listed, universe)
    fitting = F.filter(F.col("keys"), lambda k: is_listed(k["key"], cascade))
    verdicts = F.create_map(*[F.lit(x) for rule in rules for x in (rule.name, rule.verdict)])
    judged = candidates.withColumn("rule", F.get(fitting, F.lit(0))["key"])
    return judged.withColumn("verdict", F.coalesce(F.element_at(verdicts, F.col("rule")), F.lit(default))).drop("keys")
