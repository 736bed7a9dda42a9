"""Removal of benchmark passages from training texts.

Each batch of texts is a shard with its own full-text index. Test phrases can
only stand where all words are words of the benchmark, so the index holds just
the stretches of such words that are long enough; nothing else can match.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from campus_analytics.llm.fm_index import FMIndex
from campus_analytics.llm.words import LETTERS, Words, measured

PHRASE_WORDS = 10
ITEMS_PER_PASS = 20_000
_FOUND = (
    "struct<n_words:bigint,spans:array<struct<first:bigint,after:bigint,from_byte:bigint,to_byte:bigint>>,"
    "items:array<bigint>>"
)


class _Phrases:
    """The phrases of some benchmark items, as numbers of the items' words."""

    def __init__(self, items: list[Row], length: int):
        words = Words(pa.array([item["text"] for item in items], pa.string()), LETTERS, lower=True)
        self.vocabulary = np.unique(words.hash)
        symbols = np.searchsorted(self.vocabulary, words.hash) + 1
        phrases: dict[int, dict[tuple[int, ...], set[int]]] = defaultdict(lambda: defaultdict(set))
        for item, first, after in zip(items, words.first[:-1], words.first[1:]):
            size = min(length, after - first)
            if size and item["item_id"] is not None:
                for at in range(first, after - size + 1):
                    phrases[int(size)][tuple(symbols[at:at + size].tolist())].add(item["item_id"])
        self.by_length = [
            (size, np.array(list(found), np.int64), [sorted(ids) for ids in found.values()])
            for size, found in sorted(phrases.items())
        ]

    def find(self, words: Words) -> Iterator[tuple[int, int, list[int]]]:
        """First word, length and items of every occurrence of a phrase."""
        if not self.by_length or not len(words):
            return
        near = np.minimum(np.searchsorted(self.vocabulary, words.hash), len(self.vocabulary) - 1)
        known = self.vocabulary[near] == words.hash
        # Stretches of benchmark words within one text, as first word and word after the last.
        broken = np.zeros(len(words) + 1, bool)
        broken[words.first] = True
        edge = np.diff(known, prepend=False, append=False) | broken
        bounds = np.flatnonzero(edge)
        stretches = np.stack([bounds[:-1], bounds[1:]], axis=1)
        stretches = stretches[known[stretches[:, 0]] & (np.diff(stretches)[:, 0] >= self.by_length[0][0])]
        if not len(stretches):
            return
        # One place for a break after each stretch.
        size = np.diff(stretches)[:, 0] + 1
        end = np.cumsum(size)
        place = np.repeat(stretches[:, 0] - (end - size), size) + np.arange(end[-1])
        symbols = np.append(near, 0)[place] + 1
        symbols[end - 1] = 0
        index = FMIndex(symbols)
        for length, phrases, items in self.by_length:
            for phrase, at in zip(*index.find(phrases)):
                yield int(place[at]), length, items[phrase]


def _measure(phrases: _Phrases, texts: pa.Array) -> pa.Array:
    words = Words(texts, LETTERS, lower=True)
    items: dict[int, set[int]] = defaultdict(set)
    starts, lengths = [], []
    for first, length, ids in phrases.find(words):
        starts.append(first)
        lengths.append(length)
        items[int(np.searchsorted(words.first, first, side="right")) - 1].update(ids)
    spans: dict[int, list[dict[str, int]]] = defaultdict(list)
    if starts:
        hit = words.covered(np.array(starts), np.array(lengths))
        text_of = words.text_of_word()
        # A span ends where the words stop being hit or the text ends.
        begins = np.flatnonzero(hit & (np.insert(~hit[:-1], 0, True) | (np.diff(text_of, prepend=-1) > 0)))
        ends = np.flatnonzero(hit & (np.append(~hit[1:], True) | (np.diff(text_of, append=len(texts)) > 0))) + 1
        for a, b in zip(begins.tolist(), ends.tolist()):
            t = int(text_of[a])
            zero, base = int(words.text_start[t]), int(words.first[t])
            spans[t].append({
                "first": a - base, "after": b - base,
                "from_byte": int(words.start[a]) - zero, "to_byte": int(words.end[b - 1]) - zero,
            })
    rows = [
        {"n_words": int(n), "spans": spans.get(t, []), "items": sorted(items.get(t, []))}
        for t, n in enumerate(words.counts)
    ]
    schema = pa.struct([
        ("n_words", pa.int64()),
        ("spans", pa.list_(pa.struct([(n, pa.int64()) for n in ("first", "after", "from_byte", "to_byte")]))),
        ("items", pa.list_(pa.int64())),
    ])
    return pa.array(rows, schema)


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, text_column: str = "text", found_column: str = "found",
    phrase_words: int = PHRASE_WORDS,
) -> DataFrame:
    """``docs`` with a struct of the benchmark phrases found in each text.

    A phrase is ``phrase_words`` consecutive words of an item, or the whole item
    if it is shorter. The struct has ``n_words``, ``spans`` (merged stretches of hit
    words, by word number and by UTF-8 byte) and ``items`` (ids of items with a
    phrase in the text). Null texts have no words; items without id or words are
    ignored; items that share an id count as one. The benchmark is searched in
    passes of ``ITEMS_PER_PASS`` items, so that what a worker holds stays bounded.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").toLocalIterator()
    passes = []
    while (part := list(islice(items, ITEMS_PER_PASS))) or not passes:
        phrases = spark.sparkContext.broadcast(_Phrases(part, phrase_words))
        name = f"_pass_{len(passes)}"
        found = measured(F.col(text_column), lambda texts, p=phrases: _measure(p.value, texts), _FOUND)
        docs, passes = docs.withColumn(name, found), [*passes, name]
    if len(passes) == 1:
        return docs.withColumnRenamed(passes[0], found_column)
    merged = F.struct(
        F.col(f"{passes[0]}.n_words").alias("n_words"),
        F.concat(*[f"{name}.spans" for name in passes]).alias("spans"),
        F.array_distinct(F.concat(*[f"{name}.items" for name in passes])).alias("items"),
    )
    return docs.withColumn(found_column, merged).drop(*passes)


def n_hit_words(found: str = "found"):
    """Words in any span; spans of different passes may overlap."""
    words = F.transform(F.col(f"{found}.spans"), lambda s: F.sequence(s["first"], s["after"] - 1))
    return F.size(F.array_distinct(F.flatten(words))).cast("long")


def remove_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with the hit stretches cut out of the texts; all rows and columns stay.

    Texts without a hit are unchanged, null texts stay null.
    """
    passages = "_benchmark_passages"
    found = find_benchmark_passages(docs, benchmark, text_column, passages)

    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = texts.to_pylist()
        for row, found_spans in enumerate(spans.to_pylist()):
            if found_spans:
                data, kept, at = out[row].encode(), [], 0
                for span in sorted(found_spans, key=lambda s: s["from_byte"]):
                    kept.append(data[at:span["from_byte"]])
                    at = max(at, span["to_byte"])
                out[row] = b"".join([*kept, data[at:]]).decode()
        return pa.array(out, pa.string())

    cleaned = F.arrow_udf(cut, "string")(F.col(text_column), F.col(f"{passages}.spans"))
    return found.withColumn(text_column, cleaned).drop(passages)
